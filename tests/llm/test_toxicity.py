"""Tests for toxicity scoring. Invented words stand in for abusive terms."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm.segments import segments_p_value, maximal_segments
from kerbflow.llm.toxicity import ToxicityModel
from kerbflow.sources.storage import create_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, words

LABELS = [(doc_id, int(doc_id < 40)) for doc_id in range(300)]


def brute_force_segments(scores: list[int], lo: int, hi: int) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    candidates = [
        (i, j, sum(scores[i:j])) for i in range(lo, hi) for j in range(i + 1, hi + 1)
    ]
    start, stop, score = max(
        candidates,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores, lo, start),
        (start, stop, score),
        *brute_force_segments(scores, stop, hi),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores, 0, len(scores)
    )


@pytest.mark.parametrize("length", [200, 20_000])
def test_false_positive_rate_is_bounded_regardless_of_text_length(length):
    rng = np.random.default_rng(length)
    toxic_rate = 0.03
    clean_rate = 0.003
    log_odds = np.log([(1 - toxic_rate) / (1 - clean_rate), toxic_rate / clean_rate])
    score_arrays = (log_odds[rng.binomial(1, clean_rate, length)] for _ in range(600))
    p_values = [
        segments_p_value(
            [segment.score for segment in maximal_segments(scores)], toxic_rate * length
        )
        for scores in score_arrays
    ]
    assert 0 < np.mean(np.array(p_values) <= 0.1) <= 0.1


def test_multiple_segments_lower_p_value():
    assert (
        segments_p_value([9, 9], 10)
        < segments_p_value([9], 10)
        < segments_p_value([9], 1000)
        < segments_p_value([], 10)
        == 1
    )


def make_toxic_text(seed) -> str:
    rng = random.Random(seed)
    tokens = words(seed, 100)
    for index in rng.sample(range(100), 3):
        tokens[index] = rng.choice(["Grax", "zurk"]) + tokens[index]
    return " ".join(tokens)


def fit_toxicity_model(spark, labels, extra_rows=(), **options) -> ToxicityModel:
    rows = [
        (doc_id, make_toxic_text(doc_id) if doc_id < 40 else prose(doc_id, 100))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    labels_df = create_dataframe(spark, labels, "doc_id BIGINT, label INT")
    return ToxicityModel.fit(
        documents(spark, [*rows, *extra_rows]), labels_df, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(spark, [*LABELS, (1, 1), (None, 1), (10_000, None)])


def test_benign_words_from_heavily_duplicated_toxic_text_are_not_flagged(spark):
    near_duplicates = [
        (doc_id, f"graxa graxb {prose('host', 200)} {doc_id}")
        for doc_id in range(1000, 1150)
    ]
    model = fit_toxicity_model(
        spark, LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates], near_duplicates
    )
    assert model.score(documents(spark, [(1, prose("host", 200))])).first().score < 0.5


def test_detects_all_toxic_passages_in_long_text_with_unseen_suffixes(spark, model):
    text = f"{prose(1, 3000)} graxnew ba ZURKnew, zurkother. {prose(2, 3000)} graxa graxb graxc {prose(3, 10)}"
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert [passage[:2] for passage in row.passages] == [
        (3000, 3004),
        (6004, 6007),
    ] and row.score > 0.99
    assert [passage.words for passage in row.passages] == [
        "graxnew ba zurknew zurkother",
        "graxa graxb graxc",
    ]


def test_flags_unseen_toxic_texts_but_not_edge_case_rows(spark, model):
    rows = [
        (-i, make_toxic_text(f"new {i}")) for i in range(1, 20)
    ] + make_edge_case_rows()
    scores = model.score(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        (row.score >= 0.5) == ((row.doc_id or 0) < 0) and 0 <= row.score <= 1
        for row in scores
    )


@pytest.mark.parametrize(
    "labels, most", [([], 9), ([(1, 1), (2, 1)], 9), ([(1, 1), (99, 0)], 1)]
)
def test_flags_nothing_when_a_label_class_is_missing(spark, labels, most):
    assert (
        fit_toxicity_model(spark, labels, max_labelled=most)
        .score(documents(spark, [(1, make_toxic_text(1))]))
        .first()
        .p_value
        == 1
    )
