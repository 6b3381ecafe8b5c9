"""Tests for quality filtering. The low-quality texts are synthetic and deliberately corrupted."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.quality import drop_low_quality, gumbel_top_k, select_by_quality
from kerbflow.sources.storage import create_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, words

WORD_CORRUPTORS = [
    lambda word: f"{word}+++",
    lambda word: f"{word.upper()}??",
    lambda word: " ".join([word] * 6),
]
HIGH_QUALITY_ROWS = [(doc_id, prose(doc_id, 5 + doc_id)) for doc_id in range(200)]
LOW_QUALITY_ROWS = [
    (-1 - i, " ".join(map(WORD_CORRUPTORS[i % 3], words(-i, 80)))) for i in range(36)
]


def make_labels_df(spark, labels):
    return create_dataframe(spark, labels, "doc_id BIGINT, label INT")


def count_non_blank_rows(rows) -> Counter:
    return Counter(row for row in rows if (row[1] or "").strip())


def test_drops_unlabelled_low_quality_texts_and_keeps_other_non_blank_texts(spark):
    labels = [
        (doc_id, int(doc_id >= 0))
        for doc_id, _ in (HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)[::2]
    ] + [(None, 0), (3, None), (2, 1)]
    docs_df = documents(
        spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + make_edge_case_rows()
    )
    filtered_df = drop_low_quality(docs_df, make_labels_df(spark, labels))
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == count_non_blank_rows(
        HIGH_QUALITY_ROWS + make_edge_case_rows()
    )


def test_keeps_high_quality_text_when_unlabelled_duplicates_skew_raw_model(spark):
    labels = [
        (doc_id, int(doc_id >= 0))
        for doc_id, _ in (HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)[::2]
    ]
    duplicates = [(1000 + i, prose("copied", 100)) for i in range(120)]
    filtered_df = drop_low_quality(
        documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + duplicates),
        make_labels_df(spark, labels),
    )
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        HIGH_QUALITY_ROWS + duplicates
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(-1, 0), (-2, 0)]])
def test_drops_only_blank_texts_when_a_label_class_is_missing(spark, labels):
    rows = HIGH_QUALITY_ROWS[:9] + LOW_QUALITY_ROWS[:3] + [(500, None)]
    selection_df = select_by_quality(
        documents(spark, rows), make_labels_df(spark, labels)
    )
    assert [row.doc_id for row in selection_df.filter("NOT kept").collect()] == [500]


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weight(either_path):
    log_weight = F.when(F.col("id") % 3 == 1, math.log(4)).when(
        F.col("id") % 3 == 2, 0.0
    )
    weights_df = (
        either_path.range(18_000)
        .select("id", F.lit(0), log_weight)
        .toDF("doc_id", "text_hash", "log_weight")
    )
    rows = gumbel_top_k(weights_df, 500).orderBy(F.desc("sample_key")).collect()
    assert [row.kept for row in rows] == [True] * 500 + [False] * 17_500
    assert sum(row.doc_id % 3 == 1 for row in rows[:500]) == pytest.approx(400, abs=30)
    assert [
        gumbel_top_k(weights_df, k).filter("kept").count() for k in (0, 10**6)
    ] == [0, 12_000]
