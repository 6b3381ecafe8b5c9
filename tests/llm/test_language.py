"""Tests for language identification, using synthetic languages."""

import math
from collections import Counter

import numpy as np
import pytest

from kerbflow.llm.language import LanguageModel, letter_bits, compute_profiles
from tests.llm.corpus import documents, make_edge_case_rows, prose

SYLLABLES = {
    "aa": "ba de fi go lu ma",
    "bb": "ab ed if og ul am",
    "cc": "да не ли го му ра",
    "dd": "日 本 語 の は に",
}
SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def test_profile_is_weighted_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(letter_bits(ord(letter), 256)).astype(int), 8 * shift
        )

    long_text = prose(1, 900, syllables=" ".join("abcdefghijklmnopqrstuvwxyz"))
    texts = {"Öl, öl1ÖL!": "öl öl öl", "": "", long_text: long_text}
    for profile, normalized in zip(compute_profiles(list(texts), 256), texts.values()):
        counts = Counter(
            f" {word} "[i : i + 3]
            for word in normalized.split()
            for i in range(len(word))
        )
        terms = (
            round(2 * math.sqrt(n))
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), n in counts.items()
        )
        assert profile.tolist() == sum(terms, np.zeros(256)).tolist()


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, prose(seed, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    return documents(
        spark,
        [
            *rows,
            (1, "no language", None),
            (2, None, "aa"),
            (None, "12 + 3", "no letters"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training)


def test_distinguishes_languages_with_same_alphabet_by_letter_order(spark, model):
    rows = [
        (n, prose(f"new {n}", 6, syllables=SYLLABLES[lang]), "wrong")
        for n, lang in enumerate([*SYLLABLES] * 150)
    ]
    predictions = (
        model.predict(documents(spark, rows, SCHEMA).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        *SYLLABLES
    ] * 150 and model.languages == [*SYLLABLES]
    assert all(0 < row.score <= 1 for row in predictions)


def test_prototypes_are_independent_of_partitioning(training, model):
    assert np.array_equal(
        LanguageModel.fit(training.repartition(3)).prototypes, model.prototypes
    )


def test_predicts_undetermined_iff_text_has_no_letters(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3"), (2, "́"), (3, "ᚠ")]
    predictions = model.predict(documents(spark, rows)).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, (row.lang_pred, row.score) == ("und", 0))
            for row in predictions
        )
        == expected
    )


def test_model_fitted_on_empty_data_predicts_undetermined(spark, training):
    model = LanguageModel.fit(training.limit(0))
    assert model.predict(documents(spark, [(1, "ba de")])).first().lang_pred == "und"
