"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random bipolar vector. A trigram vector binds its letter vectors, each rotated
by its position, and a profile bundles (sums) all trigram vectors. A document is assigned the language
whose prototype has the highest cosine similarity to its profile.

Trigrams are weighted by the square root of their count, so frequent trigrams and heavily duplicated texts do
not dominate. Weights are rounded to integers, so results do not depend on summation order.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.filters import text_hash
from kerbflow.llm.tables import select_texts, text_or_empty
from kerbflow.llm.tasks import Columns, map_partitions

UNDETERMINED = "und"
DIMENSIONS = 4096
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_LETTER_BITS = 21
_BATCH_BYTES = 2**20
# Bundling multiplies a profiles-by-trigrams weight matrix of this size by the trigram vectors.
_PROFILE_BATCH_SIZE = 512
_TRIGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier. ``prototypes`` has one L2-normalized row per entry in ``languages``."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageModel":
        """Fit on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters."""
        if dimensions < 64 or dimensions % 8:
            raise ValueError(
                f"the dimensions must be a multiple of 8 from 64 up, not {dimensions}"
            )

        def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for lang, rows in _split_by_language(batches):
                value_counts = pc.value_counts(
                    _extract_trigrams(rows["text"].to_pylist())[1]
                )
                yield {
                    "lang": [lang] * len(value_counts),
                    "trigram": value_counts.field(0),
                    "count": value_counts.field(1),
                }

        def build_partial_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for lang, rows in _split_by_language(batches):
                trigrams = rows["trigram"].to_numpy()
                counts = rows["count"].to_numpy()
                flat_indices = np.arange(len(trigrams))
                (profile,) = _bundle(
                    trigrams, flat_indices, counts.astype(np.float64), 1, dimensions
                )
                yield {"lang": [lang], "profile": [profile]}

        labelled = docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        ).dropna()
        partial_counts = map_partitions(
            labelled,
            count_trigrams,
            "lang STRING, trigram BIGINT, count BIGINT",
            _BATCH_BYTES,
        )
        totals = partial_counts.groupBy("lang", "trigram").agg(
            F.sum("count").alias("count")
        )
        sums = (
            map_partitions(
                totals.sortWithinPartitions("lang"),
                build_partial_profiles,
                "lang STRING, profile ARRAY<DOUBLE>",
            )
            .select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
            .limit(MAX_LANGUAGES * dimensions + 1)
            .toArrow()
            .sort_by([("lang", "ascending"), ("pos", "ascending")])
        )
        if len(sums) > MAX_LANGUAGES * dimensions:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        return cls(
            sums["lang"].unique().to_pylist(),
            _l2_normalize(sums["value"].to_numpy().reshape(-1, dimensions)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text_hash, lang_pred, score`` per row. The score is the cosine similarity, floored at 0.

        Ties are broken by language name. Texts with no letters get ``und`` and a score of 0, as do
        all texts if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for offset in range(0, len(batch), _PROFILE_BATCH_SIZE):
                    rows = batch.slice(offset, _PROFILE_BATCH_SIZE)
                    langs, scores = zip(
                        *broadcast_model.value._nearest(rows["text"].to_pylist())
                    )
                    yield rows.select(["doc_id", "text_hash"]).to_pydict() | {
                        "lang_pred": langs,
                        "score": scores,
                    }

        texts = select_texts(docs).withColumn("text_hash", text_hash())
        schema = "doc_id BIGINT, text_hash BIGINT, lang_pred STRING, score DOUBLE"
        return map_partitions(texts, predict_batches, schema, _BATCH_BYTES)

    def _nearest(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        similarities = (
            _l2_normalize(compute_profiles(texts, self.prototypes.shape[1]))
            @ self.prototypes.T
        )
        for text, scores in zip(texts, similarities.round(9)):
            if self.languages and any(map(str.isalpha, text)):
                yield self.languages[scores.argmax()], max(scores.max(), 0.0)
            else:
                yield UNDETERMINED, 0.0


def compute_profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Return one row per text, holding the weighted sum of its trigram vectors."""
    text_indices, trigrams = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    flat_indices, counts = np.unique(
        encoded.indices.to_numpy() * np.int64(len(texts)) + text_indices,
        return_counts=True,
    )
    return _bundle(
        encoded.dictionary.to_numpy(),
        flat_indices,
        counts.astype(np.float32),
        len(texts),
        dimensions,
    )


def letter_bits(code_point: int, dimensions: int) -> np.ndarray:
    """Return the bit-packed random vector for a code point. A 1 bit encodes -1 and a 0 bit encodes +1."""
    return np.frombuffer(
        hashlib.shake_128(code_point.to_bytes(4)).digest(dimensions // 8), np.uint8
    )


def _bundle(
    trigrams: np.ndarray,
    flat_indices: np.ndarray,
    counts: np.ndarray,
    n_profiles: int,
    dimensions: int,
) -> np.ndarray:
    """Sum weighted trigram vectors. Sorted ``flat_indices`` locate ``counts`` in a trigrams-by-profiles matrix."""
    sums = np.zeros((n_profiles, dimensions), counts.dtype)
    for offset in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        bits = _bind(trigrams[offset : offset + _TRIGRAM_BATCH_SIZE], dimensions)
        start, stop = np.searchsorted(
            flat_indices, [offset * n_profiles, (offset + len(bits)) * n_profiles]
        )
        weights = np.zeros((len(bits), n_profiles), counts.dtype)
        weights.flat[flat_indices[start:stop] - offset * n_profiles] = np.rint(
            2 * np.sqrt(counts[start:stop])
        )
        sums += weights.sum(axis=0)[:, None] - 2 * (
            weights.T @ bits.astype(counts.dtype)
        )
    return sums.astype(np.float64)


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's vector as unpacked bits. XOR on bits is equivalent to multiplying signs."""
    packed = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        letters, inverse = np.unique(
            trigrams >> position * _LETTER_BITS & 2**_LETTER_BITS - 1,
            return_inverse=True,
        )
        packed ^= np.roll(
            [letter_bits(letter, dimensions) for letter in letters.tolist()],
            position,
            axis=1,
        )[inverse]
    return np.unpackbits(packed, axis=1)


def _extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the trigram centred on that letter, packed into one integer."""
    codes = _normalization_table()[
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 1 for text in texts]
    )
    positions = np.flatnonzero(codes[1:-1] != _SPACE)
    return (
        text_indices[positions],
        ((codes[:-2] << _LETTER_BITS | codes[1:-1]) << _LETTER_BITS | codes[2:])[
            positions
        ],
    )


@cache
def _normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(codes, np.int32)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
