"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative bag-of-hashed-n-grams models are fitted, one on the target text and one on the raw corpus. A
document's importance weight is its likelihood ratio under them. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.

Features are unigrams and bigrams of both words and word shapes. A shape is a word with its lowercase letters
removed, or a sentinel if the word repeats the previous one, which exposes low-quality text in any language.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.filters import text_hash, drop_rejected
from kerbflow.llm.hashing import ngram_hashes, word_hashes
from kerbflow.llm.tables import MAX_LABELLED, sample_labels, select_texts
from kerbflow.llm.tasks import Columns, map_batches, map_partitions
from kerbflow.operators.sequences import with_row_number
from kerbflow.operators.skew import with_blocks
from kerbflow.sources.storage import checkpoint

# Log weights cover the whole text but are normalized to this word count to avoid length bias.
EXAMPLE_WORDS = 128

# Bits in a hash bucket index. Words and word shapes each get their own range of buckets.
_BUCKET_BITS = 14
_BUCKETS = 2 * 2**_BUCKET_BITS
# Weight of the raw model mixed into the target model for word features. Without it, duplicates of a good
# text would make its words look typical of the raw corpus, and it would score as poorly as low-quality text.
_RAW_WORD_MIXTURE_WEIGHT = 0.8
# Additive smoothing for both models: the pseudocount per bucket, on the scale of the target counts.
_SMOOTHING_COUNT = 2.0
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(), b"A" * 26 + b"0" * 10
)
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_REPEATED_WORD = 1
# Threshold margin, as a fraction of the gap between the median log weights of positive and negative examples.
_MARGIN_FRACTION = 0.1


@dataclass(frozen=True)
class ImportanceModel:
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, raw: DataFrame, target: DataFrame) -> "ImportanceModel":
        """Fit on the n-gram counts of all texts in both tables. If the target has no words, all weights are equal."""
        raw_counts = _count_buckets(raw)
        target_counts = _count_buckets(target)
        expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        ratios = (target_counts + _SMOOTHING_COUNT) / (expected + _SMOOTHING_COUNT)
        mixture_weights = np.repeat([_RAW_WORD_MIXTURE_WEIGHT, 0], _BUCKETS // 2)
        return cls(np.log(mixture_weights + (1 - mixture_weights) * ratios))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text_hash, log_weight`` for every row. The weight is null for texts with no words."""

        def compute_log_weight(text: bytes) -> float | None:
            words = text.split()
            return (
                self.log_ratios[_feature_buckets(words)].sum()
                * EXAMPLE_WORDS
                / len(words)
                if words
                else None
            )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            weights = list(map(compute_log_weight, batch["text"].to_pylist()))
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "log_weight": weights,
            }

        texts = select_texts(docs).select(
            "doc_id", text_hash(), F.col("text").cast("binary")
        )
        return map_batches(
            texts, score_batch, "doc_id BIGINT, text_hash BIGINT, log_weight DOUBLE"
        )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sample_key`` to materialized weights and flag the ``k`` largest keys as ``kept``.

    The noise comes from a row hash, so sampling is deterministic. Rows with a null weight are never sampled.
    Duplicate rows share a key and are kept or dropped together, even if the sample then exceeds ``k``.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / 2.0**52
    keyed = weights.withColumn(
        "sample_key", F.col("log_weight") - F.log(-F.log(uniform))
    )
    negated_keys = keyed.select((-F.col("sample_key")).alias("order")).dropna()
    n_rows = negated_keys.count()
    ranked = with_row_number(
        with_blocks(negated_keys, "order", n_rows), [], "order", "rank"
    )
    cutoff = ranked.filter(F.col("rank") == min(k, n_rows)).collect()
    return keyed.withColumn(
        "kept",
        (
            (F.col("sample_key") >= -cutoff[0].order).eqNullSafe(True)
            if cutoff
            else F.lit(False)
        ),
    )


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, text_hash, log_weight, sample_key, kept`` for every row.

    The raw model is fitted on all documents, and the target on the positives among at most ``max_labelled`` labels
    (``doc_id, label``). ``k`` defaults to the number of documents that reach the weight threshold best separating
    positives from negatives. If either class is missing, the default keeps every text with at least one word.
    """
    sample = sample_labels(labels, max_labelled)
    model = ImportanceModel.fit(
        docs, select_texts(docs).join(sample.filter("label"), "doc_id", "semi")
    )
    weights = checkpoint(model.weigh(docs))
    if k is None:
        labelled = (
            weights.join(sample, "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("log_weight").alias("weight"))
        )
        k = weights.filter(
            F.col("log_weight") >= _fit_weight_threshold(labelled.dropna().toArrow())
        ).count()
    return gumbel_top_k(weights, k, seed)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`select_by_quality` keeps, with all their columns."""
    return drop_rejected(
        docs, select_by_quality(docs, labels, **options).filter(~F.col("kept"))
    )


def _feature_buckets(words: list[bytes]) -> np.ndarray:
    token_hashes = word_hashes(words)
    shape_hashes = ~word_hashes(
        b" ".join(words).translate(_WORD_SHAPE_TABLE, _LOWERCASE_BYTES).split(b" ")
    )
    shape_hashes[1:][token_hashes[1:] == token_hashes[:-1]] = _REPEATED_WORD
    ngrams = np.concatenate(
        [
            ngram_hashes(hashes, n)
            for hashes in (token_hashes, shape_hashes)
            for n in (1, 2)
        ]
    )
    buckets = (ngrams >> 64 - _BUCKET_BITS).view(np.int64)
    buckets[len(buckets) // 2 :] += _BUCKETS // 2
    return buckets


def _count_buckets(docs: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for words in filter(None, map(bytes.split, batch["text"].to_pylist())):
                np.add.at(counts, _feature_buckets(words), 1)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_partitions(
        select_texts(docs).select(F.col("text").cast("binary")),
        count_features,
        "bucket INT, count BIGINT",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), _BUCKETS
    )


def _fit_weight_threshold(labelled: pa.Table) -> float:
    """Return the weight threshold that minimizes misclassifications and margin violations on labelled documents."""
    weights = labelled["weight"].to_numpy()
    is_positive = labelled["label"].to_numpy()
    positives = np.sort(weights[is_positive])
    negatives = np.sort(weights[~is_positive])
    if not (
        len(positives)
        and len(negatives)
        and np.median(negatives) < np.median(positives)
    ):
        return -np.inf
    thresholds = np.linspace(np.median(negatives), np.median(positives), 1000)
    margins = np.array([[0], [_MARGIN_FRACTION * np.ptp(thresholds)]])
    errors = (
        np.searchsorted(positives, thresholds + margins)
        - np.searchsorted(negatives, thresholds - margins)
    ).sum(axis=0)
    best_thresholds = thresholds[errors == errors.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
