"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

From document-level labels, the model learns the stems that are far more frequent in toxic documents than in
clean ones. Log-odds are estimated with a Dirichlet prior centred on the pooled frequencies (Monroe, Colaresi
and Quinn, 2008). All other words score slightly below zero, so a segment ends where toxic words become sparse.
Extreme-value statistics then correct for text length, since long texts contain high-scoring segments by chance.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.filters import text_hash
from kerbflow.llm.segments import segments_p_value, maximal_segments
from kerbflow.llm.tables import MAX_LABELLED, sample_labels, select_texts
from kerbflow.llm.tasks import Columns, map_batches
from kerbflow.operators.columns import with_computed
from kerbflow.operators.ranking import latest_rows
from kerbflow.sources.storage import measured_checkpoint

SIGNIFICANCE = 0.01
MAX_STEMS = 50_000

# A word's stems are its prefixes of these lengths, plus the whole word with a trailing space.
_STEM_LENGTHS = range(3, 9)
# Pseudocount added to every stem, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 0.5
# A stem is selected if the log-likelihood ratio for a frequency ratio above _MIN_RATIO is at least _MIN_EVIDENCE.
_MIN_RATIO = 4.0
_MIN_EVIDENCE = 5.0
_PHRASE_WORDS = 5

_RESULT_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, score DOUBLE, p_value DOUBLE, "
    "passages ARRAY<STRUCT<start: INT, stop: INT, score: DOUBLE, p_value: DOUBLE, words: STRING>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier based on the log-odds of word stems.

    ``stem_share`` is the fraction of words in toxic documents that match a stem in ``log_odds``.
    """

    log_odds: Mapping[str, float]
    neutral_log_odds: float = 0.0
    stem_share: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = MAX_LABELLED,
        max_stems: int = MAX_STEMS,
    ) -> "ToxicityModel":
        """Train on up to ``max_labelled`` documents, using ``labels`` with columns ``doc_id, label``.

        Each word is counted once per document, and duplicates and near-duplicates roughly once, so repetition
        does not bias the model. If either class has no words, the model is empty and scores every text as clean.
        """
        examples = _deduplicate_examples(
            select_texts(docs).join(sample_labels(labels, max_labelled), "doc_id")
        )
        words = examples.select("label", F.explode("words").alias("word"))
        counts, totals = measured_checkpoint(
            words.groupBy("word").agg(
                F.count_if("label").alias("toxic"),
                F.count_if(~F.col("label")).alias("clean"),
            ),
            toxic=F.sum("toxic"),
            clean=F.sum("clean"),
        )
        if not (totals["toxic"] and totals["clean"]):
            return cls({})

        stems = _drop_redundant_stems(
            _discriminative_stems(counts, totals["toxic"] / totals["clean"]).take(
                max_stems
            )
        )
        prior = _PRIOR_COUNT / (totals["toxic"] + totals["clean"])
        rates = {
            row.stem: np.array(
                [row.toxic / totals["toxic"], row.clean / totals["clean"]]
            )
            + prior
            for row in stems
        }
        root_rates = (
            rate
            for stem, rate in rates.items()
            if not any(prefix in rates for prefix in _stem_prefixes(stem))
        )
        toxic_share, clean_share = sum(root_rates, np.zeros(2)).clip(max=0.5).tolist()
        return cls(
            {
                stem: math.log(toxic_rate / clean_rate)
                for stem, (toxic_rate, clean_rate) in rates.items()
            },
            math.log((1 - toxic_share) / (1 - clean_share)),
            toxic_share,
        )

    def score(self, docs: DataFrame, significance: float = SIGNIFICANCE) -> DataFrame:
        """Score every row, returning ``doc_id, text_hash, score, p_value, passages``.

        ``p_value`` is the probability that a clean text of the same length has segments scoring this high.
        ``score`` rises from 0 to 1 as the p-value falls, and is 0.5 at ``significance``. ``passages`` lists the
        individually significant segments, each with its zero-based word range ``[start, stop)`` and its ``words``,
        lowercased and without punctuation. Texts that are null or have no words get a p-value of 1, and duplicate
        rows get identical scores.
        """

        def score_document(
            scores: np.ndarray, words: pa.ListScalar
        ) -> tuple[float, list[tuple]]:
            # When positive scores are rare and large, the extreme-value constant K is their frequency in toxic text.
            search_space = max(self.stem_share * len(scores), 1.0)
            segments = maximal_segments(scores)
            passages = [
                (
                    *segment,
                    p_value,
                    " ".join(words.values[segment.start : segment.stop].to_pylist()),
                )
                for segment in segments
                if (p_value := segments_p_value([segment.score], search_space))
                <= significance
            ]
            return (
                segments_p_value([segment.score for segment in segments], search_space),
                passages,
            )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            words = batch["words"]
            scores = np.split(
                self._word_scores(words.flatten()),
                np.cumsum(words.value_lengths())[:-1],
            )
            p_values, passages = zip(*map(score_document, scores, words))
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "score": significance / (significance + np.array(p_values)),
                "p_value": p_values,
                "passages": passages,
            }

        return map_batches(
            select_texts(docs).select(
                "doc_id", text_hash(), _extract_words().alias("words")
            ),
            score_batch,
            _RESULT_SCHEMA,
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word's longest matching stem."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.string())
        vocabulary = pa.array(self.log_odds, pa.string())
        stems = [pc.binary_join_element_wise(unique_words, "", " ")]
        stems += [
            pc.utf8_slice_codeunits(unique_words, 0, length)
            for length in reversed(_STEM_LENGTHS)
        ]
        stem_ids = pc.coalesce(
            *(pc.index_in(stem, value_set=vocabulary) for stem in stems),
            len(vocabulary),
        )
        return np.array([*self.log_odds.values(), self.neutral_log_odds])[
            stem_ids.to_numpy()
        ][encoded.indices.to_numpy()]


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate texts by minimum, then maximum, shingle hash, keeping their ``label`` and distinct ``words``."""
    words = F.col("words")
    shingle_hashes = F.transform(
        words, lambda _, index: F.xxhash64(F.slice(words, index + 1, _PHRASE_WORDS))
    )
    tokenized = with_computed(examples, {"words": _extract_words()})
    hashed = tokenized.select(
        "label",
        F.array_min(shingle_hashes),
        F.array_max(shingle_hashes),
        F.array_distinct(words),
    )
    deduped = latest_rows(
        hashed.toDF("label", "least", "greatest", "words"),
        ["label", "least"],
        ["words", "greatest"],
    )
    return latest_rows(deduped, ["label", "greatest"], ["least"])


def _discriminative_stems(word_counts: DataFrame, class_odds: float) -> DataFrame:
    """Return ``stem, toxic, clean, evidence`` for stems overrepresented in toxic documents, by descending evidence."""
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    prefixes = (
        F.when(F.length(word) >= length, F.substring(word, 1, length))
        for length in _STEM_LENGTHS
    )
    min_share = _MIN_RATIO * class_odds / (1 + _MIN_RATIO * class_odds)
    share = toxic / (toxic + clean)
    evidence = toxic * F.log(share / min_share) + F.zeroifnull(
        clean * F.log((1 - share) / (1 - min_share))
    )
    return (
        word_counts.withColumn(
            "stem", F.explode(F.array(F.concat(word, F.lit(" ")), *prefixes))
        )
        .dropna()
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn("evidence", F.when(share > min_share, evidence))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "stem")
    )


def _drop_redundant_stems(stems: list) -> list:
    """Drop stems whose evidence is explained by a longer stem, such as "idi" by "idiot"."""
    evidence = {row.stem: row.evidence for row in stems}
    redundant = {
        prefix
        for row in stems
        for prefix in _stem_prefixes(row.stem)
        if evidence.get(prefix, 0) <= row.evidence
    }
    return [row for row in stems if row.stem not in redundant]


def _stem_prefixes(stem: str) -> list[str]:
    return [stem[:length] for length in _STEM_LENGTHS if length < len(stem)]
