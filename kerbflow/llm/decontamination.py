"""Detect and remove benchmark contamination from training text using only DataFrame operations.

The benchmark's word n-gram hashes are broadcast as a set. Each document n-gram is checked against it
map-side, and only the hash matches are then verified by exact comparison.

Tokenization lowercases A-Z and treats each run of a-z, digits and non-ASCII characters as a word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.filters import (
    decision_join_key,
    with_decision_key,
    text_hash,
    drop_rejected,
)
from kerbflow.llm.tables import select_texts, text_or_empty
from kerbflow.operators.columns import pushdown_barrier, with_computed
from kerbflow.operators.joins import LookupTable
from kerbflow.settings import BROADCAST_LIMIT_BYTES

WINDOW_WORDS = 10

# All non-alphanumeric ASCII. Java regexes use a lookup table for single characters but test ranges one by one.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Long texts are split into overlapping chunks so that exploded rows don't each carry the full word array.
_CHUNK_WORDS = 256
_BYTES_PER_HASH = 32


class Benchmark:
    """An n-gram index over a table of benchmark items (``item_id, text``).

    Each n-gram has ``window_words`` consecutive words. A shorter item yields a single n-gram, and an item
    with no words yields none. Items with a null id still match but are omitted from ``item_ids``.
    """

    def __init__(self, items: DataFrame, window_words: int = WINDOW_WORDS):
        if window_words < 1:
            raise ValueError(f"a window needs at least one word, not {window_words}")
        words_df = with_computed(
            items.select("item_id", "text"), {"words": _extract_words(text_or_empty())}
        ).drop("text")
        min_length = F.least(F.size("words"), F.lit(window_words))
        by_phrase = _explode_windows(words_df, min_length, window_words).groupBy(
            F.array_join("window", " ").alias("phrase")
        )
        self._phrases = LookupTable(
            by_phrase.agg(
                F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(
                    "item_ids"
                )
            ),
            count=F.count("*"),
            lengths=F.collect_set(F.size(F.split("phrase", " "))),
        )
        self._lengths = sorted(self._phrases.measured["lengths"]) or [window_words]

        # Truncate hashes if the set would exceed the broadcast limit. Verification removes the extra false positives.
        max_hashes = max(
            BROADCAST_LIMIT_BYTES.of(items.sparkSession) // _BYTES_PER_HASH, 1
        )
        self._mask = (
            -1
            if self._phrases.measured["count"] <= max_hashes
            else 2 ** (max_hashes.bit_length() - 1) - 1
        )

    def hits(self, docs: DataFrame) -> DataFrame:
        """Return one ``doc_id, text_hash, spans, item_ids`` row per distinct contaminated document.

        ``spans`` are the maximal ranges of words covered by matching n-grams, given as zero-based word
        offsets with an inclusive ``start`` and exclusive ``stop``. ``item_ids`` are sorted as strings.
        """
        words_df = with_computed(
            select_texts(docs),
            {"text_hash": text_hash(), "words": _extract_words(F.col("text"))},
        ).drop("text")
        length = F.size("window").alias("length")
        phrase = F.array_join("window", " ").alias("phrase")
        candidates = self._suspects(words_df).select(
            "doc_id", "text_hash", "start", length, phrase
        )
        word_position = F.explode(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        )
        matched_words = self._phrases.join_to(candidates, ["phrase"]).withColumn(
            "word", word_position
        )
        doc_matches = matched_words.groupBy("doc_id", "text_hash").agg(
            F.sort_array(F.collect_set("word")).alias("hit"),
            F.collect_set(
                F.when(F.col("word") == F.col("start"), F.col("item_ids"))
            ).alias("item_ids"),
        )
        return pushdown_barrier(doc_matches, ["hit"]).select(
            "doc_id",
            "text_hash",
            _consecutive_ranges(F.col("hit")).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
        )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` and ``item_ids`` columns. Both are empty for uncontaminated rows."""
        joined = self._with_hits(docs.drop("spans", "item_ids"))
        return joined.select(
            "row.*",
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop every row containing a benchmark n-gram, including duplicates. Null and empty texts are kept."""
        return drop_rejected(docs, self.hits(docs))

    def cut_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matched words and their trailing separators from ``text``, preserving all rows and other columns."""
        text, spans = F.col("row.text"), F.col("spans")
        # The first token is whatever precedes the first word.
        tokens = F.split(
            F.concat(F.lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
        )
        gap_starts = F.array_prepend(
            F.transform(spans, lambda span: span["stop"] + 1), 0
        )

        def join_unmatched_tokens(tokens: Column) -> Column:
            gap_stops = F.array_append(
                F.transform(spans, lambda span: span["start"] + 1), F.size(tokens)
            )
            gaps = F.zip_with(
                gap_starts,
                gap_stops,
                lambda start, stop: F.slice(tokens, start + 1, stop - start),
            )
            return F.substr(F.array_join(F.flatten(gaps), ""), F.lit(2))

        cleaned_text = F.when(spans.isNull(), text).otherwise(
            F.transform(F.array(tokens), join_unmatched_tokens)[0]
        )
        return (
            self._with_hits(docs)
            .select(F.col("row").withField("text", cleaned_text).alias("row"))
            .select("row.*")
        )

    def _with_hits(self, docs: DataFrame) -> DataFrame:
        hits_lookup = LookupTable(
            self.hits(docs).select(decision_join_key(), "spans", "item_ids")
        )
        return hits_lookup.join_to(with_decision_key(docs), ["identity"], "left")

    def _suspects(self, words_df: DataFrame) -> DataFrame:
        """Return candidate document n-grams whose hash matches a benchmark n-gram.

        Shorter n-gram lengths are checked only where the prefix hash matches a short item. Every other
        position costs two hash lookups, regardless of the number of distinct lengths.
        """
        min_length = self._lengths[0]
        max_length = self._lengths[-1]
        ngram = F.col("window")
        phrase_words = F.split("phrase", " ")
        ngrams = _explode_windows(words_df, F.lit(min_length), max_length)
        if min_length < max_length:
            prefix_hashes = self._hash_set(
                F.when(
                    F.size(phrase_words) < max_length,
                    F.slice(phrase_words, 1, min_length),
                )
            )
            lengths = F.when(F.col("hash").isNull(), F.lit([max_length])).otherwise(
                F.lit(self._lengths)
            )
            ngrams = (
                ngrams.join(
                    prefix_hashes,
                    self._hash(F.slice(ngram, 1, min_length)) == F.col("hash"),
                    "left",
                )
                .withColumn("length", F.explode(lengths))
                .filter(F.col("length") <= F.size(ngram))
                .withColumn("window", F.slice(ngram, 1, F.col("length")))
                .drop("hash", "length")
            )
        return ngrams.join(
            self._hash_set(phrase_words), self._hash(ngram) == F.col("hash"), "semi"
        )

    def _hash_set(self, words: Column) -> DataFrame:
        """Evaluate ``words`` for each benchmark phrase and broadcast the distinct hashes of the non-null results."""
        phrases = self._phrases.rows.filter(words.isNotNull())
        return F.broadcast(phrases.select(self._hash(words).alias("hash")).distinct())

    def _hash(self, ngram: Column) -> Column:
        return F.xxhash64(ngram).bitwiseAND(self._mask)


def word_count(text: Column) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("bigint")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _explode_windows(df: DataFrame, min_length: Column, max_length: int) -> DataFrame:
    """Explode ``words`` into one row per zero-based ``start`` with at least ``min_length`` words remaining.

    The ``window`` column holds up to ``max_length`` words from that position. ``words`` is dropped.
    """
    num_words = F.size("words")
    min_words = F.col("least")
    offset = F.col("offset")
    step = F.col("step")
    chunks = (
        df.filter(num_words > 0)
        .withColumn("least", min_length)
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), num_words - 1, F.lit(_CHUNK_WORDS))),
        )
        .withColumn(
            "words", F.slice("words", offset + 1, _CHUNK_WORDS + max_length - 1)
        )
    )
    return (
        chunks.filter(num_words >= min_words)
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.lit(0), F.least(num_words - min_words, F.lit(_CHUNK_WORDS - 1))
                )
            ),
        )
        .withColumns(
            {"start": offset + step, "window": F.slice("words", step + 1, max_length)}
        )
        .drop("words", "least", "offset", "step")
    )


def _consecutive_ranges(numbers: Column) -> Column:
    """Collapse runs of consecutive values in a sorted, distinct array into half-open ``start, stop`` ranges."""
    run_starts = F.filter(
        numbers, lambda number, index: ~F.get(numbers, index - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, index: ~F.get(numbers, index + 1).eqNullSafe(number + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("stop")),
    )
