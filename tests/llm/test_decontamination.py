import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.decontamination import Benchmark, word_count
from kerbflow.sources.storage import create_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    words,
)

QUESTION = words("question", 30)
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[15:])),
    (11, "Straße_42?"),
    (11, "a second text of one item"),
    (12, "..."),
    (13, None),
    (None, "nameless"),
]
ROWS = [
    *enumerate(
        [
            f"Before: {', '.join(QUESTION[:10]).upper()}! After.",
            " ".join(QUESTION[:9]),
            " ".join([*QUESTION[:12], "break", *QUESTION[12:]]),
            "(straße 42) STRASSE 42 and Straße-42",
            "nameless",
            "A second text of one item. Second text of one item.",
            *(
                f"{prose(length, length)} {' '.join(QUESTION[20:])}"
                for length in (245, 246, 247, 255, 256, 600)
            ),
        ]
    ),
    (None, "straße 42"),
    (4, "nameless"),
    (4, "clean under a contaminated id"),
    *make_edge_case_rows(),
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def search(text: str | None, benchmark=BENCHMARK_ITEMS) -> tuple[set[int], set[str]]:
    """Return the contaminated word positions and matching benchmark item ids using brute-force n-gram search."""
    tokens = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in benchmark
    ):
        n = min(len(item_tokens), 10)
        ngrams = [
            item_tokens[start : start + n]
            for start in range(len(item_tokens) - n + 1)
            if item_tokens
        ]
        for start in (
            start for start in range(len(tokens)) if tokens[start : start + n] in ngrams
        ):
            hit_positions.update(range(start, start + n))
            item_ids.add(item_id)
    return hit_positions, set(map(str, item_ids - {None}))


def make_benchmark(spark, items=BENCHMARK_ITEMS) -> Benchmark:
    return Benchmark(create_dataframe(spark, items, "item_id BIGINT, text STRING"))


def test_mark_matches_brute_force_ngram_search(either_path):
    marked_df = make_benchmark(either_path).mark(documents(either_path, ROWS))
    rows = marked_df.select(
        "doc_id", "text", word_count(F.col("text")), "spans", "item_ids"
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    for _, text, num_words, spans, item_ids in rows:
        hit_positions, expected_item_ids = search(text)
        assert [pos for start, stop in spans for pos in range(start, stop)] == sorted(
            hit_positions
        )
        assert (num_words, item_ids) == (
            len(tokenize_words(text)),
            sorted(expected_item_ids),
        )
        assert all(
            span.stop < next_span.start for span, next_span in zip(spans, spans[1:])
        )


def test_finds_short_items_of_any_length_when_overlapping_or_at_end_of_text(
    either_path,
):
    # A two-letter alphabet produces items with shared prefixes and many near misses.
    items = [(seed, prose(seed, 2 + seed % 11, syllables="a b")) for seed in range(33)]
    texts = [
        f"{prose(-seed, 240 + seed, syllables='a b')} {item}" for seed, item in items
    ]
    marked_rows = (
        make_benchmark(either_path, items)
        .mark(documents(either_path, enumerate(texts)))
        .collect()
    )
    assert len(marked_rows) == len(texts)
    for row in marked_rows:
        hit_positions, expected_item_ids = search(row.text, items)
        assert [
            pos for start, stop in row.spans for pos in range(start, stop)
        ] == sorted(hit_positions)
        assert (
            row.item_ids == sorted(expected_item_ids)
            and str(row.doc_id) in expected_item_ids
        )


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, ROWS)
    clean_df = make_benchmark(spark).drop_documents(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        row for row in ROWS if not search(row[1])[0]
    )


def test_cut_spans_removes_contaminated_words_and_preserves_other_text(spark):
    rows = (
        make_benchmark(spark)
        .cut_spans(documents(spark, ROWS).withColumn("original", F.col("text")))
        .collect()
    )
    assert {"Before: After.", "(STRASSE 42 and ", "break "} <= {
        row.text for row in rows
    } and len(rows) == len(ROWS)
    for row in rows:
        hit_positions, _ = search(row.original)
        assert tokenize_words(row.text) == [
            word
            for pos, word in enumerate(tokenize_words(row.original))
            if pos not in hit_positions
        ]
        assert hit_positions or row.text == row.original


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_benchmark_has_no_hits(spark, items):
    assert make_benchmark(spark, items).hits(documents(spark, ROWS[:3])).count() == 0


def test_ngram_lookup_uses_broadcast_semi_join_without_python_udfs(spark):
    plan = get_executed_plan(make_benchmark(spark).hits(documents(spark, ROWS)))
    assert re.search("BroadcastHashJoin.*LeftSemi", plan) and not re.search(
        "Python|Arrow|SortMerge|NestedLoop", plan
    )
