import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kerbflow.llm import exact_dedup
from kerbflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from kerbflow.sources.storage import checkpoint
from tests.llm.corpus import documents, make_edge_case_rows, get_executed_plan, prose

TEXT_VARIANTS = [
    "a b",
    "a\t\r\n b",
    "a\x0b\x0cb",
    " a b",
    "a b ",
    "\na  b",
    "A b",
    "a\xa0b",
    "ab",
]
ROWS = [
    *(
        (doc_id, "the one text with a third of all rows")
        for doc_id in range(2000, 1500, -1)
    ),
    *(
        (doc_id, f"the same beginning {prose(doc_id % 700, 5)}")
        for doc_id in range(1000)
    ),
    *enumerate(TEXT_VARIANTS, -20),
    (None, "a b"),
    *make_edge_case_rows(),
]


def expected_duplicate_groups() -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return groups


def test_duplicate_groups_match_python_reference(spark):
    expected = Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in expected_duplicate_groups().items()
        for index, doc_id in enumerate(ids)
    )
    assert (
        Counter(
            map(
                tuple,
                find_exact_duplicates(documents(spark, ROWS))
                .drop("text_hash")
                .collect(),
            )
        )
        == expected
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("0" * 64))
    deduped_df = (
        find_exact_duplicates(documents(spark, ROWS))
        .filter("kept")
        .select("doc_id", "group_size")
    )
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (ids[0], len(ids)) for ids in expected_duplicate_groups().values()
    )


def test_skewed_group_is_split_across_range_partitions_in_one_shuffle(
    spark, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        exact_dedup,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or checkpoint(df),
    )
    find_exact_duplicates(documents(spark, ROWS))
    assert (
        checkpoint_inputs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < len(ROWS) / 10
    )
    plan = get_executed_plan(checkpoint_inputs[0].select("*"))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_dedup_keeps_one_row_per_text_and_preserves_schema(either_path):
    docs_df = documents(either_path, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = deduped_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        ids[0] for ids in expected_duplicate_groups().values()
    )
    assert {row[:2] for row in rows} <= set(ROWS)
