"""End-to-end tests for the corpus reports and pipeline. The injected texts are synthetic."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbflow.llm import cli, reports, reports_sql
from kerbflow.llm.tables import read_table
from kerbflow.llm.token_store import TokenStore
from kerbflow.llm.tokens import resolve_tokenizer_path
from tests.comparison import run_checks_concurrently
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    prose,
    words,
)

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.mark.parametrize("name", ["exact_copies", "benchmark_overlap", "near_copies"])
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(reports_sql, name.upper()))
        result_df = getattr(reports, name)(spark, sample_dir)
        assert (result_df.columns, sorted(result_df.collect())) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


@pytest.mark.parametrize(
    "report, table, judged, truth, answer",
    [
        # A corrupted text keeps its toxic label even if no abusive words remain, so exclude those rows.
        (
            reports.toxicity_scores,
            "labels",
            "quality = 1 OR toxic = 0",
            "toxic",
            "predicted",
        ),
        (reports.quality_selection, "labels", "true", "quality", "kept"),
        (reports.languages, "documents", "true", "lang", "lang_pred"),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, large_sample_dir, report, table, judged, truth, answer
):
    labels_df = read_table(spark, large_sample_dir, table).filter(judged)
    held_out_df = (
        report(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    rows = held_out_df.select("doc_id", truth, answer).collect()
    assert rows and all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, *_ in rows
    )
    true_positives = Counter(
        label for _, label, prediction in rows if label == prediction
    )
    assert all(
        true_positives[label] >= 0.95 * count
        for label, count in Counter(row[truth] for row in rows).items()
    )


def test_cli_stores_tokens_with_correct_checksums(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "create_session", spark.newSession)
    cli.main(
        [
            "stored_tokens",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/index",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    offset, expected = 0, []
    for doc_id, text in sorted(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = reference_token_ids(
            resolve_tokenizer_path(reports.STORE_TOKENIZER), text, reports.STORE_END_ID
        )
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(
                    b"".join(token_id.to_bytes(4, "little") for token_id in ids)
                ),
            )
        )
        offset += len(ids)
    assert sorted(spark.read.parquet(f"{tmp_path}/index").collect()) == expected
    assert (
        TokenStore(spark, f"{tmp_path}/store")
        .shards()
        .selectExpr("sum(length(grammar))")
        .first()[0]
        < 1.3 * offset
    )


def test_main_texts_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        return " ".join(
            html.unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page_html)[0]
                )
            ).split()
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in read_table(spark, sample_dir, "pages").collect()
    }
    assert (
        dict(reports.main_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )


@pytest.fixture(scope="module")
def counts_on_empty_tables(request, spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{filename}").empty_table(),
            data_dir / filename,
        )
    yield from run_checks_concurrently(
        request,
        spark,
        lambda session, report: len(report(session, str(data_dir)).collect()),
    )


@pytest.mark.parametrize("report", [*reports.REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(counts_on_empty_tables, request, report):
    assert counts_on_empty_tables[request.node.nodeid].result() == 0


def test_each_pipeline_stage_removes_only_its_target_rows(spark, tmp_path):
    clean_rows = [(doc_id, prose(doc_id, 120)) for doc_id in range(100)]
    low_quality_rows = [
        (200 + seed, " ".join(f"{word}+++" for word in words(seed, 90)))
        for seed in range(20)
    ]
    duplicate = (300, clean_rows[1][1].replace(" ", "\n "))
    near_duplicate = (301, f"{clean_rows[2][1]} and more")
    contaminated_row = (302, f"{prose('host')} {prose('item', 12)}")
    edge_case_rows = make_edge_case_rows()
    blank_rows = [row for row in edge_case_rows if not (row[1] or "").strip()]
    repeated_row = Counter(edge_case_rows).most_common(1)[0][0]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 200)}
        for doc_id, _ in clean_rows + low_quality_rows
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [prose("item", 12)]}),
        tmp_path / "benchmark.parquet",
    )

    remaining = Counter(
        [
            *clean_rows,
            *low_quality_rows,
            duplicate,
            near_duplicate,
            contaminated_row,
            *edge_case_rows,
        ]
    )
    docs_df = documents(spark, remaining.elements())
    expected_dtypes = docs_df.dtypes
    for (name, stage), removed in zip(
        corpus_pipeline.STAGES,
        [
            low_quality_rows + blank_rows,
            [duplicate, repeated_row],
            [near_duplicate],
            [contaminated_row],
        ],
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df, remaining = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), remaining - Counter(removed)
        assert (
            docs_df.dtypes == expected_dtypes
            and Counter(row[:2] for row in docs_df.collect()) == remaining
        )
    packed_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path)).filter("piece = 0")
    assert Counter(row.doc_id for row in packed_df.collect()) == Counter(
        doc_id for doc_id, _ in remaining.elements()
    )
