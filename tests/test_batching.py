"""Test that streaming jobs produce the same final table regardless of input batching or where they crash."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from kerbflow.plans.partials import WindowStore
from kerbflow.plans.shared_sql import (
    METRIC_AGGREGATES,
    GEOLOCATED_CTE,
    near_landmark,
    window,
)
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sources.tables import read_landmarks
from kerbflow.streaming import archive, archive_sql, serving, serving_sql
from kerbflow.streaming.runner import StreamRun, await_all
from tests.comparison import assert_same_rows, connect_duckdb
from tests.sessions import create_session

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def spark(spark):
    return create_session(spark, {"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def shuffled(spark, awkward_dir, tmp_path):
    """Return a function that streams an edge-case table as randomized micro-batches."""

    def create_stream(table_name: str):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / table_name
        row_indices = random.Random(table_name).sample(range(len(table)), len(table))
        input_dir.mkdir()
        for batch_id in range(NUM_BATCHES):
            pq.write_table(
                table.take(row_indices[batch_id::NUM_BATCHES]),
                input_dir / f"{batch_id}.parquet",
            )
        return (
            spark.readStream.schema(TABLE_SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(input_dir))
        )

    return create_stream


@pytest.fixture
def output_of(spark, tmp_path, monkeypatch):
    """Return a function that runs a job to completion, injecting one crash after each write in every batch."""
    original_write = DataFrameWriter.parquet
    writes_per_batch = Counter()
    injected_crashes = set()

    def write_and_crash(writer, path, **options):
        original_write(writer, path, **options)
        batch_id = int(spark.sparkContext.getLocalProperty("streaming.sql.batchId"))
        writes_per_batch[batch_id] += 1
        if (batch_id, writes_per_batch[batch_id]) not in injected_crashes:
            injected_crashes.add((batch_id, writes_per_batch[batch_id]))
            raise OSError("crash on purpose")

    def run_with_restarts(start_job, *inputs, **job_options) -> str:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_and_crash)
        while True:
            writes_per_batch.clear()
            try:
                await_all(
                    start_job(
                        *inputs,
                        f"{tmp_path}/output",
                        StreamRun(f"{tmp_path}/checkpoint"),
                        **job_options,
                    )
                )
            except StreamingQueryException as error:
                assert "crash on purpose" in str(error)
            else:
                assert {batch_id for batch_id, _ in injected_crashes} == set(
                    range(NUM_BATCHES)
                )
                return f"{tmp_path}/output"

    return run_with_restarts


@pytest.fixture
def assert_holds(awkward_dir):
    """Return a function that compares a stored table with a reference query, ignoring internal columns."""

    def compare(actual_df, sql: str) -> None:
        with connect_duckdb(awkward_dir) as connection:
            expected = connection.sql(sql)
            assert_same_rows(
                actual_df.select(expected.columns).collect(), expected.fetchall()
            )

    return compare


def test_latest_results(spark, shuffled, output_of, assert_holds):
    output_path = output_of(serving.start_latest_results, shuffled("result_messages"))
    assert_holds(
        serving.latest_result_table(output_path).read(spark),
        serving_sql.LATEST_RESULTS_UPSERT,
    )


def test_dashboard(spark, awkward_dir, shuffled, output_of, assert_holds):
    output_path = output_of(
        serving.start_dashboard,
        shuffled("result_messages"),
        read_landmarks(spark, awkward_dir),
    )
    assert_holds(serving.read_markers(spark, output_path), serving_sql.ZONE_DASHBOARD)


def test_positions(spark, awkward_dir, shuffled, output_of, assert_holds):
    output_path = output_of(
        serving.start_positions,
        shuffled("telemetry_messages"),
        read_landmarks(spark, awkward_dir),
    )
    assert_holds(
        serving.position_table(output_path).read(spark),
        serving_sql.VEHICLE_POSITIONS_STREAM,
    )


def test_archive(spark, shuffled, output_of, assert_holds):
    output_path = output_of(archive.start_archive, shuffled("telemetry_messages"))
    assert_holds(
        archive.archive_table(output_path).read(spark),
        archive_sql.TELEMETRY_ARCHIVE_STREAM,
    )


def test_trace_join(spark, shuffled, output_of, assert_holds):
    output_path = output_of(
        archive.start_trace_join, shuffled("position_steps"), shuffled("emission_steps")
    )
    assert_holds(
        archive.joined_readings(spark, output_path), archive_sql.TRACE_JOIN_STREAM
    )


def test_provisional_aggregates(spark, awkward_dir, shuffled, output_of, assert_holds):
    def start_job(messages_df, path, run):
        return serving.start_provisional(
            messages_df, read_landmarks(spark, awkward_dir), WindowStore(path), run
        )

    sql = f"""WITH {GEOLOCATED_CTE} SELECT {window(60)} AS window_start, landmark AS location, count(*) AS reading_count,
              {METRIC_AGGREGATES} FROM placed JOIN landmarks ON {near_landmark()} GROUP BY ALL"""
    assert_holds(
        WindowStore(output_of(start_job, shuffled("telemetry_messages"))).read(spark),
        sql,
    )
