"""End-to-end streaming pipeline: two processors consume one telemetry topic and feed a shared dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.results import (
    RESULT_KEYS,
    RESULT_SCHEMA,
    RESULT_VALUES,
    decode_results,
    join_zone_coordinates,
)
from kerbflow.sources.storage import read_parquet_or_empty
from kerbflow.sources.tables import read_landmarks, stream_telemetry
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.streaming.runner import StreamRun, await_all, create_scratch_run
from kerbflow.streaming.serving import start_dashboard
from kerbflow.streaming.zone_job import APPROXIMATE_JOB, STRICT_JOB


def run_processors(
    messages: DataFrame, zones: DataFrame, results: Topic, path: str, run: StreamRun
) -> None:
    """Run the approximate and strict jobs, serve their shared result topic, and block until all queries terminate.

    Each query has its own checkpoint. Outputs under ``path`` are ``markers`` (dashboard markers),
    ``history`` (all results) and ``set_aside`` (records quarantined by the strict job).
    """
    spark = messages.sparkSession
    processor_queries = [
        APPROXIMATE_JOB.start(messages, zones, results, run.beside("estimating")),
        STRICT_JOB.start_audited(
            messages, zones, results, f"{path}/set_aside", run.beside("strict")
        ),
    ]
    if run.interval_s is None:
        # With an availableNow trigger, the processors must finish first so downstream queries see every result.
        await_all(*processor_queries)
        processor_queries = []
    await_all(
        *processor_queries,
        start_dashboard(results.follow(spark), zones, path, run.beside("dashboard")),
        run.beside("history").append_to_table(
            decode_results(results.follow(spark)), f"{path}/history"
        ),
    )


def compare_processor_results(
    spark: SparkSession, path: str, zones: DataFrame
) -> DataFrame:
    """Return the latest result and published window count per processor and zone from :func:`run_processors`."""
    history = read_parquet_or_empty(
        spark, f"{path}/history", f"msg_offset BIGINT, {RESULT_SCHEMA}"
    )
    latest = latest_rows(
        history,
        RESULT_KEYS,
        ["msg_offset"],
        window_count=F.count_distinct("window_start"),
    )
    return join_zone_coordinates(latest, zones).select(
        *RESULT_KEYS, "lat", "lon", "window_count", *RESULT_VALUES
    )


def processors_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both processors and the dashboard on the telemetry topic, and return each processor's latest results."""
    (output_path, run), zones = create_scratch_run(spark), read_landmarks(
        spark, data_dir
    )
    run_processors(
        stream_telemetry(spark, data_dir),
        zones,
        FolderTopic(f"{output_path}/results"),
        output_path,
        run,
    )
    return compare_processor_results(spark, output_path, zones)
