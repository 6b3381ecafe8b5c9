"""Serving tables for the live dashboard, updated incrementally as messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.results import (
    RESULT_KEYS,
    RESULT_SCHEMA,
    RESULT_VALUES,
    decode_results,
    latest_results,
    join_zone_coordinates,
    summary_line,
    zone_markers,
)
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.telemetry import decode_readings, filter_by_run
from kerbflow.plans.partials import WindowStore
from kerbflow.schemas import ARRIVAL_ORDER, ARRIVAL_SCHEMA, METRICS, telemetry_schema
from kerbflow.sources.maintained import MergedTable
from kerbflow.sources.storage import read_parquet_or_empty
from kerbflow.sources.tables import read_landmarks, stream_telemetry, stream_raw_table
from kerbflow.streaming.runner import StreamRun, await_all, create_scratch_run

MARKER_SCHEMA = "location STRING, lat DOUBLE, lon DOUBLE, tooltip STRING, popup STRING"
LOG_SCHEMA = "msg_offset BIGINT, line STRING"

_POSITION_FIELDS = ("vehicle_id", "timestamp", "longitude", "latitude", "speed", "lane")


def latest_result_table(path: str) -> MergedTable:
    schema = (
        f"{RESULT_SCHEMA}, count_text STRING, msg_offset BIGINT, first_offset BIGINT"
    )
    return MergedTable(path, schema, latest_results)


def start_latest_results(
    messages: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert the most recently received result per processor and location into a table."""
    table = latest_result_table(path)
    return run.for_each_batch(
        _extract_result_updates(messages), lambda batch, _: table.add(batch)
    )


def latest_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received result per processor and location, upserted from the result stream."""
    output_path, run = create_scratch_run(spark)
    await_all(
        start_latest_results(
            stream_raw_table(spark, data_dir, "result_messages"), output_path, run
        )
    )
    return (
        latest_result_table(output_path)
        .read(spark)
        .select(*RESULT_KEYS, "msg_offset", "first_offset", *RESULT_VALUES)
    )


def marker_table(path: str) -> MergedTable:
    return MergedTable(f"{path}/markers", MARKER_SCHEMA)


def start_dashboard(
    messages: DataFrame, zones: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain one map marker per zone in ``path/markers``, built from the latest results in ``path/latest``."""
    latest = latest_result_table(f"{path}/latest")
    markers = marker_table(path)

    def refresh_dashboard(batch: DataFrame, batch_id: int) -> None:
        latest.add(batch)
        markers.replace(
            zone_markers(join_zone_coordinates(latest.read(batch.sparkSession), zones))
        )

    return run.for_each_batch(
        join_zone_coordinates(_extract_result_updates(messages), zones).drop(
            "lat", "lon"
        ),
        refresh_dashboard,
    )


def read_markers(spark: SparkSession, path: str) -> DataFrame:
    """Read the map markers of the dashboard at ``path``."""
    return marker_table(path).read(spark)


def zone_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one map marker per landmark from the result stream, showing each processor's latest result."""
    output_path, run = create_scratch_run(spark)
    messages = stream_raw_table(spark, data_dir, "result_messages")
    await_all(
        start_dashboard(messages, read_landmarks(spark, data_dir), output_path, run)
    )
    return read_markers(spark, output_path)


def start_result_log(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append a summary line to a table for each incoming result."""
    return run.append_to_table(
        decode_results(messages).select("msg_offset", summary_line().alias("line")),
        path,
    )


def result_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an append-only log of the result topic, with each result written exactly once."""
    output_path, run = create_scratch_run(spark)
    await_all(
        start_result_log(
            stream_raw_table(spark, data_dir, "result_messages"), output_path, run
        )
    )
    return read_parquet_or_empty(spark, output_path, LOG_SCHEMA)


def position_table(path: str) -> MergedTable:
    return MergedTable(
        path,
        f"{telemetry_schema(_POSITION_FIELDS)}, {ARRIVAL_SCHEMA}, landmark STRING",
        _get_latest_positions,
    )


def start_positions(
    messages: DataFrame, zones: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each vehicle's latest position and nearest containing zone into a table."""
    table = position_table(path)
    index = ZoneIndex(zones)

    def upsert_positions(batch: DataFrame, batch_id: int) -> None:
        table.add(
            index.around(batch)
            .nearest(_get_latest_positions(batch))
            .withColumnRenamed("zone", "landmark")
        )

    updates = (
        decode_readings(filter_by_run(messages), "vehicle_id", "speed", "lane")
        .filter(F.col("vehicle_id").isNotNull())
        .withColumnRenamed("sim_time", "timestamp")
    )
    return run.for_each_batch(
        updates.select(*_POSITION_FIELDS, *ARRIVAL_ORDER), upsert_positions
    )


def vehicle_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position and matching landmark for a live map."""
    output_path, run = create_scratch_run(spark)
    await_all(
        start_positions(
            stream_telemetry(spark, data_dir),
            read_landmarks(spark, data_dir),
            output_path,
            run,
        )
    )
    return position_table(output_path).read(spark).select(*_POSITION_FIELDS, "landmark")


def start_provisional(
    messages: DataFrame, zones: DataFrame, store: WindowStore, run: StreamRun
) -> StreamingQuery:
    """Maintain aggregates for all windows, including open ones, and update them as late readings arrive.

    Windows are never finalized. Each batch is one incremental load into ``store``, which holds all
    state, so the Spark query itself is stateless.
    """
    run.pin(messages.sparkSession, window_s=store.window_s)
    index = ZoneIndex(zones)
    readings = decode_readings(
        filter_by_run(messages).select("payload"), "vehicle_id", *METRICS
    )
    return run.for_each_batch(
        readings,
        lambda batch, batch_id: store.apply(batch, index.around(batch), batch_id),
    )


def _extract_result_updates(messages: DataFrame) -> DataFrame:
    first_offset = F.col("msg_offset").alias("first_offset")
    results = decode_results(filter_by_run(messages))
    return results.select(
        *RESULT_KEYS, *RESULT_VALUES, "count_text", "msg_offset", first_offset
    )


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    return latest_rows(positions, ["vehicle_id"], ["timestamp", *ARRIVAL_ORDER])
