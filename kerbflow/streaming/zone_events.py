"""Streaming zone events, each emitted once: completed sessions, boundary crossings and congestion alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.operators.figures import (
    SLOW_SPEED,
    WATERMARK_DELAY_S,
    is_slow,
    mean_aggregates,
    reading_count,
    total_aggregates,
)
from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.results import encode_results
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.telemetry import decode_readings, filter_by_run
from kerbflow.operators.tracks import track_points, with_previous
from kerbflow.schemas import ARRIVAL_ORDER, COORDINATES
from kerbflow.sources.maintained import BatchTable
from kerbflow.sources.storage import cached, read_parquet_or_empty
from kerbflow.sources.tables import read_landmarks, stream_telemetry
from kerbflow.sources.topics import FolderTopic, Topic
from kerbflow.streaming.runner import StreamRun, await_all, create_scratch_run
from kerbflow.streaming.windows import simulation_seconds, with_watermark

SESSION_SCHEMA = (
    "landmark STRING, vehicle_id STRING, first_seen DOUBLE, last_seen DOUBLE, reading_count BIGINT, "
    "avg_speed DOUBLE, total_co2 DOUBLE"
)
ALERT_SCHEMA = (
    "landmark STRING, window_start BIGINT, avg_speed DOUBLE, previous_avg_speed DOUBLE"
)

# Session bounds come from reading timestamps, so the watermark needs microsecond precision.
_SESSION_TIME_SCALE = 1000


def start_sessions(
    messages: DataFrame, zones: DataFrame, path: str, run: StreamRun, gap_s: int = 30
) -> StreamingQuery:
    """Sessionize readings by vehicle and zone, appending each session to a table after ``gap_s`` of inactivity."""
    run.pin(messages.sparkSession, gap_s=gap_s)
    fields = ("vehicle_id", "speed", "co2")
    decoded = decode_readings(filter_by_run(messages), *fields).select(
        "sim_time", *COORDINATES, *fields
    )
    readings = with_watermark(decoded, stretch=_SESSION_TIME_SCALE)
    sessions = (
        ZoneIndex(zones)
        .matches(readings.filter(F.col("vehicle_id").isNotNull()))
        .groupBy(
            F.session_window("event_time", f"{gap_s * _SESSION_TIME_SCALE} seconds"),
            "zone",
            "vehicle_id",
        )
        .agg(
            F.min("sim_time").alias("first_seen"),
            F.max("sim_time").alias("last_seen"),
            reading_count(),
            *mean_aggregates(["speed"]),
            *total_aggregates(["co2"]),
        )
    )
    return run.append_to_table(
        sessions.drop("session_window").withColumnRenamed("zone", "landmark"), path
    )


def zone_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed sessions for each vehicle and landmark."""
    output_path, run = create_scratch_run(spark)
    await_all(
        start_sessions(
            stream_telemetry(spark, data_dir),
            read_landmarks(spark, data_dir),
            output_path,
            run,
        )
    )
    return read_parquet_or_empty(spark, output_path, SESSION_SCHEMA)


def get_crossing_table(path: str) -> BatchTable:
    return BatchTable(
        path, "vehicle_id STRING, landmark STRING, timestamp DOUBLE, crossing STRING"
    )


def crossings(points: DataFrame) -> DataFrame:
    """Detect enter and exit events by comparing each track point's ``zones`` with the previous point's."""
    current_zones = F.col("zones")
    previous_zones = F.coalesce("previous.zones", F.array())
    crossed_zone = F.explode(
        F.concat(
            F.array_except(current_zones, previous_zones),
            F.array_except(previous_zones, current_zones),
        )
    )
    crossing_type = F.when(
        F.array_contains(current_zones, F.col("landmark")), "enter"
    ).otherwise("exit")
    return (
        with_previous(points, ["zones"])
        .withColumn("landmark", crossed_zone)
        .select(
            "vehicle_id",
            "landmark",
            F.col("sim_time").alias("timestamp"),
            crossing_type.alias("crossing"),
        )
    )


def start_crossings(
    messages: DataFrame,
    zones: DataFrame,
    path: str,
    run: StreamRun,
    delay_s: int = WATERMARK_DELAY_S,
) -> StreamingQuery:
    """Append a row to a table whenever a vehicle enters or leaves a zone.

    A reading is finalized in the batch where the maximum event time reaches its timestamp plus ``delay_s``.
    If it arrives after that, it is dropped as late. State between batches holds only pending readings and
    the last point of each vehicle inside a zone, since a vehicle outside all zones is equivalent to an unseen one.
    """
    run.pin(messages.sparkSession, delay_s=delay_s)
    index = ZoneIndex(zones)
    finalize_at = F.col("sim_time") + delay_s

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_max_time = run.clock_before(spark, batch_id)
        on_time = batch.filter(finalize_at > previous_max_time)
        with cached(
            index.around(on_time).holding(on_time).drop(*COORDINATES)
        ) as new_points:
            (max_time,) = new_points.agg(
                F.greatest(F.max("sim_time"), F.lit(previous_max_time))
            ).first()
            points = new_points.unionByName(
                run.carried_into(spark, batch_id, new_points.schema.toDDL())
            )
            finalized = points.filter(finalize_at <= max_time)
            events = crossings(track_points(finalized, arrival="arrival"))
            get_crossing_table(path).append(
                events.filter(F.col("timestamp") + delay_s > previous_max_time),
                batch_id,
            )
            latest_in_zone = latest_rows(
                finalized, ["vehicle_id"], ["sim_time", "arrival"]
            ).filter(F.size("zones") > 0)
            run.carry_on(
                latest_in_zone.unionByName(points.filter(finalize_at > max_time)),
                batch_id,
                max_time,
            )

    readings = decode_readings(filter_by_run(messages), "vehicle_id").filter(
        F.col("vehicle_id").isNotNull()
    )
    arrival = F.struct(*ARRIVAL_ORDER).alias("arrival")
    return run.for_each_batch(
        readings.select("vehicle_id", "sim_time", *COORDINATES, arrival), process_batch
    )


def zone_crossings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each time a vehicle enters or leaves a landmark's radius."""
    output_path, run = create_scratch_run(spark)
    await_all(
        start_crossings(
            stream_telemetry(spark, data_dir),
            read_landmarks(spark, data_dir),
            output_path,
            run,
        )
    )
    return get_crossing_table(output_path).read(spark)


def start_alerts(
    messages: DataFrame,
    zones: DataFrame,
    alerts: Topic,
    run: StreamRun,
    slow_speed: float = SLOW_SPEED,
) -> StreamingQuery:
    """Publish an alert when a zone's average speed is below ``slow_speed`` for two consecutive one-minute windows.

    Closed slow windows are re-aggregated into sliding two-minute windows, and any with two slow minutes is an alert.
    """
    readings = with_watermark(
        decode_readings(filter_by_run(messages), "speed").select(
            "sim_time", *COORDINATES, "speed"
        )
    )
    windows = (
        ZoneIndex(zones)
        .matches(readings)
        .groupBy(F.window("event_time", "1 minute"), "zone")
        .agg(F.avg("speed").alias("speed"))
        .filter(is_slow(F.col("speed"), slow_speed))
        .withColumn("minute", simulation_seconds(F.col("window.start")))
        .groupBy(F.window(F.col("window"), "2 minutes", "1 minute"), "zone")
        .agg(
            F.count("*").alias("slow_minutes"),
            F.max("minute").alias("window_start"),
            F.max_by("speed", "minute").alias("avg_speed"),
            F.min_by("speed", "minute").alias("previous_avg_speed"),
        )
    )
    fields = [
        F.col("zone").alias("landmark"),
        "window_start",
        "avg_speed",
        "previous_avg_speed",
    ]
    return run.publish(
        windows.filter(F.col("slow_minutes") == 2),
        lambda batch: encode_results(batch, fields),
        alerts,
    )


def read_published_alerts(spark: SparkSession, alerts: Topic) -> DataFrame:
    return alerts.read(spark).select(
        F.inline(F.array(F.from_json("payload", ALERT_SCHEMA)))
    )


def zone_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time traffic at a landmark is slow for two consecutive minutes."""
    output_path, run = create_scratch_run(spark)
    alerts = FolderTopic(output_path)
    await_all(
        start_alerts(
            stream_telemetry(spark, data_dir),
            read_landmarks(spark, data_dir),
            alerts,
            run,
        )
    )
    return read_published_alerts(spark, alerts)
