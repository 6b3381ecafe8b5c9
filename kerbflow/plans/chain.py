"""End-to-end pipeline: ingest traces as telemetry, aggregate by window and keep the latest result per location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.figures import MINUTE_WINDOWS, Windowing
from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.results import (
    bound_seconds,
    decode_results,
    join_zone_coordinates,
)
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.telemetry import decode_readings
from kerbflow.plans.ingest import ingest_files
from kerbflow.plans.zones import publish_results
from kerbflow.schemas import MEAN_COLUMNS, METRICS
from kerbflow.sources.files import exists
from kerbflow.sources.storage import write_table
from kerbflow.sources.topics import FolderTopic


def run_pipeline(
    spark: SparkSession,
    positions_path: str,
    emissions_path: str,
    zones: DataFrame,
    output: str,
    windowing: Windowing = MINUTE_WINDOWS,
) -> DataFrame:
    """Run all three stages on XML traces and return the latest result per run and zone.

    Each stage reads only what the previous stage published. The ``telemetry`` and ``results``
    topics and the ``latest`` table are written under ``output``. The input is bounded, so the
    final windows are published too.
    """
    telemetry_topic = FolderTopic(f"{output}/telemetry")
    results_topic = FolderTopic(f"{output}/results")
    if exists(spark, telemetry_topic.path):
        raise FileExistsError(
            f"{telemetry_topic.path} already holds messages, which would be counted again"
        )

    ingest_files(spark, positions_path, emissions_path, telemetry_topic)

    readings = decode_readings(telemetry_topic.read(spark), "vehicle_id", *METRICS)
    publish_results(readings, ZoneIndex(zones), results_topic, windowing)

    keys = ["run_id", "location"]
    latest = latest_rows(
        decode_results(results_topic.read(spark)),
        keys,
        ["msg_offset"],
        window_count=F.count("*"),
    )
    output_df = join_zone_coordinates(latest, zones).select(
        *keys,
        "lat",
        "lon",
        "window_count",
        bound_seconds("window_start"),
        "vehicle_count",
        *MEAN_COLUMNS,
    )
    return write_table(output_df, f"{output}/latest")
