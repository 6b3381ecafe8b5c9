"""Batch aggregation of vehicle counts and mean metrics per zone over historical readings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.columns import with_computed
from kerbflow.operators.figures import (
    ALL_ATTRIBUTES,
    MINUTE_WINDOWS,
    Windowing,
    merged_means,
    partial_sums,
    select_metrics,
    vehicle_count,
    aggregate_by_window,
    window_start,
)
from kerbflow.operators.readings import usable
from kerbflow.operators.results import (
    TEXT_DIALECT,
    Dialect,
    encode_results,
    result_columns,
    results_in_wire_format,
)
from kerbflow.operators.spatial import ZoneIndex, distance_to_centre, radius_filter
from kerbflow.schemas import COORDINATES, METRICS
from kerbflow.sources.storage import create_scratch_folder, write_table
from kerbflow.sources.tables import LANDMARK_RADIUS_M, read_landmarks, read_readings
from kerbflow.sources.topics import FolderTopic, Topic

TABLE_DIALECT = Dialect("spark", "seconds")
SWEPT_RADII_M = (50, 100, 200, 300, 500)


def load_readings_and_landmarks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ZoneIndex]:
    """Load the readings and the landmark index used by most reports."""
    return read_readings(spark, data_dir), ZoneIndex(read_landmarks(spark, data_dir))


def match_readings_to_zones(
    readings: DataFrame, zones: ZoneIndex, *required_columns: str
) -> DataFrame:
    """Return one row per reading and containing zone, skipping readings missing coordinates or a required value."""
    return zones.matches(usable(readings, *COORDINATES, *required_columns))


def analyse_zones(
    readings: DataFrame,
    zones: ZoneIndex,
    windowing: Windowing = MINUTE_WINDOWS,
    attributes: str | Iterable[str] = METRICS,
    exact: bool = True,
    dialect: Dialect = TABLE_DIALECT,
) -> DataFrame:
    """Count distinct vehicles and average ``attributes`` for each window and zone that has traffic."""
    metrics = select_metrics(attributes)
    stats = aggregate_by_window(
        match_readings_to_zones(readings, zones, "sim_time"),
        ["zone"],
        windowing,
        metrics,
        exact,
    )
    return stats.select(result_columns(dialect, windowing.size_s, metrics))


def zone_analytics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    radius_m: float = LANDMARK_RADIUS_M,
    window_s: int = 60,
    slide_s: int = 60,
    attributes: str = ALL_ATTRIBUTES,
) -> DataFrame:
    """Write a table of vehicle counts and mean speed, emissions and noise per landmark and minute."""
    landmarks = ZoneIndex(read_landmarks(spark, data_dir, radius_m))
    results = analyse_zones(
        read_readings(spark, data_dir),
        landmarks,
        Windowing(window_s, slide_s),
        attributes,
    )
    return write_table(results, output)


def zone_long_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics per landmark over 15-minute windows that slide every 40 seconds."""
    return analyse_zones(
        *load_readings_and_landmarks(spark, data_dir), Windowing(900, 40)
    ).drop("processor")


def zone_sliding_windows(
    spark: SparkSession, data_dir: str, attributes: str = "speed,co2,noise"
) -> DataFrame:
    """Report selected historical metrics per landmark over one-minute windows that slide every 30 seconds."""
    return analyse_zones(
        *load_readings_and_landmarks(spark, data_dir), Windowing(60, 30), attributes
    ).drop("processor")


def zone_gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical metrics per landmark for only the first 20 seconds of each minute."""
    return analyse_zones(
        *load_readings_and_landmarks(spark, data_dir), Windowing(20, 60)
    ).drop("processor")


def publish_results(
    readings: DataFrame,
    zones: ZoneIndex,
    result_topic: Topic,
    windowing: Windowing = MINUTE_WINDOWS,
    attributes: str | Iterable[str] = METRICS,
    exact: bool = True,
    dialect: Dialect = TEXT_DIALECT,
) -> int:
    """Publish the :func:`analyse_zones` aggregates in the streaming job's format and return the message count.

    If the readings have a ``run_id`` column, results are computed per run.
    """
    metrics = select_metrics(attributes)
    keys = ["run_id", "zone"] if "run_id" in readings.columns else ["zone"]
    stats = aggregate_by_window(
        match_readings_to_zones(readings, zones, "sim_time"),
        keys,
        windowing,
        metrics,
        exact,
    )
    return result_topic.publish(
        encode_results(stats, result_columns(dialect, windowing.size_s, metrics), keys)
    )


def result_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a result topic, including the final windows that a stream leaves open, and read it back."""
    result_topic = FolderTopic(create_scratch_folder(spark, "results"))
    publish_results(*load_readings_and_landmarks(spark, data_dir), result_topic)
    return results_in_wire_format(result_topic.read(spark), TEXT_DIALECT)


def compare_exact_and_approx_counts(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Compare the exact distinct vehicle count with the sketch-based estimate per window and zone."""
    return (
        match_readings_to_zones(readings, zones, "sim_time", "vehicle_id")
        .select(window_start(window_s), F.col("zone").alias("location"), "vehicle_id")
        .distinct()
        .groupBy("window_start", "location")
        .agg(F.count("*").alias("exact_count"), vehicle_count(exact=False))
        .withColumn("count_error", F.col("vehicle_count") - F.col("exact_count"))
    )


def zone_count_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error of approximate vehicle counts per landmark and minute, to assess whether it is acceptable."""
    return compare_exact_and_approx_counts(
        *load_readings_and_landmarks(spark, data_dir)
    )


def radius_extract(
    spark: SparkSession,
    data_dir: str,
    name: str = "probe",
    lat: float = 46.3131,
    lon: float = -31.2467,
    radius_m: float = 200.0,
) -> DataFrame:
    """Return all readings within a radius of a point, with their distance from it."""
    nearby = radius_filter(
        usable(read_readings(spark, data_dir), *COORDINATES), name, lat, lon, radius_m
    )
    return nearby.select(
        "reading_id",
        "location",
        "sim_time",
        "vehicle_id",
        "longitude",
        "latitude",
        "speed",
        "distance",
    )


def landmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading and landmark in range, with the distance between them."""
    matched = match_readings_to_zones(*load_readings_and_landmarks(spark, data_dir))
    return matched.select(
        "reading_id",
        F.col("zone").alias("location"),
        "sim_time",
        "vehicle_id",
        distance_to_centre(),
    )


def aggregate_metrics_by_radius(
    readings: DataFrame, zones: DataFrame, radii_m: Sequence[int] = SWEPT_RADII_M
) -> DataFrame:
    """Aggregate metrics for each zone centre and radius in ``radii_m``, including combinations with no traffic.

    Readings are matched once at the largest radius, pre-aggregated per ring, then rolled up to each radius.
    """
    radii = F.explode(F.lit(sorted(radii_m)))
    ring = F.coalesce(
        *(F.when(F.col("distance") <= radius, radius) for radius in sorted(radii_m))
    )
    max_radius_index = ZoneIndex(
        zones.withColumn("radius_m", F.lit(float(max(radii_m))))
    )
    stats = (
        with_computed(
            match_readings_to_zones(readings, max_radius_index),
            {"distance": distance_to_centre()},
        )
        .groupBy("zone", "vehicle_id", ring.alias("ring"))
        .agg(*partial_sums())
        .withColumn("radius_m", radii)
        .filter(F.col("ring") <= F.col("radius_m"))
        .groupBy("zone", "radius_m")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            vehicle_count(),
            *merged_means()
        )
    )
    all_zone_radii = zones.select("zone", radii.alias("radius_m")).join(
        stats, ["zone", "radius_m"], "left"
    )
    return all_zone_radii.fillna(
        0, ["reading_count", "vehicle_count"]
    ).withColumnRenamed("zone", "landmark")


def radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landmark's metrics vary with the radius."""
    return aggregate_metrics_by_radius(
        read_readings(spark, data_dir), read_landmarks(spark, data_dir)
    )
