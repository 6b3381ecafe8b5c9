"""Traffic statistics per zone: occupancy, turnover, vehicle overlap and congestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import floor_to
from kerbflow.operators.figures import (
    SLOW_SPEED,
    is_slow,
    merged_means,
    partial_sums,
    vehicle_count,
    window_start,
)
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.zones import load_readings_and_landmarks, match_readings_to_zones
from kerbflow.sources.storage import checkpoint


def compute_peak_occupancy(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Compute the peak and mean per-second vehicle count, and the earliest peak second, per window and zone."""
    peak = F.min(F.struct((-F.col("vehicle_count")).alias("rank"), "second"))
    return (
        match_readings_to_zones(readings, zones, "sim_time", "vehicle_id")
        .groupBy(F.col("zone").alias("landmark"), F.floor("sim_time").alias("second"))
        .agg(vehicle_count())
        .groupBy(floor_to(F.col("second"), window_s).alias("window_start"), "landmark")
        .agg(
            F.max("vehicle_count").alias("peak_vehicles"),
            peak["second"].alias("peak_second"),
            (F.sum("vehicle_count") / window_s).alias("mean_vehicles"),
        )
    )


def zone_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak and mean number of concurrent vehicles per landmark and minute."""
    return compute_peak_occupancy(*load_readings_and_landmarks(spark, data_dir))


def compute_vehicle_turnover(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Count new, staying (also in the previous window) and returning vehicles per window and zone."""
    start = F.col("window_start")
    gap_s = F.col("away_s")
    return (
        match_readings_to_zones(readings, zones, "sim_time", "vehicle_id")
        .select(window_start(window_s), F.col("zone").alias("landmark"), "vehicle_id")
        .distinct()
        .withColumn(
            "away_s",
            start
            - F.lag(start).over(
                Window.partitionBy("landmark", "vehicle_id").orderBy(start)
            ),
        )
        .groupBy("window_start", "landmark")
        .agg(
            F.count("*").alias("vehicle_count"),
            F.count_if(gap_s.isNull()).alias("new_count"),
            F.count_if(gap_s == window_s).alias("staying_count"),
            F.count_if(gap_s > window_s).alias("returning_count"),
        )
        .withColumn(
            "cumulative_count",
            F.sum("new_count").over(Window.partitionBy("landmark").orderBy(start)),
        )
    )


def zone_vehicle_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, staying and returning vehicles per landmark and minute, with a cumulative distinct count."""
    return compute_vehicle_turnover(*load_readings_and_landmarks(spark, data_dir))


def shared_vehicles(readings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Count the shared vehicles for each pair of zones that has any. Intended for a small number of zones.

    Vehicles are pre-aggregated by the set of zones they visited, so pairs are generated per distinct
    zone set rather than per vehicle. Pairing a zone with itself gives its total vehicle count.
    """
    a = F.col("landmark_a")
    b = F.col("landmark_b")
    shared_count = F.col("shared_vehicles")
    zone_set_counts = (
        match_readings_to_zones(readings, zones, "vehicle_id")
        .select("vehicle_id", "zone")
        .distinct()
        .groupBy("vehicle_id")
        .agg(F.sort_array(F.collect_list("zone")).alias("zones"))
        .groupBy("zones")
        .count()
    )
    pairs = (
        zone_set_counts.withColumn("landmark_a", F.explode("zones"))
        .withColumn("landmark_b", F.explode(F.filter("zones", lambda zone: zone >= a)))
        .groupBy(a, b)
        .agg(F.sum("count").alias("shared_vehicles"))
    )
    count_a, count_b = (
        F.max(F.when(a == b, shared_count)).over(Window.partitionBy(zone))
        for zone in (a, b)
    )
    return (
        pairs.select(
            a, b, count_a.alias("vehicles_a"), count_b.alias("vehicles_b"), shared_count
        )
        .filter(a != b)
        .withColumn(
            "jaccard",
            shared_count / (F.col("vehicles_a") + F.col("vehicles_b") - shared_count),
        )
    )


def zone_shared_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of vehicles shared by each pair of landmarks."""
    return shared_vehicles(*load_readings_and_landmarks(spark, data_dir))


def find_congestion_episodes(
    readings: DataFrame,
    zones: ZoneIndex,
    window_s: int = 60,
    slow_speed: float = SLOW_SPEED,
) -> DataFrame:
    """Merge each zone's consecutive slow windows into episodes, with vehicle count, mean speed and total CO2."""
    start = F.col("window_start")
    vehicle_partials = checkpoint(
        match_readings_to_zones(readings, zones, "sim_time")
        .groupBy(F.col("zone").alias("landmark"), window_start(window_s), "vehicle_id")
        .agg(*partial_sums(["speed", "co2"]))
    )
    # Gaps and islands: start - row_number * window_s is constant across consecutive windows.
    episode_id = (
        start
        - F.row_number()
        .over(Window.partitionBy("landmark").orderBy(start))
        .cast("bigint")
        * window_s
    )
    slow_windows = (
        vehicle_partials.groupBy("landmark", "window_start")
        .agg(*merged_means(["speed"]))
        .filter(is_slow(F.col("avg_speed"), slow_speed))
        .select("landmark", "window_start", episode_id.alias("episode"))
    )
    return (
        LookupTable(slow_windows)
        .join_to(vehicle_partials, ["landmark", "window_start"])
        .groupBy("landmark", "episode")
        .agg(
            F.min(start).alias("episode_start"),
            (F.max(start) + window_s).alias("episode_end"),
            vehicle_count(),
            *merged_means(["speed"]),
            F.sum("sum_co2").alias("total_co2"),
        )
        .drop("episode")
    )


def zone_congestion_episodes(
    spark: SparkSession, data_dir: str, slow_speed: float = SLOW_SPEED
) -> DataFrame:
    """Report congestion episodes (consecutive minutes of slow traffic) at each landmark."""
    return find_congestion_episodes(
        *load_readings_and_landmarks(spark, data_dir), slow_speed=slow_speed
    )
