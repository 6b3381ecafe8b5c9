"""Per-vehicle time series analysis: data quality checks, trips, idling, zone visits and driving modes.

A vehicle's track is its readings ordered by time, deduplicated to the latest arrival per timestamp.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import haversine_distance
from kerbflow.operators.figures import (
    STATIONARY_SPEED,
    mean_aggregates,
    reading_count,
    total_aggregates,
    vehicle_count,
)
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.ranking import exact_percentiles, value_counts
from kerbflow.operators.readings import usable
from kerbflow.operators.spatial import ZoneIndex, inside_zone
from kerbflow.operators.tracks import (
    MAX_GAP_S,
    aggregate_consecutive_points,
    seconds_since_previous,
    track_points,
    with_acceleration,
    with_previous,
)
from kerbflow.plans.zones import load_readings_and_landmarks
from kerbflow.schemas import COORDINATES, METRICS
from kerbflow.sources.storage import checkpoint, write_table
from kerbflow.sources.tables import read_readings

# Maximum plausible speed of a road vehicle, in metres per second.
MAX_SPEED = 70.0


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Count the rows, distinct reading IDs and distinct versions of each duplicated (vehicle, time) key."""
    keys = ["vehicle_id", "sim_time"]
    hashed = usable(readings, *keys).withColumn("fingerprint", F.xxhash64(*keys))
    # Duplicates are rare, so shuffle only the key hashes to find candidates, then only the matching rows.
    duplicate_hashes = (
        hashed.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )
    return (
        LookupTable(duplicate_hashes)
        .join_to(hashed, ["fingerprint"], "semi")
        .groupBy(keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("reading_id").alias("id_count"),
            F.count_distinct(F.struct(*COORDINATES, "lane", *METRICS)).alias(
                "version_count"
            ),
            F.max("reading_id").alias("last_reading_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings, which bias the means, distinguishing exact duplicates from conflicts."""
    return find_duplicate_readings(read_readings(spark, data_dir))


def find_position_jumps(readings: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Return track points whose implied speed from the previous point exceeds ``max_speed``."""
    legs = with_previous(track_points(readings, *COORDINATES), COORDINATES).withColumn(
        "distance", _leg_length()
    )
    return legs.select(
        "vehicle_id",
        "sim_time",
        "reading_id",
        F.col("previous.sim_time").alias("previous_time"),
        "distance",
        (F.col("distance") / seconds_since_previous()).alias("implied_speed"),
    ).filter(F.col("implied_speed") > max_speed)


def position_jumps(
    spark: SparkSession, data_dir: str, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Report implausible jumps between consecutive positions, which would match a vehicle to the wrong zones."""
    return find_position_jumps(read_readings(spark, data_dir), max_speed)


def sessionize_trips(
    readings: DataFrame, max_gap_s: float = MAX_GAP_S, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Split tracks into trips at time gaps and sum distance and CO2. Legs above ``max_speed`` add no distance."""
    points = with_previous(
        track_points(readings, *COORDINATES), [*COORDINATES, "co2"], max_gap_s
    )
    leg_m = F.col("leg_m")
    elapsed_s = seconds_since_previous()
    trips = aggregate_consecutive_points(
        points.withColumn("leg_m", _leg_length()),
        ["vehicle_id"],
        F.col("previous").isNotNull(),
        F.zeroifnull(F.sum(F.when(leg_m / elapsed_s <= max_speed, leg_m))).alias(
            "distance_m"
        ),
        F.zeroifnull(F.sum(F.col("previous.co2") * elapsed_s)).alias("co2_mg"),
    )
    return trips.select(
        "vehicle_id",
        F.col("run_no").cast("int").alias("trip_no"),
        "start_time",
        "end_time",
        "reading_count",
        "distance_m",
        "co2_mg",
        F.try_divide("co2_mg", "distance_m").alias("co2_g_per_km"),
    )


def vehicle_trips(
    spark: SparkSession, data_dir: str, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Report each vehicle's trips with distance, emitted CO2 and CO2 per kilometre."""
    return sessionize_trips(read_readings(spark, data_dir), max_gap_s)


def find_idling_episodes(
    readings: DataFrame, min_duration_s: float = 10, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Group consecutive stationary points into episodes, with the first non-null lane and total emissions."""
    points = with_previous(track_points(readings, "speed"), ["speed"], max_gap_s)
    episodes = aggregate_consecutive_points(
        points.filter(F.col("speed") < STATIONARY_SPEED),
        ["vehicle_id"],
        F.col("previous.speed") < STATIONARY_SPEED,
        F.min_by("lane", F.when(F.col("lane").isNotNull(), F.col("sim_time"))).alias(
            "lane"
        ),
        *total_aggregates(["co2", "nox"]),
    )
    duration = (F.col("end_time") - F.col("start_time")).alias("duration_s")
    return episodes.select(
        "vehicle_id",
        "start_time",
        "end_time",
        duration,
        "reading_count",
        "lane",
        "total_co2",
        "total_nox",
    ).filter(F.col("duration_s") >= min_duration_s)


def idling_episodes(
    spark: SparkSession, data_dir: str, min_duration_s: float = 10
) -> DataFrame:
    """Report the lane, duration and emissions of each idling episode."""
    return find_idling_episodes(read_readings(spark, data_dir), min_duration_s)


def sessionize_zone_visits(
    readings: DataFrame, zones: ZoneIndex, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Group consecutive track points in a zone into visits. A point outside the zone or a time gap ends a visit."""
    matched = zones.matches(
        with_previous(track_points(readings, *COORDINATES), COORDINATES, max_gap_s)
    )
    was_inside = inside_zone(F.col("previous"))
    return aggregate_consecutive_points(
        matched,
        ["vehicle_id", "zone"],
        was_inside,
        *mean_aggregates(["speed"]),
        *total_aggregates(["co2"]),
    ).select(
        "vehicle_id",
        F.col("zone").alias("landmark"),
        F.col("start_time").alias("entered"),
        F.col("end_time").alias("exited"),
        (F.col("end_time") - F.col("start_time")).alias("dwell_s"),
        "reading_count",
        "avg_speed",
        "total_co2",
    )


def zone_visits(
    spark: SparkSession, data_dir: str, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Report the entry time, exit time and emissions of each vehicle visit to a landmark's zone."""
    return sessionize_zone_visits(
        *load_readings_and_landmarks(spark, data_dir), max_gap_s
    )


def aggregate_zone_transitions(readings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Aggregate flows and travel times between zones, assigning each track point to its nearest matching zone."""
    labelled = zones.nearest(track_points(readings, *COORDINATES)).filter(
        F.col("zone").isNotNull()
    )
    transitions = checkpoint(
        with_previous(labelled, ["zone"])
        .filter(F.col("previous.zone") != F.col("zone"))
        .select(
            F.col("previous.zone").alias("origin"),
            F.col("zone").alias("destination"),
            "vehicle_id",
            seconds_since_previous().alias("travel_s"),
        )
    )
    keys = ["origin", "destination"]
    flows = transitions.groupBy(keys).agg(
        F.count("*").alias("transition_count"),
        vehicle_count(),
        F.avg("travel_s").alias("mean_travel_s"),
        F.max("travel_s").alias("max_travel_s"),
    )
    medians = exact_percentiles(
        value_counts(transitions, keys, "travel_s"), keys, {"median_travel_s": 0.5}
    )
    return flows.join(medians, keys).select(
        *keys,
        "transition_count",
        "vehicle_count",
        "mean_travel_s",
        "median_travel_s",
        "max_travel_s",
    )


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origin-destination flows and travel times between landmarks."""
    return aggregate_zone_transitions(*load_readings_and_landmarks(spark, data_dir))


def aggregate_emissions_by_driving_mode(
    readings: DataFrame, steady_threshold: float = 0.5
) -> DataFrame:
    """Average the metrics by 1 m/s speed band and driving mode (accelerating, braking or steady)."""
    acceleration = F.col("acceleration")
    # Compare accelerations at six decimal places. Rounding is slow, so apply it only near the threshold.
    magnitude = F.abs(acceleration)
    magnitude = F.when(
        F.abs(magnitude - steady_threshold) < 1e-5, F.round(magnitude, 6)
    ).otherwise(magnitude)
    mode = (
        F.when(magnitude <= steady_threshold, "steady")
        .when(acceleration > 0, "accelerating")
        .otherwise("braking")
    )
    return (
        with_acceleration(track_points(readings, "speed"))
        .groupBy(F.floor("speed").alias("speed_band"), mode.alias("driving_mode"))
        .agg(reading_count(), vehicle_count(), *mean_aggregates())
    )


def speed_emission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean emissions and noise by speed band and driving mode."""
    return aggregate_emissions_by_driving_mode(read_readings(spark, data_dir))


def sample_vehicles(readings: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all readings for a ``fraction`` of vehicles, sampled deterministically by hashing the ID and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction!r}")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vehicle_id"), 11) / 2**53
    )
    return readings.filter(F.col("vehicle_id").isNotNull() & (uniform_hash < fraction))


def vehicle_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all readings for a reproducible vehicle sample (10% by default) and list the sampled vehicles."""
    sample = write_table(
        sample_vehicles(read_readings(spark, data_dir), fraction, seed), output
    )
    return sample.groupBy("vehicle_id").agg(
        reading_count(),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
    )


def _leg_length() -> Column:
    previous = F.col("previous")
    return haversine_distance(
        previous["latitude"],
        previous["longitude"],
        F.col("latitude"),
        F.col("longitude"),
    )
