"""Repair historical readings: remove outliers, interpolate gaps and impute missing lanes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import haversine_distance, is_valid_coordinate
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.neighbours import nearest_labels
from kerbflow.operators.readings import (
    usable,
    filter_valid_coordinates,
    deduplicate_readings,
)
from kerbflow.operators.skew import sample_predicate
from kerbflow.operators.tracks import (
    MAX_GAP_S,
    seconds_since_previous,
    track_points,
    with_next_point,
    with_previous,
)
from kerbflow.plans.vehicles import MAX_SPEED
from kerbflow.schemas import COORDINATES, MEASURED_FIELDS
from kerbflow.sources.storage import cached, checkpoint, write_table
from kerbflow.sources.tables import validate_radius, read_readings

# Spark's readers skip directories with a leading underscore, so the quarantine table can be nested in the output.
SET_ASIDE_FOLDER = "_set_aside/readings"


def flag_position_outliers(
    readings: DataFrame, max_speed: float = MAX_SPEED, sample: DataFrame | None = None
) -> DataFrame:
    """Return track points with a ``stray`` flag marking position outliers.

    A point is an outlier if it has at least one neighbour and the implied speed to each exceeds ``max_speed``.
    """
    points = track_points(
        filter_valid_coordinates(readings), *COORDINATES, sample=sample
    )
    with_neighbours = with_next_point(with_previous(points, COORDINATES), COORDINATES)
    min_speed = F.least(_speed_to(F.col("previous")), _speed_to(F.col("next")))
    return with_neighbours.select(
        *points.columns, (min_speed > max_speed).eqNullSafe(True).alias("stray")
    )


def interpolate_tracks(
    points: DataFrame, max_gap_s: float = MAX_GAP_S, max_speed: float = MAX_SPEED
) -> DataFrame:
    """Return the track points with gaps filled at one-second intervals.

    Only gaps within ``max_gap_s`` and ``max_speed`` are filled. Added rows have a null ``reading_id``,
    a forward-filled lane and linearly interpolated numeric fields.
    """
    previous = F.col("previous")
    offset_s = F.col("second")
    gap_s = seconds_since_previous()
    # Offset 0 represents the original point.
    max_offset_s = F.when(_speed_to(previous) <= max_speed, F.floor(gap_s)).otherwise(0)
    exploded = (
        with_previous(points, MEASURED_FIELDS, max_gap_s)
        .withColumn("second", F.explode(F.sequence(F.lit(0), max_offset_s)))
        .filter((offset_s == 0) | (previous["sim_time"] + offset_s < F.col("sim_time")))
    )
    interpolated = {
        "sim_time": previous["sim_time"] + offset_s,
        "reading_id": F.lit(None),
    } | {
        name: (
            previous[name]
            if name == "lane"
            else previous[name] + (F.col(name) - previous[name]) * (offset_s / gap_s)
        )
        for name in MEASURED_FIELDS
    }
    columns = (
        F.when(offset_s == 0, F.col(name)).otherwise(value).alias(name)
        for name, value in interpolated.items()
    )
    return exploded.select("vehicle_id", *columns)


def find_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return readings without a valid vehicle ID, time or position, with the rejection ``reason``."""
    return (
        usable(readings).withColumn("reason", _invalid_reason()).dropna(subset="reason")
    )


def track_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_gap_s: float = MAX_GAP_S,
    max_speed: float = MAX_SPEED,
) -> DataFrame:
    """Write tracks free of duplicates, position outliers and short gaps, all of which bias per-reading averages.

    Outliers and invalid readings are quarantined with their ``reason`` under ``_set_aside/readings`` in the output.
    """
    readings = read_readings(spark, data_dir)
    # A single scan yields both the invalid readings and a sample of the valid ones for detecting skewed vehicle IDs.
    is_invalid = _invalid_reason().isNotNull()
    invalid_or_sampled = checkpoint(
        usable(readings).filter(is_invalid | sample_predicate(spark))
    )
    with cached(
        flag_position_outliers(
            readings, max_speed, sample=invalid_or_sampled.filter(~is_invalid)
        )
    ) as points:
        tracks = write_table(
            interpolate_tracks(points.filter(~F.col("stray")), max_gap_s, max_speed),
            output,
        )
        outliers = points.filter("stray").select(
            *readings.columns, F.lit("stray").alias("reason")
        )
        write_table(
            outliers.unionByName(find_invalid_readings(invalid_or_sampled)),
            output and f"{output}/{SET_ASIDE_FOLDER}",
        )
    return tracks


def match_lanes(readings: DataFrame, reach_m: float = 25.0) -> DataFrame:
    """Match each geolocated reading with a null lane to the nearest labelled reading within ``reach_m``.

    Returns the matched lane and its distance, or nulls if there is no match.
    """
    geolocated = usable(filter_valid_coordinates(readings))
    has_lane = F.col("lane").isNotNull()
    unlabelled = deduplicate_readings(
        geolocated.filter(~has_lane).select(
            "reading_id", "vehicle_id", "sim_time", *COORDINATES
        )
    )
    nearest = nearest_labels(
        geolocated.filter(~has_lane),
        geolocated.filter(has_lane),
        "lane",
        validate_radius(reach_m),
    )
    matched = LookupTable(nearest).join_to(unlabelled, COORDINATES, "left")
    return matched.select(
        "reading_id",
        "vehicle_id",
        "sim_time",
        F.col("label").alias("matched_lane"),
        "distance",
    )


def lane_map_matching(
    spark: SparkSession, data_dir: str, reach_m: float = 25.0
) -> DataFrame:
    """Impute missing lanes from nearby readings so that lane reports can include the affected rows."""
    return match_lanes(read_readings(spark, data_dir), reach_m)


def _invalid_reason() -> Column:
    return (
        F.when(F.col("vehicle_id").isNull(), "no_vehicle")
        .when(F.col("sim_time").isNull(), "no_time")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_position")
        .when(~is_valid_coordinate(*map(F.col, COORDINATES)), "out_of_range")
    )


def _speed_to(neighbour: Column) -> Column:
    distance_m = haversine_distance(
        neighbour["latitude"], neighbour["longitude"], *map(F.col, COORDINATES)
    )
    return distance_m / F.abs(F.col("sim_time") - neighbour["sim_time"])
