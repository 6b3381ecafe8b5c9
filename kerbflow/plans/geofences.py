"""Reports over a large catalogue of circular geofences, each with its own radius.

Unlike landmark reports, these exclude both geofences and readings with out-of-range coordinates.
A circle may be listed under several names but is joined to the readings only once.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.geo import EARTH_RADIUS_M
from kerbflow.functions.numbers import is_finite
from kerbflow.operators.coverage import greedy_cover
from kerbflow.operators.figures import (
    MINUTE_WINDOWS,
    Windowing,
    reading_count,
    total_aggregates,
    vehicle_count,
    aggregate_by_window,
    window_start,
)
from kerbflow.operators.ranking import top_rows
from kerbflow.operators.readings import usable, filter_valid_coordinates
from kerbflow.operators.spatial import (
    ZoneIndex,
    distance_to_centre,
    distinct_circles,
    expand_zone_aliases,
    union_zones,
    filter_valid_zones,
)
from kerbflow.plans.zones import match_readings_to_zones
from kerbflow.schemas import COORDINATES, METRICS
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.tables import read_geofences, read_landmarks, read_readings


def match_readings_to_geofences(
    readings: DataFrame, geofences: DataFrame, *required: str
) -> DataFrame:
    """Join each reading that has the ``required`` fields to every geofence (``zone``) that contains it."""
    return match_readings_to_zones(
        filter_valid_coordinates(readings),
        ZoneIndex(filter_valid_zones(geofences)),
        *required
    )


def watched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reading's matching landmarks and geofences, so aggregates can be traced to their source readings."""
    readings, geofences = _read_inputs(spark, data_dir)
    matches_by_kind = {
        "landmark": match_readings_to_zones(
            readings, ZoneIndex(read_landmarks(spark, data_dir))
        ),
        "geofence": match_readings_to_geofences(readings, geofences),
    }
    all_matches = union_zones(
        matched.withColumn("kind", F.lit(kind))
        for kind, matched in matches_by_kind.items()
    )
    return all_matches.select(
        "reading_id", "kind", F.col("zone").alias("location"), distance_to_centre()
    )


def aggregate_geofence_metrics(
    readings: DataFrame,
    geofences: DataFrame,
    windowing: Windowing = MINUTE_WINDOWS,
    metrics: Sequence[str] = METRICS,
    exact: bool = True,
) -> DataFrame:
    """Compute the reading count, vehicle count and mean ``metrics`` for each window and geofence with traffic."""
    matched = match_readings_to_geofences(
        readings, distinct_circles(geofences), "sim_time"
    )
    aggregated = aggregate_by_window(matched, ["zone"], windowing, metrics, exact)
    return expand_zone_aliases(aggregated, geofences).withColumnRenamed(
        "zone", "geofence"
    )


def geofence_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading counts, vehicle counts and mean metrics per geofence and minute."""
    return aggregate_geofence_metrics(*_read_inputs(spark, data_dir))


def geofence_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts per geofence and 15-minute window, using fixed-size state per group."""
    return aggregate_geofence_metrics(
        *_read_inputs(spark, data_dir), Windowing.tumbling(900), metrics=(), exact=False
    )


def aggregate_by_nearest_geofence(
    readings: DataFrame, geofences: DataFrame
) -> DataFrame:
    """Compute totals for every geofence, assigning each reading only to the nearest one that contains it."""
    index = ZoneIndex(distinct_circles(filter_valid_zones(geofences)))
    assigned = index.nearest(usable(filter_valid_coordinates(readings), *COORDINATES))
    totals = assigned.groupBy("zone").agg(
        reading_count(), vehicle_count(), *total_aggregates(["co2", "nox", "pmx"])
    )
    geofence_totals = geofences.select("zone").join(totals, "zone", "left")
    return geofence_totals.fillna(
        0, ["reading_count", "vehicle_count"]
    ).withColumnRenamed("zone", "geofence")


def geofence_exclusive_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emission totals per geofence that can be summed without double counting."""
    return aggregate_by_nearest_geofence(*_read_inputs(spark, data_dir))


def rank_geofences_by_nox(
    readings: DataFrame, geofences: DataFrame, window_s: int = 300, count: int = 10
) -> DataFrame:
    """Return the top ``count`` geofences by total NOx in each window."""
    nox_totals = (
        match_readings_to_geofences(
            readings, distinct_circles(geofences), "sim_time", "nox"
        )
        .groupBy(window_start(window_s), "zone")
        .agg(*total_aggregates(["nox"]), reading_count(), vehicle_count())
    )
    ranked = top_rows(
        expand_zone_aliases(nox_totals, geofences),
        ["window_start"],
        "total_nox",
        "zone",
        count,
    )
    return ranked.select(
        "window_start",
        "rank_no",
        F.col("zone").alias("geofence"),
        "total_nox",
        "reading_count",
        "vehicle_count",
    )


def geofence_pollution_ranking(
    spark: SparkSession, data_dir: str, window_s: int = 300, count: int = 10
) -> DataFrame:
    """Report the geofences with the highest total NOx (by default, the top ten per five-minute window)."""
    return rank_geofences_by_nox(*_read_inputs(spark, data_dir), window_s, count)


def find_overlapping_geofences(geofences: DataFrame) -> DataFrame:
    """Find pairs of geofences that touch or overlap, and flag those where one contains the other.

    In any such pair, the distance between centres is at most twice the larger radius. This lets
    the same spatial index used for readings find the pairs, each exactly once.
    """
    radius = F.col("radius_m")
    smaller_radius = F.col("smaller.radius_m")
    circles = filter_valid_zones(geofences).filter(is_finite(radius) & (radius >= 0))
    centres = circles.select(
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.struct("radius_m", "zone").alias("smaller"),
    )
    search_zones = circles.withColumns(
        {
            "larger": F.struct("radius_m", "zone"),
            "radius_m": 2 * F.least(radius, F.lit(2 * EARTH_RADIUS_M)),
        }
    )
    distance = F.col("distance")
    larger_radius = F.col("larger.radius_m")
    return (
        ZoneIndex(search_zones)
        .matches(centres)
        .withColumn("distance", distance_to_centre())
        .filter(
            (F.col("smaller") < F.col("larger"))
            & (distance <= smaller_radius + larger_radius)
        )
        .select(
            F.least("smaller.zone", "larger.zone").alias("geofence_a"),
            F.greatest("smaller.zone", "larger.zone").alias("geofence_b"),
            distance,
            (distance + smaller_radius <= larger_radius).alias("nested"),
        )
    )


def geofence_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping and nested geofences, whose results share readings and must not be summed."""
    return find_overlapping_geofences(read_geofences(spark, data_dir))


def select_max_coverage_geofences(
    readings: DataFrame,
    geofences: DataFrame,
    count: int = 10,
    max_radius_m: float = 200.0,
) -> DataFrame:
    """Greedily select up to ``count`` small geofences, each adding the most vehicles not yet covered."""
    candidates = distinct_circles(geofences.filter(F.col("radius_m") <= max_radius_m))
    zone_vehicles = (
        match_readings_to_geofences(readings, candidates, "vehicle_id")
        .select("zone", "vehicle_id")
        .distinct()
    )
    picks = greedy_cover(
        zone_vehicles.toDF("candidate", "element").withColumn("weight", F.lit(1)), count
    )
    cumulative_coverage = accumulate(pick.gain for pick in picks)
    return create_dataframe(
        readings.sparkSession,
        [
            (pick_no, *pick, total)
            for pick_no, (pick, total) in enumerate(
                zip(picks, cumulative_coverage), start=1
            )
        ],
        "pick_no INT, geofence STRING, new_vehicles BIGINT, covered_vehicles BIGINT",
    )


def geofence_coverage_choice(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report up to ``count`` small geofences, chosen greedily to maximize distinct vehicle coverage."""
    return select_max_coverage_geofences(*_read_inputs(spark, data_dir), count)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_readings(spark, data_dir), read_geofences(spark, data_dir)
