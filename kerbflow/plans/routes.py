"""Frequent route mining: find contiguous lane sequences driven by many vehicles."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.figures import vehicle_count
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.sequences import with_running_sum
from kerbflow.operators.tracks import MAX_GAP_S, track_points, with_previous
from kerbflow.sources.storage import checkpoint, measured_checkpoint
from kerbflow.sources.tables import read_readings

SEPARATOR = " > "
MIN_LANES = 3

_ROUTE_KEYS = ["route", "lane_count"]
# Added to the visit index (``place``) at each trip boundary, so indices are consecutive only within a trip.
_TRIP_INDEX_STRIDE = 2**31


def sessionize_lane_visits(
    readings: DataFrame, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Group each trip's consecutive same-lane points into visits: ``vehicle_id, place, lane, entered, left``."""
    points = with_previous(track_points(readings, "lane"), ["lane"], max_gap_s)
    changed_lane = (F.col("previous.lane") != F.col("lane")).cast("bigint")
    indexed = with_running_sum(
        points,
        ["vehicle_id"],
        "sim_time",
        F.coalesce(changed_lane, F.lit(_TRIP_INDEX_STRIDE)),
        "place",
    )
    time_bounds = F.min("sim_time").alias("entered"), F.max("sim_time").alias("left")
    return indexed.groupBy("vehicle_id", "place", "lane").agg(*time_bounds)


def mine_frequent_routes(
    visits: DataFrame, min_vehicles: int = 2, min_share: float = 0.001
) -> DataFrame:
    """Return routes of three or more lanes driven by at least ``min_vehicles`` and ``min_share`` of all vehicles.

    Uses Apriori-style pruning: a route can be frequent only if its prefix is. Each iteration extends only
    occurrences of frequent routes, up to twice their length, so a route of n lanes takes about log2(n) iterations.
    """
    # If a lane name contains the separator, distinct infrequent sequences may share a route key and cannot be pruned.
    is_ambiguous = F.concat(F.lit(" "), "lane", F.lit(" ")).contains(SEPARATOR)
    visits, metrics = measured_checkpoint(visits, ambiguous=F.count_if(is_ambiguous))
    min_support = max(
        min_vehicles,
        math.ceil(
            Fraction(str(min_share)) * visits.select("vehicle_id").distinct().count()
        ),
    )

    starts = visits.select("vehicle_id", F.col("place").alias("start"))
    min_length = MIN_LANES
    routes = None
    while True:
        max_length = 2 * (min_length - 1)
        is_max_length = F.col("lane_count") == max_length
        subroutes = checkpoint(
            _expand_subroutes(starts, visits, min_length, max_length)
        )
        route_stats = subroutes.groupBy(*_ROUTE_KEYS).agg(
            vehicle_count(),
            F.count("*").alias("passage_count"),
            F.avg("travel_s").alias("mean_travel_s"),
        )
        frequent = LookupTable(
            route_stats.filter(F.col("vehicle_count") >= min_support),
            unfinished=F.count_if(is_max_length),
        )
        routes = frequent.rows if routes is None else routes.union(frequent.rows)

        starts = frequent.join_to(
            subroutes.filter(is_max_length), _ROUTE_KEYS, "semi"
        ).select("vehicle_id", "start")
        if metrics["ambiguous"]:
            ambiguous_subroutes = subroutes.filter(is_max_length).join(
                visits.filter(is_ambiguous), "vehicle_id", "semi"
            )
            starts = starts.union(
                ambiguous_subroutes.select("vehicle_id", "start")
            ).distinct()
        if not frequent.measured["unfinished"] and (
            not metrics["ambiguous"] or starts.isEmpty()
        ):
            return routes
        min_length = max_length + 1


def frequent_routes(
    spark: SparkSession, data_dir: str, min_vehicles: int = 2, min_share: float = 0.001
) -> DataFrame:
    """Return frequent contiguous lane sequences and their mean travel times, with no upper limit on length."""
    return mine_frequent_routes(
        sessionize_lane_visits(read_readings(spark, data_dir)), min_vehicles, min_share
    )


def _expand_subroutes(
    starts: DataFrame, visits: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """For each start, emit one row per subroute of ``min_length`` to ``max_length`` visits within the same trip."""
    visit_sequence = F.col("ahead")
    lane_count = F.col("lane_count")
    return (
        starts.withColumn(
            "place", F.explode(F.sequence("start", F.col("start") + max_length - 1))
        )
        .join(visits, ["vehicle_id", "place"])
        .groupBy("vehicle_id", "start")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "lane", "entered", "left"))
            ).alias("ahead")
        )
        .filter(F.size(visit_sequence) >= min_length)
        .withColumn(
            "lane_count",
            F.explode(F.sequence(F.lit(min_length), F.size(visit_sequence))),
        )
        .select(
            "vehicle_id",
            "start",
            F.array_join(
                F.slice(visit_sequence["lane"], 1, lane_count), SEPARATOR
            ).alias("route"),
            lane_count,
            (
                visit_sequence[lane_count - 1]["left"] - visit_sequence[0]["entered"]
            ).alias("travel_s"),
        )
    )
