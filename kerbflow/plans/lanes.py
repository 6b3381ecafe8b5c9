"""Lane metrics and analysis of the road network inferred from lane transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.figures import Windowing, aggregate_by_window
from kerbflow.operators.graphs import shortest_paths, page_rank
from kerbflow.operators.ranking import exact_percentiles, value_counts
from kerbflow.operators.readings import usable
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.tracks import (
    MAX_GAP_S,
    seconds_since_previous,
    track_points,
    with_previous,
)
from kerbflow.plans.zones import load_readings_and_landmarks, match_readings_to_zones
from kerbflow.sources.storage import checkpoint
from kerbflow.sources.tables import read_readings


def aggregate_lane_metrics(
    readings: DataFrame, window_s: int = 300, free_flow_quantile: float = 0.85
) -> DataFrame:
    """Aggregate metrics per window and lane, including the ratio of mean speed to free-flow speed.

    Free-flow speed is the ``free_flow_quantile`` of all speeds recorded on the lane.
    """
    lane_readings = usable(readings, "sim_time", "lane")
    metrics = aggregate_by_window(
        lane_readings, ["lane"], Windowing.tumbling(window_s), ("speed", "co2", "noise")
    )
    free_flow = exact_percentiles(
        value_counts(lane_readings, ["lane"], "speed"),
        ["lane"],
        {"free_speed": free_flow_quantile},
    )
    speed_index = F.try_divide("avg_speed", "free_speed").alias("speed_index")
    return metrics.join(free_flow, "lane", "left").select(
        *metrics.columns, "free_speed", speed_index
    )


def lane_traffic(spark: SparkSession, data_dir: str, window_s: int = 300) -> DataFrame:
    """Return traffic, emissions and speed relative to free flow per lane and window (five minutes by default)."""
    return aggregate_lane_metrics(read_readings(spark, data_dir), window_s)


def build_travel_time_edges(
    readings: DataFrame, max_gap_s: float = MAX_GAP_S
) -> DataFrame:
    """Build ``source, target, cost`` edges, where cost is the mean seconds between consecutive lane entries."""
    points = with_previous(track_points(readings, "lane"), ["lane"], max_gap_s)
    entries = points.filter(~F.col("previous.lane").eqNullSafe(F.col("lane")))
    entries = entries.withColumn("is_move", F.col("previous").isNotNull()).drop(
        "previous"
    )
    return (
        with_previous(entries, ["lane"])
        .filter("is_move")
        .groupBy(F.col("previous.lane").alias("source"), F.col("lane").alias("target"))
        .agg(F.avg(seconds_since_previous()).alias("cost"))
    )


def compute_travel_times(
    readings: DataFrame, zones: ZoneIndex, max_travel_s: float = 300
) -> DataFrame:
    """Compute the shortest travel time from each zone's lanes to every lane reachable within ``max_travel_s``."""
    source_nodes = (
        match_readings_to_zones(readings, zones, "lane")
        .select("zone", "lane")
        .distinct()
        .toDF("origin", "node")
    )
    # Times are rounded to six decimals for comparison, so the search must extend slightly beyond the limit.
    paths = shortest_paths(
        build_travel_time_edges(readings), source_nodes, max_travel_s + 1e-6
    )
    return paths.filter(F.round("cost", 6) <= max_travel_s).toDF(
        "landmark", "lane", "travel_s"
    )


def landmark_travel_times(
    spark: SparkSession, data_dir: str, max_travel_s: float = 300
) -> DataFrame:
    """Return the lanes reachable from each landmark within ``max_travel_s`` (five minutes by default)."""
    return compute_travel_times(
        *load_readings_and_landmarks(spark, data_dir), max_travel_s
    )


def rank_lanes(
    readings: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_gap_s: float = MAX_GAP_S,
) -> DataFrame:
    """Compute PageRank for every lane on a vehicle track, with edges weighted by transition count."""
    source_lane = F.when(
        F.col("previous.lane") != F.col("lane"), F.col("previous.lane")
    )
    # Rows with a null source still register the lane as a node, so one pass yields both nodes and edges.
    transitions = checkpoint(
        with_previous(track_points(readings, "lane"), ["lane"], max_gap_s)
        .groupBy(source_lane.alias("source"), F.col("lane").alias("target"))
        .agg(F.count(source_lane).alias("weight"))
    )
    moves_in = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    moves_out = transitions.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    scores = page_rank(
        moves_in, transitions.filter(F.col("source").isNotNull()), iterations, damping
    )
    return scores.join(moves_out, "node", "left").select(
        F.col("node").alias("lane"),
        "score",
        "moves_in",
        F.zeroifnull("moves_out").alias("moves_out"),
    )


def lane_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lanes by PageRank over the observed lane transitions."""
    return rank_lanes(read_readings(spark, data_dir))
