"""Nearest-neighbour search over labelled points, using branch and bound on a hierarchical grid of cubes.

A busy street has millions of points within a few metres of any position, so joining each query to all points
within its radius would be quadratic. Instead, each cube provides one candidate and a lower bound for its other
points, and a query descends only into cubes that may contain a better match. Points in unvisited cubes are pruned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.geo import haversine_distance, to_cartesian, euclidean_distance
from kerbflow.operators.joins import LookupTable, salted_join
from kerbflow.schemas import COORDINATES
from kerbflow.sources.storage import checkpoint, measured_checkpoint

DECIMALS = 3

_AXES = ("x", "y", "z")
_CUTS_PER_EDGE = 4
_SMALLEST_EDGE_M = 10.0**-DECIMALS
# Compare points directly once the remaining cubes average at most this many points.
_POINTS_PER_LEAF = 16
_ROUNDING_M = 1e-6
# Summaries grow with the data and are joined once, so they are broadcast only within Spark's default threshold.
_BROADCAST_BYTES = 10 * 2**20


def nearest_labels(
    positions: DataFrame, labelled_points: DataFrame, label_col: str, radius_m: float
) -> DataFrame:
    """Return ``latitude, longitude, distance, label`` for each distinct position's nearest labelled point.

    Positions with no match within ``radius_m`` are omitted. Distances are rounded to millimetres
    before comparison, and ties are broken by the smallest label.
    """
    points = checkpoint(
        labelled_points.groupBy(*COORDINATES).agg(F.min(label_col).alias("label"))
    )
    margin = radius_m + _SMALLEST_EDGE_M
    edge = 2 * margin
    queries = _with_cartesian_position(
        checkpoint(positions.select(*COORDINATES).distinct())
    )
    for axis in _AXES:
        index_bounds = (
            F.floor((F.col(axis) + offset) / edge) for offset in (-margin, margin)
        )
        queries = queries.withColumn(
            f"{axis}_index", F.explode(F.sequence(*index_bounds))
        )
    no_match = F.lit(None).cast("STRUCT<distance: DOUBLE, label: STRING>")
    queries = queries.withColumns(
        {"parent": F.xxhash64(*(f"{axis}_index" for axis in _AXES)), "best": no_match}
    )

    matches = queries.select(*COORDINATES, "best").limit(0)
    is_leaf_level = False
    while True:
        points = checkpoint(_prune_search_points(points, _cube(edge), queries))
        child = (
            F.struct(*COORDINATES) if is_leaf_level else _cube(edge / _CUTS_PER_EDGE)
        )
        summaries = _summaries(_with_cartesian_position(points), _cube(edge), child)
        candidates = LookupTable(summaries, limit_bytes=_BROADCAST_BYTES).join_to(
            queries, ["parent"]
        )
        evaluated, stats = measured_checkpoint(
            _evaluate_candidate_cubes(candidates, radius_m),
            mean_size=F.avg(F.when(F.col("promising"), F.col("size"))),
        )
        matches = matches.union(
            evaluated.filter("leading").select(*COORDINATES, "best")
        )
        if stats["mean_size"] is None:
            return (
                matches.groupBy(*COORDINATES)
                .agg(F.min("best").alias("best"))
                .select(*COORDINATES, "best.*")
            )
        queries = evaluated.filter("promising").select(
            *COORDINATES, *_AXES, F.col("child").alias("parent"), "best"
        )
        edge /= _CUTS_PER_EDGE
        is_leaf_level = (
            stats["mean_size"] <= _POINTS_PER_LEAF or edge <= _SMALLEST_EDGE_M
        )


def _with_cartesian_position(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict(zip(_AXES, to_cartesian(*map(F.col, COORDINATES)))))


def _cube(edge: float) -> Column:
    return F.xxhash64(*(F.floor(F.col(axis) / edge) for axis in _AXES))


def _prune_search_points(
    points: DataFrame, parent: Column, queries: DataFrame
) -> DataFrame:
    """Keep only the points in cubes visited by a query. Cubes are nested, so deeper levels never need the rest.

    The join also co-locates each cube's points, so its summary is shuffled once rather than from every task.
    Each task holds only the IDs of its own cubes, and the points are streamed through without sorting.
    """
    indexed_points = _with_cartesian_position(points).select(
        *points.columns, parent.alias("parent")
    )
    visited_cubes = queries.select("parent").distinct()
    return salted_join(
        indexed_points, visited_cubes, ["parent"], "semi", hint="shuffle_hash"
    ).drop("parent")


def _summaries(points: DataFrame, parent: Column, child: Column) -> DataFrame:
    """Return each cube's point count, bounding box, and a ``sample`` point with the smallest label."""
    return points.groupBy(parent.alias("parent"), child.alias("child")).agg(
        F.count("*").alias("size"),
        F.min(F.struct("label", *COORDINATES)).alias("sample"),
        *(F.min(axis).alias(f"least_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"greatest_{axis}") for axis in _AXES),
    )


def _evaluate_candidate_cubes(candidates: DataFrame, radius_m: float) -> DataFrame:
    """Keep cubes whose sample is a query's best match (``leading``) or that may hold a better one (``promising``)."""
    sample, best = F.col("sample"), F.col("best")

    def to_sort_key(distance_m: Column) -> Column:
        distance = F.round(distance_m, DECIMALS)
        return F.when(
            distance <= radius_m,
            F.struct(distance.alias("distance"), sample["label"].alias("label")),
        )

    sample_key = to_sort_key(
        haversine_distance(
            *map(F.col, COORDINATES), sample["latitude"], sample["longitude"]
        )
    )
    closest_in_box = [
        F.least(F.greatest(axis, f"least_{axis}"), f"greatest_{axis}") for axis in _AXES
    ]
    lower_bound = to_sort_key(
        euclidean_distance(closest_in_box, list(map(F.col, _AXES))) - _ROUNDING_M
    )
    may_improve = (F.col("size") > 1) & F.coalesce(
        F.col("bound") < best, F.col("bound").isNotNull()
    )
    return (
        candidates.select(
            *COORDINATES,
            *_AXES,
            "child",
            "size",
            "best",
            sample_key.alias("offer"),
            lower_bound.alias("bound"),
        )
        .filter(F.col("bound").isNotNull())
        .withColumn(
            "best", F.least(best, F.min("offer").over(Window.partitionBy(*COORDINATES)))
        )
        .withColumns({"leading": F.col("offer") == best, "promising": may_improve})
        .filter(F.col("leading") | F.col("promising"))
        .drop("offer", "bound")
    )
