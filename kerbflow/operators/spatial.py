"""Spatial joins between points (``latitude, longitude``) and circular zones (``zone, lat, lon, radius_m``)."""

import copy
import math
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import (
    EARTH_RADIUS_M,
    Position,
    chord_length,
    haversine_distance,
    is_valid_coordinate,
    to_cartesian,
    euclidean_distance,
)
from kerbflow.functions.numbers import is_finite
from kerbflow.operators.columns import built_once, pushdown_barrier, with_computed
from kerbflow.operators.joins import LookupTable, salted_join
from kerbflow.schemas import COORDINATES
from kerbflow.sources.storage import checkpoint

_CIRCLE_COLUMNS = ["lat", "lon", "radius_m"]

# Cubes at level n have an edge of 200 * 16**n metres. Each zone is indexed at the finest level that fits its radius.
_MIN_CUBE_EDGE_M = 200
_EDGE_GROWTH = 16
_MAX_EDGES_PER_RADIUS = 8
# Upper bound on the distance from a cube's centre to its corners, in edge lengths.
_HALF_DIAGONAL = 0.87
# Absorbs floating-point error so that points on a zone's boundary count as inside.
_ROUNDING_TOLERANCE_M = 1e-8
_BOX_MARGIN_M = 1.0


def radius_filter(
    points: DataFrame, name: str, lat: float, lon: float, radius_m: float
) -> DataFrame:
    """Filter to points within ``radius_m`` of a centre, adding ``location`` and ``distance``."""
    distance = haversine_distance(
        F.col("latitude"), F.col("longitude"), F.lit(lat), F.lit(lon)
    )
    return (
        points.filter(_bounding_box_predicate(lat, lat, lon, lon, radius_m))
        .withColumns({"location": F.lit(name), "distance": distance})
        .filter(F.col("distance") <= radius_m)
    )


def union_zones(zone_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, keeping duplicates. Each input scans its source, so prefer one index for many zones."""
    return reduce(DataFrame.unionByName, zone_dfs)


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Filter to zones whose centre coordinates are in range."""
    return zones.filter(is_valid_coordinate(F.col("lat"), F.col("lon")))


def distinct_circles(zones: DataFrame) -> DataFrame:
    """Deduplicate zones by centre and radius to avoid redundant matches, keeping the name that sorts first."""
    return zones.groupBy(_CIRCLE_COLUMNS).agg(F.min("zone").alias("zone"))


def expand_zone_aliases(results: DataFrame, zones: DataFrame) -> DataFrame:
    """Expand results computed on :func:`distinct_circles` to every ``zone`` that shares the same circle."""
    aliases = (
        distinct_circles(zones)
        .join(zones.withColumnRenamed("zone", "_name"), _CIRCLE_COLUMNS)
        .select("zone", "_name")
    )
    return (
        results.join(aliases, "zone")
        .withColumn("zone", F.col("_name"))
        .select(results.columns)
    )


def inside_zone(point: Column) -> Column:
    """Check whether the ``point`` struct lies in the zone of a :meth:`ZoneIndex.matches` row."""
    centre = to_cartesian(F.col("lat"), F.col("lon"))
    return (
        euclidean_distance(to_cartesian(point["latitude"], point["longitude"]), centre)
        <= _reach()
    )


@built_once
def distance_to_centre() -> Column:
    """Return the distance in metres from the point to the zone centre for a :meth:`ZoneIndex.matches` row."""
    return haversine_distance(*map(F.col, (*COORDINATES, "lat", "lon"))).alias(
        "distance"
    )


class ZoneIndex:
    """Spatial grid index that turns point-in-circle lookups into an equi-join.

    3D space is divided into cubes, and each zone is indexed under the cubes it intersects. Cubes
    need no special handling at the poles or the antimeridian, and out-of-range coordinates wrap
    exactly as in the haversine formula. Large zones use coarser cubes, which limits each zone to a
    few hundred entries. A point probes one cube per grid level in use, usually just one.

    The index is built once and its size is measured. A small index is broadcast, while a large
    one uses a shuffle join that spreads skewed cubes across partitions.
    """

    def __init__(self, zones: DataFrame):
        self.catalogue = zones
        self._entries = LookupTable(
            _entries(zones),
            levels=F.collect_set("_level"),
            extent=F.array(
                F.min("lat"),
                F.max("lat"),
                F.min("lon"),
                F.max("lon"),
                F.max("radius_m"),
            ),
        )
        levels = self._entries.measured["levels"]
        extent = self._entries.measured["extent"]
        self._cubes = [_point_cube_key(level) for level in sorted(levels) or [0]]
        self._near_any_zone = (
            _bounding_box_predicate(*extent) if levels else F.lit(True)
        )

    def matches(self, points: DataFrame) -> DataFrame:
        """Join each point to every zone that contains it (boundary inclusive), keeping the columns of both."""
        candidates = self._entries.join_to(self._probes(points), ["_cube"])
        return candidates.filter(_zone_contains_point()).select(
            *points.columns, *self.catalogue.columns
        )

    def holding(self, points: DataFrame) -> DataFrame:
        """Add ``zones`` to each point: the names of all containing zones, sorted by distance and then name."""
        collect_zones = (
            self._gather_in_place
            if self._entries.is_broadcast
            else self._gather_by_shuffle
        )
        zone_names = F.coalesce(F.sort_array("_held")["zone"], F.array())
        return pushdown_barrier(
            collect_zones(points).select(*points.columns, zone_names.alias("zones")),
            ["zones"],
        )

    def nearest(self, points: DataFrame) -> DataFrame:
        """Add ``zone`` to each point: the nearest containing zone (ties broken by ascending name), or null."""
        return self.holding(points).select(
            *points.columns, F.get("zones", 0).alias("zone")
        )

    def around(self, points: DataFrame) -> "ZoneIndex":
        """Return an index valid only for ``points``, pruning a large index to the cubes that contain them.

        For a micro-batch the result can usually be broadcast, so the full index is scanned but not shuffled.
        """
        if self._entries.is_broadcast:
            return self
        cubes = LookupTable(self._probes(points).select("_cube").distinct())
        pruned_index = copy.copy(self)
        pruned_index._entries = LookupTable(
            cubes.join_to(self._entries.rows, ["_cube"], "semi")
        )
        return pruned_index

    def _gather_by_shuffle(self, points: DataFrame) -> DataFrame:
        """Collect zones per distinct position and join them back, so points do not need a unique key."""
        matched = self.matches(points.select(*COORDINATES).distinct())
        zones_by_position = matched.groupBy(*COORDINATES).agg(
            F.collect_list(_proximity_sort_key(F.col)).alias("_held")
        )
        return salted_join(points, zones_by_position, COORDINATES, "left")

    def _gather_in_place(self, points: DataFrame) -> DataFrame:
        """Collect each point's zones without a shuffle by broadcast-joining per-cube arrays of entries."""
        joined = _with_position(points)
        entry_cols = [f"_listed_{i}" for i in range(len(self._cubes))]
        for cube, name in zip(self._cubes, entry_cols):
            entries = F.broadcast(self._lists.toDF("_cube", name))
            joined = joined.withColumn("_cube", cube).join(entries, "_cube", "left")
        candidates = F.concat(*(F.coalesce(name, F.array()) for name in entry_cols))
        matched = F.filter(
            candidates, lambda entry: _entry_contains_point(entry.getField)
        )
        return joined.withColumn(
            "_held",
            F.transform(matched, lambda entry: _proximity_sort_key(entry.getField)),
        )

    @cached_property
    def _lists(self) -> DataFrame:
        """Index entries collected into one array per cube. Use only when the index is under the broadcast limit."""
        entry = F.struct("zone", "lat", "lon", "_reach", *_axis_column_names("_centre"))
        return checkpoint(
            self._entries.rows.groupBy("_cube").agg(F.collect_list(entry))
        )

    def _probes(self, points: DataFrame) -> DataFrame:
        """Prefilter points by bounding box, add Cartesian coordinates and explode to one ``_cube`` per grid level."""
        return _with_position(points.filter(self._near_any_zone)).withColumn(
            "_cube", F.explode(F.array(*self._cubes))
        )


def _with_position(points: DataFrame) -> DataFrame:
    return with_computed(points, _cartesian_columns("_point", *COORDINATES))


def _entry_contains_point(get_field: Callable[[str], Column]) -> Column:
    """Check whether the zone of an index entry, accessed through ``get_field``, contains the row's point."""
    return euclidean_distance(
        _position("_point"), list(map(get_field, _axis_column_names("_centre")))
    ) <= get_field("_reach")


@built_once
def _zone_contains_point() -> Column:
    return _entry_contains_point(F.col)


def _proximity_sort_key(get_field: Callable[[str], Column]) -> Column:
    """Build the (distance, zone) sort key that gives the broadcast and shuffle paths the same total order."""
    distance = haversine_distance(
        *map(F.col, COORDINATES), get_field("lat"), get_field("lon")
    )
    return F.struct(distance.alias("distance"), get_field("zone").alias("zone"))


def _entries(zones: DataFrame) -> DataFrame:
    """Build one index entry per zone and ``_cube`` that is within its ``_reach`` and at the earth's surface."""
    is_valid = is_finite(F.expr("lat + lon + radius_m")) & (F.col("radius_m") >= 0)
    cubes = zones.filter(is_valid).withColumns(_zone_geometry())
    for axis, indexes in _cube_indexes_in_radius().items():
        cubes = cubes.withColumn(axis, F.explode(indexes))
    key = _cube_key(F.col("_level"), _position("_index")).alias("_cube")
    return cubes.filter(_zone_intersects_cube()).select(
        key, *zones.columns, *_axis_column_names("_centre"), "_reach", "_level"
    )


@built_once
def _zone_geometry() -> dict[str, Column]:
    """Return columns for a zone's Cartesian centre, chord radius, grid level and cube edge length."""
    fractional_level = F.log(
        float(_EDGE_GROWTH), _reach() / (_MIN_CUBE_EDGE_M * _MAX_EDGES_PER_RADIUS)
    )
    level = F.greatest(F.ceil(fractional_level), F.lit(0))
    edge = F.pow(_EDGE_GROWTH, level) * _MIN_CUBE_EDGE_M
    return {
        **_cartesian_columns("_centre", "lat", "lon"),
        "_reach": _reach(),
        "_level": level,
        "_edge": edge,
    }


@built_once
def _cube_indexes_in_radius() -> dict[str, Column]:
    """Return the range of cube indexes that a zone spans along each axis."""
    chord_radius = F.col("_reach")
    edge = F.col("_edge")
    return {
        axis: F.sequence(
            F.floor((centre - chord_radius) / edge),
            F.floor((centre + chord_radius) / edge),
        )
        for axis, centre in zip(_axis_column_names("_index"), _position("_centre"))
    }


@built_once
def _zone_intersects_cube() -> Column:
    centre = _position("_centre")
    cube = _position("_index")
    edge = F.col("_edge")
    closest = [
        F.least(F.greatest(coord, index * edge), (index + 1) * edge)
        for coord, index in zip(centre, cube)
    ]
    altitude = (
        euclidean_distance([(index + 0.5) * edge for index in cube], (0.0, 0.0, 0.0))
        - EARTH_RADIUS_M
    )
    return (euclidean_distance(closest, centre) <= F.col("_reach")) & (
        F.abs(altitude) <= edge * _HALF_DIAGONAL
    )


def _bounding_box_predicate(
    south: float, north: float, west: float, east: float, radius_m: float
) -> Column:
    """Build a prefilter that rejects only points farther than ``radius_m`` from a bounding box of zone centres.

    The range predicates are pushed down to the scan, so distant points skip all trigonometry.
    Out-of-range coordinates can wrap to any location, so they always pass.
    """
    if not (-90 <= south <= north <= 90 and -180 <= west <= east <= 180):
        return F.lit(True)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    radius_deg = math.degrees((max(radius_m, 0) + _BOX_MARGIN_M) / EARTH_RADIUS_M)
    in_bounds = latitude.between(south - radius_deg, north + radius_deg)

    deg_to_pole = 90 - max(abs(south), abs(north))
    if radius_deg < deg_to_pole:
        lon_margin = math.degrees(
            math.asin(
                math.sin(math.radians(radius_deg)) / math.sin(math.radians(deg_to_pole))
            )
        )
        if -180 < west - lon_margin and east + lon_margin < 180:
            in_bounds &= longitude.between(west - lon_margin, east + lon_margin)
    return in_bounds | ~is_valid_coordinate(latitude, longitude)


@built_once
def _reach() -> Column:
    """Return a zone's radius as a chord length, plus the rounding tolerance."""
    return chord_length(F.col("radius_m")) + _ROUNDING_TOLERANCE_M


@built_once
def _point_cube_key(level: int) -> Column:
    edge = _MIN_CUBE_EDGE_M * _EDGE_GROWTH**level
    return _cube_key(
        F.lit(level).cast("bigint"),
        [F.floor(coord / edge) for coord in _position("_point")],
    )


def _cube_key(level: Column, indexes: Sequence[Column]) -> Column:
    """Pack a level and three indexes into a BIGINT join key. The earth is fewer than 2**16 cubes across."""
    return reduce(lambda key, index: key * 2**17 + index, indexes, level)


@built_once
def _cartesian_columns(name: str, lat: str, lon: str) -> dict[str, Column]:
    return dict(zip(_axis_column_names(name), to_cartesian(F.col(lat), F.col(lon))))


def _axis_column_names(name: str) -> list[str]:
    """Return the x, y and z column names for a position."""
    return [f"{name}_{axis}" for axis in "xyz"]


def _position(name: str) -> Position:
    return [F.col(axis) for axis in _axis_column_names(name)]
