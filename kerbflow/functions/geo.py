"""Distances and grids on a spherical Earth. Angles are in degrees and lengths in metres."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.numbers import is_finite

EARTH_RADIUS_M = 6_371_000.0
MAP_CELLS_PER_DEGREE = 1000

# Earth-centred Cartesian coordinates (x, y, z).
Position = Sequence[Column]


def haversine_distance(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the great-circle distance, or null unless all coordinates are finite. Ranges are not validated."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can push the haversine above 1 at the antipode, and below 0 for latitudes beyond a pole.
    antipode_fallback = F.when(is_finite(lat1 + lon1 + lat2 + lon2), math.pi / 2)
    return (
        2
        * EARTH_RADIUS_M
        * F.nanvl(F.asin(F.sqrt(F.abs(haversine))), antipode_fallback)
    )


def to_cartesian(lat: Column, lon: Column) -> Position:
    """Convert to Cartesian coordinates. Out-of-range values wrap around the globe, as in the haversine formula."""
    lat, lon = F.radians(lat), F.radians(lon)
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return (
        axis_distance * F.cos(lon),
        axis_distance * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_M,
    )


def euclidean_distance(point1: Position, point2: Position | Sequence[float]) -> Column:
    """Return the straight-line distance between two Cartesian positions."""
    dx_sq, dy_sq, dz_sq = (F.pow(a - b, 2) for a, b in zip(point1, point2))
    return F.sqrt(dx_sq + dy_sq + dz_sq)


def chord_length(arc_length: Column) -> Column:
    """Convert a great-circle distance to its chord length.

    Both rank pairs of points in the same order, but the chord between Cartesian positions needs no trigonometry.
    """
    diameter = 2 * EARTH_RADIUS_M
    return F.sin(F.least(arc_length / diameter, F.lit(math.pi / 2))) * diameter


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are both within their valid ranges."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def map_cell(degrees: Column) -> Column:
    """Return the grid cell index along one axis for an in-range coordinate."""
    return F.floor(degrees * MAP_CELLS_PER_DEGREE).try_cast("int")
