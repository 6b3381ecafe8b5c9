import math
import random

import pytest

from kerbflow.operators.spatial import (
    ZoneIndex,
    distance_to_centre,
    distinct_circles,
    radius_filter,
    expand_zone_aliases,
    union_zones,
)
from kerbflow.sources.storage import create_dataframe
from tests.brute_force import great_circle_distance_m
from tests.builders import PARK, SQUARE, make_zones_df
from tests.comparison import assert_same_rows
from tests.sessions import LARGE_SCALE_CONF, create_session


def make_points_df(spark, *positions):
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    return create_dataframe(spark, rows, "point INT, latitude DOUBLE, longitude DOUBLE")


@pytest.fixture(scope="module")
def scattered():
    """Return random circles, points and brute-force matches at many scales around the equator, date line and poles."""
    rng = random.Random(5)
    anchors = [(0, 0), (46.3, -31.2), (-17, 180), (90, 0), (-89.999, 70), (0, 90)]

    def add_jitter(lat, lon, scale):
        return lat + rng.gauss(0, scale), lon + rng.gauss(0, scale)

    radii = [10 ** rng.uniform(0.5, 7.4) for _ in range(60)] + [
        1600,
        25_600,
        30,
        200,
        200,
        2.1e7,
    ]
    circles = [
        (f"z{n}", *add_jitter(*anchors[n % 6], 0.001), radius)
        for n, radius in enumerate(radii)
    ]
    positions = [
        add_jitter(*anchors[n % 6], 10 ** rng.uniform(-4, 2.3)) for n in range(1500)
    ]
    matches = [
        (point_id, name, distance)
        for point_id, position in enumerate(positions)
        for name, lat, lon, radius in circles
        if (distance := great_circle_distance_m(*position, lat, lon)) <= radius
    ]
    return circles, positions, matches


def test_zone_matches_equal_brute_force(either_path, scattered):
    circles, positions, matches = scattered
    matched_df = ZoneIndex(make_zones_df(either_path, *circles)).matches(
        make_points_df(either_path, *positions)
    )
    assert_same_rows(
        matched_df.select("point", "zone").collect(), [match[:2] for match in matches]
    )


@pytest.mark.parametrize(
    "circle",
    [
        (46.3, -31.2, 200),
        (70, 10, 2e6),
        (-80, 0, 1.2e6),
        (5, 179.999, 500),
        (-30, -170, 1.5e6),
        (0, 0, 1.5e7),
    ],
)
def test_bounding_box_keeps_all_points_inside_zone(spark, circle):
    lat, lon, radius = circle
    rng = random.Random(2)
    radius_deg = radius / 111_000
    positions = [
        (
            lat + rng.gauss(0, radius_deg),
            (lon + rng.gauss(0, 3 * radius_deg) + 180) % 360 - 180,
        )
        for _ in range(900)
    ]
    expected = [
        (point_id,)
        for point_id, position in enumerate(positions)
        if great_circle_distance_m(*position, lat, lon) <= radius
    ]
    points_df = make_points_df(spark, *positions)
    assert_same_rows(
        ZoneIndex(make_zones_df(spark, ("z", *circle)))
        .matches(points_df)
        .select("point")
        .collect(),
        expected,
    )
    assert_same_rows(
        radius_filter(points_df, "z", *circle).select("point").collect(), expected
    )


def test_nearest_zone_equals_brute_force(either_path, scattered):
    circles, positions, matches = scattered
    small_circles = [circle for circle in circles if circle[3] < 100_000]
    zone_names = {name for name, *_ in small_circles}
    nearest_by_point = dict.fromkeys(range(len(positions)))
    for point_id, name, _ in sorted(matches, key=lambda match: -match[2]):
        if name in zone_names:
            nearest_by_point[point_id] = name
    labelled_df = ZoneIndex(make_zones_df(either_path, *small_circles)).nearest(
        make_points_df(either_path, *positions)
    )
    assert None in nearest_by_point.values()
    assert_same_rows(
        labelled_df.select("point", "zone").collect(), nearest_by_point.items()
    )


def test_nearest_keeps_all_rows_and_breaks_ties_by_name(either_path):
    offset = 2**-10
    zones = [
        ("b", 10, 20 - offset, 200),
        ("a", 10, 20 + offset, 200),
        ("c", 30, 40 - offset, 200),
        ("d", 30, 40 + offset, 200),
    ]
    zones += [("\U0001f68f", 50, 60, 10), ("ｚ", 50, 60, 5000)]
    points_df = make_points_df(
        either_path,
        (10, 20),
        (10, 20),
        (30, 40),
        (50, 60),
        (0, 0),
        (None, 20),
        (math.nan, 20),
    )
    labelled_df = (
        ZoneIndex(make_zones_df(either_path, *zones))
        .nearest(points_df)
        .orderBy("point")
    )
    assert [row.zone for row in labelled_df.collect()] == [
        "a",
        "a",
        "c",
        "ｚ",
        None,
        None,
        None,
    ]


def test_near_ties_resolve_identically_with_and_without_broadcast(spark):
    midpoints = [(46.33 + i / 100, -31.2428) for i in range(40)]
    zones = [
        (f"{name}{lat}", lat, lon, 100)
        for lat, _ in midpoints
        for name, lon in (("a", -31.2433), ("b", -31.2423))
    ]
    zones += [
        (name, 46.3135 + offset, -31.2467, 100)
        for name, offset in zip("abc", (1.28e-13, 0.64e-13, 0))
    ]
    broadcast_rows, shuffle_rows = (
        ZoneIndex(make_zones_df(session, *zones))
        .nearest(make_points_df(session, *midpoints, (46.3131, -31.2467)))
        .collect()
        for session in (spark, create_session(spark, LARGE_SCALE_CONF))
    )
    assert (
        sorted(broadcast_rows) == sorted(shuffle_rows)
        and len(broadcast_rows) == 41
        and all(row.zone for row in broadcast_rows)
    )
    assert max(broadcast_rows).zone == "c"


def test_zone_boundary_is_inclusive_and_invalid_zones_match_nothing(spark):
    boundary_m = great_circle_distance_m(40.75979, -73.9855, *SQUARE[1:3])
    invalid_radii = {"negative": -1, "none": None, "nan": math.nan, "endless": math.inf}
    radii = {"edge": boundary_m, "short": boundary_m - 1e-6, "dot": 0, **invalid_radii}
    circles = [(name, *SQUARE[1:3], radius) for name, radius in radii.items()]
    zones_df = make_zones_df(spark, ("lost", None, -73.9855, 1e8), *circles)
    matched_df = ZoneIndex(zones_df).matches(
        make_points_df(spark, SQUARE[1:3], (40.75979, -73.9855))
    )
    expected = [(0, "edge", 0), (0, "short", 0), (0, "dot", 0), (1, "edge", boundary_m)]
    assert_same_rows(
        matched_df.select("point", "zone", distance_to_centre()).collect(), expected
    )


def test_duplicate_circles_are_matched_once_and_expanded_to_all_aliases(spark):
    zones_df = make_zones_df(
        spark,
        PARK,
        ("wider", *SQUARE[1:3], 300),
        *((name, *SQUARE[1:]) for name in "cab"),
    )
    matched_df = (
        ZoneIndex(distinct_circles(zones_df))
        .matches(make_points_df(spark, SQUARE[1:3]))
        .select("zone")
    )
    assert sorted(row.zone for row in matched_df.collect()) == ["a", "wider"]
    assert sorted(
        row.zone for row in expand_zone_aliases(matched_df, zones_df).collect()
    ) == ["a", "b", "c", "wider"]


def test_zone_matches_equal_union_of_radius_filters(spark):
    zones = [(*zone[:3], 300.0) for zone in (SQUARE, PARK)]
    midpoint = (40.7558, -73.98435)
    wrapped_point = (400.758, 286.0145)
    past_pole_point = (139.242, 106.0145)
    points_df = make_points_df(
        spark,
        midpoint,
        midpoint,
        wrapped_point,
        past_pole_point,
        (40.7608, -73.9855),
        (None, None),
    )
    expected = (
        union_zones(radius_filter(points_df, *zone) for zone in zones)
        .select("point", "location")
        .collect()
    )
    assert len(expected) == 6
    assert_same_rows(
        ZoneIndex(make_zones_df(spark, *zones))
        .matches(points_df)
        .select("point", "zone")
        .collect(),
        expected,
    )
