import math
import random
from collections import defaultdict

import pytest

from kerbflow.operators.figures import Windowing, select_metrics, aggregate_by_window
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.partials import WindowStore
from kerbflow.plans.zones import analyse_zones, zone_analytics
from kerbflow.schemas import TABLE_SCHEMAS
from kerbflow.sources.storage import create_dataframe
from kerbflow.sources.tables import validate_landmarks, validate_radius
from tests.builders import (
    PARK,
    SQUARE,
    make_reading,
    make_readings_df,
    write_tables,
    make_zones_df,
)
from tests.comparison import assert_same_rows, count_parquet_rows

EDGE_CASE_READINGS = [
    make_reading(0, "a", speed=10),
    make_reading(1, "a", speed=20),
    make_reading(59, "b", speed=0, latitude=40.75979),
    make_reading(59, "just outside", speed=99, latitude=40.75981),
    make_reading(60, "b", speed=4),
    make_reading(61, "d", speed=8, latitude=40.7545, longitude=-73.985),
    make_reading(62, "between both", speed=6, latitude=40.7558, longitude=-73.98435),
]
EXPECTED_METRICS = {
    (60, 60): [
        (0, 60, "Square", 2, 10),
        (60, 120, "Square", 1, 4),
        (60, 120, "Park", 1, 8),
    ],
    (20, 60): [
        (0, 20, "Square", 1, 15),
        (60, 80, "Square", 1, 4),
        (60, 80, "Park", 1, 8),
    ],
    (60, 30): [
        (-30, 30, "Square", 1, 15),
        (0, 60, "Square", 2, 10),
        (30, 90, "Square", 1, 2),
        (60, 120, "Square", 1, 4),
        (30, 90, "Park", 1, 8),
        (60, 120, "Park", 1, 8),
    ],
}


@pytest.fixture(scope="module")
def zones(spark):
    return ZoneIndex(make_zones_df(spark, SQUARE, PARK))


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("size, slide", EXPECTED_METRICS)
def test_zone_metrics_match_hand_computed_values(spark, zones, size, slide, exact):
    results = analyse_zones(
        make_readings_df(spark, EDGE_CASE_READINGS),
        zones,
        Windowing(size, slide),
        "speed",
        exact,
    )
    assert_same_rows(results.drop("processor").collect(), EXPECTED_METRICS[size, slide])


@pytest.mark.parametrize("size, slide", [(60, 25), (97, 7), (5, 1), (7, 13)])
def test_reading_is_counted_in_every_window_containing_it(spark, size, slide):
    rng = random.Random(size)
    rows = [
        make_reading(
            rng.randrange(-600, 600) / 4,
            rng.choice([*"abcdefgh", None]),
            lane=rng.choice("xy"),
            speed=speed,
        )
        for speed in rng.choices([None, 1, 2.5, 9], k=150)
    ]
    windows = defaultdict(list)
    for row in rows:
        for start in range(-300 // slide * slide, 150, slide):
            if start <= row["sim_time"] < start + size:
                windows[start, row["lane"]].append(row)
    expected = []
    for key, window_rows in windows.items():
        speeds = [row["speed"] for row in window_rows if row["speed"] is not None]
        vehicles = {row["vehicle_id"] for row in window_rows} - {None}
        expected.append(
            (
                *key,
                len(window_rows),
                len(vehicles),
                sum(speeds) / len(speeds) if speeds else None,
            )
        )
    metrics_df = aggregate_by_window(
        make_readings_df(spark, rows), ["lane"], Windowing(size, slide), ["speed"]
    )
    assert_same_rows(metrics_df.collect(), expected)


def test_select_metrics_normalises_and_deduplicates_in_order():
    assert select_metrics(" Noise,CO2 , noise,speed") == ("noise", "co2", "speed")


@pytest.mark.parametrize("attributes", ["", "speed,", "speed,fuel", []])
def test_select_metrics_rejects_unknown_or_empty_attributes(attributes):
    with pytest.raises(ValueError, match="attributes"):
        select_metrics(attributes)


@pytest.mark.parametrize(
    "size, slide", [(0, 60), (60, -1), (1.5, 1), (60, "60"), (True, 1)]
)
def test_window_size_and_slide_must_be_positive_integers(size, slide):
    with pytest.raises(ValueError, match="positive whole number"):
        Windowing(size, slide)


@pytest.mark.parametrize("radius", [0, -5, float("nan"), float("inf")])
def test_radius_must_be_positive_and_finite(radius):
    with pytest.raises(ValueError, match="radius"):
        validate_radius(radius)


@pytest.mark.parametrize(
    "place",
    [("Square", 1, 2), (None, 1, 2), ("a", None, 2), ("a", 91, 2), ("a", 1, math.nan)],
)
def test_landmarks_require_unique_names_and_valid_coordinates(spark, place):
    with pytest.raises(ValueError, match=f"place {place[0]!r}"):
        validate_landmarks(
            create_dataframe(spark, [SQUARE[:3], place], TABLE_SCHEMAS["landmarks"])
        )


def test_rerun_overwrites_result_table(spark, tmp_path):
    for time in (5, 65):
        data_dir = write_tables(
            tmp_path,
            landmarks=[SQUARE[:3]],
            readings=[make_reading(time, "a", reading_id=1)],
        )
        zone_analytics(spark, data_dir, f"{tmp_path}/out")
    assert [
        row.window_start for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ] == [60]


def test_incremental_load_is_idempotent_and_updates_only_affected_windows(
    spark, zones, tmp_path
):
    store = WindowStore(str(tmp_path))
    store.apply(
        make_readings_df(
            spark,
            [
                make_reading(5, "a", speed=2),
                make_reading(70, "a"),
                make_reading(4000, "z"),
            ],
        ),
        zones,
        1,
    )
    assert count_parquet_rows(tmp_path / "figures") == 3
    late_df = make_readings_df(
        spark,
        [
            make_reading(6, "a", speed=4),
            make_reading(7, "b", speed=9),
            make_reading(8, None, speed=None),
        ],
    )
    expected = [(0, True, 4, 2, 5), (60, False, 1, 1, 10), (3960, False, 1, 1, 10)]
    for _ in range(2):
        store.apply(late_df, zones, 2)
        metrics_df = store.read(spark).select(
            "window_start", "revised", "reading_count", "vehicle_count", "avg_speed"
        )
        assert_same_rows(metrics_df.collect(), expected)
    assert (
        count_parquet_rows(tmp_path / "partials"),
        count_parquet_rows(tmp_path / "figures"),
    ) == (3 + 3, 3 + 1 + 1)
