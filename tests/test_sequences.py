import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators.ranking import (
    exact_percentiles,
    latest_rows,
    top_rows,
    value_counts,
)
from kerbflow.operators.sequences import with_preceding_max, with_row_number
from kerbflow.operators.tracks import (
    aggregate_consecutive_points,
    track_points,
    with_previous,
)
from kerbflow.sources.storage import create_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def tracks():
    """Return time-ordered ``(time, level)`` pairs for each vehicle, with gaps above and below 30 s."""
    rng = random.Random(3)

    def generate_times(count):
        return accumulate(
            rng.choices([0.5, 1, 30, 30.5, 1000], [30, 60, 6, 1, 0.5], k=count),
            initial=-700.0,
        )

    return {
        vehicle: [
            (
                time,
                (
                    int(time // rng.choice([7, 400, 400, 400]) % 2)
                    if vehicle != "steady"
                    else 1
                ),
            )
            for time in generate_times(length)
        ]
        for vehicle, length in (
            ("long", 900),
            ("steady", 400),
            ("single", 0),
            ("short", 40),
        )
    }


def make_track_points_df(spark, tracks):
    """Build track points, giving each an older reading with a different level that deduplication must drop."""
    rows = [
        (reading_id, vehicle, time, level + level_offset)
        for vehicle, track in tracks.items()
        for time, level in track
        for reading_id, level_offset in ((2, 0), (1, 5))
    ]
    return track_points(
        create_dataframe(
            spark, rows, "reading_id INT, vehicle_id STRING, sim_time DOUBLE, level INT"
        )
    )


@pytest.mark.parametrize("max_gap_s", [None, 30])
def test_previous_point_is_independent_of_block_boundaries(
    either_path, tracks, max_gap_s
):
    expected = [
        (
            vehicle,
            time,
            *(
                prev
                if prev and time - prev[0] <= (max_gap_s or np.inf)
                else (None, None)
            ),
        )
        for vehicle, track in tracks.items()
        for prev, (time, _) in zip([None, *track], track)
    ]
    lagged_df = with_previous(
        make_track_points_df(either_path, tracks), ["level"], max_gap_s
    )
    assert_same_rows(
        lagged_df.select("vehicle_id", "sim_time", "previous.*").collect(), expected
    )


@pytest.mark.parametrize("max_gap_s", [None, 30])
def test_runs_are_merged_and_numbered_across_blocks(either_path, tracks, max_gap_s):
    expected = []
    for vehicle, track in tracks.items():
        new_run_flags = (
            a[1] != b[1] or b[0] - a[0] > (max_gap_s or np.inf)
            for a, b in zip(track, track[1:])
        )
        for run_number, run in groupby(
            zip(accumulate(new_run_flags, initial=1), track), key=lambda pair: pair[0]
        ):
            times = [time for _, (time, _) in run]
            expected.append(
                (vehicle, run_number, times[0], times[-1], len(times), sum(times))
            )
    lagged_df = with_previous(
        make_track_points_df(either_path, tracks), ["level"], max_gap_s
    )
    runs_df = aggregate_consecutive_points(
        lagged_df,
        ["vehicle_id"],
        F.col("previous.level") == F.col("level"),
        F.sum("sim_time"),
    )
    assert_same_rows(runs_df.collect(), expected)


def test_preceding_max_and_row_number_continue_across_blocks(spark):
    rng = random.Random(8)
    series = {
        key: [
            (position, rng.uniform(-9, position))
            for position in sorted(rng.sample(range(900), 200))
        ]
        for key in "ab"
    }
    rows = [
        (key, position // 40, position, value)
        for key, pairs in series.items()
        for position, value in pairs
    ]
    df = create_dataframe(spark, rows, "key STRING, block INT, place INT, value DOUBLE")
    result_df = with_row_number(
        with_preceding_max(df, ["key"], "place", F.col("value"), "peak"),
        ["key"],
        "place",
        "number",
    )
    expected = [
        (key, position, max((value for _, value in pairs[:i]), default=None), i + 1)
        for key, pairs in series.items()
        for i, (position, _) in enumerate(pairs)
    ]
    assert_same_rows(
        result_df.select("key", "place", "peak", "number").collect(), expected
    )


def test_percentiles_match_numpy(either_path):
    rng = random.Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.uniform(-3, 6) for _ in range(701)],
        "tied": rng.choices([0.0, 0.0, 0.0, 8.25, 8.26], k=300),
        "pair": [-1000.0, 1000.0],
        "single": [4.0],
    }
    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p85": 0.85, "greatest": 1.0}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    counts_df = value_counts(
        create_dataframe(either_path, rows, "name STRING, amount DOUBLE"),
        ["name"],
        "amount",
    )
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(counts_df, ["name"], quantiles).collect(), expected
    )


def test_latest_rows_keeps_entire_row_including_nulls(spark):
    versions = [("a", 1, 9, 5.0), ("a", 2, 0, 6.0), ("a", 2, 1, None)]
    df = create_dataframe(
        spark, versions, "key STRING, day INT, hour INT, value DOUBLE"
    )
    assert_same_rows(
        latest_rows(df, ["key"], ["day", "hour"], rows=F.count("*")).collect(),
        [("a", 2, 1, None, 3)],
    )


def test_top_rows_treats_rounding_differences_as_ties(spark):
    rows = [("k", "b", 0.1 + 0.2), ("k", "a", 0.3), ("k", "c", 0.4), ("k", "d", 0.2)]
    ranked_df = top_rows(
        create_dataframe(spark, rows, "key STRING, name STRING, total DOUBLE"),
        ["key"],
        "total",
        "name",
        3,
    )
    assert_same_rows(
        ranked_df.select("rank_no", "name").collect(), [(1, "c"), (2, "a"), (3, "b")]
    )
