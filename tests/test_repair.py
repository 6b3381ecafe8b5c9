"""Tests for the cost and edge-case handling of history repair. All readings are synthetic."""

import math

from kerbflow.operators import neighbours, tracks
from kerbflow.operators.joins import LookupTable
from kerbflow.plans import repair
from kerbflow.plans.repair import SET_ASIDE_FOLDER, match_lanes, track_repair
from kerbflow.settings import MIN_HOT_ROWS
from tests.builders import make_reading, make_readings_df, write_tables
from tests.comparison import assert_same_rows
from tests.sessions import LARGE_SCALE_CONF, create_session


def test_neighbour_search_summarises_only_remaining_candidates(
    either_path, monkeypatch
):
    row_counts = []
    original_summaries = neighbours._summaries
    monkeypatch.setattr(
        neighbours,
        "_summaries",
        lambda df, *keys: row_counts.append(df.count())
        or original_summaries(df, *keys),
    )
    lane_readings = [
        make_reading(0, "a", latitude=step * 1e-6, longitude=0, lane=f"l{step}")
        for step in range(10_000)
    ]
    missing_lane = make_reading(1, "b", latitude=0.005, longitude=1e-5, lane=None)
    matched_df = match_lanes(
        make_readings_df(either_path, [missing_lane, *lane_readings])
    )
    assert_same_rows(matched_df.collect(), [(0, "b", 1, "l5000", 1.112)])
    assert row_counts[-1] < row_counts[0] < len(lane_readings) / 10


def test_lookup_table_can_lower_but_not_raise_broadcast_limit(spark):
    assert LookupTable(spark.range(100), limit_bytes=10**6).is_broadcast
    assert not LookupTable(spark.range(100), limit_bytes=100).is_broadcast
    assert not LookupTable(
        create_session(spark, LARGE_SCALE_CONF).range(100), limit_bytes=10**6
    ).is_broadcast


def test_match_lanes_handles_nulls_duplicates_and_empty_inputs(either_path):
    missing_lane = [make_reading(None, None, lane=None, reading_id=-1)] * 2
    known_lane = [make_reading(math.nan, None, lane=lane) for lane in ("b", "", "b")]
    invalid_position = [
        make_reading(0, "a", lane=lane, latitude=lat)
        for lane in (None, "a")
        for lat in (None, math.nan, 91)
    ]
    for rows, expected in (
        (missing_lane + known_lane + invalid_position, [(-1, None, None, "", 0)]),
        (missing_lane + invalid_position, [(-1, None, None, None, None)]),
        (known_lane, []),
        ([], []),
    ):
        assert_same_rows(
            match_lanes(make_readings_df(either_path, rows)).collect(), expected
        )


def test_repair_scans_unskewed_tracks_only_twice(spark, monkeypatch):
    readings_df = make_readings_df(
        spark, [make_reading(0, "a"), make_reading(2, "a"), make_reading(0, None)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        repair,
        "read_readings",
        lambda *_: readings_df.mapInArrow(count_rows, readings_df.schema),
    )
    assert track_repair(spark, "unused").count() == 3
    assert rows_read.value == 2 * readings_df.count()


def test_repair_splits_hot_vehicle_into_blocks_despite_many_invalid_readings(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    original_store = tracks.stored_in_blocks
    monkeypatch.setattr(
        tracks,
        "stored_in_blocks",
        lambda df, order: captured_dfs.append(df) or original_store(df, order),
    )
    rows = [make_reading(time, "hot") for time in range(3000)] + [
        make_reading(0, f"v{i}") for i in range(3000)
    ]
    rows += [make_reading(None, "untimed")] * 20_000
    data_dir = write_tables(
        tmp_path, readings=[row | {"reading_id": i} for i, row in enumerate(rows)]
    )
    assert (
        track_repair(create_session(spark, {MIN_HOT_ROWS.key: 1000}), data_dir).count()
        == 6000
    )
    assert [
        {row.vehicle_id for row in hot_df.collect()} for hot_df in captured_dfs
    ] == [{"hot"}]


def test_repair_quarantines_exactly_the_invalid_rows(either_path, tmp_path):
    invalid_cases = [
        (make_reading(0, None), "no_vehicle"),
        (make_reading(None, "a"), "no_time"),
        (make_reading(math.nan, "a"), "no_time"),
        (make_reading(0, "a", latitude=None), "no_position"),
        (make_reading(0, "a", longitude=math.inf), "no_position"),
        (make_reading(0, "a", longitude=181), "out_of_range"),
    ]
    rows = [row for row, _ in invalid_cases] + [
        make_reading(0, f"v{i}", lane=None) for i in range(1000)
    ]
    duplicated_rows = [row | {"reading_id": i} for i, row in enumerate(rows)] * 2
    reasons = [(i, reason) for i, (_, reason) in enumerate(invalid_cases)] * 2
    for readings, expected_count, expected_reasons in (
        (duplicated_rows, 1000, reasons),
        ([], 0, []),
    ):
        data_dir = write_tables(tmp_path, readings=readings)
        assert (
            track_repair(either_path, data_dir, f"{tmp_path}/tracks").count()
            == expected_count
        )
        quarantined_df = either_path.read.parquet(
            f"{tmp_path}/tracks/{SET_ASIDE_FOLDER}"
        )
        assert_same_rows(
            quarantined_df.select("reading_id", "reason").collect(), expected_reasons
        )
