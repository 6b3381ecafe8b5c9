"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pyarrow.parquet as pq
import pytest

from kerbflow.operators import joins
from kerbflow.operators.readings import deduplicate_readings
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.telemetry import decode_readings
from kerbflow.plans import geofences, topic_reports, trace_reports, vehicles, zones
from kerbflow.settings import BROADCAST_LIMIT_BYTES
from kerbflow.sources.storage import checkpoint
from kerbflow.sources.tables import (
    read_geofences,
    read_landmarks,
    read_readings,
    read_telemetry,
    read_raw_table,
)
from tests.builders import make_arrow_table
from tests.comparison import assert_same_rows
from tests.sessions import AQE_DISABLED_CONF, create_session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def spark(spark):
    return create_session(
        spark, AQE_DISABLED_CONF | {"spark.sql.maxMetadataStringLength": 2000}
    )


def test_zone_metrics_use_one_pruned_scan_and_broadcast_hash_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        zones.analyse_zones(
            *zones.load_readings_and_landmarks(spark, sample_dir), attributes="noise"
        )
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "sim_time",
        "vehicle_id",
        "longitude",
        "latitude",
        "noise",
    ]
    assert "BroadcastHashJoin" in plan and not re.search(
        "NestedLoop|Cartesian|Python|collect_", plan
    )


def test_zone_table_over_size_limit_is_not_broadcast(spark, sample_dir, plan_of):
    session = create_session(spark, {BROADCAST_LIMIT_BYTES.key: 1000})
    index = ZoneIndex(read_geofences(session, sample_dir))
    for join_zones in (index.matches, index.nearest):
        assert "Broadcast" not in plan_of(
            join_zones(read_readings(session, sample_dir))
        )


def test_nearest_zone_lookup_avoids_shuffle_for_small_zone_table(
    spark, sample_dir, plan_of
):
    readings, landmarks = zones.load_readings_and_landmarks(spark, sample_dir)
    assert "hashpartitioning" not in plan_of(landmarks.nearest(readings))


def test_micro_batch_does_not_shuffle_zone_table_over_broadcast_limit(
    spark, large_sample_dir, plan_of, monkeypatch
):
    session = create_session(
        spark, AQE_DISABLED_CONF | {BROADCAST_LIMIT_BYTES.key: 100_000}
    )
    index = ZoneIndex(read_geofences(session, large_sample_dir))
    batch = read_readings(session, large_sample_dir)
    batch = checkpoint(batch.limit(50))
    captured_dfs = []
    original_checkpoint = joins.measured_checkpoint
    monkeypatch.setattr(
        joins,
        "measured_checkpoint",
        lambda df, **sums: captured_dfs.append(df) or original_checkpoint(df, **sums),
    )
    matched = index.around(batch).matches(batch)
    assert "SortMergeJoin" in plan_of(index.matches(batch))
    assert "hashpartitioning" not in plan_of(captured_dfs[-1]) + plan_of(matched)
    assert_same_rows(matched.collect(), index.matches(batch).collect())


def test_index_pruned_to_micro_batch_returns_same_zones_as_full_index(
    spark, large_sample_dir, plan_of
):
    session = create_session(
        spark, AQE_DISABLED_CONF | {BROADCAST_LIMIT_BYTES.key: 100_000}
    )
    index = ZoneIndex(read_geofences(session, large_sample_dir))
    batch = checkpoint(read_readings(session, large_sample_dir).limit(50))
    pruned_df, full_df = (
        zone_index.holding(batch).select("reading_id", "zones")
        for zone_index in (index.around(batch), index)
    )
    assert "hashpartitioning" in plan_of(full_df) and "hashpartitioning" not in plan_of(
        pruned_df
    )
    actual = sorted(pruned_df.collect())
    assert actual == sorted(full_df.collect()) and any(row.zones for row in actual)


def test_radius_extract_pushes_down_bounding_box_filter(spark, sample_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(zones.radius_extract(spark, sample_dir))
    )
    assert (
        "GreaterThanOrEqual(latitude,46.31" in pushed_filters
        and "LessThanOrEqual(longitude,-31.24" in pushed_filters
    )


@pytest.mark.parametrize("row_groups, shuffled", [(1, True), (1000, False)])
def test_messages_are_repartitioned_for_parsing_only_if_file_is_unsplittable(
    spark, tmp_path, plan_of, row_groups, shuffled
):
    cores = spark.sparkContext.defaultParallelism
    messages = make_arrow_table(
        "result_messages", [(offset, "x" * 4096 * cores) for offset in range(1000)]
    )
    write_options = {"compression": "none", "use_dictionary": False}
    pq.write_table(
        messages,
        tmp_path / "result_messages.parquet",
        row_group_size=1000 // row_groups,
        **write_options,
    )
    assert (
        "Exchange" in plan_of(read_raw_table(spark, str(tmp_path), "result_messages"))
    ) == (shuffled and cores > 1)


def test_readings_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(deduplicate_readings(read_readings(spark, sample_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_filters_do_not_duplicate_parsing(spark, sample_dir, plan_of):
    matched = ZoneIndex(read_landmarks(spark, sample_dir)).matches(
        decode_readings(read_telemetry(spark, sample_dir))
    )
    assert sum("from_json" in line for line in plan_of(matched).splitlines()) == 1
    positions = trace_reports.typed_positions(spark, sample_dir)
    assert sum("from_xml" in line for line in plan_of(positions).splitlines()) == 1


@pytest.mark.parametrize(
    "report",
    [
        vehicles.position_jumps,
        vehicles.vehicle_trips,
        vehicles.zone_visits,
        vehicles.idling_episodes,
    ],
)
def test_unskewed_tracks_are_scanned_and_shuffled_once(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 1)


@pytest.mark.parametrize(
    "report",
    [
        zones.radius_sweep,
        zones.zone_long_windows,
        geofences.geofence_analytics,
        geofences.geofence_exclusive_totals,
        vehicles.zone_visits,
        topic_reports.valid_telemetry,
        trace_reports.ingest_reconciliation,
    ],
)
def test_codegen_methods_stay_within_jit_size_limit(
    spark, awkward_dir, plan_of, report
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(report(spark, awkward_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) <= 8000
