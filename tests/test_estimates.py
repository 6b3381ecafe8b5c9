"""Test that sketches and samples stay within their stated error bounds of the exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from kerbflow.operators.figures import aggregate_by_window
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.geofences import geofence_vehicles_approx
from kerbflow.plans.geofences_sql import GEOFENCE_MATCHES_CTE
from kerbflow.plans.partials import (
    merge_sketches,
    vehicle_sketch_rollup,
    build_vehicle_sketches,
)
from kerbflow.plans.shared_sql import DECODED_CTE, LANDMARK_MATCHES_CTE, window
from kerbflow.plans.vehicles import sample_vehicles, vehicle_sample
from kerbflow.plans.zone_emissions import zone_quantiles_approx
from kerbflow.plans.zones import zone_count_errors
from kerbflow.schemas import METRICS
from kerbflow.streaming.busiest_lanes import busiest_lanes_approx
from kerbflow.streaming.zone_job import zone_stream_estimated
from kerbflow.streaming.zone_job_sql import LANDMARK_MINUTES
from tests.builders import SQUARE, make_zones_df
from tests.comparison import assert_same_rows, query_duckdb


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(df, exact_rows, p95_tolerance: tuple, max_tolerance: tuple):
    """Assert that ``vehicle_count`` is within tolerance and all other columns match the exact rows.

    Each tolerance is an (absolute, relative) pair, and the larger bound applies. At least 95% of rows
    must be within ``p95_tolerance``, and all rows within ``max_tolerance``.
    """
    count_idx = df.columns.index("vehicle_count")
    estimated, exact = (
        sorted(rows, key=lambda row: row[:count_idx])
        for rows in (df.collect(), exact_rows)
    )
    assert_same_rows(
        *(
            [row[:count_idx] + row[count_idx + 1 :] for row in rows]
            for rows in (estimated, exact)
        )
    )
    exact_counts = np.array([row[count_idx] for row in exact])
    errors = np.abs(np.array([row[count_idx] for row in estimated]) - exact_counts)
    assert (
        np.mean(errors <= np.maximum(p95_tolerance[0], p95_tolerance[1] * exact_counts))
        >= 0.95
    )
    assert np.all(
        errors <= np.maximum(max_tolerance[0], max_tolerance[1] * exact_counts)
    )


def make_fleet_readings(spark, num_vehicles: int):
    """Create two readings per vehicle, one minute apart, all located at ``SQUARE``."""
    columns = [
        f"string(id % {num_vehicles}) AS vehicle_id",
        f"double(id div {num_vehicles} * 60) AS sim_time",
    ]
    return spark.range(2 * num_vehicles).selectExpr(
        *columns, "40.758D AS latitude", "-73.9855D AS longitude"
    )


def test_streaming_estimates_are_within_tolerance(spark, data_dir):
    exact = query_duckdb(LANDMARK_MINUTES, data_dir)
    assert_estimates(zone_stream_estimated(spark, data_dir), exact, (2, 0.15), (4, 0.3))


def test_zone_count_errors_compares_estimated_and_exact_counts(spark, data_dir):
    sql = f"""WITH {LANDMARK_MATCHES_CTE} SELECT {window(60)}, landmark, count(DISTINCT vehicle_id), count(DISTINCT vehicle_id)
              FROM matched WHERE sim_time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY ALL"""
    counts_df = zone_count_errors(spark, data_dir)
    assert_estimates(
        counts_df.drop("count_error"), query_duckdb(sql, data_dir), (2, 0.15), (4, 0.3)
    )
    assert counts_df.filter("count_error <> vehicle_count - exact_count").isEmpty()


def test_geofence_vehicle_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {GEOFENCE_MATCHES_CTE} SELECT {window(900)}, geofence, count(*), count(DISTINCT vehicle_id)
              FROM fenced WHERE sim_time IS NOT NULL GROUP BY ALL"""
    assert_estimates(
        geofence_vehicles_approx(spark, data_dir),
        query_duckdb(sql, data_dir),
        (2, 0.15),
        (6, 0.35),
    )


def test_merged_sketch_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {LANDMARK_MATCHES_CTE}
              SELECT span, {window("span")}, landmark, count(DISTINCT {window(60)}), count(DISTINCT vehicle_id)
              FROM matched, (VALUES (300), (900), (3600)) spans(span)
              WHERE sim_time IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY ALL"""
    assert_estimates(
        vehicle_sketch_rollup(spark, data_dir),
        query_duckdb(sql, data_dir),
        (2, 0.1),
        (4, 0.2),
    )


def test_high_cardinality_sketches_are_compact_and_ignore_order_and_duplicates(spark):
    zone_index = ZoneIndex(make_zones_df(spark, SQUARE))
    estimates = set()
    for readings_df in (
        make_fleet_readings(spark, 60_000),
        make_fleet_readings(spark, 60_000)
        .union(make_fleet_readings(spark, 9_000))
        .repartition(5),
    ):
        sketches_df = build_vehicle_sketches(readings_df, zone_index)
        assert max(len(row.sketch) for row in sketches_df.collect()) < 70_000
        approx_count = (
            aggregate_by_window(readings_df, [], metrics=(), exact=False)
            .first()
            .vehicle_count
        )
        estimates.add(
            (merge_sketches(sketches_df, [300]).first().vehicle_count, approx_count)
        )
    assert len(estimates) == 1 and estimates.pop() == (
        pytest.approx(60_000, rel=0.05),
        pytest.approx(60_000, rel=0.15),
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values_by_key = defaultdict(list)
    sql = f"WITH {LANDMARK_MATCHES_CTE} SELECT landmark, {', '.join(METRICS)} FROM matched"
    for landmark, *measurements in query_duckdb(sql, data_dir):
        for metric, value in zip(METRICS, measurements):
            if value is not None:
                values_by_key[landmark, metric].append(value)
    rows = zone_quantiles_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in values_by_key.items()],
    )
    for landmark, metric, count, *estimates in rows:
        values = np.array(values_by_key[landmark, metric])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_busiest_lanes_finds_heavy_hitters_within_error_bound(spark, data_dir):
    sql = f"WITH {DECODED_CTE} SELECT lane, count(*) FROM decoded WHERE json_type(doc, 'lane') = 'VARCHAR' GROUP BY ALL"
    exact = dict(query_duckdb(sql, data_dir))
    estimated = dict(busiest_lanes_approx(spark, data_dir).collect())
    error_bound = sum(exact.values()) / 1000
    assert {lane for lane, count in exact.items() if count >= 2 * error_bound} <= set(
        estimated
    )
    assert all(
        exact[lane] >= error_bound >= abs(exact[lane] - count)
        for lane, count in estimated.items()
    )


def test_sample_keeps_all_readings_of_sampled_vehicles(spark, data_dir, tmp_path):
    sql = """SELECT vehicle_id, count(*), min(reading_id), max(reading_id)
             FROM readings WHERE vehicle_id NOT NULL GROUP BY ALL"""
    vehicles = query_duckdb(sql, data_dir)
    sampled = vehicle_sample(spark, data_dir, f"{tmp_path}/sample").collect()
    assert set(map(tuple, sampled)) <= set(vehicles)
    assert abs(len(sampled) - 0.1 * len(vehicles)) <= 1.5 * math.sqrt(len(vehicles)) + 1
    assert spark.read.parquet(f"{tmp_path}/sample").count() == sum(
        row.reading_count for row in sampled
    )


def test_sampling_depends_only_on_vehicle_id_and_seed(spark):
    def get_sampled_ids(num_vehicles, seed):
        return {
            int(row.vehicle_id)
            for row in sample_vehicles(
                make_fleet_readings(spark, num_vehicles), 0.1, seed
            ).collect()
        }

    assert (
        get_sampled_ids(500, seed=1)
        == {
            vehicle_id
            for vehicle_id in get_sampled_ids(2000, seed=1)
            if vehicle_id < 500
        }
        != get_sampled_ids(500, seed=2)
    )
