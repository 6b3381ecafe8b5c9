"""Tests that compare fitted models with NumPy references and evaluate them on held-out data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans import models
from kerbflow.plans.proposals import landmark_proposals, propose_landmarks
from kerbflow.plans.shared_sql import (
    CLEAN_CTE,
    LANDMARK_MATCHES_CTE,
    coordinates_in_range,
    track,
    window,
)
from kerbflow.plans.zones import load_readings_and_landmarks
from tests.brute_force import great_circle_distance_m
from tests.builders import SQUARE, make_reading, make_readings_df, make_zones_df
from tests.comparison import assert_same_rows, query_duckdb

CO2_EXAMPLES_SQL = f"""
WITH {CLEAN_CTE}, {track("speed")}
SELECT vehicle_id, sim_time, speed, (speed - before.speed) / gap, co2,
       sim_time < min(sim_time) OVER () + 0.8e0 * (max(sim_time) OVER () - min(sim_time) OVER ())
FROM track WHERE gap <= 2 AND co2 IS NOT NULL
"""


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def root_mean_squared_error(predicted, actual) -> float:
    return math.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2))


def fit_least_squares(rows):
    """Fit a linear model to rows of two features and a target, and return its prediction function."""
    data = np.array(rows)
    a, b, intercept = np.linalg.lstsq(
        np.column_stack([data[:, :2], np.ones(len(data))]), data[:, 2]
    )[0]
    return lambda x1, x2: a * x1 + b * x2 + intercept


def test_co2_model_predicts_held_out_examples_and_beats_linear_baseline(
    spark, data_dir
):
    examples = query_duckdb(CO2_EXAMPLES_SQL, data_dir)
    training_rows = [row[2:5] for row in examples if row[5]]
    rows = models.co2_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows], [row[:5] for row in examples if not row[5]]
    )
    speed, acceleration, co2, predicted = np.array([row[2:] for row in rows]).T
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if len(training_rows) >= 10_000:
        assert root_mean_squared_error(predicted, co2) < 0.95 * root_mean_squared_error(
            fit_least_squares(training_rows)(speed, acceleration), co2
        )


def test_co2_is_not_predicted_without_training_examples(spark):
    rows = models.backtest_co2(
        make_readings_df(spark, [make_reading(0, "a"), make_reading(1, "a")])
    ).collect()
    assert_same_rows(rows, [("a", 1, 10, 0, 2500, None)])


def test_imputed_noise_matches_least_squares_prediction(spark, data_dir):
    sql = f"WITH {CLEAN_CTE} SELECT DISTINCT reading_id, vehicle_id, sim_time, speed, co2, noise FROM clean"
    rows = query_duckdb(sql, data_dir)
    predict = fit_least_squares([row[3:] for row in rows if None not in row[3:]])
    expected = [
        (*row[:3], None if None in row[3:5] else predict(*row[3:5]))
        for row in rows
        if row[5] is None
    ]
    assert_same_rows(models.noise_imputation(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "co2_at",
    [lambda speed: 2500.1, lambda speed: 0.3 * speed + 7],
    ids=["constant", "collinear"],
)
def test_noise_is_not_imputed_from_rank_deficient_fit(spark, co2_at):
    rows = [
        make_reading(0, "a", speed=speed, co2=co2_at(speed), noise=speed**2)
        for speed in (0.1, 2.3, 5.9, 7.7)
    ]
    imputed = models.impute_noise(
        make_readings_df(spark, [*rows, make_reading(1, "b", noise=math.nan)])
    )
    assert_same_rows(imputed.collect(), [(4, "b", 1, None)])


def test_speed_forecast_covers_held_out_windows_and_beats_persistence_baseline(
    spark, data_dir
):
    sql = f"""
    WITH {LANDMARK_MATCHES_CTE},
    minutes AS (
        SELECT landmark, {window(60)} AS start, avg(speed) AS mean
        FROM matched WHERE sim_time IS NOT NULL AND speed IS NOT NULL GROUP BY ALL)
    SELECT landmark, later.start, later.mean, earlier.mean FROM minutes later JOIN minutes earlier USING (landmark)
    WHERE later.start = earlier.start + 60
      AND later.start >= (SELECT min(start) + 0.8e0 * (max(start) - min(start)) FROM minutes)"""
    rows = models.zone_speed_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], query_duckdb(sql, data_dir))
    actual, previous, forecast = np.array([row[2:] for row in rows]).T
    assert np.all(np.isfinite(forecast))
    if len(rows) >= 100:
        assert root_mean_squared_error(
            forecast, actual
        ) < 0.95 * root_mean_squared_error(previous, actual)


def test_speed_forecast_has_no_leakage_from_target_window(spark, sample_dir):
    readings, zones = load_readings_and_landmarks(spark, sample_dir)
    baseline_df = models.backtest_speed_forecast(readings, zones)
    start = baseline_df.agg(F.min("window_start")).first()[0]
    perturbed_readings = readings.withColumn(
        "speed", F.expr(f"if(sim_time >= {start}, speed + 50, speed)")
    )
    forecasts = (baseline_df, models.backtest_speed_forecast(perturbed_readings, zones))
    first_windows = (df.where(f"window_start = {start}") for df in forecasts)
    assert_same_rows(
        *(df.select("landmark", "forecast_speed").collect() for df in first_windows)
    )


def test_speed_forecast_is_produced_without_training_pairs(spark):
    readings = make_readings_df(
        spark, [make_reading(time, "a") for time in (0, 6000, 6060)]
    )
    rows = models.backtest_speed_forecast(
        readings, ZoneIndex(make_zones_df(spark, SQUARE))
    ).collect()
    assert_same_rows(rows, [("Square", 6060, 10, 10, 10)])


def test_vehicle_clusters_are_compact(spark, data_dir):
    sql = f"""WITH {CLEAN_CTE} SELECT vehicle_id, avg(speed), avg(co2), avg(nox), avg(noise), avg((speed < 0.1e0)::INT)
              FROM clean WHERE vehicle_id IS NOT NULL AND speed + co2 + nox + noise IS NOT NULL GROUP BY ALL"""
    rows = models.vehicle_profile_clusters(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in rows], query_duckdb(sql, data_dir))
    features = np.array([row[1:6] for row in rows])
    labels = np.array([row.profile_no for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(scaled).groupby(labels).mean().to_numpy()
    squared_distances = ((scaled[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert set(labels) == set(range(5))
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= (scaled**2).sum() / 2
    )


@pytest.mark.parametrize(
    "speeds, used",
    [([], 0), ([3, 3], 1), ([3, 4, 4], 2), ([1] * 40 + [1.001, 1.002, 9, 30], 5)],
)
def test_small_inputs_get_one_cluster_per_distinct_feature_vector(spark, speeds, used):
    readings = make_readings_df(
        spark,
        [
            make_reading(0, f"car {index}", speed=speed)
            for index, speed in enumerate(speeds)
        ],
    )
    labels = [
        row.profile_no
        for row in models.cluster_vehicles(
            models.build_vehicle_features(readings)
        ).collect()
    ]
    assert len(labels) == len(speeds) and set(labels) == set(range(used))


def test_proposal_coverage_is_exact_and_no_worse_than_densest_cells(spark, data_dir):
    sql = f"""WITH {CLEAN_CTE} SELECT latitude, longitude, count(*)
              FROM clean WHERE speed < 0.1e0 AND {coordinates_in_range()} GROUP BY ALL"""
    proposals = landmark_proposals(spark, data_dir).collect()
    covered_counts = Counter()
    cell_counts = Counter()
    for lat, lon, count in query_duckdb(sql, data_dir):
        cell_counts[math.floor(lon * 1000), math.floor(lat * 1000)] += count
        distances = [
            (
                round(great_circle_distance_m(lat, lon, row.lat, row.lon), 7),
                row.proposal_no,
            )
            for row in proposals
        ]
        distance, proposal_no = min(distances)
        covered_counts[proposal_no] += count * (distance <= 200)
    assert [row.proposal_no for row in proposals] == list(range(1, 17))
    assert {row.proposal_no: row.covered_count for row in proposals} == +covered_counts
    assert covered_counts.total() >= sum(
        count for _, count in cell_counts.most_common(16)
    )


def test_proposals_fall_back_to_densest_cells_when_greedy_covers_less(spark):
    """A greedy circle between the two cells covers both inner points, so a second covers only one outer point."""
    counts_by_longitude = {0.0001: 9, 0.00099: 11, 0.00401: 11, 0.0049: 9}
    longitudes = [
        longitude
        for longitude, count in counts_by_longitude.items()
        for _ in range(count)
    ]
    rows = [
        make_reading(0, "a", speed=0, latitude=10.0005, longitude=longitude)
        for longitude in longitudes
    ]
    assert [
        row.covered_count
        for row in propose_landmarks(make_readings_df(spark, rows), count=2).collect()
    ] == [20, 20]


def test_no_landmarks_are_proposed_without_valid_stationary_readings(spark):
    assert (
        propose_landmarks(
            make_readings_df(
                spark,
                [make_reading(0, "a"), make_reading(0, "b", speed=0, latitude=91)],
            )
        ).count()
        == 0
    )
