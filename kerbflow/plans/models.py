"""Models fitted on readings: emission prediction, noise imputation, outlier detection, forecasting and clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.numbers import finite
from kerbflow.operators.figures import (
    STATIONARY_SPEED,
    mean_aggregates,
    reading_count,
    window_start,
)
from kerbflow.operators.readings import usable
from kerbflow.operators.regression import fit_least_squares
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.operators.tracks import track_points, with_acceleration
from kerbflow.plans.zones import load_readings_and_landmarks, match_readings_to_zones
from kerbflow.sources.storage import checkpoint, write_table
from kerbflow.sources.tables import read_readings

# Leading fraction of the time range used for training; the rest is the test set.
TRAIN_FRACTION = 0.8

# Strength of shrinkage towards the prior, as a number of pseudo-observations.
_PRIOR_WEIGHT = 5
_MAX_CLUSTERING_ATTEMPTS = 5


def predict_co2(training: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``predicted_co2`` to points with ``speed`` and ``acceleration``; null if no model can be fitted.

    The model is a linear regression plus a lookup table of mean residuals per speed and acceleration
    bin (an engine map). The lookup captures fuel cut-off when coasting and the cost of
    accelerating at speed. Bins with few examples are shrunk towards the linear prediction.
    """
    linear_model = fit_least_squares(
        training, ["speed", "acceleration"], "co2", ridge=1e-3
    )
    if linear_model is None:
        return points.withColumn("predicted_co2", F.lit(None).cast("double"))
    bins = {
        "speed_cell": _clamped_bin(F.col("speed"), 0, 70),
        "acceleration_cell": _clamped_bin(F.col("acceleration") * 10, -50, 50),
    }
    correction = F.sum(F.col("co2") - linear_model.predict()) / (
        F.count("*") + _PRIOR_WEIGHT
    )
    residual_lookup = (
        training.withColumns(bins).groupBy(*bins).agg(correction.alias("correction"))
    )
    prediction = F.greatest(
        finite(linear_model.predict() + F.zeroifnull("correction")), F.lit(0.0)
    )
    # Safe to broadcast: binning limits the lookup table to 71 x 101 rows.
    joined = points.withColumns(bins).join(
        F.broadcast(residual_lookup), list(bins), "left"
    )
    return joined.select(*points.columns, prediction.alias("predicted_co2"))


def backtest_co2(readings: DataFrame) -> DataFrame:
    """Fit :func:`predict_co2` on the earlier readings and predict the later ones."""
    labelled_points = with_acceleration(track_points(readings, "speed")).filter(
        F.col("co2").isNotNull()
    )
    examples = write_table(
        labelled_points.select("vehicle_id", "sim_time", "speed", "acceleration", "co2")
    )
    is_training = F.col("sim_time") < _compute_training_cutoff(examples, "sim_time")
    return predict_co2(examples.filter(is_training), examples.filter(~is_training))


def co2_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict CO2 from speed and acceleration for the last 20% of the time range."""
    return backtest_co2(read_readings(spark, data_dir))


def impute_noise(readings: DataFrame) -> DataFrame:
    """Return readings with missing noise, imputed by linear regression on speed and CO2 (null if unavailable)."""
    training = (
        usable(readings, "speed", "co2", "noise")
        .select("reading_id", "speed", "co2", "noise")
        .distinct()
    )
    model = fit_least_squares(training, ["speed", "co2"], "noise")
    estimate = model.predict() if model else F.lit(None).cast("double")
    missing_noise = usable(readings).filter(F.col("noise").isNull())
    return missing_noise.select(
        "reading_id", "vehicle_id", "sim_time", estimate.alias("imputed_noise")
    ).distinct()


def noise_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing noise values with a model fitted on the complete readings."""
    return impute_noise(read_readings(spark, data_dir))


def find_excess_emitters(readings: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return vehicles whose NOx exceeds ``factor`` times the amount expected from a fleet-wide regression on CO2."""
    co2, nox = F.col("co2"), F.col("nox")
    vehicle_totals = checkpoint(
        usable(readings, "vehicle_id", "co2", "nox")
        .groupBy("vehicle_id")
        .agg(
            reading_count(),
            F.sum(nox).alias("total_nox"),
            F.sum(co2).alias("total_co2"),
            F.sum(co2 * nox).alias("products"),
            F.sum(co2 * co2).alias("squares"),
        )
    )
    (slope,) = vehicle_totals.agg(
        F.try_divide(F.sum("products"), F.sum("squares"))
    ).first()
    return (
        vehicle_totals.select(
            "vehicle_id",
            "reading_count",
            "total_nox",
            (F.col("total_co2") * slope).alias("expected_nox"),
        )
        .withColumn("excess_ratio", F.try_divide("total_nox", "expected_nox"))
        .filter((F.col("expected_nox") > 0) & (F.col("excess_ratio") > factor))
    )


def abnormal_emitters(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Return vehicles that emit far more NOx than the fleet does for the same CO2."""
    return find_excess_emitters(read_readings(spark, data_dir), factor)


def backtest_speed_forecast(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Forecast each zone's mean speed one window ahead, for the windows after the training period.

    The forecast is the zone's baseline speed plus a deviation. A regression pooled across all zones
    predicts that deviation from those of the previous window and of that window's last sixth.
    """
    closing_speed = F.when(
        F.pmod("sim_time", window_s) >= window_s * 5 / 6, F.col("speed")
    )
    windows = checkpoint(
        match_readings_to_zones(readings, zones, "sim_time", "speed")
        .groupBy(F.col("zone").alias("landmark"), window_start(window_s))
        .agg(
            *mean_aggregates(["speed"]),
            F.coalesce(F.avg(closing_speed), F.avg("speed")).alias("closing_speed")
        )
    )
    is_training = F.col("window_start") < _compute_training_cutoff(
        windows, "window_start"
    )

    baseline = F.col("usual_speed")
    previous_speed = F.col("previous.avg_speed")
    features = {
        "recent": previous_speed - baseline,
        "closing": F.col("previous.closing_speed") - baseline,
    }
    examples = _with_baseline_speed(
        _with_previous_window(windows, window_s), windows.filter(is_training)
    )
    examples = examples.withColumns(
        {**features, "change": F.col("avg_speed") - baseline}
    )

    model = fit_least_squares(
        examples.filter(is_training), list(features), "change", ridge=_PRIOR_WEIGHT
    )
    forecast = baseline + model.predict() if model else (baseline + previous_speed) / 2
    return examples.filter(~is_training).select(
        "landmark",
        "window_start",
        "avg_speed",
        previous_speed.alias("previous_avg_speed"),
        forecast.alias("forecast_speed"),
    )


def zone_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each landmark's mean speed one minute ahead for the last 20% of the time range."""
    return backtest_speed_forecast(*load_readings_and_landmarks(spark, data_dir))


def build_vehicle_features(readings: DataFrame) -> DataFrame:
    """Compute each vehicle's mean speed, CO2, NOx and noise, and its fraction of stationary readings."""
    metrics = ("speed", "co2", "nox", "noise")
    stopped_share = F.avg((F.col("speed") < STATIONARY_SPEED).cast("double")).alias(
        "stopped_share"
    )
    return (
        usable(readings, "vehicle_id", *metrics)
        .groupBy("vehicle_id")
        .agg(*mean_aggregates(metrics), stopped_share)
    )


def cluster_vehicles(features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Run k-means on the standardised features and add the cluster label as ``profile_no``.

    If a fit leaves a cluster empty or explains less than half of the variance, it is retried
    with another seed, and the best model is used.
    """
    features = checkpoint(features)
    feature_names = [name for name in features.columns if name != "vehicle_id"]
    row_count, means, stddevs = features.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_names)),
        F.array(*map(F.stddev_pop, feature_names)),
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_names, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return features.withColumn("profile_no", F.lit(0))

    feature_vectors = features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models_by_score = {}
    for seed in range(_MAX_CLUSTERING_ATTEMPTS):
        k_means = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + 2 * seed, maxIter=50, tol=0.01
        )
        model = k_means.setPredictionCol("profile_no").fit(feature_vectors)
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        models_by_score[empty_clusters, model.summary.trainingCost] = model
        if (
            not empty_clusters
            and model.summary.trainingCost <= row_count * len(scaled_features) / 2
        ):
            break
    return (
        models_by_score[min(models_by_score)]
        .transform(feature_vectors)
        .drop("features")
    )


def vehicle_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster vehicles into driving and emission profiles (five by default)."""
    return cluster_vehicles(
        build_vehicle_features(read_readings(spark, data_dir)), num_clusters
    )


def _with_previous_window(windows: DataFrame, window_s: int) -> DataFrame:
    """Add the landmark's immediately preceding window as ``previous``, dropping windows that have none."""
    previous = F.lag(F.struct("*")).over(
        Window.partitionBy("landmark").orderBy("window_start")
    )
    is_adjacent = F.col("previous.window_start") == F.col("window_start") - window_s
    return windows.withColumn("previous", previous).filter(is_adjacent)


def _with_baseline_speed(windows: DataFrame, training: DataFrame) -> DataFrame:
    """Add each landmark's mean training speed, shrunk towards the global mean by one pseudo-observation."""
    global_mean = F.lit(training.agg(F.avg("avg_speed")).first()[0])
    shrunk_mean = (F.sum("avg_speed") + global_mean) / (F.count("*") + 1)
    joined = windows.join(
        training.groupBy("landmark").agg(shrunk_mean.alias("usual_speed")),
        "landmark",
        "left",
    )
    return joined.withColumn(
        "usual_speed", F.coalesce("usual_speed", global_mean, "previous.avg_speed")
    )


def _compute_training_cutoff(df: DataFrame, time_column: str) -> float:
    """Return the time at which the training period ends."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    return (
        0.0 if min_time is None else min_time + TRAIN_FRACTION * (max_time - min_time)
    )


def _clamped_bin(value: Column, min_bin: int, max_bin: int) -> Column:
    return F.greatest(F.least(F.floor(value), F.lit(max_bin)), F.lit(min_bin))
