"""Emission and noise statistics per zone: shares, weighted means, top emitters, spikes and quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.figures import (
    merged_means,
    merged_sums,
    partial_sums,
    reading_count,
    window_start,
)
from kerbflow.operators.ranking import exact_percentiles, top_rows, value_counts
from kerbflow.operators.readings import usable
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.zones import load_readings_and_landmarks, match_readings_to_zones
from kerbflow.schemas import COORDINATES, METRICS, POLLUTANTS
from kerbflow.sources.storage import checkpoint

_NOISE_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def compute_emission_shares(readings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Compute the total, city-wide share and ratio of the mean to the out-of-zone mean per zone and pollutant."""
    labelled = zones.holding(usable(readings, *COORDINATES)).select(
        "*", F.posexplode_outer("zones")
    )
    # Only a reading's first exploded row counts towards the city totals, to avoid double counting.
    is_first_row = (F.zeroifnull("pos") == 0).alias("for_city")
    partials = checkpoint(
        labelled.groupBy(F.col("col").alias("zone"), is_first_row).agg(
            *partial_sums(POLLUTANTS)
        )
    )

    def build_outside_mean(name: str) -> Column:
        return F.max(
            F.when(F.col("zone").isNull(), F.try_divide(f"sum_{name}", f"count_{name}"))
        )

    city_stats = (
        partials.filter("for_city")
        .agg(
            *(F.sum(f"sum_{name}").alias(f"total_{name}") for name in POLLUTANTS),
            *(build_outside_mean(name).alias(f"outside_{name}") for name in POLLUTANTS),
        )
        .first()
    )

    def build_share_struct(name: str) -> Column:
        total = F.zeroifnull(f"sum_{name}")
        count = F.zeroifnull(f"count_{name}")
        return F.struct(
            F.lit(name).alias("pollutant"),
            count.alias("value_count"),
            total.alias("total"),
            F.try_divide(total, F.lit(city_stats[f"total_{name}"])).alias("city_share"),
            F.try_divide(
                F.try_divide(total, count), F.lit(city_stats[f"outside_{name}"])
            ).alias("outside_ratio"),
        )

    zone_sums = partials.groupBy("zone").agg(*merged_sums(POLLUTANTS))
    all_zones = zones.catalogue.join(zone_sums, "zone", "left")
    return all_zones.select(
        F.col("zone").alias("landmark"),
        F.inline(F.array(*map(build_share_struct, POLLUTANTS))),
    )


def zone_emission_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pollutant per landmark as a share of the city total and relative to traffic outside all zones."""
    return compute_emission_shares(*load_readings_and_landmarks(spark, data_dir))


def compute_vehicle_weighted_means(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Compute two sets of means per window and zone: one weighting readings equally, the other vehicles."""
    metrics = ("speed", "co2", "noise")
    vehicle_means = {
        name: F.try_divide(f"sum_{name}", f"count_{name}") for name in metrics
    }
    return (
        match_readings_to_zones(readings, zones, "sim_time", "vehicle_id")
        .groupBy(window_start(window_s), F.col("zone").alias("landmark"), "vehicle_id")
        .agg(*partial_sums(metrics))
        .groupBy("window_start", "landmark")
        .agg(
            F.count("*").alias("vehicle_count"),
            *merged_means(metrics),
            *(
                F.avg(mean).alias(f"vehicle_avg_{name}")
                for name, mean in vehicle_means.items()
            ),
        )
    )


def zone_vehicle_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landmark means with vehicles weighted equally, so stationary vehicles do not dominate."""
    return compute_vehicle_weighted_means(*load_readings_and_landmarks(spark, data_dir))


def compute_noise_levels(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 900
) -> DataFrame:
    """Compute noise level statistics per window and zone. Decibels are converted to energy before averaging."""
    keys = ["window_start", "landmark"]
    matched = match_readings_to_zones(readings, zones, "sim_time", "noise")
    noise_readings = matched.select(
        window_start(window_s), F.col("zone").alias("landmark"), "noise"
    )
    counts = value_counts(noise_readings, keys, "noise")
    mean_energy = F.sum(F.col("weight") * F.pow(10, F.col("value") / 10)) / F.sum(
        "weight"
    )
    levels = counts.groupBy(keys).agg(
        F.sum("weight").alias("reading_count"),
        (10 * F.log10(mean_energy)).alias("energy_mean"),
        F.max("value").alias("max_noise"),
    )
    percentiles = exact_percentiles(counts, keys, _NOISE_PERCENTILES)
    return levels.join(percentiles, keys).select(
        *keys, "reading_count", "energy_mean", *_NOISE_PERCENTILES, "max_noise"
    )


def zone_noise_levels(
    spark: SparkSession, data_dir: str, window_s: int = 900
) -> DataFrame:
    """Report energy-averaged, background, median and peak noise per landmark and window (15 minutes by default)."""
    return compute_noise_levels(*load_readings_and_landmarks(spark, data_dir), window_s)


def find_top_emitters(
    readings: DataFrame, zones: ZoneIndex, count: int = 10
) -> DataFrame:
    """Return the top ``count`` vehicles by total CO2 in each zone, with their share of the zone total."""
    vehicle_totals = checkpoint(
        match_readings_to_zones(readings, zones, "vehicle_id", "co2")
        .groupBy(F.col("zone").alias("landmark"), "vehicle_id")
        .agg(F.sum("co2").alias("total_co2"), reading_count())
    )
    zone_totals = vehicle_totals.groupBy("landmark").agg(
        F.sum("total_co2").alias("landmark_co2")
    )
    ranked = top_rows(
        vehicle_totals, ["landmark"], "total_co2", "vehicle_id", count
    ).join(zone_totals, "landmark")
    share = F.try_divide("total_co2", "landmark_co2").alias("landmark_share")
    return ranked.select(
        "landmark", "rank_no", "vehicle_id", "total_co2", "reading_count", share
    )


def zone_top_emitters(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Report the top CO2-emitting vehicles at each landmark (10 by default)."""
    return find_top_emitters(*load_readings_and_landmarks(spark, data_dir), count)


def detect_emission_spikes(
    readings: DataFrame,
    zones: ZoneIndex,
    baseline_minutes: int = 10,
    factor: float = 1.5,
) -> DataFrame:
    """Return the minutes in which a pollutant's zone mean exceeds ``factor`` times its trailing baseline mean."""
    baseline = (
        Window.partitionBy("landmark")
        .orderBy("window_start")
        .rangeBetween(-60 * baseline_minutes, -1)
    )

    def build_level_struct(name: str) -> Column:
        total = F.col(f"sum_{name}")
        count = F.col(f"count_{name}")
        return F.struct(
            F.lit(name).alias("pollutant"),
            F.try_divide(total, count).alias("window_mean"),
            F.try_divide(
                F.sum(total).over(baseline), F.sum(count).over(baseline)
            ).alias("baseline_mean"),
        )

    return (
        match_readings_to_zones(readings, zones, "sim_time")
        .groupBy(F.col("zone").alias("landmark"), window_start(60))
        .agg(*partial_sums(POLLUTANTS))
        .withColumn("levels", F.array(*map(build_level_struct, POLLUTANTS)))
        .select("landmark", "window_start", F.inline("levels"))
        .withColumn("spike_ratio", F.try_divide("window_mean", "baseline_mean"))
        .filter((F.col("baseline_mean") > 0) & (F.round("spike_ratio", 9) > factor))
    )


def zone_emission_spikes(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Report the minutes in which a pollutant at a landmark spikes above its trailing baseline."""
    return detect_emission_spikes(
        *load_readings_and_landmarks(spark, data_dir), factor=factor
    )


def estimate_quantiles(readings: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Estimate the median and upper percentiles per zone and metric using a bounded-size, mergeable sketch."""

    def build_quantile_struct(metric: str) -> Column:
        estimates = F.percentile_approx(
            metric, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantiles = (
            F.get(estimates, index).alias(name) for index, name in enumerate(_QUANTILES)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("value_count"),
            *quantiles,
        )

    return (
        match_readings_to_zones(readings, zones)
        .groupBy(F.col("zone").alias("landmark"))
        .agg(F.array(*map(build_quantile_struct, METRICS)).alias("summaries"))
        .select("landmark", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
    )


def zone_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median, 95th and 99th percentiles of each metric per landmark."""
    return estimate_quantiles(*load_readings_and_landmarks(spark, data_dir))
