"""Persisted partial aggregates that support rollups and late data without rescanning the readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.clock import floor_to
from kerbflow.operators.figures import (
    merged_means,
    merged_sums,
    partial_sum_schema,
    partial_sums,
    vehicle_count,
    window_start,
)
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.plans.zones import load_readings_and_landmarks, match_readings_to_zones
from kerbflow.schemas import MEAN_COLUMNS
from kerbflow.sources.maintained import MergedTable
from kerbflow.sources.storage import cached, write_table

SKETCH_SPANS_S = (300, 900, 3600)

_WINDOW_KEYS = ("window_start", "location")
# If a batch affects at most this many windows, push them down as a filter so the scan skips all others.
_MAX_PUSHDOWN_WINDOWS = 1000
# A sketch retains 2**12 hashes: counts are exact up to that many vehicles, with about 1.6% error above.
_SKETCH_SIZE_BITS = 12


def compute_window_partials(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Compute partial counts and sums per window, location and vehicle.

    Storing one row per vehicle instead of a set of IDs keeps row size independent of a zone's traffic.
    """
    matched = match_readings_to_zones(readings, zones, "sim_time")
    return matched.groupBy(
        window_start(window_s), F.col("zone").alias("location"), "vehicle_id"
    ).agg(*partial_sums())


def merge_partials(
    partials: DataFrame, span_s: int, *extra_aggregates: Column
) -> DataFrame:
    """Roll up partials into metrics per span and location, equivalent to aggregating the raw readings.

    ``span_s`` must be a multiple of the partials' window size.
    """
    grouped = partials.groupBy(
        floor_to(F.col("window_start"), span_s).alias("window_start"), "location"
    )
    return grouped.agg(
        *extra_aggregates,
        F.sum("reading_count").alias("reading_count"),
        vehicle_count(),
        *merged_means(),
    )


def zone_partials_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute landmark aggregates and roll them up into 15-minute windows."""
    stored_partials = write_table(
        compute_window_partials(*load_readings_and_landmarks(spark, data_dir))
    )
    return merge_partials(
        stored_partials, 900, F.count_distinct("window_start").alias("minute_count")
    )


class WindowStore:
    """Incrementally maintained window metrics per zone that stay exact however late a batch arrives.

    ``partials`` accumulates batches per window, zone and vehicle, and tracks their IDs, so applying a batch
    is idempotent. Each batch writes its own partials and upserts the metrics in ``figures`` for only the
    windows and zones it affects.
    """

    def __init__(self, path: str, window_s: int = 60):
        self.window_s = window_s
        keys_ddl = "window_start BIGINT, location STRING"
        means_ddl = ", ".join(f"{name} DOUBLE" for name in MEAN_COLUMNS)
        partials_schema = f"{keys_ddl}, vehicle_id STRING, {partial_sum_schema()}, first_load BIGINT, last_load BIGINT"
        metrics_schema = f"{keys_ddl}, revised BOOLEAN, reading_count BIGINT, vehicle_count BIGINT, {means_ddl}"
        self.partials = MergedTable(
            f"{path}/partials", partials_schema, _sum_partials, _WINDOW_KEYS
        )
        self.figures = MergedTable(
            f"{path}/figures",
            metrics_schema,
            _deduplicate_by_reading_count,
            _WINDOW_KEYS,
        )

    def apply(self, readings: DataFrame, zones: ZoneIndex, batch_id: int) -> None:
        """Merge one batch of readings into the store. If it fails at any point, reapply the batch to recover."""
        batch_id_columns = dict.fromkeys(
            ("first_load", "last_load"), F.lit(batch_id).cast("bigint")
        )
        with cached(
            compute_window_partials(readings, zones, self.window_s).withColumns(
                batch_id_columns
            )
        ) as batch_partials:
            self.partials.add(batch_partials, batch_id)
            affected_keys = LookupTable(batch_partials.select(*_WINDOW_KEYS).distinct())
        stored_partials = self.partials.read(readings.sparkSession)
        window_starts = (
            affected_keys.rows.select("window_start")
            .distinct()
            .take(_MAX_PUSHDOWN_WINDOWS + 1)
        )
        if len(window_starts) <= _MAX_PUSHDOWN_WINDOWS:
            stored_partials = stored_partials.filter(
                F.col("window_start").isin([start for (start,) in window_starts])
            )
        is_revised = (F.min("first_load") != F.max("last_load")).alias("revised")
        self.figures.add(
            merge_partials(
                affected_keys.join_to(stored_partials, _WINDOW_KEYS, "semi"),
                self.window_s,
                is_revised,
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current metrics. ``revised`` flags windows with readings from more than one batch."""
        return self.figures.read(spark)


def _sum_partials(partials: DataFrame) -> DataFrame:
    batch_id_bounds = F.min("first_load").alias("first_load"), F.max("last_load").alias(
        "last_load"
    )
    return partials.groupBy(*_WINDOW_KEYS, "vehicle_id").agg(
        *merged_sums(), *batch_id_bounds
    )


def _deduplicate_by_reading_count(figures: DataFrame) -> DataFrame:
    return latest_rows(figures, _WINDOW_KEYS, ["reading_count"])


def build_vehicle_sketches(
    readings: DataFrame, zones: ZoneIndex, window_s: int = 60
) -> DataFrame:
    """Build one theta sketch of vehicle IDs per window and zone. Sketch contents do not depend on row order."""
    matched = match_readings_to_zones(readings, zones, "sim_time", "vehicle_id")
    # Hash the IDs because sketches ignore empty strings. distinct() shuffles by vehicle, reducing skew from busy zones.
    vehicle_hash = F.xxhash64("vehicle_id").alias("vehicle")
    observations = matched.select(
        window_start(window_s), F.col("zone").alias("landmark"), vehicle_hash
    )
    sketch = F.theta_sketch_agg("vehicle", _SKETCH_SIZE_BITS)
    return (
        observations.distinct()
        .groupBy("window_start", "landmark")
        .agg(sketch.alias("sketch"))
    )


def merge_sketches(
    sketches: DataFrame, spans_s: Sequence[int] = SKETCH_SPANS_S
) -> DataFrame:
    """Merge sketches to estimate distinct vehicles per zone for each window size in ``spans_s``."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_SIZE_BITS))
    return (
        sketches.withColumn("span_s", F.explode(F.lit(list(spans_s))))
        .groupBy(
            "span_s",
            floor_to(F.col("window_start"), F.col("span_s")).alias("window_start"),
            "landmark",
        )
        .agg(F.count("*").alias("minute_count"), estimate.alias("vehicle_count"))
    )


def vehicle_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a vehicle sketch per landmark and minute, and merge them to estimate counts for longer windows."""
    return merge_sketches(
        write_table(
            build_vehicle_sketches(*load_readings_and_landmarks(spark, data_dir))
        )
    )
