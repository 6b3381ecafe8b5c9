"""Vehicle tracks: each vehicle's readings in time order, with one point per timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ranking import latest_rows
from kerbflow.operators.readings import usable
from kerbflow.operators.sequences import (
    ordered_window,
    with_lead,
    with_lag,
    with_running_sum,
)
from kerbflow.operators.skew import split_hot_keys, stored_in_blocks

# Maximum gap between consecutive readings within a trip, visit, stop or lane transition.
MAX_GAP_S = 30

_VEHICLE = ["vehicle_id"]


def track_points(
    readings: DataFrame,
    *required: str,
    arrival: str = "reading_id",
    sample: DataFrame | None = None
) -> DataFrame:
    """Deduplicate readings that have the ``required`` fields by vehicle and time, keeping the latest by ``arrival``.

    Non-skewed tracks are shuffled and sorted once, and the other functions in this module reuse that order.
    Hot keys (vehicles that would overload a task) are deduplicated map-side before any shuffle, and their
    tracks are split into blocks. Detecting hot keys requires a scan unless a ``sample`` of the readings with
    a non-null ``vehicle_id`` is provided (see :func:`kerbflow.operators.skew.sample_predicate`).
    """
    non_skewed, skewed = split_hot_keys(
        readings.filter(F.col("vehicle_id").isNotNull()), _VEHICLE, sample
    )
    points = usable(non_skewed, "sim_time", *required)
    if skewed is not None:
        deduped = latest_rows(
            usable(skewed, "sim_time", *required), [*_VEHICLE, "sim_time"], [arrival]
        )
        points = points.unionByName(
            stored_in_blocks(deduped, "sim_time"), allowMissingColumns=True
        )
    next_time = F.lead("sim_time").over(
        ordered_window(points, _VEHICLE, ["sim_time", arrival])
    )
    is_superseded = next_time.eqNullSafe(F.col("sim_time"))
    return (
        points.withColumn("_superseded", is_superseded)
        .filter(~F.col("_superseded"))
        .drop("_superseded")
    )


def with_previous(
    points: DataFrame, value_cols: Sequence[str], max_gap_s: float | None = None
) -> DataFrame:
    """Add ``previous``: a struct of ``sim_time`` and ``value_cols`` from the vehicle's preceding point.

    The struct is null for a vehicle's first point and after a gap longer than ``max_gap_s``.
    """
    lagged = with_lag(points, _VEHICLE, "sim_time", value_cols, "previous")
    if max_gap_s is None:
        return lagged
    return lagged.withColumn(
        "previous", F.when(seconds_since_previous() <= max_gap_s, F.col("previous"))
    )


def with_next_point(points: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add ``next``: a struct of ``sim_time`` and ``value_cols`` from the vehicle's following point, if any."""
    return with_lead(points, _VEHICLE, "sim_time", value_cols, "next")


def seconds_since_previous() -> Column:
    return F.col("sim_time") - F.col("previous.sim_time")


def with_acceleration(points: DataFrame, max_gap_s: float = 2) -> DataFrame:
    """Add ``acceleration`` since the previous point, dropping points with no predecessor within ``max_gap_s``."""
    lagged = with_previous(points, ["speed"], max_gap_s).filter(
        F.col("previous").isNotNull()
    )
    return lagged.withColumn(
        "acceleration",
        (F.col("speed") - F.col("previous.speed")) / seconds_since_previous(),
    )


def aggregate_consecutive_points(
    points: DataFrame, keys: Sequence[str], same_session: Column, *aggregates: Column
) -> DataFrame:
    """Sessionize points into rows of ``*keys, run_no, start_time, end_time, reading_count`` plus ``aggregates``.

    ``keys`` must include the vehicle id. A point starts a new session unless ``same_session`` is
    true, and ``run_no`` numbers each key's sessions from 1.
    """
    sessionized = with_running_sum(
        points, keys, "sim_time", F.when(same_session, 0).otherwise(1), "run_no"
    )
    return sessionized.groupBy(*keys, "run_no").agg(
        F.min("sim_time").alias("start_time"),
        F.max("sim_time").alias("end_time"),
        F.count("*").alias("reading_count"),
        *aggregates,
    )
