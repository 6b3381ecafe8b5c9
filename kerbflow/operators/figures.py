"""Standard windowed aggregations over readings: vehicle count and metric averages."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import floor_to
from kerbflow.schemas import METRICS

# Speed thresholds in metres per second, below which traffic is slow or a vehicle is stationary.
SLOW_SPEED = 5.0
STATIONARY_SPEED = 0.1
# A streaming window is finalized once the event time is this far past the window's end.
WATERMARK_DELAY_S = 10


@dataclass(frozen=True)
class Windowing:
    """Half-open windows of ``size_s`` seconds that start at every multiple of ``slide_s``.

    They overlap when the slide is shorter than the size, and leave gaps when it is longer.
    """

    size_s: int = 60
    slide_s: int = 60

    def __post_init__(self):
        for name, value in (("window", self.size_s), ("slide", self.slide_s)):
            if type(value) is not int or value <= 0:
                raise ValueError(
                    f"the {name} must be a positive whole number of seconds, not {value!r}"
                )

    @classmethod
    def tumbling(cls, size_s: int) -> "Windowing":
        return cls(size_s, size_s)


MINUTE_WINDOWS = Windowing.tumbling(60)
ALL_ATTRIBUTES = ",".join(METRICS)


def select_metrics(attributes: str | Iterable[str]) -> tuple[str, ...]:
    """Parse metric names from a list or comma-separated string: trim, lower-case and deduplicate in order."""
    names = attributes.split(",") if isinstance(attributes, str) else attributes
    selected = tuple(dict.fromkeys(name.strip().lower() for name in names))
    if not selected or not set(selected) <= set(METRICS):
        raise ValueError(
            f"attributes must be among {', '.join(METRICS)}, not {attributes!r}"
        )
    return selected


def reading_count() -> Column:
    return F.count("*").alias("reading_count")


def vehicle_count(exact: bool = True) -> Column:
    """Count distinct vehicles. The exact count shuffles by vehicle; the approximation uses fixed-size state."""
    count_fn = F.count_distinct if exact else F.approx_count_distinct
    return count_fn("vehicle_id").alias("vehicle_count")


def mean_aggregates(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Return ``avg_<metric>`` aggregates. All readings have equal weight, including those of stationary vehicles."""
    return [F.avg(metric).alias(f"avg_{metric}") for metric in metrics]


def total_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Return ``total_<metric>`` aggregates: the sum of the non-null values, or null if there are none."""
    return [F.sum(metric).alias(f"total_{metric}") for metric in metrics]


def partial_sums(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Return mergeable partial aggregates for :func:`reading_count` and :func:`mean_aggregates`."""
    sums = [F.sum(metric).alias(f"sum_{metric}") for metric in metrics]
    return [
        reading_count(),
        *sums,
        *(F.count(metric).alias(f"count_{metric}") for metric in metrics),
    ]


def partial_sum_schema(metrics: Sequence[str] = METRICS) -> str:
    return ", ".join(
        [
            "reading_count BIGINT",
            *(f"sum_{metric} DOUBLE, count_{metric} BIGINT" for metric in metrics),
        ]
    )


def merged_sums(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Merge the partial aggregates produced by :func:`partial_sums`."""
    names = [
        "reading_count",
        *(f"{prefix}_{metric}" for prefix in ("sum", "count") for metric in metrics),
    ]
    return [F.sum(name).alias(name) for name in names]


def merged_means(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Compute the equivalent of :func:`mean_aggregates` from the output of :func:`partial_sums`."""
    return [
        F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"avg_{m}")
        for m in metrics
    ]


def is_slow(mean_speed: Column, threshold: float = SLOW_SPEED) -> Column:
    """Check if the mean speed is below the threshold, rounding first so summation order cannot affect the result."""
    return F.round(mean_speed, 9) < threshold


def window_start(size_s: int) -> Column:
    """Return the start of the tumbling window that contains a reading."""
    return floor_to(F.col("sim_time"), size_s).alias("window_start")


def aggregate_by_window(
    readings: DataFrame,
    keys: Sequence[str],
    windowing: Windowing = MINUTE_WINDOWS,
    metrics: Sequence[str] = METRICS,
    exact: bool = True,
) -> DataFrame:
    """Return ``window_start, *keys, reading_count, vehicle_count, avg_*`` for every non-empty window."""
    if windowing.size_s > windowing.slide_s and exact:
        return _aggregate_sliding_windows(
            _with_pane(readings, windowing), keys, windowing.slide_s, metrics
        )
    grouped = explode_windows(readings, windowing).groupBy("window_start", *keys)
    return grouped.agg(reading_count(), vehicle_count(exact), *mean_aggregates(metrics))


def explode_windows(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Explode each reading into one row per window that contains it, adding ``window_start``."""
    size, slide = windowing.size_s, windowing.slide_s
    if size > slide:
        return _with_pane(readings, windowing).withColumn(
            "window_start", _explode_pane_windows(slide)
        )
    if size < slide:
        readings = readings.filter(F.pmod(F.floor("sim_time"), slide) < size)
    return readings.withColumn("window_start", window_start(slide))


def _aggregate_sliding_windows(
    readings: DataFrame, keys: Sequence[str], slide_s: int, metrics: Sequence[str]
) -> DataFrame:
    """Aggregate sliding windows at the cost of tumbling windows, regardless of overlap.

    Readings are pre-aggregated per pane, and only the panes are exploded into windows. Each vehicle
    is counted by its earliest pane in a window, which avoids keeping a set of IDs: a pane counts
    the vehicle only in the windows after the last window of that vehicle's previous pane.
    """
    pane_keys = ["first_window", "last_window"]
    vehicle_panes = readings.groupBy(*keys, "vehicle_id", *pane_keys).agg(
        *partial_sums(metrics)
    )
    prev_last_window = F.lag("last_window").over(
        Window.partitionBy(*keys, "vehicle_id").orderBy(*pane_keys)
    )
    panes = (
        vehicle_panes.withColumn(
            "counted_from",
            F.greatest("first_window", F.try_add(prev_last_window, F.lit(slide_s))),
        )
        .groupBy(*keys, *pane_keys, "counted_from")
        .agg(F.count("vehicle_id").alias("vehicles"), *merged_sums(metrics))
    )
    new_vehicles = F.when(
        F.col("window_start") >= F.col("counted_from"), F.col("vehicles")
    ).otherwise(0)
    return (
        panes.withColumn("window_start", _explode_pane_windows(slide_s))
        .groupBy("window_start", *keys)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum(new_vehicles).alias("vehicle_count"),
            *merged_means(metrics),
        )
    )


def _with_pane(readings: DataFrame, windowing: Windowing) -> DataFrame:
    """Assign each reading to a pane: an interval covered by the same windows, identified by the first and last."""
    second = F.floor("sim_time").cast("double")
    first_window = floor_to(
        second - (windowing.size_s - windowing.slide_s), windowing.slide_s
    )
    return readings.withColumns(
        {
            "first_window": first_window,
            "last_window": floor_to(second, windowing.slide_s),
        }
    )


def _explode_pane_windows(slide_s: int) -> Column:
    return F.explode(
        F.sequence("first_window", "last_window", F.lit(slide_s).cast("bigint"))
    )
