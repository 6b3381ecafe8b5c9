"""Event-time watermarks and windowed aggregations for streaming readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.columns import pushdown_barrier
from kerbflow.operators.figures import (
    MINUTE_WINDOWS,
    WATERMARK_DELAY_S,
    Windowing,
    mean_aggregates,
    merged_means,
    partial_sums,
    vehicle_count,
)
from kerbflow.schemas import METRICS

# Spark's watermark and simulation time both start at the epoch, so the first readings would be dropped as
# late. Offset event time by exactly 2000 years to avoid this: second 0 maps to 3970-01-01 00:00:00.
EVENT_TIME_OFFSET_S = 63_113_904_000
# Approximate upper bound on the event time a TIMESTAMP can represent.
MAX_TIME_S = 9e12
# Name of the observed metric that counts readings outside the supported event-time range.
OUT_OF_RANGE = "out_of_range"


def with_watermark(
    readings: DataFrame, delay_s: int = WATERMARK_DELAY_S, stretch: int = 1
) -> DataFrame:
    """Add an ``event_time`` column with a watermark ``delay_s`` behind the maximum ``sim_time``.

    All input readings advance the watermark. A barrier stops Catalyst from pushing downstream filters
    below it, which would leave windows open while no traffic matches. Readings with out-of-range times
    also advance the watermark, but are then dropped and reported in the query's progress metrics.

    Spark tracks watermarks in milliseconds, which is exact only for whole-second window bounds. If bounds
    come from reading timestamps, set ``stretch`` to 1000 to scale each microsecond to a millisecond of event time.
    """
    if delay_s < 0:
        raise ValueError(f"the watermark delay must not be negative, not {delay_s!r}")
    clamped_s = F.greatest(
        F.least("sim_time", F.lit(MAX_TIME_S / stretch)),
        F.lit(-EVENT_TIME_OFFSET_S / stretch),
    )
    micros = F.floor(clamped_s) * 1_000_000 + F.least(
        F.rint((clamped_s - F.floor(clamped_s)) * 1e6).cast("bigint"), F.lit(999_999)
    )
    in_range = clamped_s == F.col("sim_time")
    watermarked = (
        readings.observe(OUT_OF_RANGE, F.count_if(~in_range).alias("readings"))
        .withColumn(
            "event_time",
            F.timestamp_micros(micros * stretch + EVENT_TIME_OFFSET_S * 1_000_000),
        )
        .withWatermark("event_time", f"{delay_s * stretch} seconds")
    )
    return pushdown_barrier(watermarked, readings.columns).filter(in_range)


def simulation_seconds(event_time: Column) -> Column:
    """Convert an event time to whole simulation seconds."""
    return F.unix_seconds(event_time) - EVENT_TIME_OFFSET_S


def closed_windows(
    readings: DataFrame,
    keys: Sequence[str],
    windowing: Windowing = MINUTE_WINDOWS,
    metrics: Sequence[str] = METRICS,
    exact: bool = True,
) -> DataFrame:
    """Emit ``window_start, *keys, vehicle_count, avg_*`` once per window, when the watermark reaches its end.

    Late readings are included while their window is open and dropped after it closes. The approximate
    count stores one sketch per window and key. The exact count stores one small row per vehicle
    instead of a set of IDs, which spreads a busy zone's state across all partitions to avoid skew.
    """
    size, slide = windowing.size_s, windowing.slide_s
    if size < slide:
        # Spark does not support gaps between windows. Filter out readings in the gaps, then use
        # slide-length windows aligned to end at the same time as the requested ones.
        readings = readings.filter(F.pmod(F.floor("sim_time"), slide) < size)
    duration = max(size, slide)
    offset = (EVENT_TIME_OFFSET_S + size - duration) % slide
    window = F.window(
        "event_time", f"{duration} seconds", f"{slide} seconds", f"{offset} seconds"
    )
    if exact:
        vehicle_partials = readings.groupBy(window, *keys, "vehicle_id").agg(
            *partial_sums(metrics)
        )
        count = F.count("vehicle_id").alias("vehicle_count")
        aggregates = vehicle_partials.groupBy("window", *keys).agg(
            count, *merged_means(metrics)
        )
    else:
        aggregates = readings.groupBy(window, *keys).agg(
            vehicle_count(exact=False), *mean_aggregates(metrics)
        )
    window_start = simulation_seconds(F.col("window.end")) - size
    return aggregates.select(
        window_start.alias("window_start"), *aggregates.columns[1:]
    )
