"""Windowed aggregation with an audit trail of every dropped reading.

Spark's watermark drops late rows silently. This module instead processes each micro-batch as a regular batch job:
partial sums for open windows are persisted between batches, and readings for closed windows go to an audit table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.figures import (
    Windowing,
    explode_windows,
    merged_means,
    merged_sums,
    partial_sum_schema,
    partial_sums,
)
from kerbflow.operators.spatial import ZoneIndex
from kerbflow.sources.maintained import BatchTable
from kerbflow.streaming.runner import StreamRun
from kerbflow.streaming.windows import EVENT_TIME_OFFSET_S, MAX_TIME_S

MESSAGE_KEYS = ("topic_partition", "msg_offset")

_MESSAGE_KEY_SCHEMA = "topic_partition BIGINT, msg_offset BIGINT"
_STATE_KEYS = ("window_start", "zone", "vehicle_id")


def invalid_message_table(path: str) -> BatchTable:
    """Return the dead-letter table of raw messages that failed strict decoding, with the first error for each."""
    return BatchTable(
        f"{path}/invalid",
        f"{_MESSAGE_KEY_SCHEMA}, reason STRING, field_name STRING, payload STRING",
    )


def dropped_reading_table(path: str) -> BatchTable:
    """Return the table of in-zone readings dropped because their event time is ``late`` or ``out_of_range``.

    ``missed`` lists the windows and zones that each reading was excluded from.
    """
    missed_ddl = "missed ARRAY<STRUCT<window_start: BIGINT, location: STRING>>"
    return BatchTable(
        f"{path}/dropped",
        f"{_MESSAGE_KEY_SCHEMA}, vehicle_id STRING, sim_time DOUBLE, reason STRING, {missed_ddl}",
    )


class AuditedWindows:
    """Stateful window aggregator. Keeps partial sums per open window, zone and vehicle, so vehicle counts are exact."""

    def __init__(
        self,
        zones: ZoneIndex,
        windowing: Windowing,
        metrics: Sequence[str],
        delay_s: int,
        path: str,
        run: StreamRun,
    ):
        self._zones = zones
        self._windowing = windowing
        self._delay_s = delay_s
        self._run = run
        self._dropped = dropped_reading_table(path)
        self._state_schema = f"window_start BIGINT, zone STRING, vehicle_id STRING, {partial_sum_schema(metrics)}"
        self._sums = partial_sums(metrics)
        self._merged_sums = merged_sums(metrics)
        counts = F.sum("reading_count").alias("reading_count"), F.count(
            "vehicle_id"
        ).alias("vehicle_count")
        self._figures = [*counts, *merged_means(metrics)]

    def advance(
        self, readings: DataFrame, min_time: float, max_time: float, batch_id: int
    ) -> DataFrame | None:
        """Process a micro-batch whose event times range from ``min_time`` to ``max_time``.

        Return the aggregates of the windows it closes, or ``None`` if it closes none.
        """
        spark = readings.sparkSession
        window_start = F.col("window_start")
        prev_max_time = self._run.clock_before(spark, batch_id)
        prev_cutoff = self._last_closed(prev_max_time)
        cutoff = self._last_closed(max(prev_max_time, max_time))

        matched = explode_windows(
            self._zones.around(readings).matches(readings), self._windowing
        )
        in_range = F.col("sim_time").between(-EVENT_TIME_OFFSET_S, MAX_TIME_S)
        flagged = matched.withColumn(
            "reason",
            F.when(~in_range, "out_of_range").when(window_start <= prev_cutoff, "late"),
        )
        if (
            min_time < max(prev_cutoff + self._windowing.size_s, -EVENT_TIME_OFFSET_S)
            or max_time > MAX_TIME_S
        ):
            self._dropped.append(
                _group_dropped_by_message(flagged.filter(F.col("reason").isNotNull())),
                batch_id,
            )

        batch_sums = (
            flagged.filter(F.col("reason").isNull())
            .groupBy(*_STATE_KEYS)
            .agg(*self._sums)
        )
        open_windows = self._run.carried_into(
            spark, batch_id, self._state_schema
        ).filter(window_start > prev_cutoff)
        state = (
            batch_sums.unionByName(open_windows)
            .groupBy(*_STATE_KEYS)
            .agg(*self._merged_sums)
        )
        saved_state = self._run.carry_on(state, batch_id, max(prev_max_time, max_time))
        if cutoff == prev_cutoff:
            return None
        return (
            saved_state.filter(window_start <= cutoff)
            .groupBy("window_start", "zone")
            .agg(*self._figures)
        )

    def _last_closed(self, max_time: float) -> int:
        """Return the start of the latest closed window, given the maximum event time seen."""
        clamped_s = math.floor(min(max(max_time, -MAX_TIME_S), 2 * MAX_TIME_S))
        return (
            (clamped_s - self._delay_s - self._windowing.size_s)
            // self._windowing.slide_s
            * self._windowing.slide_s
        )


def _group_dropped_by_message(dropped: DataFrame) -> DataFrame:
    missed_windows = F.sort_array(
        F.collect_list(F.struct("window_start", F.col("zone").alias("location")))
    )
    return dropped.groupBy(*MESSAGE_KEYS, "vehicle_id", "sim_time", "reason").agg(
        missed_windows.alias("missed")
    )
