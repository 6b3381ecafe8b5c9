"""Find the most frequent lanes (heavy hitters) in the telemetry stream using a fixed-size Misra-Gries summary."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.parsing import parse_json_object
from kerbflow.operators.columns import with_computed
from kerbflow.sources.maintained import MergedTable
from kerbflow.sources.storage import cached, create_dataframe
from kerbflow.sources.tables import stream_telemetry
from kerbflow.streaming.runner import StreamRun, await_all, create_scratch_run

LANE_COUNT_SCHEMA = "lane STRING, reading_count BIGINT"


def busiest_lane_table(path: str) -> MergedTable:
    return MergedTable(path, LANE_COUNT_SCHEMA)


def start_busiest_lanes(
    messages: DataFrame, path: str, run: StreamRun, min_share: float = 0.001
) -> StreamingQuery:
    """Maintain a table of the busiest lanes, using ``2 / min_share`` counters regardless of lane cardinality.

    Lanes below ``min_share`` of all messages are never listed, and lanes above ``1.5 * min_share``
    always are. Counts are underestimated by at most ``min_share / 2`` of all messages.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_share!r}")
    run.pin(messages.sparkSession, min_share=min_share)
    table = busiest_lane_table(path)
    max_counters = math.ceil(2 / min_share)
    count = F.col("reading_count")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = run.carried_into(batch.sparkSession, batch_id, LANE_COUNT_SCHEMA)
        with cached(
            batch.unionByName(state)
            .groupBy("lane")
            .agg(F.sum(count).alias("reading_count"))
        ) as counts:
            total = counts.agg(F.zeroifnull(F.sum(count))).first()[0]
            summary = run.carry_on(
                _prune_counters(counts, max_counters, total), batch_id
            )
        table.replace(
            summary.filter(F.col("lane").isNotNull() & (count >= min_share * total))
        )

    lane = parse_json_object(F.col("payload"), "STRUCT<lane VARIANT>")["lane"]
    with_lane = with_computed(messages, {"lane": lane}).filter(
        F.schema_of_variant("lane") == "STRING"
    )
    return run.for_each_batch(
        with_lane.select(F.col("lane").cast("string"), F.lit(1).alias("reading_count")),
        process_batch,
    )


def busiest_lanes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent lanes in the telemetry stream with their approximate message counts."""
    output_path, run = create_scratch_run(spark)
    await_all(start_busiest_lanes(stream_telemetry(spark, data_dir), output_path, run))
    return busiest_lane_table(output_path).read(spark)


def _prune_counters(counts: DataFrame, max_counters: int, total: int) -> DataFrame:
    """Keep at most ``max_counters`` lanes, decrementing each count by the largest evicted count.

    A row with a null lane holds the remainder, so the summary still sums to ``total``.
    """
    count = F.col("reading_count")
    top_lanes = (
        counts.filter(F.col("lane").isNotNull())
        .orderBy(count.desc())
        .take(max_counters + 1)
    )
    decrement = top_lanes[-1].reading_count if len(top_lanes) > max_counters else 0
    retained_counts = {
        lane: lane_count - decrement
        for lane, lane_count in top_lanes
        if lane_count > decrement
    }
    remainder_row = (None, total - sum(retained_counts.values()))
    return create_dataframe(
        counts.sparkSession,
        [*retained_counts.items(), remainder_row],
        LANE_COUNT_SCHEMA,
    )
