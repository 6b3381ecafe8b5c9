"""Helpers for running streaming queries: checkpoints, triggers and sinks."""

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import default_settings
from kerbflow.sources.files import create_text, exists, read_text
from kerbflow.sources.storage import (
    cached,
    create_dataframe,
    create_scratch_folder,
    write_table,
)
from kerbflow.sources.topics import Topic
from kerbflow.streaming.windows import OUT_OF_RANGE

logger = logging.getLogger(__name__)

# Use RocksDB to keep state on disk instead of the heap, and merge sessions locally before the shuffle.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger configuration for a streaming query.

    If ``interval_s`` is set, the query triggers at that interval until stopped. Otherwise it processes
    all available data and terminates. In both modes, a restart resumes from the checkpoint.
    """

    checkpoint: str
    interval_s: float | None = None

    def beside(self, name: str) -> "StreamRun":
        """Return a run for another query in the same job, checkpointed in the ``name`` subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def pin(self, spark: SparkSession, **settings: object) -> None:
        """Save the settings that checkpointed state depends on, and raise ``ValueError`` if they differ on restart.

        Spark only validates the state's data types, so it would silently read CO2 sums as noise sums.
        """
        path = f"{self.checkpoint}/settings.json"
        requested_json = json.dumps(settings, sort_keys=True)
        if not exists(spark, path):
            create_text(spark, path, requested_json)
        elif (saved_json := read_text(spark, path)) != requested_json:
            raise ValueError(
                f"{self.checkpoint} belongs to a job with {saved_json}; {requested_json} needs a new checkpoint"
            )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``handler`` must be idempotent, since failed batches are replayed."""
        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(handler)
        )

    def append_to_table(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append every row exactly once to a Parquet table."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def publish(
        self, stream: DataFrame, encode: Callable[[DataFrame], DataFrame], topic: Topic
    ) -> StreamingQuery:
        """Publish each micro-batch to ``topic`` with :func:`publish_batch`."""
        return self.for_each_batch(
            stream,
            lambda batch, batch_id: publish_batch(batch, encode, topic, batch_id),
        )

    def carried_into(
        self, spark: SparkSession, batch_id: int, schema: str
    ) -> DataFrame:
        """Read the state rows that the previous batch saved with :meth:`carry_on`. Call from a batch handler."""
        if batch_id == 0:
            return create_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(self._carried(batch_id - 1))

    def clock_before(self, spark: SparkSession, batch_id: int) -> float:
        """Read the event-time clock that the previous batch saved with :meth:`carry_on`. Call from a batch handler."""
        return (
            float(read_text(spark, f"{self._carried(batch_id - 1)}/_clock"))
            if batch_id
            else -math.inf
        )

    def carry_on(
        self, state_df: DataFrame, batch_id: int, clock: float = -math.inf
    ) -> DataFrame:
        """Save state rows and the event-time clock for the next batch, and return the saved rows.

        Call from a batch handler.
        """
        saved_df = write_table(state_df, self._carried(batch_id))
        create_text(
            state_df.sparkSession, f"{self._carried(batch_id)}/_clock", repr(clock)
        )
        return saved_df

    def _carried(self, batch_id: int) -> str:
        # Alternate between two directories so a replayed batch can still read the previous batch's state.
        return f"{self.checkpoint}/carried/{batch_id % 2}"

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.interval_s * 1000)} milliseconds"
            )
        # The number of state partitions is fixed on first start, and they are never coalesced.
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        is_local = spark.sparkContext.master.startswith("local")
        with default_settings(
            spark, _STATE_SETTINGS | (local_conf if is_local else {})
        ):
            return (
                writer.outputMode("append")
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def publish_batch(
    batch: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    topic: Topic,
    batch_id: int,
) -> None:
    """Publish a non-empty micro-batch with an idempotency key to detect replays. Call from a batch handler."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    with cached(batch):
        # count() evaluates every partition, which Spark requires to commit each partition's state.
        if batch.count():
            topic.publish(encode(batch), f"{query_id}-{batch_id}")


def create_scratch_run(spark: SparkSession) -> tuple[str, StreamRun]:
    """Return an output path and a run with a clean checkpoint, both in scratch storage."""
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", StreamRun(f"{scratch_dir}/checkpoint")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, logging progress. If one fails, stop the others and raise its error."""
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while last_logged_ids:
            for query in list(last_logged_ids):
                terminated = query.awaitTermination(1)
                last_logged_ids[query] = _log_progress(query, last_logged_ids[query])
                if terminated:
                    del last_logged_ids[query]
    finally:
        for query in last_logged_ids:
            query.stop()


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log the micro-batches completed after ``last_logged_id``, and return the last logged batch ID."""
    if not logger.isEnabledFor(logging.INFO):
        return last_logged_id
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and "addBatch" in progress.durationMs:
            last_logged_id = progress.batchId
            logger.info(
                "batch %d: %d rows at %.0f per second; %d groups in state, %d dropped as late, %d out of range",
                progress.batchId,
                progress.numInputRows,
                progress.processedRowsPerSecond or 0,
                sum(state.numRowsTotal for state in progress.stateOperators),
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
                sum(progress.observedMetrics.get(OUT_OF_RANGE, ())),
            )
    return last_logged_id
