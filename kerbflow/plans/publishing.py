"""Publish readings to a telemetry topic, and archive topic messages as a readings table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.operators.ranges import (
    range_index,
    sample_range_boundaries,
    string_sort_key,
)
from kerbflow.operators.readings import usable, deduplicate_readings
from kerbflow.operators.sequences import with_row_number
from kerbflow.operators.telemetry import (
    decode_telemetry,
    encode_telemetry,
    filter_by_run,
)
from kerbflow.schemas import TELEMETRY_FIELDS
from kerbflow.sources.storage import create_scratch_folder, write_table
from kerbflow.sources.tables import read_readings, read_table
from kerbflow.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)


def publish_telemetry(
    messages: DataFrame, topic: Topic, stretch_s: float | None = None
) -> int:
    """Publish messages (``timestamp, payload``), then log and return the message count.

    By default this is one distributed write, in which each task sends its messages in time order. A streaming
    job consuming from the broker may see one task's newest messages before another's oldest, and drop the latter
    as late data. For such consumers, set ``stretch_s`` to at most their watermark delay: messages are then
    published in batches of that many simulation seconds, at the cost of one Spark job per batch.
    """
    if stretch_s is not None:
        published_count = _publish_in_time_batches(messages, topic, stretch_s)
    else:
        published_count = topic.publish(
            messages
            if topic.delivers_at_once
            else messages.sortWithinPartitions("timestamp")
        )
    logger.info("published %d messages to %s", published_count, topic)
    return published_count


def build_replay_messages(readings: DataFrame) -> DataFrame:
    """Build ``reading_id, timestamp, payload`` messages from stored readings, dropping exact duplicates."""
    deduplicated = usable(deduplicate_readings(readings)).withColumnRenamed(
        "sim_time", "timestamp"
    )
    return deduplicated.select("reading_id", "timestamp", encode_telemetry())


def telemetry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings to backfill a topic or feed a new job."""
    topic = FolderTopic(
        create_scratch_folder(spark, "telemetry"),
        extra_columns={"reading_id": "BIGINT"},
    )
    publish_telemetry(build_replay_messages(read_readings(spark, data_dir)), topic)
    return topic.read(spark).select("reading_id", "payload")


def messages_to_readings(messages: DataFrame, first_id: int = 0) -> DataFrame:
    """Convert one run of a telemetry topic to a ``readings`` table.

    IDs are assigned deterministically in arrival order, starting at ``first_id``. A message with no parseable
    fields is dropped but still consumes an ID. To append to an existing table, start above its maximum ID.
    """
    messages = filter_by_run(messages)
    arrival_key = string_sort_key(
        F.unix_micros("arrived_at"), F.col("topic_partition"), F.col("msg_offset")
    )
    block_index = range_index(
        arrival_key, sample_range_boundaries(messages, arrival_key)
    )
    with_blocks = messages.select(
        block_index.alias("block"), arrival_key.alias("arrival"), "payload"
    )
    reading_id = (F.col("number") + (first_id - 1)).alias("reading_id")
    numbered = with_row_number(with_blocks, [], "arrival", "number").select(
        reading_id, "payload"
    )
    decoded = (
        decode_telemetry(numbered)
        .drop("payload")
        .dropna(how="all", subset=TELEMETRY_FIELDS)
    )
    return decoded.withColumnRenamed("timestamp", "sim_time")


def telemetry_history(
    spark: SparkSession, data_dir: str, output: str | None = None, first_id: int = 0
) -> DataFrame:
    """Write the telemetry topic to a readings table so that all historical reports can run on it."""
    return write_table(
        messages_to_readings(
            read_table(spark, data_dir, "telemetry_messages"), first_id
        ),
        output,
    )


def _publish_in_time_batches(
    messages: DataFrame, topic: Topic, stretch_s: float
) -> int:
    """Stage messages partitioned by time interval in one pass, then publish each batch from its own partition."""
    if not stretch_s > 0:
        raise ValueError(
            f"the stretch must be a positive number of seconds, not {stretch_s!r}"
        )
    spark = messages.sparkSession
    staging_path = f"{create_scratch_folder(spark, 'outbox')}/messages"
    batched = messages.withColumn(
        "stretch", F.zeroifnull(F.floor(F.col("timestamp") / stretch_s))
    )
    batched.hint("rebalance", "stretch").write.partitionBy("stretch").parquet(
        staging_path
    )

    batch_ids = (
        spark.read.schema(batched.schema)
        .parquet(staging_path)
        .select("stretch")
        .distinct()
        .orderBy("stretch")
    )
    return sum(
        topic.publish(
            spark.read.schema(messages.schema).parquet(
                f"{staging_path}/stretch={batch_id}"
            )
        )
        for (batch_id,) in batch_ids.toLocalIterator()
    )
