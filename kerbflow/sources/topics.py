"""Publish/subscribe topics backed by Kafka or a directory.

Both backends return ``topic_partition, msg_offset, arrived_at, payload, run_id`` and publish
DataFrames that have a ``payload`` column. The optional ``run_id`` is sent as message metadata, so
that several simulation runs can share a topic without changing the message format.
"""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbflow.schemas import MESSAGE_SCHEMA
from kerbflow.sources import files
from kerbflow.sources.storage import write_table

KAFKA_FORMAT = "kafka"
_KAFKA_SCHEME = "kafka://"


class Topic(ABC):
    # Whether a publish is atomic. If not, consumers see each message as soon as its task sends it.
    delivers_at_once: ClassVar[bool]

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def follow(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""

    @abstractmethod
    def follow_from_newest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the messages that arrive after the job that owns ``checkpoint`` first starts."""

    @abstractmethod
    def _write(self, messages: DataFrame, publish_id: str) -> None: ...

    def publish(self, messages: DataFrame, publish_id: str | None = None) -> int:
        """Send one unkeyed UTF-8 message per row and return the message count.

        Row order is preserved within each task. ``publish_id`` is the idempotency key of this batch,
        for topics that can deduplicate retries.
        """
        observation = Observation()
        self._write(
            messages.observe(observation, F.count("*").alias("messages")),
            publish_id or uuid.uuid4().hex,
        )
        return observation.get["messages"]


def open_topic(address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, and any other address as a directory.

    Either may end in ``?option=value&...`` to pass options to the Spark source.
    """
    if not address.startswith(_KAFKA_SCHEME):
        path, _, options = address.partition("?")
        return FolderTopic(path, dict(parse_qsl(options)))
    parts = urlsplit(address)
    servers = parts.netloc
    name = parts.path.strip("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, not {address!r}")
    return KafkaTopic(servers, name, dict(parse_qsl(parts.query)))


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """Kafka-backed topic with at-least-once publishing.

    Requires Spark's Kafka connector on the classpath. ``options`` are passed to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    delivers_at_once = False

    def source_options(self, start: str) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "includeHeaders": "true",
        }

    def sink_options(self) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.load(format=KAFKA_FORMAT, **self.source_options("earliest"))
        )

    def follow(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.load(
                format=KAFKA_FORMAT, **self.source_options("earliest")
            )
        )

    def follow_from_newest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.from_records(
            spark.readStream.load(format=KAFKA_FORMAT, **self.source_options("latest"))
        )

    def _write(self, messages: DataFrame, publish_id: str) -> None:
        self.to_records(messages).write.save(
            format=KAFKA_FORMAT, mode="append", **self.sink_options()
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages."""
        run_header = F.get(
            F.filter("headers", lambda header: header["key"] == "run_id"), 0
        )
        return records.select(
            F.col("partition").cast("bigint").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
            run_header["value"].cast("string").try_cast("bigint").alias("run_id"),
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records."""
        run_id = run_id_column(messages)
        header = F.struct(
            F.lit("run_id").alias("key"),
            run_id.cast("string").cast("binary").alias("value"),
        )
        return messages.select(
            F.col("payload").cast("binary").alias("value"),
            F.when(run_id.isNotNull(), F.array(header)).alias("headers"),
        )


@dataclass(frozen=True)
class FolderTopic(Topic):
    """Parquet-backed topic with one subdirectory per published batch, so it supports multiple producers.

    A batch is committed by a single rename, which should be atomic on the file system. A batch
    whose ``publish_id`` already exists is skipped.
    Each write task acts as a topic partition. Offsets start at the producer's current time in
    nanoseconds, so they increase from one batch to the next.

    Streaming reads pass ``options`` to Spark's file source. ``maxBytesPerTrigger`` limits the micro-batch size,
    but may split a published batch, in which case a windowed job drops the rows that fall behind its watermark.

    ``extra_columns`` (name to SQL type) are stored with each message and returned by :meth:`read`, so a
    producer needs no separate record of what it has sent. Streaming reads omit them.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    extra_columns: Mapping[str, str] = field(default_factory=dict)

    delivers_at_once = True
    _SCHEMA = f"{MESSAGE_SCHEMA}, run_id BIGINT"

    def read(self, spark: SparkSession) -> DataFrame:
        files.ensure_folder(spark, self.path)
        schema = self._SCHEMA + "".join(
            f", {name} {sql_type}" for name, sql_type in self.extra_columns.items()
        )
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def follow(self, spark: SparkSession) -> DataFrame:
        files.ensure_folder(spark, self.path)
        reader = spark.readStream.schema(self._SCHEMA).options(**self.options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def follow_from_newest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages newer than the latest arrival at first start, so Parquet statistics can prune old files."""
        cutoff_path = f"{checkpoint}/subscribed_at.json"
        if not files.exists(spark, cutoff_path):
            has_offsets = files.exists(spark, f"{checkpoint}/offsets")
            cutoff = (
                None
                if has_offsets
                else self.read(spark).agg(F.unix_micros(F.max("arrived_at"))).first()[0]
            )
            files.create_text(spark, cutoff_path, json.dumps(cutoff))
        messages = self.follow(spark)
        cutoff = json.loads(files.read_text(spark, cutoff_path))
        return (
            messages
            if cutoff is None
            else messages.filter(
                F.col("arrived_at") > F.timestamp_micros(F.lit(cutoff))
            )
        )

    def append(self, messages: DataFrame, publish_id: str) -> None:
        """Append messages that already have a partition, offset and arrival time."""
        spark = messages.sparkSession
        staging_path = f"{self.path}/_pending/{publish_id}"
        committed_path = f"{self.path}/{publish_id}"
        if files.exists(spark, committed_path):
            # Already committed. Run a no-op write, because the producer still blocks on the observed message count.
            messages.write.format("noop").mode("append").save()
        else:
            write_table(messages, staging_path)
            files.rename(spark, staging_path, committed_path)

    def _write(self, messages: DataFrame, publish_id: str) -> None:
        # The lower 33 bits of this ID are the row index within the partition.
        row_index = F.monotonically_increasing_id() % 2**33
        with_metadata = messages.select(
            F.spark_partition_id().cast("bigint").alias("topic_partition"),
            (time.time_ns() + row_index).alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            "payload",
            run_id_column(messages).alias("run_id"),
            *self.extra_columns,
        )
        self.append(with_metadata, publish_id)


def run_id_column(messages: DataFrame) -> Column:
    """Return the simulation ``run_id`` column, or a null literal if the column is missing."""
    return (
        F.col("run_id") if "run_id" in messages.columns else F.lit(None).cast("bigint")
    )
