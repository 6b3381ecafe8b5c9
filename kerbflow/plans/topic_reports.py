"""Reports on the telemetry topic: contents, data quality, throughput and late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.clock import floor_to
from kerbflow.functions.numbers import finite
from kerbflow.functions.parsing import json_value_type, parse_json_object
from kerbflow.operators.columns import with_computed
from kerbflow.operators.figures import WATERMARK_DELAY_S, reading_count
from kerbflow.operators.joins import LookupTable
from kerbflow.operators.sequences import PRECEDING_ROWS_FRAME, with_preceding_max
from kerbflow.operators.skew import stored_in_blocks
from kerbflow.operators.telemetry import (
    decode_readings,
    decode_telemetry,
    decode_telemetry_strict,
    invalid_messages,
)
from kerbflow.schemas import TELEMETRY_FIELDS
from kerbflow.sources.storage import checkpoint, create_dataframe, write_table
from kerbflow.sources.tables import read_table, read_telemetry

CANDIDATE_DELAYS_S = (0, 10, 30, 60, 120, 300)

_MESSAGE_KEYS = ("topic_partition", "msg_offset")


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into twelve typed columns. Unparseable values become null."""
    return decode_telemetry(read_telemetry(spark, data_dir)).select(
        *_MESSAGE_KEYS, *TELEMETRY_FIELDS
    )


def valid_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass strict decoding, with numeric strings cast to numbers."""
    valid = decode_telemetry_strict(read_telemetry(spark, data_dir), fail=False)
    return valid.select(*_MESSAGE_KEYS, *TELEMETRY_FIELDS)


def telemetry_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write messages that fail strict decoding to a quarantine table, each with its first validation error."""
    return write_table(invalid_messages(read_telemetry(spark, data_dir)), output)


def find_late_readings(
    messages: DataFrame, window_s: int = 60, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Return readings that arrived after their window closed, based on their topic partition's watermark."""
    readings = decode_readings(messages, "vehicle_id").select(
        *_MESSAGE_KEYS, "vehicle_id", "sim_time"
    )
    with_blocks = stored_in_blocks(readings, "msg_offset")
    with_max_event_time = with_preceding_max(
        with_blocks, ["topic_partition"], "msg_offset", F.col("sim_time"), "progress"
    )
    return with_max_event_time.select(
        *_MESSAGE_KEYS,
        "vehicle_id",
        F.col("sim_time").alias("timestamp"),
        F.try_add(floor_to(F.col("sim_time"), window_s), F.lit(window_s)).alias(
            "window_end"
        ),
        (F.col("progress") - delay_s).alias("watermark"),
    ).filter(F.col("window_end") <= F.col("watermark"))


def late_messages(
    spark: SparkSession, data_dir: str, delay_s: int = WATERMARK_DELAY_S
) -> DataFrame:
    """Return readings that arrived after their one-minute window closed, using per-partition watermarks."""
    return find_late_readings(read_telemetry(spark, data_dir), delay_s=delay_s)


def count_late_readings_by_delay(
    messages: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
    window_s: int = 60,
) -> DataFrame:
    """For each watermark delay, count the readings that would arrive after their window has closed.

    Avoids sorting the readings by comparing each arrival time with its window's close time.
    """
    window_no = F.floor(F.col("sim_time") / window_s).alias("window_no")
    readings = checkpoint(
        decode_readings(messages).select("arrived_at", "sim_time", window_no)
    )
    late_counts = (
        LookupTable(_compute_window_close_times(readings, delays_s, window_s))
        .join_to(readings, ["window_no"])
        .groupBy("delay_s")
        .agg(
            reading_count(),
            F.count_if(F.col("arrived_at") > F.col("closed_at")).alias("lost_count"),
        )
    )
    delays = create_dataframe(
        messages.sparkSession, [(delay_s,) for delay_s in delays_s], "delay_s INT"
    )
    counts_by_delay = delays.join(late_counts, "delay_s", "left").fillna(0)
    return counts_by_delay.withColumn(
        "lost_share", F.try_divide("lost_count", "reading_count")
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that would be dropped as late under each candidate watermark delay."""
    return count_late_readings_by_delay(read_telemetry(spark, data_dir))


def compute_arrival_rates(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak rate and share of topic traffic per partition and arrival minute."""
    per_second = messages.groupBy(
        "topic_partition", F.unix_seconds("arrived_at").alias("second")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("payload"))).alias("bytes"),
    )
    per_minute = per_second.groupBy(
        "topic_partition", floor_to(F.col("second"), 60).alias("minute_start")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_per_second"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("minute_start"))
    return per_minute.withColumn(
        "partition_share", F.col("message_count") / topic_total
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the telemetry topic's input rate, volume and skew per partition and minute."""
    return compute_arrival_rates(read_table(spark, data_dir, "telemetry_messages"))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute value type counts and the numeric range for each top-level JSON key."""
    parsed = with_computed(
        messages,
        {"object": parse_json_object(F.col("payload"), "MAP<STRING, VARIANT>")},
    )
    # Append a null sentinel entry to each object so that the same aggregation also counts the objects.
    entries = F.array_append(_last_entry_per_key(F.col("object")), F.lit(None))
    fields = parsed.filter(F.col("object").isNotNull()).select(F.inline(entries))

    value_type = F.col("kind")
    type_names = ("number", "text", "null", "other")
    fields = with_computed(
        fields, {"kind": json_value_type(F.schema_of_variant("value"))}
    )
    fields = with_computed(
        fields,
        {"number": F.when(value_type == "number", F.col("value").cast("double"))},
    )
    field_stats = checkpoint(
        fields.groupBy(F.col("key").alias("field_name")).agg(
            F.count("*").alias("present"),
            *(
                F.count_if(value_type == name).alias(f"{name}_count")
                for name in type_names
            ),
            F.min(finite(F.col("number"))).alias("min_value"),
            F.max(finite(F.col("number"))).alias("max_value"),
        )
    )
    object_count = field_stats.agg(F.max("present")).scalar()
    return field_stats.filter(F.col("field_name").isNotNull()).select(
        "field_name",
        F.col("field_name").isin(*TELEMETRY_FIELDS).alias("expected"),
        *(f"{name}_count" for name in type_names),
        (object_count - F.col("present")).alias("missing_count"),
        "min_value",
        "max_value",
    )


def telemetry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the telemetry topic for schema drift: missing values, type changes and unexpected keys."""
    return profile_fields(read_telemetry(spark, data_dir))


def _compute_window_close_times(
    readings: DataFrame, delays_s: Sequence[int], window_s: int
) -> DataFrame:
    """Return ``delay_s, window_no, closed_at``: the first arrival that advances the watermark past each window."""
    watermark_window_no = F.floor((F.col("sim_time") - F.col("delay_s")) / window_s)
    # Also emit a row for the reading's own window, in case the watermark skips it.
    window_entries = F.array(
        F.struct(
            watermark_window_no.alias("window_no"),
            F.col("arrived_at").alias("reached_at"),
        ),
        F.struct("window_no", F.lit(None).alias("reached_at")),
    )
    later_windows = (
        Window.partitionBy("delay_s")
        .orderBy(F.desc("window_no"))
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    return (
        readings.groupBy("window_no", "sim_time")
        .agg(F.min("arrived_at").alias("arrived_at"))
        .withColumn("delay_s", F.explode(F.lit(list(delays_s))))
        .select("delay_s", F.inline(window_entries))
        .groupBy("delay_s", "window_no")
        .agg(F.min("reached_at").alias("reached_at"))
        .select(
            "delay_s",
            "window_no",
            F.min("reached_at").over(later_windows).alias("closed_at"),
        )
    )


def _last_entry_per_key(parsed: Column) -> Column:
    """Return the last entry for each key of a parsed JSON object, since parsing preserves duplicate keys."""
    reversed_keys = F.reverse(F.map_keys(parsed))
    entries = F.map_entries(parsed)
    deduplicated = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    return F.when(
        F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed), entries
    ).otherwise(deduplicated)
