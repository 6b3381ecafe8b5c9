"""Encoding, decoding and validation of telemetry messages: one twelve-field JSON object per reading."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numbers import finite, parse_number
from kerbflow.functions.parsing import parse_json_object
from kerbflow.operators.columns import with_computed
from kerbflow.schemas import (
    COORDINATES,
    TELEMETRY_FIELDS,
    TEXT_FIELDS,
    telemetry_schema,
)


def encode_telemetry() -> Column:
    """Serialize a row's telemetry fields to a JSON ``payload``. All twelve keys are written, even when null."""
    return F.to_json(F.struct(*TELEMETRY_FIELDS), {"ignoreNullFields": "false"}).alias(
        "payload"
    )


def filter_by_run(messages: DataFrame, run_id: int | None = None) -> DataFrame:
    """Filter to one simulation run, for jobs that do not group by run. Messages without a run belong to run 0.

    Timestamps and vehicle ids restart in each run, so if ``run_id`` is None, any run other than 0 fails the job.
    """
    if "run_id" not in messages.columns:
        return messages
    matches_run = F.zeroifnull("run_id") == (run_id or 0)
    if run_id is None:
        error_message = F.format_string(
            "the topic holds simulation run %d; choose one run to work on", "run_id"
        )
        matches_run |= F.raise_error(error_message).cast("boolean")
    return messages.filter(matches_run).drop("run_id")


def decode_telemetry(
    messages: DataFrame, fields: Sequence[str] = TELEMETRY_FIELDS
) -> DataFrame:
    """Parse telemetry ``fields`` from each ``payload`` into columns, without dropping invalid messages.

    A numeric field is null unless it is a finite, unquoted number. If the payload is not a single
    JSON object, all fields are null.
    """
    record = F.col("_sent")
    parsed = parse_json_object(F.col("payload"), f"STRUCT<{telemetry_schema(fields)}>")
    return (
        with_computed(messages, {"_sent": parsed})
        .withColumns(
            {
                name: record[name] if name in TEXT_FIELDS else finite(record[name])
                for name in fields
            }
        )
        .drop("_sent")
    )


def validate_telemetry(messages: DataFrame) -> DataFrame:
    """Add the telemetry fields and ``fault``: the first error's ``reason`` and ``field_name``, or null if valid.

    A valid message has all twelve keys and a finite number, quoted or not, in each numeric field.
    Messages that decode without nulls are already valid, so only the few remaining are parsed again.
    """
    is_complete = reduce(and_, (F.col(name).isNotNull() for name in TELEMETRY_FIELDS))
    validation = F.transform(
        F.array(parse_json_object(F.col("payload"), "MAP<STRING, STRING>")),
        _validate_fields,
    )[0]
    validated = with_computed(
        decode_telemetry(messages), {"_inspected": F.when(~is_complete, validation)}
    )
    numbers = F.col("_inspected.numbers")
    numeric_cols = {
        name: F.coalesce(name, numbers[index])
        for index, name in enumerate(TELEMETRY_FIELDS)
        if name not in TEXT_FIELDS
    }
    return validated.withColumns(
        {**numeric_cols, "fault": F.col("_inspected.fault")}
    ).drop("_inspected")


def decode_telemetry_strict(messages: DataFrame, fail: bool = True) -> DataFrame:
    """Decode and validate messages. Invalid messages fail the job, or are dropped if ``fail`` is False."""
    is_valid = F.col("fault").isNull()
    if fail:
        error_message = F.concat_ws(
            " ", F.lit("invalid telemetry message:"), "fault.reason", "fault.field_name"
        )
        # Raise inside the filter so that column pruning cannot remove the check.
        is_valid = is_valid | F.raise_error(error_message).cast("boolean")
    return validate_telemetry(messages).filter(is_valid).drop("fault")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages rejected by strict decoding, each with its raw payload and first validation error."""
    invalid = validate_telemetry(messages).filter(F.col("fault").isNotNull())
    return invalid.select(
        "topic_partition", "msg_offset", "fault.reason", "fault.field_name", "payload"
    )


def has_time_and_position() -> Column:
    return reduce(
        and_, (F.col(name).isNotNull() for name in ("sim_time", *COORDINATES))
    )


def decode_readings(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse only the time (as ``sim_time``), position and ``fields``, dropping messages missing a time or position."""
    decoded = decode_telemetry(messages, ("timestamp", *COORDINATES, *fields)).drop(
        "payload"
    )
    return decoded.withColumnRenamed("timestamp", "sim_time").filter(
        has_time_and_position()
    )


def _validate_fields(texts: Column) -> Column:
    """Validate a message given as a string map, returning its first ``fault`` and its fields parsed as ``numbers``."""

    def validate_field(name: Column) -> Column:
        reason = (
            F.when(texts.isNull(), "malformed")
            .when(~F.map_contains_key(texts, name), "missing")
            .when(name.isin(*TEXT_FIELDS), None)
            .when(texts[name].isNull(), "null_value")
            .when(parse_number(texts[name]).isNull(), "not_numeric")
        )
        return F.struct(
            reason.alias("reason"), F.when(texts.isNotNull(), name).alias("field_name")
        )

    field_names = F.lit(list(TELEMETRY_FIELDS))
    errors = F.filter(
        F.transform(field_names, validate_field),
        lambda result: result["reason"].isNotNull(),
    )
    numbers = F.transform(field_names, lambda name: parse_number(texts[name]))
    return F.struct(F.get(errors, 0).alias("fault"), numbers.alias("numbers"))
