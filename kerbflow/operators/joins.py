"""Equi-joins that handle skewed join keys on the large side."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from kerbflow.operators.skew import find_hot_keys, with_salt_count
from kerbflow.settings import BROADCAST_LIMIT_BYTES
from kerbflow.sources.storage import measured_checkpoint

# Hash table overhead per value and per row, excluding variable-length data.
_VALUE_BYTES = 8
_ROW_BYTES = 32
_VARYING = (ArrayType, BinaryType, StringType, StructType)
# A stream's key distribution is unknown, so every key gets this many salts.
_STREAM_PARTS = 16


class LookupTable:
    """The smaller side of a join, checkpointed with an estimate of its size.

    It is broadcast if it fits the limit, and otherwise joined with :func:`salted_join`. Its columns must be
    atomic types, or structs or arrays of them. ``measured`` holds the ``aggregates`` over the whole table.
    ``limit_bytes`` lowers the session's broadcast limit for this table.
    """

    def __init__(
        self, rows: DataFrame, *, limit_bytes: float = math.inf, **aggregates: Column
    ):
        self.rows, self.measured = measured_checkpoint(
            rows, _size=estimate_total_bytes(rows), **aggregates
        )
        self.is_broadcast = self.measured["_size"] <= min(
            limit_bytes, BROADCAST_LIMIT_BYTES.of(rows.sparkSession)
        )

    def join_to(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.is_broadcast:
            return left.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(left, self.rows, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hint: str = "merge",
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting the hot keys of ``left``.

    Each hot key gets a salt count proportional to its size, and only its rows in ``right`` are
    replicated per salt. A stream cannot be sampled in advance, so all of ``right`` is replicated for it.
    The join keys must have the same types on both sides. ``hint`` is Spark's join hint for ``right``.
    """
    if left.isStreaming:
        left, right = (
            side.withColumn("_parts", F.lit(_STREAM_PARTS)) for side in (left, right)
        )
    elif (hot_keys := find_hot_keys(left, keys)) is not None:
        left, right = (with_salt_count(side, keys, hot_keys) for side in (left, right))
    else:
        return left.join(right.hint(hint), list(keys), how)
    # Salting by partition ID is stable across task retries and separates identical rows from different partitions.
    salted = left.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.col("_parts"))
    ).drop("_parts")
    return salted.join(
        replicate_per_salt(right).hint(hint), [*keys, "_salt"], how
    ).drop("_salt")


def replicate_per_salt(rows: DataFrame) -> DataFrame:
    """Replicate each row for every ``_salt`` in ``[0, _parts)`` and drop ``_parts``."""
    return rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    ).drop("_parts")


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of the rows."""
    return F.zeroifnull(F.sum(_ROW_BYTES + _row_bytes(rows.schema, F.col)))


def _row_bytes(schema: StructType, get_field: Callable[[str], Column]) -> Column:
    sizes = (
        _variable_length_bytes(get_field(field.name), field.dataType)
        for field in schema
        if isinstance(field.dataType, _VARYING)
    )
    return sum(sizes, F.lit(_VALUE_BYTES * len(schema)).cast("bigint"))


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return _row_bytes(kind, value.getField)
    if isinstance(kind, ArrayType):
        element_schema = StructType().add("element", kind.elementType)
        zero = F.lit(0).cast("bigint")
        return F.zeroifnull(
            F.aggregate(
                value,
                zero,
                lambda acc, x: acc + _row_bytes(element_schema, lambda _: x),
            )
        )
    return F.zeroifnull(F.octet_length(value))
