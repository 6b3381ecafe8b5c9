"""Running values over the ordered rows of a key, without sorting a hot key in one task.

Rows may have a ``block`` column (see :func:`kerbflow.operators.skew.with_blocks`) that cuts their
key into consecutive stretches. Each block is then sorted by itself, and only one row per block
meets the others to carry the value across the cuts. A key whose ``block`` is null, and any frame
without that column, takes a plain window. Keys are never null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def ordered_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    """The window over a key's rows, or over one block of them."""
    block = ["block"] if "block" in rows.columns else []
    return Window.partitionBy(*keys, *block).orderBy(*order)


def with_running_sum(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the sum of the non-null ``value`` over the key's rows up to and including this one."""
    own_block = F.sum(value).over(
        ordered_window(rows, keys, [order]).rowsBetween(*CUMULATIVE_FRAME)
    )
    carried = _with_carry(rows, keys, F.sum, value)
    return carried.select(
        *rows.columns, (own_block + F.zeroifnull("_carry")).alias(name)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Number the rows of each key from 1."""
    return with_running_sum(rows, keys, order, F.lit(1), name)


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: str, value: Column, name: str
) -> DataFrame:
    """Add the greatest ``value`` of the key's earlier rows; null for its first."""
    own_block = F.max(value).over(
        ordered_window(rows, keys, [order]).rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    carried = _with_carry(rows, keys, F.max, value)
    return carried.select(*rows.columns, F.greatest(own_block, "_carry").alias(name))


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], name: str
) -> DataFrame:
    """Add a struct of ``order`` and ``values`` from the key's preceding row. ``order`` has no ties."""
    row = F.struct(order, *values)
    own_block = F.lag(row).over(ordered_window(rows, keys, [order]))
    carried = _with_carry(rows, keys, F.max, row)
    return carried.select(*rows.columns, F.coalesce(own_block, "_carry").alias(name))


def with_lead(
    rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], name: str
) -> DataFrame:
    """Like :func:`row_before`, from the key's following row."""
    row = F.struct(order, *values)
    own_block = F.lead(row).over(ordered_window(rows, keys, [order]))
    carried = _with_carry(rows, keys, F.min, row, later=True)
    return carried.select(*rows.columns, F.coalesce(own_block, "_carry").alias(name))


def _with_carry(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[Column], Column],
    value: Column,
    later: bool = False,
) -> DataFrame:
    """Add ``_carry``: the aggregate of ``value`` over the key's earlier or later blocks, null if there are none."""
    if "block" not in rows.columns:
        return rows.withColumn("_carry", F.lit(None))
    # A frame that grows is evaluated incrementally, so later blocks are the earlier ones in reverse order.
    order = F.desc("block") if later else F.asc("block")
    other_blocks = (
        Window.partitionBy(*keys).orderBy(order).rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    carries = (
        rows.filter(F.col("block").isNotNull())
        .groupBy(*keys, "block")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "block",
            aggregate(F.col("_total")).over(other_blocks).alias("_carry")
        )
    )
    return rows.join(carries, [*keys, "block"], "left")
