"""Latest row, top-N rows and exact percentiles per group."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.numbers import is_finite
from kerbflow.operators.sequences import PRECEDING_ROWS_FRAME
from kerbflow.operators.skew import split_hot_keys, stored_in_blocks
from kerbflow.sources.storage import checkpoint


def latest_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, plus any additional group ``aggregates``.

    An aggregate replaces the latest row's column of the same name.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_winner.*", *aggregates)


def top_rows(
    rows: DataFrame, keys: Sequence[str], total_col: str, tiebreak_col: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key by ``total_col``, with ``rank_no``.

    Ties are broken by ascending ``tiebreak_col``. Totals are compared at four decimal places, so
    summation order cannot change a rank. Spark applies the limit in each task before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.round(total_col, 4).desc(), tiebreak_col
    )
    return rows.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= limit
    )


def value_counts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each finite value of a column per key, returning checkpointed ``*keys, value, weight`` rows."""
    finite_rows = rows.filter(is_finite(F.col(column)))
    return checkpoint(
        finite_rows.groupBy(*keys, F.col(column).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute one column per quantile from :func:`value_counts`, interpolating at ``quantile * (n - 1)``.

    Spark's ``percentile`` buffers all values of a group in memory; this uses a sort, which can spill
    to disk. A hot key's values are split into blocks, the block sizes identify which ones contain
    the target ranks, and only those blocks are sorted.
    """
    value = F.col("value")
    weight = F.col("weight")
    weight_below = F.col("below")
    positions = {
        name: quantile * (F.col("size") - 1) for name, quantile in quantiles.items()
    }

    def sum_preceding_weight(window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(weight).over(window.rowsBetween(*PRECEDING_ROWS_FRAME))
        )

    def filter_target_ranks(df: DataFrame, order_by: str) -> DataFrame:
        """Keep rows adjacent to a target position, adding the key's ``size`` and the weight ``below`` each row."""
        window = Window.partitionBy(*keys).orderBy(order_by)
        size = F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        is_target = reduce(
            or_,
            (
                (weight_below - 1 < pos) & (pos < weight_below + weight)
                for pos in positions.values()
            ),
        )
        return df.withColumns(
            {"size": size, "below": sum_preceding_weight(window)}
        ).filter(is_target)

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(F.when(weight_below <= rank, value))
            for rank in (F.floor(position), F.ceil(position))
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    regular_rows, hot_rows = split_hot_keys(counts, keys)
    ranked = filter_target_ranks(regular_rows, "value")
    if hot_rows is not None:
        hot_rows = stored_in_blocks(hot_rows, "value")
        block_keys = [*keys, "block"]
        blocks = filter_target_ranks(
            hot_rows.groupBy(block_keys).agg(F.sum(weight).alias("weight")), "block"
        ).drop("weight")
        offset = sum_preceding_weight(Window.partitionBy(*block_keys).orderBy(value))
        ranked = ranked.unionByName(
            hot_rows.join(blocks, block_keys)
            .withColumn("below", weight_below + offset)
            .drop("block")
        )
    return ranked.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
