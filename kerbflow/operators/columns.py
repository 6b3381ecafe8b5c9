"""Helpers to avoid rebuilding and re-evaluating column expressions."""

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, wraps

from pyspark.sql import Column, DataFrame, SparkSession


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expensive expression only once per row.

    Catalyst inlines an expression into every filter it pushes down, which would, for example,
    re-parse a message for each field used in a predicate.
    """
    return pushdown_barrier(df.withColumns(dict(columns)), list(columns))


def pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` with a single-row generator, moving them to the end of the schema."""
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds expressions, since every operator in them requires a JVM call.

    Columns are bound to the JVM that created them, so results are cached per SparkContext.
    """

    @lru_cache
    def cached_build(spark_context, *args):
        return build(*args)

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkSession.active().sparkContext, *args)

    return wrapper
