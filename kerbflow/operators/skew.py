"""Data skew handling: hot key detection and range partitioning into evenly sized blocks.

Both rely on sampling. A poor sample affects load balance but never correctness, and the data retained
from it is bounded by the number of shuffle tasks, not by the input size.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.settings import MIN_HOT_ROWS, SHUFFLE_TASKS
from kerbflow.sources.storage import create_dataframe, measured_checkpoint

# A key is hot when its row count exceeds this fraction of an average task's rows.
_HOT_TASK_FRACTION = 0.5
# The sampling fraction is chosen so that the smallest hot key has about this many sampled rows.
_SAMPLES_PER_HOT_KEY = 200
# Salted keys and blocks are hash-partitioned, so each task needs several to balance the load.
_SPLITS_PER_TASK = 16
_MAX_BLOCKS = 100_000


def sample_predicate(spark: SparkSession) -> Column:
    """Return a sampling filter for :func:`find_hot_keys`, so an existing scan can supply the sample."""
    return F.rand(seed=0) < _sample_fraction(spark)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> DataFrame | None:
    """Return the keys that would overload a task, or None if there are none.

    Each row has ``_key``, the hash of the key columns, and ``_parts``, the key's salt count.
    The result has fewer than two rows per shuffle task.
    If a ``sample`` drawn with :func:`sample_predicate` is provided, ``rows`` is not scanned.
    """
    spark = rows.sparkSession
    min_rows = max(MIN_HOT_ROWS.of(spark), 1)
    fraction = _sample_fraction(spark)
    num_tasks = SHUFFLE_TASKS.of(spark)

    if sample is None:
        sample = rows.select(*keys).sample(fraction, seed=0)
    sample = sample.select(F.xxhash64(*keys).alias("_key"))
    # The rollup adds the total sample size under a null key.
    candidates = (
        sample.rollup("_key").count().filter(F.col("count") > min_rows * fraction)
    )
    counts = dict(
        candidates.orderBy(F.desc("count")).take(
            math.ceil(num_tasks / _HOT_TASK_FRACTION) + 1
        )
    )
    avg_rows_per_task = counts.pop(None, 0) / num_tasks
    loads = {key: count / avg_rows_per_task for key, count in counts.items()}
    hot_keys = [
        (key, math.ceil(load * _SPLITS_PER_TASK))
        for key, load in loads.items()
        if load > _HOT_TASK_FRACTION
    ]
    return (
        create_dataframe(spark, hot_keys, "_key BIGINT, _parts INT")
        if hot_keys
        else None
    )


def with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt count ``_parts`` from :func:`find_hot_keys`, defaulting to 1 for other keys."""
    joined = rows.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key"), "left"
    )
    return joined.drop("_key").fillna({"_parts": 1})


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular-key rows and hot-key rows. The latter is None if no key is hot."""
    hot_keys = find_hot_keys(rows, keys, sample)
    if hot_keys is None:
        return rows, None
    annotated = with_salt_count(rows, keys, hot_keys)
    is_hot = F.col("_parts") > 1
    return annotated.filter(~is_hot).drop("_parts"), annotated.filter(is_hot).drop(
        "_parts"
    )


def with_blocks(rows: DataFrame, order: str, row_count: int) -> DataFrame:
    """Add a ``block`` index that increases with ``order`` and splits the rows into ranges of similar size.

    ``order`` must be a column of finite numbers. The boundaries are sampled from it, so they follow its
    distribution even if skewed. They are constants in the query plan, so blocks are stable across task retries.
    """
    spark = rows.sparkSession
    if row_count <= MIN_HOT_ROWS.of(spark):
        return rows.withColumn("block", F.lit(0))
    num_blocks = min(_SPLITS_PER_TASK * SHUFFLE_TASKS.of(spark), _MAX_BLOCKS)
    sample = (
        rows.select(order)
        .sample(min(num_blocks / row_count, 1.0), seed=0)
        .orderBy(order)
        .take(2 * num_blocks)
    )
    # Bucketizer needs at least one finite split, even if the sample is empty.
    splits = sorted({-math.inf, 0.0, math.inf, *(float(value) for (value,) in sample)})
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="block").transform(
        rows
    )
    return bucketed.withColumn("block", F.col("block").cast("int"))


def stored_in_blocks(rows: DataFrame, order: str) -> DataFrame:
    """Checkpoint the rows, then apply :func:`with_blocks`. Use for inputs that are expensive to recompute."""
    checkpointed, stats = measured_checkpoint(rows, row_count=F.count("*"))
    return with_blocks(checkpointed, order, stats["row_count"])


def _sample_fraction(spark: SparkSession) -> float:
    return min(_SAMPLES_PER_HOT_KEY / max(MIN_HOT_ROWS.of(spark), 1), 1.0)
