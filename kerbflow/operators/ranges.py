"""Range partitioning on a string key, using boundaries sampled from the data.

Unlike ``repartitionByRange``, this exposes the range as a column, so a window can be partitioned by it.
The boundaries are literals in the query plan, so the assignment is stable across task retries.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.settings import SHUFFLE_TASKS

# Ranges are hash-partitioned, so each task needs several to balance the load.
_RANGES_PER_TASK = 16
_MAX_RANGES = 2**16
_BOUNDARY_CHARS = 256


def sample_range_boundaries(df: DataFrame, key: Column) -> list[str]:
    """Return sorted boundaries for ranges of similar size. Their number is capped regardless of the row count."""
    num_ranges = min(_RANGES_PER_TASK * SHUFFLE_TASKS.of(df.sparkSession), _MAX_RANGES)
    sample = df.sample(num_ranges / max(df.count(), num_ranges), seed=0)
    keys = sample.select(F.substring(key, 1, _BOUNDARY_CHARS).alias("key"))
    return sorted(
        {row.key for row in keys.orderBy(F.xxhash64("key")).take(2 * num_ranges)}
    )


def range_index(key: Column, boundaries: Sequence[str]) -> Column:
    """Return the number of boundaries less than or equal to ``key``, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "ARRAY<STRING>")
    steps = F.lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundary_array, index + step - 1) <= value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Bind the key to a lambda variable so it is evaluated once rather than at every step.
    return F.transform(F.array(key), binary_search)[0]


def string_sort_key(*numbers: Column) -> Column:
    """Encode BIGINT values as a string key that preserves their sort order."""
    return F.concat(
        *(
            F.lpad(F.hex(number.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
            for number in numbers
        )
    )
