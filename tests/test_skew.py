"""A key with a third of all rows is spread over many tasks, and no row is lost on the way."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from kerbflow.operators.joins import LookupTable, salted_join
from kerbflow.operators.ranges import (
    range_index,
    sample_range_boundaries,
    string_sort_key,
)
from kerbflow.operators.skew import find_hot_keys, split_hot_keys, stored_in_blocks
from kerbflow.operators.tracks import track_points, with_previous
from kerbflow.settings import BROADCAST_LIMIT_BYTES
from kerbflow.sources.storage import create_dataframe, write_table
from kerbflow.streaming.runner import StreamRun, await_all
from tests.comparison import assert_same_rows
from tests.sessions import LARGE_SCALE_CONF, AQE_DISABLED_CONF, create_session

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def spark(spark):
    return create_session(spark, AQE_DISABLED_CONF)


def make_skewed_readings(spark, hot_time_expr: str):
    """Build readings for about 1,000 vehicles. One has a third of the rows, with times from the SQL ``hot_time_expr``."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id AS reading_id",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS vehicle_id",
        f"double(if(id % 3 = 0, {hot_time_expr}, id div 1000)) AS sim_time",
    )


def max_partition_share(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_key_is_hot_only_if_it_would_overload_a_task(spark):
    readings_df = make_skewed_readings(spark, "id")
    unskewed_df, hot_df = split_hot_keys(readings_df, ["vehicle_id"])
    assert_same_rows(
        hot_df.groupBy("vehicle_id").count().collect(), [("hot", NUM_ROWS // 3)]
    )
    assert unskewed_df.count() == NUM_ROWS - NUM_ROWS // 3
    assert find_hot_keys(unskewed_df, ["vehicle_id"]) is None
    assert find_hot_keys(readings_df.filter("reading_id < 300"), ["vehicle_id"]) is None
    assert find_hot_keys(readings_df.filter("false"), ["vehicle_id"]) is None


@pytest.mark.parametrize(
    "order", ["id", "-1e-12D * id", "if(id % 2 = 0, 1e-9D * id, pow(id, 3))"]
)
def test_blocks_are_ordered_and_balanced_regardless_of_value_distribution(spark, order):
    blocks_df = stored_in_blocks(
        spark.range(NUM_ROWS).selectExpr(f"{order} AS place"), "place"
    )
    bounds = (
        blocks_df.groupBy("block")
        .agg(F.min("place"), F.max("place"))
        .orderBy("block")
        .collect()
    )
    assert all(prev[2] < curr[1] for prev, curr in zip(bounds, bounds[1:]))
    assert max_partition_share(blocks_df, F.col("block")) < 0.1


def test_hot_vehicle_sort_is_distributed_even_for_subsecond_time_range(spark):
    lagged_df = with_previous(
        track_points(make_skewed_readings(spark, "id * 1e-6D")), []
    ).filter("previous IS NOT NULL")
    assert lagged_df.count() == NUM_ROWS - 1001
    assert max_partition_share(lagged_df, F.spark_partition_id()) < 0.25


def test_hot_key_is_deduplicated_to_latest_reading(spark):
    points_df = track_points(make_skewed_readings(spark, "7")).filter(
        "vehicle_id = 'hot'"
    )
    assert_same_rows(
        points_df.select("sim_time", "reading_id").collect(), [(7, NUM_ROWS - 3)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    session = create_session(spark, LARGE_SCALE_CONF | AQE_DISABLED_CONF)
    join_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 7 > 0, F.col("id") % 1000
    )
    left_df = session.range(40_000, numPartitions=8).withColumn("key", join_key)
    right_df = session.range(1200).select(
        (F.col("id") % 600).alias("key"), F.col("id").alias("other")
    )
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key", how).collect())
    if how != "anti":
        assert (
            joined_df.select("key", F.spark_partition_id())
            .filter("key = 0")
            .distinct()
            .count()
            > 2
        )


def test_salted_join_keeps_all_streaming_rows_without_sampling(spark, tmp_path):
    session = create_session(spark, LARGE_SCALE_CONF)
    readings_df = write_table(
        make_skewed_readings(session, "id").filter("reading_id % 29 = 0"),
        f"{tmp_path}/readings",
    )
    stream_df = session.readStream.schema(readings_df.schema).parquet(
        f"{tmp_path}/readings"
    )
    joined_df = salted_join(
        stream_df, readings_df.select("vehicle_id").distinct(), ["vehicle_id"]
    ).select(readings_df.columns)
    await_all(
        StreamRun(f"{tmp_path}/checkpoint").append_to_table(
            joined_df, f"{tmp_path}/joined"
        )
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/joined").collect(), readings_df.collect()
    )


@pytest.mark.parametrize("count", [0, 1, 900])
def test_range_index_counts_boundaries_at_or_below_key(spark, count):
    keys_df = create_dataframe(
        spark,
        [(f'{"é\x00"[: n % 3]}"{n * 7919 % 1000}',) for n in range(count)],
        "key STRING",
    )
    boundaries = sample_range_boundaries(keys_df, F.col("key"))
    indexed_keys = keys_df.select(
        "key", range_index(F.col("key"), boundaries)
    ).collect()
    assert len(boundaries) <= 256 and all(
        index == bisect_right(boundaries, key) for key, index in indexed_keys
    )


def test_string_sort_key_preserves_numeric_order(spark):
    pairs = [
        (first, second)
        for first in (-(2**63), -17, -1, 0, 16, 2**63 - 1)
        for second in (-1, 0, 255)
    ]
    df = create_dataframe(spark, pairs[::-1], "first BIGINT, second BIGINT")
    assert (
        df.orderBy(string_sort_key(F.col("first"), F.col("second"))).collect() == pairs
    )


@pytest.mark.parametrize(
    "nest", [F.struct, F.array, lambda text: F.array(F.struct(text.cast("binary")))]
)
def test_lookup_table_size_includes_nested_strings(spark, nest):
    df = create_session(spark, {BROADCAST_LIMIT_BYTES.key: 10_000}).range(10)
    small_df, large_df = (
        df.withColumn("nested", nest(F.lit("x" * length))) for length in (1, 1000)
    )
    assert LookupTable(small_df).is_broadcast
    assert not LookupTable(large_df).is_broadcast
