import re
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbflow.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, get_executed_plan


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(5003).toDF("doc_id")


def collect_shard_assignments(keys_df, ring: HashRing) -> dict[int, int]:
    return dict(assign_shards(keys_df, ring).select("doc_id", "shard").collect())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignment_matches_sequential_clockwise_probing(keys, slack):
    ring = HashRing(7, slack, virtual_nodes=3, positions=256)
    node_positions, node_shards = zip(*ring.nodes())
    key_positions = dict(
        keys.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(256))).collect()
    )
    node_by_key = {
        key: bisect_left(node_positions, position) % len(node_positions)
        for key, position in key_positions.items()
    }
    queue = sorted(
        key_positions,
        key=lambda key: (
            (node_positions[node_by_key[key]] - key_positions[key]) % 256,
            key,
        ),
    )
    capacities = ring.capacities(len(queue))
    loads = Counter()
    expected = []
    for key in queue:
        shard = node_shards[node_by_key[key] % len(node_positions)]
        if loads[shard] < capacities[shard]:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            node_by_key[key] += 1
            queue.append(key)
    assert len(queue) > len(key_positions)
    assert sorted(assign_shards(keys, ring).collect()) == sorted(expected)


def test_shards_are_balanced_and_adding_a_shard_reassigns_few_rows(keys):
    before = collect_shard_assignments(keys, HashRing(24))
    after = collect_shard_assignments(keys, HashRing(25))
    assert (
        set(Counter(before.values()).values()) == {208, 209}
        and len(set(before.values())) == 24
    )
    assert sum(before[key] != after[key] for key in before) < 2.5 * len(before) / 25


def test_edge_case_rows_get_unique_slots_and_preserve_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assigned_df = assign_shards(docs_df, HashRing(5))
    assert Counter(assigned_df.drop("shard", "slot").collect()) == Counter(
        docs_df.drop("shard", "slot").collect()
    )
    assert sorted(assigned_df.select("slot", "shard").collect()) == [
        divmod(i, 5) for i in range(len(make_edge_case_rows()))
    ]


def test_plan_has_one_shuffle_and_no_python_execution(keys):
    plan = get_executed_plan(assign_shards(keys, HashRing(24)))
    assert plan.count("Exchange hashpartitioning") == 1 and not re.search(
        "Python|Arrow|RDD|NestedLoop", plan
    )


def test_write_shards_sorts_rows_by_slot(keys, tmp_path):
    write_shards(assign_shards(keys, HashRing(3)), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1668))


@pytest.mark.parametrize("options", [{"shards": 0}, {"shards": 2, "slack": -0.1}])
def test_hash_ring_rejects_invalid_options(options):
    with pytest.raises(ValueError, match="must"):
        HashRing(**options)
