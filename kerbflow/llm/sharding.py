"""Consistent hashing with bounded loads, implemented with DataFrame operations only.

Each shard owns many virtual nodes on a hash ring. A row is hashed to a ring position and assigned to the
first node clockwise whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018).

Overflow depends only on the row count at each position. Placements are therefore computed from these
counts, whose number is fixed by the ring size, and each row looks up its placement by its rank within
its position. Rows are shuffled once, no matter how far the overflow cascades.
"""

import hashlib
import json
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.names import columns_of_type

_PLACEMENTS_SCHEMA = "ARRAY<STRUCT<at: BIGINT, from_rank: BIGINT, to_rank: BIGINT, shard: INT, first_slot: BIGINT>>"


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard loads.

    ``slack`` is the fraction by which a shard may exceed the mean load; at 0, row counts differ by at most one.
    Increasing ``slack`` or ``virtual_nodes`` per shard reassigns fewer rows when the shards or the data change.
    Assignments are comparable only between rings with the same number of ``positions``.
    """

    shards: int
    slack: float = 0.0
    virtual_nodes: int = 256
    positions: int = 2**15

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes, self.positions) < 1 or self.slack < 0:
            raise ValueError(
                f"counts must be positive and the slack must not be negative: {self}"
            )

    def nodes(self) -> list[tuple[float, int]]:
        """Return ``(position, shard)`` for every virtual node, in clockwise order."""
        return sorted(
            (
                int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:6])
                / 2**48
                * self.positions,
                shard,
            )
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def placements(self, counts: Mapping[int, int]) -> Iterator[dict]:
        """Yield placements that map each position's rank ranges to shard slots.

        All rows try their primary node, nearest first, before any moves on to the next node,
        so overflow never displaces a row from its primary node.
        """
        node_positions, node_shards = zip(*self.nodes())
        capacities = self.capacities(sum(counts.values()))
        loads = [0] * self.shards
        primary_nodes = {
            pos: bisect_left(node_positions, pos) % len(node_positions)
            for pos in counts
        }
        by_distance = sorted(
            counts,
            key=lambda pos: (
                (node_positions[primary_nodes[pos]] - pos) % self.positions,
                pos,
            ),
        )
        queue = deque((pos, primary_nodes[pos], 0) for pos in by_distance)
        while queue:
            pos, node, rank = queue.popleft()
            shard = node_shards[node]
            if size := min(counts[pos] - rank, capacities[shard] - loads[shard]):
                yield {
                    "at": pos,
                    "from_rank": rank,
                    "to_rank": rank + size,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += size
            if rank + size < counts[pos]:
                queue.append((pos, (node + 1) % len(node_positions), rank + size))


def assign_shards(df: DataFrame, ring: HashRing) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, where ``slot`` is the zero-based row index within a shard.

    The shard key is ``doc_id``, so large sources and duplicate clusters are distributed like any other rows.
    Null is a valid key. Rows with the same id get distinct slots, ordered by a hash of their other values.
    The ids are read twice, so the input must be deterministic.
    """
    df = df.drop("shard", "slot")
    position = F.pmod(
        F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(ring.positions)
    ).alias("position")
    counts = dict(df.groupBy(position).count().collect())
    plan = F.from_json(
        F.lit(json.dumps(list(ring.placements(counts)), separators=(",", ":"))),
        _PLACEMENTS_SCHEMA,
    )
    placements = df.sparkSession.range(0, 1, numPartitions=1).select(F.inline(plan))

    hash_columns = columns_of_type(df, "string", "bigint", "int")
    window = Window.partitionBy("position").orderBy("row.doc_id", "tie")
    rank = F.col("rank")
    return (
        df.select(
            F.struct("*").alias("row"),
            position,
            F.xxhash64(F.lit(0), *hash_columns).alias("tie"),
        )
        .withColumn("rank", F.row_number().over(window) - 1)
        .join(
            F.broadcast(placements),
            (F.col("position") == F.col("at"))
            & (F.col("from_rank") <= rank)
            & (rank < F.col("to_rank")),
        )
        .select(
            "row.*",
            "shard",
            (F.col("first_slot") + rank - F.col("from_rank")).alias("slot"),
        )
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``.

    Multiple tasks can write to one shard. Reading its files in name order gives ascending slots.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
