"""Fully distributed connected components, and materialized intermediate tables for iterative jobs."""

import math
from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.tasks import Columns, map_partitions
from kerbflow.operators.joins import salted_join, estimate_total_bytes
from kerbflow.settings import MIN_HOT_ROWS
from kerbflow.sources.storage import measured_checkpoint, write_table

_BYTES_PER_TASK = 8 * 2**20


class Stored(NamedTuple):
    """A DataFrame checkpointed to shared storage, with its row count and aggregate metrics (``measured``)."""

    rows: DataFrame
    size: int
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: Column) -> "Stored":
        """Checkpoint ``df`` and coalesce it by estimated size, so smaller tables are read by fewer tasks."""
        checkpointed, metrics = measured_checkpoint(
            df, _size=F.count("*"), _bytes=estimate_total_bytes(df), **aggregates
        )
        num_partitions = max(
            math.ceil(metrics["_bytes"] / _BYTES_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(checkpointed.coalesce(num_partitions), metrics["_size"], metrics)

    def join(self, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
        return join_skewed(self.rows, right, key, self.size, how)


def materialize_rows(df: DataFrame) -> DataFrame:
    return Stored.of(df).rows


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_rows_per_key: int,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``left``, skipping skew detection if no key can be hot."""
    if max_rows_per_key <= MIN_HOT_ROWS.of(left.sparkSession):
        return left.join(right, key, how)
    return salted_join(left, right, [key], how)


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 200_000
) -> DataFrame:
    """Given ``one, other`` edges, return ``node, root`` for every node except the smallest in each component.

    In each iteration, every task first contracts its local edges into star graphs. Each node then takes its smallest
    root as its parent, links its other roots to that parent, and is repointed to its grandparent (pointer jumping).
    Path lengths at least halve, and the edge count never grows.
    """
    edges = Stored.of(edges_df.select("one", "other"))
    while True:
        coalesced = edges.rows.coalesce(max(math.ceil(edges.size / edges_per_task), 1))
        # Write a table because a checkpoint would inherit Spark's size estimate, which is squared on every iteration.
        star_edges = write_table(
            map_partitions(
                coalesced,
                partial(_contract_partition, edges_per_task),
                "node BIGINT, root BIGINT",
            )
        )
        parents = Stored.of(
            star_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        roots_to_merge = join_skewed(
            star_edges, parents.rows, "node", edges.size
        ).filter(F.col("root") != F.col("parent"))
        with_grandparents = parents.join(
            parents.rows.toDF("parent", "grandparent"), "parent", "left"
        )
        next_edges = roots_to_merge.select("root", "parent", F.lit(True)).union(
            with_grandparents.select(
                "node",
                F.coalesce("grandparent", "parent"),
                F.col("grandparent").isNotNull(),
            )
        )
        edges = Stored.of(
            next_edges.toDF("one", "other", "changed"), changes=F.count_if("changed")
        )
        if not edges.measured["changes"]:
            return parents.rows.toDF("node", "root")


def _contract_partition(
    most_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edges = np.empty((2, 0), np.int64)
    for batch in batches:
        edges = np.hstack([edges, [batch["one"].to_numpy(), batch["other"].to_numpy()]])
        while edges.shape[1] > most_links:
            yield _contract_edges(edges[:, :most_links])
            edges = edges[:, most_links:]
    yield _contract_edges(edges)


def _contract_edges(edges: np.ndarray) -> Columns:
    nodes, (src, dst) = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    non_root_mask = nodes != nodes[root]
    return {"node": nodes[non_root_mask], "root": nodes[root[non_root_mask]]}
