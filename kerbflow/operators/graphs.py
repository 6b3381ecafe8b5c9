"""Graph algorithms on a directed edge list (``source, target``).

The edges are partitioned and sorted once. Each iteration then shuffles only the node values.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.joins import replicate_per_salt, salted_join
from kerbflow.operators.skew import find_hot_keys, with_salt_count
from kerbflow.settings import MIN_HOT_ROWS, SHUFFLE_TASKS
from kerbflow.sources.storage import cached, measured_checkpoint


def shortest_paths(
    links: DataFrame, start_nodes: DataFrame, max_cost: float
) -> DataFrame:
    """Return ``origin, node, cost`` for every node within ``max_cost`` of any of an origin's start nodes.

    ``links`` must have a non-negative ``cost``, and ``start_nodes`` must hold distinct ``origin, node`` rows.
    Each iteration relaxes only the outgoing edges of nodes whose cost just improved, until convergence.
    """
    cost, improved = F.col("cost"), F.col("fell")
    costs = start_nodes.select(
        "origin", "node", F.lit(0.0).alias("cost"), F.lit(True).alias("fell")
    )
    with _prepare_edge_join(links.withColumnRenamed("cost", "link_cost")) as join_edges:
        while True:
            costs, stats = measured_checkpoint(costs, frontier=F.count_if(improved))
            if not stats["frontier"]:
                return costs.drop("fell")
            candidate_cost = (cost + F.col("link_cost")).alias("cost")
            candidates = join_edges(costs.filter(improved), "inner").select(
                "origin", "target", candidate_cost, F.lit(None)
            )
            costs = (
                costs.select("origin", "node", cost, cost.alias("known"))
                .union(candidates.filter(cost <= max_cost))
                .groupBy("origin", "node")
                .agg(
                    F.min(cost).alias("cost"),
                    (~F.min(cost).eqNullSafe(F.min("known"))).alias("fell"),
                )
            )


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes`` (``node``), using the ``weight`` of each edge. Scores sum to 1.

    Dangling nodes distribute their score uniformly. That contribution and the teleport term are the
    same for all nodes, so each iteration tracks only the inflow along edges and a scalar base score.
    """
    node_count = max(nodes.count(), 1)
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (F.col("weight") / F.col("total")).alias("share")

    inflow = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / node_count
    with _prepare_edge_join(
        salted_join(links, out_weights, ["source"]).select("source", "target", share)
    ) as join_edges:
        for _ in range(iterations):
            contributions = base_score * F.sum("share") + F.sum(
                F.col("share") * F.zeroifnull("inflow")
            )
            by_target = join_edges(inflow, "left").groupBy(
                F.col("target").alias("node")
            )
            inflow, stats = measured_checkpoint(
                by_target.agg((damping * contributions).alias("inflow")),
                total=F.zeroifnull(F.sum("inflow")),
            )
            base_score = (1 - stats["total"]) / node_count
    return (
        nodes.join(inflow, "node", "left")
        .withColumn("score", base_score + F.zeroifnull("inflow"))
        .drop("inflow")
    )


@contextmanager
def _prepare_edge_join(
    links: DataFrame,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that joins the edges to values keyed by source ``node``, without reshuffling the edges.

    The edges of a hot source are salted across several tasks. Partitions lost with an executor are
    recomputed from a checkpoint.
    """
    spark = links.sparkSession
    join_keys = ["node", "_salt"]
    edges, stats = measured_checkpoint(
        links.withColumnRenamed("source", "node"), count=F.count("*")
    )
    hot_keys = find_hot_keys(edges, ["node"])
    num_partitions = max(
        min(
            SHUFFLE_TASKS.of(spark),
            math.ceil(stats["count"] / max(MIN_HOT_ROWS.of(spark), 1)),
        ),
        2,
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_parts", F.lit(1))
            if hot_keys is None
            else with_salt_count(df, ["node"], hot_keys)
        )

    salted = (
        add_salt_count(edges)
        .withColumn("_salt", F.pmod(F.hash("target"), F.col("_parts")))
        .drop("_parts")
    )
    with cached(
        salted.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        # Materialize the cache: Spark only knows its partitioning once it is populated.
        cached_edges.count()
        yield lambda values, how: cached_edges.join(
            replicate_per_salt(add_salt_count(values)).hint("merge"), join_keys, how
        )
