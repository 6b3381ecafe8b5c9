import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators import graphs
from kerbflow.operators.areas import label_connected_cells
from kerbflow.operators.coverage import greedy_cover
from kerbflow.operators.graphs import shortest_paths, page_rank
from kerbflow.sources.storage import create_dataframe
from tests.brute_force import (
    shortest_path_costs,
    find_connected_components,
    greedy_max_coverage,
)
from tests.comparison import assert_same_rows
from tests.sessions import LARGE_SCALE_CONF, create_session


def test_connected_cells_match_flood_fill_across_all_tile_sizes(spark):
    rng = random.Random(4)
    corners = [(0, 0), (1024, -16_384), (-131_072, 64), (179_990, -89_990)]
    cells = {
        (x + rng.randrange(-12, 12), y + rng.randrange(-12, 12))
        for x, y in corners
        for _ in range(260)
    }
    cells |= {(5000 + step, 300 + step % 2) for step in range(3000)}
    areas = defaultdict(set)
    for row in label_connected_cells(
        create_dataframe(spark, list(cells), "cell_x INT, cell_y INT")
    ).collect():
        areas[row.area].add((row.cell_x, row.cell_y))
    assert set(map(frozenset, areas.values())) == find_connected_components(cells)


def test_shortest_paths_has_no_hop_limit(spark):
    rng = random.Random(6)
    edges = [(node, node + 1, 0.5) for node in range(119)] + [
        (3, 3, 0.0),
        (40, 39, 0.0),
    ]
    edges += [
        (rng.randrange(120), rng.randrange(120), rng.uniform(12, 40)) for _ in range(60)
    ]
    start_nodes = {"west": [0, 2], "east": [100], "island": [120]}
    paths = shortest_paths(
        create_dataframe(spark, edges, "source INT, target INT, cost DOUBLE"),
        create_dataframe(
            spark,
            [(name, node) for name in start_nodes for node in start_nodes[name]],
            "origin STRING, node INT",
        ),
        max_cost=30.0,
    )
    expected = [
        (name, *item)
        for name in start_nodes
        for item in shortest_path_costs(edges, start_nodes[name], 30.0).items()
    ]
    assert_same_rows(paths.collect(), expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    weights = np.random.default_rng(1).integers(1, 5, (30, 30)) * (
        np.random.default_rng(2).random((30, 30)) < 0.1
    )
    weights[:4], weights[:, 2:6] = 0, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    scores = np.full(30, 1 / 30)
    for _ in range(iterations):
        scores = 0.15 / 30 + 0.85 * scores @ transition_matrix
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    nodes = create_dataframe(spark, [(node,) for node in range(30)], "node INT")
    ranks_df = page_rank(
        nodes,
        create_dataframe(spark, edges, "source INT, target INT, weight INT"),
        iterations,
        0.85,
    )
    assert_same_rows(ranks_df.collect(), enumerate(scores.tolist()))


@pytest.mark.parametrize("shortlist_size", [1000, 3])
def test_greedy_cover_is_independent_of_shortlist_size(spark, shortlist_size):
    rng = random.Random(9)
    weights = {item: rng.choice([1, 1, 3]) for item in range(24)}
    candidates = {
        f"s{index}": set(rng.sample(range(24), rng.randrange(1, 7)))
        for index in range(25)
    }
    candidates |= {f"twin {index}": set(range(9)) for index in range(4)}
    rows = [
        (name, item, weights[item])
        for name, items in candidates.items()
        for item in items
    ]
    df = create_dataframe(spark, rows, "candidate STRING, element INT, weight INT")
    expected = greedy_max_coverage(candidates, weights, 12)
    assert 3 < len(expected) < 12
    assert greedy_cover(df, 12, shortlist_size) == expected
    assert greedy_cover(df, 2, shortlist_size) == expected[:2]


def test_edge_join_avoids_reshuffling_edges_and_spreads_skewed_keys(spark):
    session = create_session(spark, LARGE_SCALE_CONF)
    edges = session.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS source", "id AS target"
    )
    with graphs._prepare_edge_join(edges) as join_edges:
        joined_df = join_edges(session.range(3000).toDF("node"), "inner")
        partitions_df = joined_df.select("node", F.spark_partition_id().alias("task"))
        assert (
            len(
                {
                    partition_id
                    for node, partition_id in partitions_df.collect()
                    if node == 0
                }
            )
            > 2
        )
        plan = (
            partitions_df._jdf.queryExecution().executedPlan().executedPlan().toString()
        )
    assert plan.count("ENSURE_REQUIREMENTS") == 1
