"""Connected-component labelling of map grid cells."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.storage import checkpoint, measured_checkpoint

# Tiles are 2**bits cells wide. The largest covers every index up to _CELL_INDEX_LIMIT on either side of zero.
_TILE_BITS = (6, 10, 14, 17, 20)
_CELL_INDEX_LIMIT = 2**19
# Four of a cell's eight neighbours, so that each edge is generated only once.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Label distinct grid cells (``cell_x, cell_y``) with ``area``, the id of their 8-connected component.

    Components are merged within small tiles first, then within progressively larger ones, so a chain of
    any length takes at most five passes. A task processes only the edges between the subtiles of one
    tile, which number a few million even if the input covers the whole globe.
    """
    labels = checkpoint(
        cells.select("cell_x", "cell_y", _cell_id(*_unsigned_indexes()).alias("area"))
    )
    edges, metrics = measured_checkpoint(
        _find_adjacent_areas(labels), tile_sizes=F.collect_set("tile_bits")
    )
    for bits in sorted(metrics["tile_sizes"]):
        label_mapping = checkpoint(
            _merge_within_tiles(edges.where(F.col("tile_bits") == bits), bits)
        )
        labels = _relabel(labels, "area", label_mapping)
        edges = _relabel(_relabel(edges, "area", label_mapping), "other", label_mapping)
    return labels


def _find_adjacent_areas(labels: DataFrame) -> DataFrame:
    """Return an ``area, other`` edge per pair of adjacent cells, with the size of the smallest tile containing both."""
    x, y = _unsigned_indexes()
    neighbour_x = x + F.col("dx")
    neighbour_y = y + F.col("dy")
    offsets = F.array(
        *(
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
            for dx, dy in _FORWARD_NEIGHBOURS
        )
    )
    differing_bits = x.bitwiseXOR(neighbour_x).bitwiseOR(y.bitwiseXOR(neighbour_y))
    tile_bits = F.coalesce(
        *(F.when(differing_bits < 2**bits, bits) for bits in _TILE_BITS)
    )
    return (
        labels.select("*", F.inline(offsets))
        .withColumns(
            {
                "other": _cell_id(neighbour_x, neighbour_y),
                "x": x,
                "y": y,
                "tile_bits": tile_bits,
            }
        )
        .select("area", "other", "x", "y", "tile_bits")
        .join(labels.select(F.col("area").alias("other")), "other", "semi")
    )


def _merge_within_tiles(edges: DataFrame, bits: int) -> DataFrame:
    """Map each area in ``edges`` (``old``) to the smallest area id connected to it within its tile (``new``)."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def union_find(tile_edges: pd.DataFrame) -> pd.DataFrame:
        areas, endpoints = np.unique(
            tile_edges[["area", "other"]].to_numpy(), return_inverse=True
        )
        src, dst = endpoints.reshape(-1, 2).T
        parent = np.arange(len(areas))
        while (parent[src] != parent[dst]).any():
            # Attach each edge's larger root to its smaller root, then apply path compression.
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pd.DataFrame({"old": areas, "new": areas[parent]})

    tiles = edges.groupBy(F.shiftright("x", bits), F.shiftright("y", bits))
    return tiles.applyInPandas(union_find, "old BIGINT, new BIGINT")


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _unsigned_indexes() -> list[Column]:
    return [
        F.col(name).cast("bigint") + _CELL_INDEX_LIMIT for name in ("cell_x", "cell_y")
    ]


def _cell_id(x: Column, y: Column) -> Column:
    return x * 2**32 + y
