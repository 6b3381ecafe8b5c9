"""Exact similarity join for documents in buckets that are too large for one task.

Uses prefix filtering: with shingles sorted by ascending frequency, two similar sets must have overlapping prefixes
(Xiao, Wang, Lin and Yu, 2008). This prunes documents that share only boilerplate and partitions the rest into
candidate groups (``neighbourhood``). Each group is split into blocks, and a task computes the intersection sizes
for a pair of blocks with a matrix product. Candidate pairs are never materialized as rows, and blocks of the
largest component are never compared with each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.graph import Stored, connected_components, materialize_rows
from kerbflow.llm.shingles import LINK_SCHEMA, Similarity
from kerbflow.llm.tasks import Columns, map_batches, map_groups

_SHINGLE_BATCH_SIZE = 2048


def find_links_in_large_buckets(
    docs: DataFrame, similarity: Similarity, block_load: int
) -> DataFrame:
    """Find links that connect all components containing similar documents.

    ``docs`` must be materialized and have the columns ``doc_id, component_id, load, text``.
    """

    def compare_block_pair(tile: pa.Table) -> Columns:
        shingle_sets = [similarity.hashes_of(text) for text in tile["text"].to_pylist()]
        overlaps = _intersection_sizes(shingle_sets)
        sizes = np.array([len(hashes) for hashes in shingle_sets])

        def filter_candidates(row: int, indices: np.ndarray) -> np.ndarray:
            return indices[
                similarity.is_enough(
                    overlaps[row, indices].astype(np.int64), sizes[row] + sizes[indices]
                )
            ]

        return similarity.joining_links(tile, filter_candidates, sets_kept=16)

    members = Stored.of(docs.join(assign_candidate_groups(docs, similarity), "doc_id"))
    return map_groups(
        _replicate_to_block_pairs(members, block_load),
        "tile",
        compare_block_pair,
        LINK_SCHEMA,
    )


def assign_candidate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, neighbourhood`` such that both endpoints of any cross-component link share a group."""
    prefixes = Stored.of(_prefix_shingles(docs, similarity))
    min_sizes = materialize_rows(
        prefixes.rows.groupBy("shingle").agg(F.min("size").alias("smallest"))
    )
    can_reach_threshold = similarity.is_enough(
        F.col("rest"), F.col("size") + F.col("smallest")
    )
    candidates = Stored.of(
        prefixes.join(min_sizes, "shingle").filter(can_reach_threshold)
    )

    spans_components = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    min_ids = (
        candidates.rows.groupBy("shingle")
        .agg(F.min("doc_id").alias("other"), spans_components)
        .filter("is_mixed")
    )
    edges = (
        candidates.join(materialize_rows(min_ids), "shingle")
        .select(F.col("doc_id").alias("one"), "other")
        .distinct()
    )
    roots = connected_components(edges)
    return roots.union(roots.select("root").distinct().select("root", "root")).toDF(
        "doc_id", "neighbourhood"
    )


def _prefix_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the prefix (the rarest shingles) of each document.

    ``size`` is the size of the document's shingle set, and ``rest`` is the suffix length starting at this shingle.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            similarity.hashes_of(text) for text in batch["text"].to_pylist()
        ]
        sizes = [len(hashes) for hashes in shingle_sets]
        id_columns = {
            name: np.repeat(batch[name].to_numpy(), sizes)
            for name in ("doc_id", "component_id")
        }
        return id_columns | {
            "size": np.repeat(sizes, sizes),
            "shingle": np.concatenate(shingle_sets).view(np.int64),
        }

    schema = "doc_id BIGINT, component_id BIGINT, size BIGINT, shingle BIGINT"
    shingles = Stored.of(
        map_batches(
            docs.select("doc_id", "component_id", "text"), explode_shingles, schema
        )
    )

    # A shingle found in only one component cannot contribute to a link, so it is treated as rarest and dropped.
    spans_components = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    frequencies = (
        shingles.rows.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), spans_components)
        .filter("is_mixed")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("frequency"), F.desc("shingle"))
    )
    return (
        shingles.join(materialize_rows(frequencies), "shingle")
        .select(
            "shingle",
            "doc_id",
            "component_id",
            "size",
            suffix_length.cast("bigint").alias("rest"),
        )
        .filter(100 * F.col("rest") >= similarity.percent * F.col("size"))
    )


def _replicate_to_block_pairs(members: Stored, block_load: int) -> DataFrame:
    """Replicate each document to every block pair (``tile``) that includes its block.

    Documents outside the largest component are assigned the lowest block ids.
    """
    block_counts = (
        members.rows.groupBy("neighbourhood", "component_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("neighbourhood")
        .agg(
            F.max_by("component_id", F.struct("load", "component_id")).alias("largest"),
            F.ceil((F.sum("load") - F.max("load")) / block_load).alias("outer"),
            F.ceil(F.max("load") / block_load).alias("inner"),
        )
    )
    in_largest = F.col("component_id") == F.col("largest")
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    block_id = F.when(in_largest, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    paired_block_id = F.explode(
        F.sequence(
            F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
        )
    )
    tile_key = F.concat_ws(
        " ",
        "neighbourhood",
        F.least(block_id, "partner"),
        F.greatest(block_id, "partner"),
    )
    replicated = members.join(
        materialize_rows(block_counts), "neighbourhood"
    ).withColumn("partner", paired_block_id)
    return replicated.select(tile_key.alias("tile"), "doc_id", "component_id", "text")


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    hashes = np.concatenate(sets)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared_indices = np.argsort(inverse)[np.repeat(counts > 1, counts)]
    columns = (np.cumsum(counts > 1) - 1)[inverse[shared_indices]]
    set_ids = set_ids[shared_indices]

    sizes = np.zeros((len(sets), len(sets)), np.int32)
    for offset in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        start, stop = np.searchsorted(columns, [offset, offset + _SHINGLE_BATCH_SIZE])
        incidence = np.zeros((len(sets), columns[stop - 1] + 1 - offset), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        np.add(sizes, incidence @ incidence.T, out=sizes, casting="unsafe")
    return sizes
