"""Near-duplicate detection using LSH over HyperMinHash sketches, verified on the full shingle sets.

1. Sketch every text and collapse exact duplicates to one representative.
2. Assign representatives with a matching band of registers to the same LSH bucket.
3. Compare each member with its bucket's pivot only: first by the collision-corrected estimate, then by the full
   shingle sets. This takes a few comparisons per member, regardless of the size of the duplicate cluster.
4. Skip buckets whose members are now in one connected component. Resolve each remaining bucket in one task.
5. Delegate unresolved buckets that are too large for one task to :mod:`kerbflow.llm.crowds`.

No candidate is dropped, so banding is the only source of false negatives. With the defaults, a pair exactly at
the threshold is missed about once in a million, and a pair at 0.8 once in several hundred million.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.crowds import find_links_in_large_buckets
from kerbflow.llm.filters import select_kept_documents, text_hash
from kerbflow.llm.graph import (
    Stored,
    connected_components,
    join_skewed,
    materialize_rows,
)
from kerbflow.llm.hyperminhash import (
    REGISTER_TYPE,
    REGISTERS,
    may_meet_threshold,
    sketch,
)
from kerbflow.llm.shingles import LINK_SCHEMA, Similarity
from kerbflow.llm.tables import select_texts
from kerbflow.llm.tasks import Columns, map_batches, map_groups
from kerbflow.operators.joins import LookupTable

# Per-member overhead added to the text size in a bucket's load. This caps the number of members a task handles.
_MEMBER_BYTES = 2048


@dataclass(frozen=True)
class NearDuplicates:
    """Near-duplicate detector with ``band_width`` registers per band and single-task buckets up to ``bucket_bytes``.

    The default width suits similarity thresholds of 75 percent or more; lower thresholds need narrower bands.
    """

    similarity: Similarity = Similarity()
    band_width: int = 5
    bucket_bytes: int = 4 * 2**20

    def __post_init__(self):
        if not (0 < self.band_width <= REGISTERS and self.bucket_bytes > 0):
            raise ValueError(
                f"a band must have from 1 to {REGISTERS} registers, and a bucket some bytes: {self}"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, text_hash, n_shingles, component_id, kept`` for every row.

        ``component_id`` is the minimum id in the connected component, and the document with that id is ``kept``.
        Rows with no words or a null id are never linked and always kept. Rows that share an id count as one
        document, which can be linked through any of their texts.
        """
        texts = select_texts(docs).select(
            "doc_id", text_hash(), F.col("text").cast("binary")
        )
        sketches = materialize_rows(self._sketches(texts))
        linkable = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        exact_links, representatives = _collapse_exact_duplicates(linkable)

        members, largest = self._bucket_members(representatives)
        candidates = Stored.of(
            _fetch_sketches_and_texts(members, representatives, texts)
        )
        pivot_links = self._confirm(_pivot_pairs(members, largest), candidates)
        roots = connected_components(exact_links.union(pivot_links))

        extra_links = Stored.of(
            self._finish_buckets(
                materialize_rows(_with_component_id(members, roots)),
                candidates.rows,
                largest,
            )
        )
        if extra_links.size:
            roots = connected_components(extra_links.rows.union(roots))
        clustered = _with_component_id(sketches, roots).select(
            "doc_id", "text_hash", "n_shingles", "component_id"
        )
        return clustered.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the kept document of each cluster with all its columns. Repeated rows are deduplicated."""
        return select_kept_documents(docs, self.find(docs))

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def sketch_batch(batch: pa.RecordBatch) -> Columns:
            contents = batch["text"].to_pylist()
            shingle_hashes = [self.similarity.hashes_of(text) for text in contents]
            return {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "load": [len(text) + _MEMBER_BYTES for text in contents],
                "n_shingles": list(map(len, shingle_hashes)),
                "digest": [hashlib.sha256(text).digest() for text in contents],
                "registers": [
                    sketch(hashes).tobytes() if len(hashes) else None
                    for hashes in shingle_hashes
                ],
            }

        schema = "doc_id BIGINT, text_hash BIGINT, load BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY"
        return map_batches(texts, sketch_batch, schema)

    def _bucket_members(self, sketches: DataFrame) -> tuple[DataFrame, int]:
        """Return ``bucket, doc_id, load, reach`` for buckets with multiple members, and the maximum bucket size.

        ``reach`` is the total size of a document's buckets; it is highest for a cluster's most central document.
        """
        band = F.col("band")
        band_bytes = self.band_width * REGISTER_TYPE.itemsize
        bucket = (
            F.shiftleft(
                F.xxhash64(F.substring("registers", band * band_bytes + 1, band_bytes)),
                8,
            )
            + band
        )
        banded = sketches.withColumn(
            "band",
            F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // self.band_width - 1))),
        )
        banded = banded.select(bucket.alias("bucket"), "doc_id", "load")
        bucket_sizes = Stored.of(
            banded.groupBy("bucket").count().filter(F.col("count") > 1),
            largest=F.max("count"),
        )
        largest = bucket_sizes.measured["largest"] or 0
        members = join_skewed(banded, bucket_sizes.rows, "bucket", largest)
        reach = F.sum("count").over(Window.partitionBy("doc_id"))
        return (
            materialize_rows(
                members.select("bucket", "doc_id", "load", reach.alias("reach"))
            ),
            largest,
        )

    def _confirm(self, pairs: DataFrame, candidates: Stored) -> DataFrame:
        """Return pairs that meet the threshold, building shingle sets only for those that pass the sketch filter."""

        def verify_batch(batch: pa.RecordBatch) -> Columns:
            sides = [
                pa.RecordBatch.from_struct_array(batch[name])
                for name in ("member", "pivot")
            ]
            is_likely = self._is_likely(
                *_sketches_to_numpy(sides[0]), *_sketches_to_numpy(sides[1])
            )
            get_shingles = lru_cache(maxsize=16)(self.similarity.set_of)
            shingle_sets = (
                map(get_shingles, side["text"].filter(is_likely).to_pylist())
                for side in sides
            )
            is_match = np.fromiter(map(self.similarity.links, *shingle_sets), bool)
            return {
                name: batch[name].filter(is_likely).filter(is_match)
                for name in ("one", "other")
            }

        documents = candidates.rows.select(
            "doc_id", F.struct("registers", "n_shingles", "text")
        )
        with_pivots = join_skewed(
            materialize_rows(pairs),
            documents.toDF("other", "pivot"),
            "other",
            candidates.size,
        )
        return map_batches(
            with_pivots.join(documents.toDF("one", "member"), "one"),
            verify_batch,
            LINK_SCHEMA,
        )

    def _finish_buckets(
        self, members: DataFrame, candidates: DataFrame, largest: int
    ) -> DataFrame:
        """Find links between distinct components that still share a bucket."""
        unresolved = (
            members.groupBy("bucket")
            .agg(
                (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
                (F.sum("load") > self.bucket_bytes).alias("is_crowded"),
                F.struct(
                    F.min("doc_id"), F.sum(F.xxhash64("doc_id").cast("decimal(20)"))
                ).alias("company"),
            )
            .filter("is_mixed")
            # Buckets in different bands often have identical members, so keep only the earliest band's bucket.
            .groupBy("company", "is_crowded")
            .agg(F.min_by("bucket", F.pmod("bucket", F.lit(REGISTERS))).alias("bucket"))
        )
        buckets = Stored.of(
            unresolved.drop("company"), crowded=F.count_if("is_crowded")
        )
        remaining = join_skewed(members, buckets.rows, "bucket", largest).drop("load")

        small_bucket_docs = remaining.filter(~F.col("is_crowded")).join(
            candidates, "doc_id"
        )
        links = map_groups(
            small_bucket_docs, "bucket", self._links_in_bucket, LINK_SCHEMA
        )
        if buckets.measured["crowded"]:
            large_bucket_docs = (
                remaining.filter("is_crowded")
                .select("doc_id", "component_id")
                .distinct()
                .join(candidates, "doc_id")
            )
            links = links.union(
                find_links_in_large_buckets(
                    materialize_rows(large_bucket_docs.drop("registers")),
                    self.similarity,
                    self.bucket_bytes,
                )
            )
        return links

    def _links_in_bucket(self, members: pa.Table) -> Columns:
        """Find a minimal set of links to merge a bucket's components, skipping pairs that share an earlier band."""
        registers, sizes = _sketches_to_numpy(members)
        band = members["bucket"][0].as_py() % REGISTERS
        earlier_bands = registers[:, : band * self.band_width].reshape(
            len(members), band, self.band_width
        )

        def filter_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                ~(earlier_bands[candidates] == earlier_bands[row])
                .all(axis=2)
                .any(axis=1)
            ]
            if not len(candidates):
                return candidates
            return candidates[
                self._is_likely(
                    registers[row], sizes[row], registers[candidates], sizes[candidates]
                )
            ]

        return self.similarity.joining_links(members, filter_candidates)

    def _is_likely(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        return may_meet_threshold(*sketches_and_sizes, self.similarity.percent / 100)


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return links from exact duplicates to their representative (minimum id), and one sketch per distinct text."""
    first = F.min(
        F.struct("doc_id", "text_hash", "load", "n_shingles", "registers")
    ).alias("first")
    distinct = Stored.of(
        sketches.groupBy("digest").agg(first, F.count("*").alias("copies")),
        largest=F.max("copies"),
    )
    representatives = distinct.rows.filter(F.col("copies") > 1).select(
        "digest", F.col("first.doc_id").alias("other")
    )
    duplicates = join_skewed(
        sketches.select("digest", "doc_id"),
        representatives,
        "digest",
        distinct.measured["largest"] or 0,
    )
    return duplicates.select(
        F.col("doc_id").alias("one"), "other"
    ), distinct.rows.select("first.*")


def _fetch_sketches_and_texts(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch sketches and texts of documents that share a bucket. If there are few, no other text is shuffled."""
    join_keys = ["doc_id", "text_hash"]
    candidate_ids = LookupTable(members.select("doc_id").distinct())
    sketches, texts = (
        candidate_ids.join_to(df, ["doc_id"], "semi") for df in (sketches, texts)
    )
    return sketches.join(texts, join_keys).dropDuplicates(join_keys).drop("text_hash")


def _pivot_pairs(members: DataFrame, largest: int) -> DataFrame:
    pivots = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id")).alias("other")
    )
    pairs = join_skewed(
        members.select("bucket", F.col("doc_id").alias("one")),
        materialize_rows(pivots),
        "bucket",
        largest,
    )
    return (
        pairs.filter(F.col("one") != F.col("other")).select("one", "other").distinct()
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")


def _sketches_to_numpy(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), REGISTER_TYPE)
    return registers.reshape(-1, REGISTERS), rows["n_shingles"].to_numpy()
