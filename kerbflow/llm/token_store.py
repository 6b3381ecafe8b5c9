"""Storage for a corpus as grammar-compressed token ids, sorted by ``doc_id``.

A store is a directory with two Parquet tables, so Spark's output committer protects it against executor loss:

``shards``  One row per shard of consecutive whole documents: their ids, their token offsets, and a serialized
            :class:`~kerbflow.llm.grammar.Grammar`. Each task writes one ``part``, with shard offsets relative to it.
``parts``   The global token offset of each part. It is written last, so a store without it is incomplete.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.llm.grammar import Grammar
from kerbflow.llm.tables import select_texts
from kerbflow.llm.tasks import Columns, map_partitions
from kerbflow.llm.tokens import (
    ENCODING_BATCH_BYTES,
    Ragged,
    offsets_from_lengths,
    encode,
)
from kerbflow.operators.sequences import PRECEDING_ROWS_FRAME

SHARD_TOKENS = 2**20

_SHARD_SCHEMA = (
    "part INT, start_in_part BIGINT, n_tokens BIGINT, least_id BIGINT, greatest_id BIGINT, "
    "doc_ids ARRAY<BIGINT>, doc_bounds ARRAY<BIGINT>, grammar BINARY"
)
_PART_SCHEMA = "part INT, part_start BIGINT, n_tokens BIGINT"
# Rows are about 1 MB each, and by default Parquet only checks its buffer size after 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A compressed, tokenized corpus. Read methods return ``ids`` as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize every row and write a new store. Fails if the store already exists.

        Each shard holds about ``shard_tokens`` tokens, or more to fit a long document. Null or empty text is
        encoded as just ``end_id``. Null ids sort first. Rows with duplicate ids are all kept, ordered by text hash.
        """

        def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            offset = 0
            encoded = (
                (batch["doc_id"], encode(batch["text"], tokenizer_path, end_id))
                for batch in batches
            )
            for doc_ids, token_ids in (
                shard
                for batch in encoded
                for shard in _split_into_shards(*batch, shard_tokens)
            ):
                yield {
                    "part": [TaskContext.get().partitionId()],
                    "start_in_part": [offset],
                    "n_tokens": [len(token_ids.values)],
                    "least_id": [pc.min(doc_ids)],
                    "greatest_id": [pc.max(doc_ids)],
                    "doc_ids": [doc_ids.to_pylist()],
                    "doc_bounds": [token_ids.bounds],
                    "grammar": [Grammar.of(token_ids.values).to_bytes()],
                }
                offset += len(token_ids.values)

        sort_keys = F.col("doc_id"), F.xxhash64("text")
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = map_partitions(
            sorted_docs, compress_partition, _SHARD_SCHEMA, ENCODING_BATCH_BYTES
        )
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

        store = cls(docs.sparkSession, path)
        part_sizes = (
            store._read("shards", _SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_offset = F.sum("n_tokens").over(
            Window.orderBy("part").rowsBetween(*PRECEDING_ROWS_FRAME)
        )
        part_sizes.withColumn("part_start", F.zeroifnull(part_offset)).write.parquet(
            f"{path}/parts"
        )
        return store

    def shards(self) -> DataFrame:
        """Return the stored shards with their global token offset in ``start``."""
        parts = F.broadcast(self._read("parts", _PART_SCHEMA).drop("n_tokens"))
        start = F.col("part_start") + F.col("start_in_part")
        return (
            self._read("shards", _SHARD_SCHEMA)
            .join(parts, "part")
            .withColumn("start", start)
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, ids`` for every document."""

        def decompress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for shard, grammar in _deserialize_shards(batches):
                offsets = np.array(shard["doc_bounds"])
                token_ids = Ragged(grammar.expand(0, offsets[-1]), offsets)
                yield {
                    "doc_id": shard["doc_ids"],
                    "start": shard["start"] + offsets[:-1],
                    "ids": token_ids.as_binary(),
                }

        return map_partitions(
            self.shards(),
            decompress_partition,
            "doc_id BIGINT, start BIGINT, ids BINARY",
        )

    def find(self, doc_ids: Collection[int]) -> DataFrame:
        """Like :meth:`documents`, but look up a small set of ids without decompressing the rest of their shards."""
        query_ids = frozenset(doc_ids)

        def decompress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for shard, grammar in _deserialize_shards(batches):
                for doc_id, start, stop in zip(
                    shard["doc_ids"], shard["doc_bounds"], shard["doc_bounds"][1:]
                ):
                    if doc_id in query_ids:
                        yield {
                            "doc_id": [doc_id],
                            **_decode_token_range(shard, grammar, start, stop),
                        }

        in_range = (F.col("least_id") <= max(query_ids, default=0)) & (
            F.col("greatest_id") >= min(query_ids, default=0)
        )
        shards = self.shards().filter(
            in_range
            & F.arrays_overlap("doc_ids", F.lit(list(query_ids)).cast("ARRAY<BIGINT>"))
        )
        return map_partitions(
            shards, decompress_partition, "doc_id BIGINT, start BIGINT, ids BINARY"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return ``start, ids`` for the token range ``[start, stop)``, with one row per overlapping shard."""

        def decompress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for shard, grammar in _deserialize_shards(batches):
                yield _decode_token_range(
                    shard,
                    grammar,
                    *np.clip(
                        np.array([start, stop]) - shard["start"], 0, shard["n_tokens"]
                    ),
                )

        def overlaps(start_col: str) -> Column:
            return F.greatest(start_col, F.lit(start)) < F.least(
                F.col(start_col) + F.col("n_tokens"), F.lit(stop)
            )

        part_ids = [
            row.part
            for row in self._read("parts", _PART_SCHEMA)
            .filter(overlaps("part_start"))
            .collect()
        ]
        shards = self.shards().filter(F.col("part").isin(part_ids) & overlaps("start"))
        return map_partitions(shards, decompress_partition, "start BIGINT, ids BINARY")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")


def _split_into_shards(
    doc_ids: pa.Array, token_ids: Ragged, shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Split a batch at document boundaries into shards of similar size."""
    num_shards = max(round(len(token_ids.values) / shard_tokens), 1)
    split_points = np.unique(
        np.searchsorted(
            token_ids.bounds, np.linspace(0, len(token_ids.values), num_shards + 1)
        )
    )
    for start, stop in pairwise(split_points.tolist()):
        offsets = token_ids.bounds[start : stop + 1]
        yield doc_ids[start:stop], Ragged(
            token_ids.values[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar.from_bytes(shard["grammar"])


def _decode_token_range(
    shard: dict, grammar: Grammar, start: int, stop: int
) -> Columns:
    token_ids = Ragged(
        grammar.expand(start, stop), offsets_from_lengths(np.array([stop - start]))
    )
    return {"start": [shard["start"] + start], "ids": token_ids.as_binary()}
