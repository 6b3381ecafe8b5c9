"""Pack documents into training sequences with bounded-space online best fit (Csirik and Johnson, 2001).

Each chunk goes into the open sequence with the tightest fit. If none has room, a new sequence is opened, and
the fullest is closed if that exceeds the limit on open sequences. The corpus is hash-partitioned into streams
of a fixed target size that are packed in parallel, so the result does not depend on the cluster.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.llm.tables import select_texts
from kerbflow.llm.tasks import Columns, map_batches, map_partitions
from kerbflow.llm.tokens import Ragged, offsets_from_lengths, encode

OPEN_SEQUENCES = 1024
DOCUMENTS_PER_STREAM = 10_000

_SEQUENCES_PER_STREAM = 2**36


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``f`` of a bitset marks a bin with exactly ``f`` free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = self._open = self._started = 0
        self._by_space: defaultdict[int, deque[int]] = defaultdict(deque)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and offset. Ties between bins are broken in FIFO order."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._spaces))
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << free_space - length
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        self._open -= 1
        if len(self._by_space[free_space]) == 1:
            self._spaces ^= 1 << free_space
        return self._by_space[free_space].popleft()


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` are little-endian unsigned 32-bit integers.
    A null or empty text yields one chunk of length 1. Null and duplicate document ids get no special handling.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = encode(batch["text"], tokenizer_path, end_id)
        chunk_counts = -(-np.diff(token_ids.bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_indices = (
            np.arange(len(doc_indices))
            - offsets_from_lengths(chunk_counts)[doc_indices]
        )
        bounds = np.append(
            token_ids.bounds[doc_indices] + chunk_indices * capacity,
            token_ids.bounds[-1],
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(bounds),
            "ids": Ragged(token_ids.values, bounds).as_binary(),
        }

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_batches(select_texts(docs), chunk_batch, schema)


def choose_stream_count(docs: DataFrame) -> int:
    """Choose enough streams for parallelism, but few enough that their underfilled last sequences are negligible."""
    return max(math.ceil(docs.count() / DOCUMENTS_PER_STREAM), 1)


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    streams: int,
    max_open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on the output of :func:`tokenize_and_chunk`.

    Other columns are preserved. Within a stream, chunks are packed in ``doc_id``, ``piece`` order.
    """
    if min(capacity, streams, max_open_sequences) < 1:
        raise ValueError(
            "the capacity and the numbers of streams and open sequences must be positive"
        )
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_stream_id, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream_id, length in zip(
                batch["stream"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if stream_id != current_stream_id:
                    current_stream_id = stream_id
                    bins = OpenBins(capacity, max_open_sequences)
                bin_id, offset = bins.place(length)
                sequence_ids.append(stream_id * _SEQUENCES_PER_STREAM + bin_id)
                offsets.append(offset)
            yield {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}

    stream_id = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(streams)).cast(
        "int"
    )
    sorted_chunks = (
        chunks.select(stream_id.alias("stream"), F.struct("*").alias("row"))
        .repartition("stream")
        .sortWithinPartitions("stream", "row.doc_id", "row.piece", F.xxhash64("row"))
    )
    schema = (
        StructType()
        .add("row", chunks.schema)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_partitions(sorted_chunks, pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, segments``: unpadded sequences with chunk boundaries for attention masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    segments = F.transform("pieces", lambda chunk: chunk.dropFields("ids"))
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), segments.alias("segments")
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
