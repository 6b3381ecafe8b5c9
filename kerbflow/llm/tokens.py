"""Tokenization of full texts with a ``tokenizers`` tokenizer file.

Most words in a corpus are repeats. Texts are therefore split at boundaries that no token can span, and
each distinct fragment is encoded once per worker process and then cached.
"""

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

ID_TYPE = np.dtype("<u4")
# Every call scans the whole fragment cache, so use large batches to amortize the cost.
ENCODING_BATCH_BYTES = 8 * 2**20

_MEMORY_BYTES = 64 * 2**20
_PAGE_BYTES = 2**20
_MEMORY_SCHEMA = pa.schema({"fragment": pa.string(), "ids": pa.binary()})
_FRAGMENTS_PER_CALL = 64
# Fragment separator, registered as an added token. It spans a split point, so no fragment can contain it.
_DIVIDER = "q."
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Detects tokenizers whose tokens span split points. These fall back to encoding unsplit texts.
_PROBE = (
    "It's 3.5, e.g.  of the\n\n U.S. Iraq. ΟΔΟΣ. café,\tin a 1,000 ... 日本  x 're ."
)


class Ragged(NamedTuple):
    """A ragged array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_binary(cls, rows: pa.BinaryArray) -> "Ragged":
        data, offsets = _bytes_and_offsets(rows)
        return cls(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def as_binary(self) -> pa.BinaryArray:
        """Serialize each row as little-endian unsigned 32-bit integers."""
        offsets = pa.array(self.bounds * ID_TYPE.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values, ID_TYPE))
        return pa.Array.from_buffers(
            pa.binary(), len(self.bounds) - 1, [None, offsets, data]
        )


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder`` (default: ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(texts: pa.Array, tokenizer_path: str, end_id: int) -> Ragged:
    """Tokenize each text and append ``end_id``. Special token strings in the input are encoded as plain text."""
    ids = _encoder(tokenizer_path).encode(texts)
    return Ragged(
        np.insert(ids.values, ids.bounds[1:], end_id),
        ids.bounds + np.arange(len(ids.bounds)),
    )


class _Encoder:
    def __init__(self, path: str):
        self._tokenizer = _load_tokenizer(path)
        self._memory: list[pa.RecordBatch] = []
        expected = self._encode_whole([_PROBE])
        self._tokenizer.add_tokens([AddedToken(_DIVIDER, normalized=False)])
        self._may_cut = np.array_equal(
            self._encode_cut(pa.array([_PROBE])).values, expected.values
        )
        if not self._may_cut:
            self._tokenizer = _load_tokenizer(path)

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._encode_cut(texts)
            if self._may_cut
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> Ragged:
        rows = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(rows), ID_TYPE),
            offsets_from_lengths(np.fromiter(map(len, rows), int)),
        )

    def _encode_cut(self, texts: pa.Array) -> Ragged:
        fragments, text_offsets = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = Ragged.of_binary(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return Ragged(ids.values, ids.bounds[text_offsets])

    def _look_up(self, fragments: pa.Array) -> pa.BinaryArray:
        """Return the token ids of distinct fragments, encoding any cache misses."""
        cache = pa.Table.from_batches(self._memory, _MEMORY_SCHEMA)
        indices = pc.index_in(cache["fragment"], value_set=fragments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(fragments)), hits)
        ids = pa.concat_arrays(
            [
                *cache["ids"].filter(indices.is_valid()).chunks,
                self._learn(fragments.take(misses)),
            ]
        )
        return ids.take(np.argsort(np.append(hits, misses)))

    def _learn(self, fragments: pa.Array) -> pa.BinaryArray:
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[start : start + _FRAGMENTS_PER_CALL]
            for start in range(0, len(texts), _FRAGMENTS_PER_CALL)
        )
        ids = self._encode_whole(
            [_DIVIDER.join(batch) + _DIVIDER for batch in batches]
        ).values
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_DIVIDER))
        encoded = Ragged(
            np.delete(ids, sep_indices),
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        ).as_binary()
        self._remember(pa.record_batch([fragments, encoded], schema=_MEMORY_SCHEMA))
        return encoded

    def _remember(self, page: pa.RecordBatch) -> None:
        """Add a page to the cache without copying pages that are already full.

        When the cache is full, the newest pages are evicted first because they hold the rarest fragments.
        """
        if self._memory and self._memory[-1].nbytes < _PAGE_BYTES:
            page = pa.concat_batches([self._memory.pop(), page])
        while (
            self._memory
            and sum(cached_page.nbytes for cached_page in self._memory) + page.nbytes
            > _MEMORY_BYTES
        ):
            self._memory.pop()
        self._memory.append(page)


_encoder = lru_cache(maxsize=1)(_Encoder)


def _load_tokenizer(path: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of fragments, and return it with each text's offsets into that array.

    Splits occur before a space that starts a word, and before a period or comma that follows an ASCII letter.
    """
    data, offsets = _bytes_and_offsets(texts.cast(pa.string()))
    is_non_space = data > ord(" ")
    for lead_byte in _SPACE_LEAD_BYTES:
        is_non_space &= data != lead_byte
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True

    split_points = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string(), len(split_points) - 1, buffers
    ), np.searchsorted(split_points, offsets)


def _bytes_and_offsets(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and row offsets of an Arrow string or binary array."""
    _, offset_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
