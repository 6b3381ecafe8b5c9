"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access.

Frequent pairs of adjacent symbols are iteratively replaced with new symbols. Each pass replaces all
pairs near the highest frequency at once, resolving overlaps in favour of the more frequent pair.

A serialized grammar is a header followed by five little-endian arrays in :class:`Grammar` field
order. Symbols use two bytes if the shard's alphabet leaves enough ids for rules, and four otherwise.
"""

import struct
from typing import NamedTuple

import numpy as np

from kerbflow.llm.hashing import HASH_MULTIPLIER
from kerbflow.llm.tokens import ID_TYPE, offsets_from_lengths

_MAGIC = b"RPG1"
# Header layout: magic bytes, bytes per symbol, and the length of each array.
_HEADER = struct.Struct("<4sI5Q")
_SYMBOLS_PER_INDEX_ENTRY = 256
# A rule costs as many bytes as four symbols, so it only saves space if used more than four times.
_MIN_PAIR_COUNT = 5
_MIN_RULE_BUDGET = 2**13
# Each pass lowers the pair count threshold to this fraction of the previous threshold.
_PASS_FRACTION = 1 / 16
# Stop once a pass over all eligible pairs shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02
# Pairs are looked up in blocks that fit in the CPU cache.
_BLOCK_SIZE = 2**15


class Grammar(NamedTuple):
    """A Re-Pair grammar. Terminal ``s`` maps to ``alphabet[s]``, and higher symbols map to pairs in ``rules``.

    ``marks`` holds the token offset of every 256th symbol in ``sequence``, and ``lengths`` each symbol's expanded length.
    """

    marks: np.ndarray
    alphabet: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray) -> "Grammar":
        is_present = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_present)
        symbol_dtype = (
            np.uint16 if len(alphabet) + _MIN_RULE_BUDGET <= 2**16 else np.uint32
        )
        sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(token_ids)
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(alphabet), np.int64)
        count_threshold, gain = len(sequence), 1.0
        while count_threshold > _MIN_PAIR_COUNT or gain >= _MIN_GAIN:
            pairs = (
                sequence[:-1].astype(f"u{2 * sequence.itemsize}")
                << 8 * sequence.itemsize
                | sequence[1:]
            )
            candidates, counts = _frequent_pairs(
                pairs, room=np.iinfo(symbol_dtype).max + 1 - len(lengths)
            )
            if not len(candidates):
                break
            count_threshold = min(count_threshold, counts[-1]) * _PASS_FRACTION
            sequence, new_rules = _replace_pairs(
                sequence, pairs, candidates[counts >= count_threshold], len(lengths)
            )
            gain = 1 - len(sequence) / (len(pairs) + 1)
            rules = np.concatenate([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
        return cls(
            offsets_from_lengths(lengths.take(sequence))[::_SYMBOLS_PER_INDEX_ENTRY],
            alphabet,
            lengths,
            rules.ravel(),
            sequence,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        magic, symbol_bytes, *counts = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("these bytes are not a token grammar")
        arrays, offset = [], _HEADER.size
        for dtype, count in zip(_storage_dtypes(symbol_bytes), counts):
            arrays.append(np.frombuffer(data, dtype, count, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays)

    def to_bytes(self) -> bytes:
        symbol_bytes = self.sequence.itemsize
        buffers = (
            array.astype(dtype).tobytes()
            for array, dtype in zip(self, _storage_dtypes(symbol_bytes))
        )
        return b"".join([_HEADER.pack(_MAGIC, symbol_bytes, *map(len, self)), *buffers])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap this range."""
        first_block = np.searchsorted(self.marks, start, "right") - 1
        symbols = self.sequence[
            first_block
            * _SYMBOLS_PER_INDEX_ENTRY : np.searchsorted(self.marks, stop)
            * _SYMBOLS_PER_INDEX_ENTRY
        ]
        offsets = offsets_from_lengths(self.lengths.take(symbols))[:-1] + (
            self.marks[first_block] - start
        )
        left_children, right_children = self.rules.reshape(-1, 2).T.copy()
        terminals = np.empty(stop - start, symbols.dtype)
        while len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(terminals):
                overlapping = np.flatnonzero(
                    (offsets < len(terminals))
                    & (offsets + self.lengths.take(symbols) > 0)
                )
                symbols = symbols[overlapping]
                offsets = offsets[overlapping]
                terminals[offsets[offsets >= 0]] = symbols[offsets >= 0]
            else:
                terminals[offsets] = symbols
            # Each nonterminal is overwritten by its left child in the next iteration.
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            rule_indices = symbols[nonterminal_indices].astype(np.intp) - len(
                self.alphabet
            )
            offsets = offsets[nonterminal_indices]
            left = left_children[rule_indices]
            symbols = np.append(left, right_children[rule_indices])
            offsets = np.append(offsets, offsets + self.lengths.take(left))
        return self.alphabet.take(terminals)


def _storage_dtypes(symbol_bytes: int) -> tuple:
    return "<i8", ID_TYPE, "<u4", f"<u{symbol_bytes}", f"<u{symbol_bytes}"


def _replace_pairs(
    sequence: np.ndarray, pairs: np.ndarray, candidates: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and new rules, numbered from ``first_symbol``."""
    ranks = np.pad(_lookup_pair_ranks(pairs, candidates), 1)

    # In a run such as "aaaa" a pair overlaps itself, so only every second occurrence counts.
    overlapping = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlapping, prepend=-1) > 1, overlapping, 0)
    )
    ranks[1:][overlapping[(overlapping - run_starts) % 2 == 0]] = 0

    positions = np.flatnonzero((ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:]))
    candidate_indices = ranks[1:][positions].astype(np.intp) - 1
    meets_min_count = (
        np.bincount(candidate_indices, minlength=len(candidates)) >= _MIN_PAIR_COUNT
    )
    eligible_indices = np.flatnonzero(meets_min_count[candidate_indices])
    positions = positions[eligible_indices]
    candidate_indices = candidate_indices[eligible_indices]

    sequence[positions] = (first_symbol - 1 + np.cumsum(meets_min_count)).astype(
        sequence.dtype
    )[candidate_indices]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:][positions] = False
    rule_children = np.divmod(candidates[meets_min_count], 2 ** (8 * sequence.itemsize))
    return np.compress(keep_mask, sequence), np.column_stack(rule_children).astype(
        sequence.dtype
    )


def _frequent_pairs(pairs: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``room`` pairs that meet the minimum count, and their counts, in ascending count order.

    Ties are broken by hash. All pairs in a long repeated passage tie, so a monotonic order would replace only one per pass.
    """
    sorted_pairs = np.sort(pairs)
    # In a sorted array, a value that occurs n times equals its k-th successor at n - k consecutive positions.
    repeat_mask = np.pad(
        sorted_pairs[: 1 - _MIN_PAIR_COUNT] == sorted_pairs[_MIN_PAIR_COUNT - 1 :], 1
    )
    run_starts, run_stops = (
        np.flatnonzero(repeat_mask[1:] != repeat_mask[:-1]).reshape(-1, 2).T
    )
    candidates = sorted_pairs[run_starts]
    counts = run_stops - run_starts + _MIN_PAIR_COUNT - 1
    top_indices = np.argsort(counts << 24 | _hash_slots(candidates, 24))[
        max(len(counts) - room, 0) :
    ]
    return candidates[top_indices], counts[top_indices]


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based rank in ``candidates``, or 0. Hash collisions defer the lower-ranked pair to a later pass."""
    num_bits = len(candidates).bit_length() + 4
    pairs_by_rank = np.pad(candidates, (1, 0))
    hash_table = np.zeros(2**num_bits, np.min_scalar_type(len(candidates)))
    np.maximum.at(
        hash_table,
        _hash_slots(candidates, num_bits),
        np.arange(1, len(candidates) + 1, dtype=hash_table.dtype),
    )

    def lookup_block(block: np.ndarray) -> np.ndarray:
        ranks = hash_table.take(_hash_slots(block, num_bits))
        return ranks * (pairs_by_rank.take(ranks) == block)

    return np.concatenate(
        [
            lookup_block(pairs[start : start + _BLOCK_SIZE])
            for start in range(0, len(pairs), _BLOCK_SIZE)
        ]
    )


def _hash_slots(pairs: np.ndarray, num_bits: int) -> np.ndarray:
    bit_width = 8 * pairs.itemsize
    return (
        pairs * pairs.dtype.type(int(HASH_MULTIPLIER) >> 64 - bit_width)
        >> bit_width - num_bits
    ).astype(np.intp)
