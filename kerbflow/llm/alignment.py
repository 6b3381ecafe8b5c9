"""Longest common subsequence (LCS) of two integer sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence

import numpy as np


def lcs_positions(source: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return the ascending positions in ``source`` of one longest common subsequence with ``target``."""
    common = set(source).intersection(target)
    positions = [position for position, value in enumerate(source) if value in common]
    left = [source[position] for position in positions]
    right = [value for value in target if value in common]
    if left == right:
        return positions
    return [positions[index] for index in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    min_length = min(len(left), len(right))
    prefix_length = int(
        np.argmin(np.append(left[:min_length] == right[:min_length], False))
    )
    yield from range(offset, offset + prefix_length)
    left = left[prefix_length:]
    right = right[prefix_length:]
    offset = offset + prefix_length
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        middle = len(left) // 2
        split_index = np.argmax(
            _lengths(left[:middle], right)
            + _lengths(left[middle:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:middle], right[:split_index], offset)
        yield from _align(left[middle:], right[split_index:], offset + middle)


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value)), out=row[1:]
        )
    return row
