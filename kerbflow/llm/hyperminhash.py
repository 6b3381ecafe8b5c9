"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, 2020).

The high bits of a hash select one of 256 buckets. Each bucket's minimum hash is stored in a 16-bit register
using a floating-point encoding: the leading zero count and the ten bits after the first set bit.

Small sets leave buckets empty, which would make any two of them collide on entire LSH bands. Densification
(Shrivastava, 2017) fills each empty bucket from another, probed in a fixed random order, and flags it as densified.
"""

import math
from functools import cache

import numpy as np

from kerbflow.llm.hashing import word_hashes

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

_REMAINDER_BITS = 56
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = np.uint16(0x8000)
_FALSE_NEGATIVE_RATE = 1e-9


def sketch(sorted_hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a non-empty array of hashes in ascending order."""
    buckets = (sorted_hashes >> _REMAINDER_BITS).view(np.int64)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    occupied_buckets = buckets[min_indices]
    remainders = sorted_hashes[min_indices] & 2**_REMAINDER_BITS - 1
    # Leading zeros beyond the cap remain in the mantissa.
    leading_zeros = (
        _MAX_LEADING_ZEROS
        - np.frexp((remainders >> _REMAINDER_BITS - _MAX_LEADING_ZEROS).astype(float))[
            1
        ]
    )
    mantissa_shift = (
        _REMAINDER_BITS
        - _MANTISSA_BITS
        - np.minimum(leading_zeros + 1, _MAX_LEADING_ZEROS)
    )
    values = (
        leading_zeros << _MANTISSA_BITS
        | remainders.view(np.int64) >> mantissa_shift & 2**_MANTISSA_BITS - 1
    ).astype(REGISTER_TYPE)

    registers = (
        values[_densification_order()[occupied_buckets].argmin(axis=0)]
        | _DENSIFIED_FLAG
    )
    registers[occupied_buckets] = values
    return registers


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and occupied bucket count for each pair of sketches, given their set sizes.

    Different minima can encode to the same register value, so the expected number of collisions is subtracted.
    """
    num_occupied = ((left & right) < _DENSIFIED_FLAG).sum(axis=-1)
    num_matches = ((left == right) & (left < _DENSIFIED_FLAG)).sum(axis=-1)
    same_zeros_probability = (
        _leading_zero_probabilities(left_sizes)
        * _leading_zero_probabilities(right_sizes)
    ).sum(axis=-1)
    expected_collisions = REGISTERS * same_zeros_probability / 2**_MANTISSA_BITS
    return (
        np.maximum(num_matches - expected_collisions, 0)
        / (num_occupied - expected_collisions),
        num_occupied,
    )


def may_meet_threshold(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    similarity: float,
) -> np.ndarray:
    """Return a mask of the pairs that may reach ``similarity``, with a false negative rate below one in a billion."""
    estimate, num_occupied = estimate_jaccard(left, left_sizes, right, right_sizes)
    return estimate >= _estimate_lower_bounds(similarity)[num_occupied]


def _leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, for each set, the distribution of the leading zero count of a bucket's minimum hash."""
    bounds = np.append(2.0 ** -np.arange(_MAX_LEADING_ZEROS + 1), 0) / REGISTERS
    return np.diff(np.exp(np.multiply.outer(set_sizes, np.log1p(-bounds))))


@cache
def _estimate_lower_bounds(similarity: float) -> np.ndarray:
    """Return binomial lower bounds on the estimate by occupied bucket count, less one match for collision correction."""
    lower_bounds = np.zeros(REGISTERS + 1)
    for count in range(1, REGISTERS + 1):
        pmf = [
            math.comb(count, k) * similarity**k * (1 - similarity) ** (count - k)
            for k in range(count)
        ]
        lower_bounds[count] = (
            np.searchsorted(np.cumsum(pmf), _FALSE_NEGATIVE_RATE) - 1
        ) / count
    return lower_bounds


@cache
def _densification_order() -> np.ndarray:
    """Return the probe order: empty bucket ``j`` copies the occupied bucket ``i`` with the smallest ``[i, j]`` entry."""
    random_keys = word_hashes([index.to_bytes(2) for index in range(REGISTERS**2)])
    return random_keys.reshape(REGISTERS, REGISTERS).argsort(axis=0).astype(np.uint8)
