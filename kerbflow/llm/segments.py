"""Find maximal-scoring segments in a sequence of scores and estimate their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before. These back pointers keep the scan linear.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    starts = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for start, before, after in zip(
        starts.tolist(), prefix_sums[starts].tolist(), prefix_sums[starts + 1].tolist()
    ):
        stop, lower = start + 1, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= after:
                break
            to_merge = candidates[lower]
            del candidates[lower:]
            start, before, lower = to_merge.start, to_merge.total_before, to_merge.lower
        candidates.append(_Candidate(start, stop, before, after, lower))
    return [
        Segment(start, stop, after - before)
        for start, stop, before, after, _ in candidates
    ]


def segments_p_value(scores: Sequence[float], search_space: float) -> float:
    """Return the p-value of the combined segment scores against a random sequence (Karlin and Altschul, 1993).

    ``scores`` are sums of log-odds, and ``search_space`` is the sequence length times the constant K of
    their extreme-value distribution. Uses the sum statistic of the top r segments for the most significant r,
    with a multiple-testing penalty that doubles for each additional segment.
    """
    total, log_expected = 0.0, math.inf
    for rank, score in enumerate(sorted(scores, reverse=True), 1):
        total += score - math.log(search_space)
        # The tail approximation is only valid beyond its maximum.
        if rank == 1 or total > rank - 1:
            log_factor = (rank - 1) * math.log(2 * total) if rank > 1 else 0.0
            log_expected = min(
                log_expected,
                log_factor - total - math.lgamma(rank + 1) - math.lgamma(rank),
            )
    return -math.expm1(-math.exp(log_expected))
