"""Greedy maximum coverage."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.joins import LookupTable
from kerbflow.sources.storage import checkpoint, create_dataframe

SHORTLIST_SIZE = 5000


class Pick(NamedTuple):
    candidate: Any
    gain: int

    def ranks_after(self, other: "Pick") -> bool:
        return (-self.gain, self.candidate) > (-other.gain, other.candidate)


def greedy_cover(
    pairs: DataFrame, k: int, shortlist_size: int = SHORTLIST_SIZE
) -> list[Pick]:
    """Select up to ``k`` candidates, each time choosing the one that covers the most uncovered weight.

    ``pairs`` holds distinct ``candidate, element`` rows with the element's ``weight``. Ties go to the
    smallest candidate. Marginal gains never increase, so picks come from a shortlist of the top candidates
    until they rank below the initial gain of its last entry. Only then are all pairs rescanned. The
    result does not depend on ``shortlist_size``.
    """
    pairs = checkpoint(pairs)
    picks: list[Pick] = []
    while len(picks) < k:
        uncovered = _drop_covered_elements(pairs, picks)
        shortlist = top_candidates(uncovered, shortlist_size)
        if not shortlist:
            break
        cutoff = shortlist[-1] if len(shortlist) == shortlist_size else None
        picks += _select_greedily(
            _filter_by_candidates(uncovered, shortlist),
            shortlist[0],
            k - len(picks),
            cutoff,
        )
    return picks


def top_candidates(pairs: DataFrame, k: int) -> list[Pick]:
    """Return the top ``k`` candidates by total ``weight``, ignoring overlap between the elements they cover."""
    gains = pairs.groupBy("candidate").agg(F.sum("weight").alias("gain"))
    return [Pick(*row) for row in gains.orderBy(F.desc("gain"), "candidate").take(k)]


def _select_greedily(
    pairs: DataFrame, first_pick: Pick, k: int, cutoff: Pick | None
) -> list[Pick]:
    """Greedily select up to ``k`` shortlisted candidates, stopping when the next would rank below ``cutoff``.

    Each element's candidates are collected into an array, bounded by the shortlist size, to avoid a join per pick.
    """
    elements = checkpoint(
        pairs.groupBy("element", "weight").agg(
            F.collect_list("candidate").alias("covered_by")
        )
    )
    picks = [first_pick]
    while len(picks) < k:
        uncovered = elements.filter(
            ~F.arrays_overlap("covered_by", F.lit([pick.candidate for pick in picks]))
        )
        best = top_candidates(
            uncovered.select(F.explode("covered_by").alias("candidate"), "weight"), 1
        )
        if not best or (cutoff and best[0].ranks_after(cutoff)):
            break
        picks += best
    return picks


def _drop_covered_elements(pairs: DataFrame, picks: list[Pick]) -> DataFrame:
    if not picks:
        return pairs
    return LookupTable(_filter_by_candidates(pairs, picks).select("element")).join_to(
        pairs, ["element"], "anti"
    )


def _filter_by_candidates(pairs: DataFrame, picks: list[Pick]) -> DataFrame:
    candidates = create_dataframe(
        pairs.sparkSession,
        [(pick.candidate,) for pick in picks],
        pairs.select("candidate").schema,
    )
    return pairs.join(F.broadcast(candidates), "candidate", "semi")
