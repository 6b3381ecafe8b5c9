"""Word shingling of UTF-8 text and Jaccard similarity matching between documents."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from kerbflow.llm.hashing import ngram_hashes, word_hashes
from kerbflow.llm.tasks import Columns

LINK_SCHEMA = "one BIGINT, other BIGINT"


@dataclass(frozen=True)
class Similarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle, and a text with no words produces none.
    """

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                f"the percentage must be from 1 to 100 and a shingle needs a word: {self}"
            )

    def set_of(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes_of(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes in ascending order."""
        token_hashes = word_hashes(text.lower().split())
        if not len(token_hashes):
            return token_hashes
        hashes = np.sort(
            ngram_hashes(token_hashes, min(self.shingle_words, len(token_hashes)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def is_enough[Numbers](
        self, intersection_size: Numbers, size_sum: Numbers
    ) -> Numbers:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes.

        Accepts scalars, arrays or columns.
        """
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    def links(self, left: set, right: set) -> bool:
        return self.is_enough(len(left & right), len(left) + len(right))

    def joining_links(
        self,
        docs: pa.Table,
        filter_candidates: Callable[[int, np.ndarray], np.ndarray],
        sets_kept: int | None = None,
    ) -> Columns:
        """Return a minimal set of edges that merges all connected components with matching documents.

        Each edge is verified against the full shingle sets. ``filter_candidates`` takes a row index and
        candidate row indices from other components, and returns the candidates that may match that row.
        """
        doc_ids = docs["doc_id"].to_pylist()
        components = docs["component_id"].to_numpy().copy()
        get_shingles = lru_cache(sets_kept)(
            lambda row: self.set_of(docs["text"][row].as_py())
        )
        edges: dict[str, list[int]] = {"one": [], "other": []}
        # Start with the largest component, whose rows need no pairwise comparison, then add the rest one at a time.
        component_ids, counts = np.unique(components, return_counts=True)
        visited = components == component_ids[counts.argmax()]
        for row in np.flatnonzero(~visited).tolist():
            candidates, visited[row] = (
                np.flatnonzero(visited & (components != components[row])),
                True,
            )
            for candidate in (
                filter_candidates(row, candidates).tolist() if len(candidates) else ()
            ):
                if components[candidate] != components[row] and self.links(
                    get_shingles(row), get_shingles(candidate)
                ):
                    components[components == components[candidate]] = components[row]
                    edges["one"].append(doc_ids[row])
                    edges["other"].append(doc_ids[candidate])
        return edges
