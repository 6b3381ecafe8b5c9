"""64-bit word and n-gram hashes that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram. Requires at least ``ngram_size`` hashes."""
    num_ngrams = len(hashes) - ngram_size + 1
    combined = hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        combined = combined * HASH_MULTIPLIER + hashes[offset : offset + num_ngrams]
    return (combined ^ (combined >> 32)) * HASH_MULTIPLIER
