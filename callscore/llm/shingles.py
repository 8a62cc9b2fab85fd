"""Word shingle sets of documents and their MinHash signatures, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from callscore.llm.words import WHITE_SPACE, chain, find_words, mix, row_bounds


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles.

    A text with fewer words gives one shingle of all its words; one without
    words gives none.
    """
    words = find_words(texts, WHITE_SPACE)
    count, row = len(words.hash), words.row
    bounds = row_bounds(row, len(texts))
    full = words.hash[: max(0, count - words_per_shingle + 1)]
    for k in range(1, words_per_shingle):
        full = chain(full, words.hash[k : k + len(full)])
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words_per_shingle:
            yield np.unique(full[first : last - words_per_shingle + 1])
        elif last > first:
            whole = words.hash[first : first + 1]
            for k in range(first + 1, last):
                whole = chain(whole, words.hash[k : k + 1])
            yield mix(whole + np.uint64(last - first))
        else:
            yield words.hash[:0]


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sets is at least ``percent`` in a hundred."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


class MinHasher:
    """Minimum values of a set under ``size`` random permutations of 32-bit hashes."""

    def __init__(self, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.factor = random.integers(0, 1 << 31, (size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = random.integers(0, 1 << 32, (size, 1), dtype=np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), np.iinfo(np.uint32).max, np.uint32)
        for first in range(0, len(values), 512):
            part = self.factor * values[first : first + 512] + self.shift
            np.minimum(least, part.min(axis=1), out=least)
        return least
