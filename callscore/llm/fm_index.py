"""An FM-index over integer sequences: search by backward steps, locate by sampled positions."""

from __future__ import annotations

import numpy as np

#: The symbol between sequences; searched symbols are larger.
SEPARATOR = 0


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` in the first ``end`` places, for arrays of both."""
        start = np.zeros_like(end)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (symbol >> (self.bits - 1 - depth)) & 1
            start = np.where(bit == 1, zeros + ones[start], start - ones[start])
            end = np.where(bit == 1, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, place: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        symbol = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[place + 1] - ones[place]
            symbol = 2 * symbol + bit
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
        return symbol


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, each separator counting as a symbol of its own."""
    size = len(text)
    breaks = text == SEPARATOR
    rank = np.where(breaks, np.cumsum(breaks), text + breaks.sum() + 1)
    width = 1
    while True:
        following = np.zeros(size, np.int64)
        following[: size - width] = rank[width:] if width < size else 0
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[1], (ordered[1:] != ordered[:-1]).astype(np.int64)]) if size else np.zeros(0, np.int64)
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        if not size or rank[order[-1]] == size:
            return order
        width *= 2


class FMIndex:
    """Index of one text made of sequences that each end with ``SEPARATOR``."""

    def __init__(self, text: np.ndarray, sample: int = 16):
        text = text.astype(np.int64)
        order = suffix_order(text)
        before = text[order - 1]  # the text ends with a separator, which thus precedes its first symbol
        self.ranks = WaveletMatrix(before)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2))])
        # A walk back ends at a sampled position; each sequence start is one.
        self.sampled = (order % sample == 0) | (before == SEPARATOR)
        self.slot = np.cumsum(self.sampled) - 1
        self.position = order[self.sampled]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range [low, high) of each pattern; rows of ``patterns`` are filled up on the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.first[-1], np.int64)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbol = patterns[live, column].astype(np.int64)
            known = symbol < len(self.first) - 1
            low[live[~known]] = high[live[~known]]
            live, symbol = live[known], symbol[known]
            base = self.first[symbol]
            low[live], high[live] = base + self.ranks.rank(symbol, low[live]), base + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to a sampled row, then adds the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        moving = np.flatnonzero(~self.sampled[rows])
        while len(moving):
            symbol = self.ranks.access(rows[moving])
            rows[moving] = self.first[symbol] + self.ranks.rank(symbol, rows[moving])
            steps[moving] += 1
            moving = moving[~self.sampled[rows[moving]]]
        return self.position[self.slot[rows]] + steps
