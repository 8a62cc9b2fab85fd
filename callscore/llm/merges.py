"""The encoding of every prefix of a text, from which pairs of tokens the merges leave side by side.

A text's encoding is the only sequence of tokens that spells it and in which
each token may follow the one before.  Whether one may follow another is worked
out from the merges when first asked for and then read from a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np

#: Arcs and words held by one task before its tables start anew.
TABLE_SIZE = 500_000


def can_follow(left: str, right: str, rank: Callable[[str, str], float | None], parts: dict[str, tuple[str, str]],
               birth: dict[str, float]) -> bool:
    """Whether the merges leave the tokens ``left`` and ``right`` side by side.

    Goes back through the merges of both tokens, the latest first.  ``before``
    is the rank up to which the two tokens at hand stood side by side; a rule
    for them of a lower rank would have joined them.
    """
    before, last = float("inf"), False
    while True:
        joined = rank(left, right)
        if joined is not None and (joined < before or last and joined == before):
            return False
        one, other = birth.get(left, -1), birth.get(right, -1)
        if one < 0 and other < 0:
            return True
        # Equal merges run from left to right, so the right one is undone first.
        if one > other:
            before, last, left = one, False, parts[left][1]
        else:
            before, last, right = other, True, parts[right][0]


class MergeAutomaton:
    """Follows the only path of tokens through words.

    ``signs`` are the tokens of one character.  ``parts`` gives the two halves
    each longer token was merged from.  ``rank(left, right)`` is the order of
    a merge, or None if there is none; of equal ranks the leftmost comes first.
    Tokens are numbered in this order, signs first.
    """

    def __init__(self, signs: Sequence[str], parts: dict[str, tuple[str, str]], rank: Callable[[str, str], float | None]):
        self.tokens, self.parts, self.rank = [*signs, *parts], parts, rank
        self.sizes = list(map(len, self.tokens))
        self.birth = {token: rank(*halves) for token, halves in parts.items()}
        self.arcs: dict[int, bool] = {}
        self.endings = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, token in enumerate(self.tokens):
            self.endings.add_word(token, number)
        self.endings.make_automaton()

    def _arc(self, key: int) -> bool:
        if len(self.arcs) >= TABLE_SIZE:
            self.arcs.clear()
        left, right = (self.tokens[number] for number in divmod(key, len(self.tokens)))
        arc = self.arcs[key] = can_follow(left, right, self.rank, self.parts, self.birth)
        return arc

    def prefixes(self, text: str) -> tuple[list[int], list[int]]:
        """For every prefix of ``text``, from the empty one on: its last token and its number of tokens.

        A prefix's encoding without its last token is the encoding of a
        shorter prefix, and only one token that ends there may follow it.  A
        character without a token separates words: behind it, the last token
        is -1 and the count starts again from 0.
        """
        sizes, arcs, width = self.sizes, self.arcs, len(self.tokens)
        last, count, done = [-1] * (len(text) + 1), [0] * (len(text) + 1), -1
        for end, token in self.endings.iter(text):
            if end != done:
                start = end + 1 - sizes[token]
                if last[start] >= 0:
                    key = last[start] * width + token
                    arc = arcs.get(key)
                    if not (self._arc(key) if arc is None else arc):
                        continue
                last[end + 1], count[end + 1], done = token, count[start] + 1, end
        return last, count


class WordTable:
    """Rows of whole numbers that belong to words, worked out once for each distinct word.

    ``compute`` takes a list of words and returns the length of each one's row
    and all rows joined.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.compute, self.places = compute, {}
        self.starts, self.sizes, self.values = (np.zeros(0, kind) for kind in (np.int64, np.int64, np.int32))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The length of each word's row and all rows joined."""
        new = list(set(words).difference(self.places))
        if new and len(self.places) + len(new) > TABLE_SIZE:
            self.__init__(self.compute)
            new = list(set(words))
        if new:
            sizes, values = self.compute(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
            self.sizes, self.values = np.concatenate([self.sizes, sizes]), np.concatenate([self.values, values])
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[at]
        offsets = np.cumsum(sizes) - sizes
        return sizes, self.values[np.repeat(self.starts[at] - offsets, sizes) + np.arange(sizes.sum())]
