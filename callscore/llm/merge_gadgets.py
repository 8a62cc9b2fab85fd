"""Byte-pair merges compiled into a deterministic automaton, one merge gadget after the other.

The automaton reads tokens.  Before any merge it has one state, from which
every sign leads back to it.  The gadget of a merge (u, v) adds an arc for the
joined token beside each path over u and v, and then takes v away behind u:

- the joined token leads to where v led, and stands wherever u could stand;
- u gets a state of its own, if it shared one, and that state loses its arc v.

After the last gadget exactly one path spells each word, and its tokens are
the word's encoding.  States whose tokens allow the same next tokens are one
state, and tokens that may stand behind the same states are one class, so the
whole table of arcs takes some 20 MB for 50,000 merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np


class _Groups:
    """Numbers tokens by group; a token can leave a group that it shares."""

    def __init__(self, tokens: int, signs: int):
        self.of, self.sizes = [0] * signs + [-1] * (tokens - signs), [signs]

    def join(self, token: int, group: int) -> None:
        self.of[token] = group
        self.sizes[group] += 1

    def leave(self, token: int) -> tuple[int, int]:
        """The token's group before and after it has one to itself."""
        old = self.of[token]
        if self.sizes[old] > 1:
            self.sizes[old] -= 1
            self.of[token] = len(self.sizes)
            self.sizes.append(1)
        return old, self.of[token]


class GadgetAutomaton:
    """Encodes words by the arcs that the merges leave.

    ``signs`` are the tokens of one character, ``merges`` the pairs to join in
    order of rank.  Tokens are numbered in this order, signs first.
    """

    def __init__(self, signs: Sequence[str], merges: Sequence[tuple[str, str]]):
        self.tokens = list(dict.fromkeys([*signs, *(left + right for left, right in merges)]))
        self.numbers = {token: number for number, token in enumerate(self.tokens)}
        self._compile(len(signs), ((self.numbers[u], self.numbers[v], self.numbers[u + v]) for u, v in merges))
        self._match()

    def _compile(self, signs: int, merges: Iterable[tuple[int, int, int]]) -> None:
        states, classes = _Groups(len(self.tokens), signs), _Groups(len(self.tokens), signs)
        # A row of bits for each state, one bit for each class; rows of an odd width keep columns apart in the cache.
        table = np.zeros((1024, 97), np.uint8)
        table[0, 0] = 1

        def forbid(left: int, right: int) -> None:
            """Takes the arc ``right`` from the state behind ``left``, and from no other."""
            nonlocal table
            old, new = states.leave(left)
            if new == len(table):
                table = np.concatenate([table, np.zeros_like(table)])
            if new != old:
                table[new] = table[old]
            old, new = classes.leave(right)
            if new // 8 == table.shape[1]:
                table = np.concatenate([table, np.zeros_like(table)], axis=1)
            if new != old:
                used = table[: len(states.sizes)]
                used[:, new // 8] |= (used[:, old // 8] >> np.uint8(old % 8) & np.uint8(1)) << np.uint8(new % 8)
            table[states.of[left], new // 8] &= np.uint8(255 ^ 1 << new % 8)

        for u, v, joined in merges:
            state, kind = states.of[v], classes.of[u]
            # Halves that earlier merges keep apart never meet, so there is nothing to join.
            if states.of[u] < 0 or state < 0 or not table[states.of[u], classes.of[v] // 8] >> classes.of[v] % 8 & 1:
                continue
            states.join(joined, state), classes.join(joined, kind)
            forbid(u, v)
            if u == v:  # of three in a row, the first two are joined
                forbid(u, joined)
        self.width = -(-len(classes.sizes) // 8)
        self.states, self.classes = states.of, classes.of
        self.arcs = table[: len(states.sizes), : self.width].tobytes()

    def _match(self) -> None:
        """Finds tokens in texts: the longest at a place first, then those it begins with."""
        self.begins = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, state in zip(self.tokens, self.states):
            if state >= 0:
                self.begins.add_word(token, self.numbers[token])
        self.longest = max(map(len, self.tokens), default=0)

    def encode(self, word: str) -> list[int]:
        """The tokens on the only path that spells ``word``, whose characters must all be signs.

        Walks from left to right, over the longest token that the state allows,
        and steps back where no arc leads on.  A place is reached by one token
        only, so none is tried twice and the work grows with the word's length.
        """
        whole = self.numbers.get(word)
        if whole is not None and self.states[whole] >= 0:
            return [whole]
        numbers, states, classes, arcs, width = self.numbers, self.states, self.classes, self.arcs, self.width
        size, path, start, row = len(word), [], 0, -1
        end = self._reach(word, 0)
        while start < size:
            while end > start:
                token = numbers.get(word[start:end])
                if token is not None:
                    kind = classes[token]
                    if kind >= 0 and (row < 0 or arcs[row + (kind >> 3)] >> (kind & 7) & 1):
                        break
                end -= 1
            if end > start:
                path.append(token)
                start, row = end, states[token] * width
                end = self._reach(word, start)
            else:
                if not path:
                    raise ValueError(f"no tokens spell {word!r}")
                end = start - 1
                start -= len(self.tokens[path.pop()])
                row = states[path[-1]] * width if path else -1
        return path

    def _reach(self, word: str, start: int) -> int:
        """How far tokens that begin at ``start`` may reach."""
        return start + self.begins.longest_prefix(word[start : start + self.longest])
