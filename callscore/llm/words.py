"""Word hashing over Arrow text batches, shared by the corpus operators.

Words are found on the UTF-8 bytes: every non-ASCII byte belongs to a word, so
a byte table of the ASCII separators is enough to split text in any script.
Each word becomes a 64-bit hash computed with numpy over the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
#: All ASCII characters but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_HASH_BLOCK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)


class Words(NamedTuple):
    """Words of a batch in order: row, byte range within the batch's text buffer, and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x51ED2701))


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``max_bytes`` of text, or one row each if longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(total, total[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and len(ends) else np.zeros(0, np.uint8)
    return raw, ends - ends[0] if len(ends) else np.zeros(1, np.int64)


def find_words(texts: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """All words of a text column; A-Z count as a-z if ``lower``."""
    raw, offsets = text_bytes(texts)
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    inside = np.concatenate([[False], ~is_separator[raw], [False]])
    edge = np.zeros(len(raw) + 1, bool)  # where one text ends and the next begins
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    row = (np.searchsorted(offsets, start, "right") - 1).astype(np.int32)
    return Words(row, start, end, _hash_spans(raw, start, end, _CODES[lower]))


def _hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A polynomial over each word's bytes, in blocks that bound the memory in use."""
    out = np.zeros(len(start), np.uint64)
    if not len(start):
        return out
    length = end - start
    powers = np.multiply.accumulate(np.full(int(length.max()), _MULTIPLIER))
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(end, start[first] + _HASH_BLOCK, "right")))
        base, size = start[first], length[first:last]
        at = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(at[-1]) - np.repeat(at[:-1], size)
        values = codes[raw[np.repeat(start[first:last] - base, size) + place + base]] * powers[place]
        out[first:last] = np.add.reduceat(values, at[:-1])
        first = last
    return mix(out + length.astype(np.uint64))


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each row's words begin in the word arrays, with the total at the end."""
    return np.searchsorted(row, np.arange(rows + 1))


def chain(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hash of a sequence followed by one more word."""
    return mix(previous * _MULTIPLIER + following)
