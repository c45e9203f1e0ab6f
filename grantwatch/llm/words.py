"""Vectorised word and shingle hashes over Arrow string columns.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z unless the case is
kept. All work is done in numpy on the column's own buffer, in segments of bounded size,
so a very long text needs no more working memory than many short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CASED_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
_CODES = _CASED_CODES.copy()
_CODES[65:91] = _CODES[97:123]


class Words(NamedTuple):
    """Word hashes of a batch; the words of text i are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offsets; NULL counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int, size: int) -> np.ndarray:
    if size > SEGMENT_BYTES:
        return _powers(base, size)
    if base not in _TABLES:
        _TABLES[base] = _powers(base, SEGMENT_BYTES)
    return _TABLES[base][:size]


def hash_words(column: pa.Array, keep_case: bool = False) -> Words:
    """Hash every word of every text."""
    codes = _CASED_CODES if keep_case else _CODES
    data, offsets = text_buffer(column)
    letter = ~_SPACE[data]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    first[edge] = letter[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = letter[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, np.searchsorted(ends, low + SEGMENT_BYTES, "right"))
        high = ends[upto - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * _table(_BASE, high - low), out=sums[1:])
        at = starts[done:upto] - low
        hashes[done:upto] = ((sums[ends[done:upto] - low] - sums[at])
                             * _table(_INVERSE, high - low)[at])
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def hash_shingles(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words; a text with fewer words is one shingle, one without none."""
    counts = np.diff(words.bounds)
    rolled = np.zeros(len(words.hashes), np.uint64)
    room = np.repeat(words.bounds[1:], counts) - np.arange(len(words.hashes))
    for k in range(size):
        ahead = np.zeros_like(rolled)
        ahead[:max(0, len(rolled) - k)] = words.hashes[k:]
        rolled = np.where(room > k, mix(rolled * np.uint64(3) + ahead + np.uint64(k + 1)), rolled)
    keep = room >= size
    short = (counts > 0) & (counts < size)
    keep[words.bounds[:-1][short]] = True
    return Words(rolled[keep], np.concatenate([[0], np.cumsum(keep)])[words.bounds])


def distinct_per_text(shingles: Words) -> Words:
    """Sort each text's hashes and drop its repeats."""
    parts = [np.unique(shingles.hashes[a:b])
             for a, b in zip(shingles.bounds[:-1], shingles.bounds[1:])]
    sizes = np.cumsum([0, *map(len, parts)])
    return Words(np.concatenate([*parts, np.empty(0, np.uint64)]), sizes)
