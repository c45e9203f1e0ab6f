"""Stretches of text that repeat with a period, found with an enhanced suffix array.

A run is a longest stretch of words with smallest period q (words q apart are equal)
that holds at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words. Every run ends in a
branching square: two equal halves of some length d, followed by a word that breaks the
period. The suffixes of both halves then meet in an LCP interval of depth d.

1. Words whose surroundings do not come back in the same text are in no run. What is
   left is cut into pieces, and all pieces of a batch share one suffix array.
2. Every LCP interval is split in two where its depth is reached. For each suffix i of
   the smaller side, the inverse suffix array tells whether i + d or i - d lies on the
   other side. Such a pair is a branching square; no tree is built.
3. Each square is rotated to the left as far as the words stay equal, which gives its run.
   Squares of one run are merged, keeping the smallest period.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantwatch.llm.words import Words, hash_words, mix, text_buffer

MIN_WORDS, MIN_REPEATS = 24, 3
SLICE_BYTES = 8 << 20  # texts are taken together up to this size; a longer one is taken alone
PAIRS_AT_ONCE = 1 << 20


def _repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values, kind="stable")
    equal = values[order][1:] == values[order][:-1]
    repeated = np.zeros(len(values), bool)
    repeated[order[1:]] = equal
    repeated[order[:-1]] |= equal
    return repeated


def _repeating_pieces(words: Words, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words that can hold runs.

    From any place of a run on, the next ``size`` words stand a period earlier or later too.
    """
    size = min_words * (min_repeats - 2) // min_repeats + 1
    grams, width = words.hashes, 1
    while width < size:
        step = min(width, size - width)
        grams = mix(grams[:max(0, len(grams) - step)] * np.uint64(3) + grams[step:])
        width += step
    starts, ends = words.bounds[:-1], words.bounds[1:]
    for _ in ("whole texts", "the stretches found in them"):
        long = ends - starts >= min_words
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts - size + 1
        owner = np.repeat(np.arange(len(starts)), sizes)
        places = np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]
        again = _repeated(grams[places] ^ mix(owner.astype(np.uint64)))
        places, owner = places[again], owner[again]
        new = np.flatnonzero((np.diff(places, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0))
        starts, ends = places[new], places[np.append(new[1:], len(places)) - 1] + size
    return starts, ends


class SuffixArray:
    """Sorted suffixes of a sequence of numbers whose last one is unique.

    ``ranks[k]`` orders all stretches of 2**k numbers; equal ranks mean equal stretches.
    """

    def __init__(self, numbers: np.ndarray):
        self.ranks = [np.unique(numbers, return_inverse=True)[1].astype(np.int32)]
        size = len(numbers)
        while self.ranks[-1].max() < size - 1:
            low, step = self.ranks[-1].astype(np.int64), 1 << (len(self.ranks) - 1)
            pairs = low * (size + 1)
            pairs[:size - step] += low[step:] + 1
            order = np.argsort(pairs)
            rank = np.zeros(size, np.int32)
            rank[order[1:]] = np.cumsum(pairs[order[1:]] != pairs[order[:-1]])
            self.ranks.append(rank)
        self.place = self.ranks[-1]  # of each suffix in the order
        self.order = np.empty(size, np.int64)
        self.order[self.place] = np.arange(size)

    def equal_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from places a and b on are equal; a and b differ."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            rank = self.ranks[k]
            length += (rank[a + length] == rank[b + length]).astype(np.int64) << k
        return length

    def equal_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers before places a and b are equal, for a < b."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            start, rank = a - length - (1 << k), self.ranks[k]
            at = np.maximum(start, 0)
            length += ((start >= 0) & (rank[at] == rank[at + b - a])).astype(np.int64) << k
        return length


def _lcp_splits(lcp: np.ndarray, least: int) -> np.ndarray:
    """Rows (start, split, end): where each LCP interval of some depth first reaches it.

    ``lcp[k]`` is the common length of the suffixes k - 1 and k of the order. Suffixes of
    start..split and split..end have just ``lcp[split]`` numbers in common.
    """
    splits, waiting, start = array("q"), [], 0
    for at, depth in enumerate(chain(memoryview(lcp), [0])):
        while waiting and waiting[-1][2] > depth:
            splits.extend((*waiting.pop()[:2], at))
        if depth < least:
            start = at
        else:
            waiting.append((waiting[-1][1] if waiting else start, at, depth))
    return np.frombuffer(splits, np.int64).reshape(-1, 3)


def _branching_squares(suffixes: SuffixArray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and half lengths of the squares that the next number breaks."""
    order, place = suffixes.order, suffixes.place
    lcp = np.concatenate([[0], suffixes.equal_after(order[:-1], order[1:])])
    start, split, end = _lcp_splits(lcp, least).T
    left = split - start <= end - split
    low, high = np.where(left, start, split), np.where(left, split, end)
    far_low, far_high = np.where(left, split, start), np.where(left, end, split)
    total = np.concatenate([[0], np.cumsum(high - low)])
    found = [], []
    done = 0
    while done < len(split):
        upto = max(done + 1, np.searchsorted(total, total[done] + PAIRS_AT_ONCE, "right") - 1)
        owner = np.repeat(np.arange(done, upto), (high - low)[done:upto])
        suffix = order[np.arange(total[done], total[upto]) - total[owner] + low[owner]]
        depth = lcp[split[owner]]
        for shift, first in ((depth, suffix), (-depth, suffix - depth)):
            other = suffix + shift
            known = (other >= 0) & (other < len(order))
            at = place[np.where(known, other, 0)]
            hit = known & (at >= far_low[owner]) & (at < far_high[owner])
            found[0].append(first[hit])
            found[1].append(depth[hit])
        done = upto
    return tuple(np.concatenate([*part, np.empty(0, np.int64)]) for part in found)


def _least_depth(min_words: int, min_repeats: int) -> int:
    """Greatest depth such that every run ends in a square with halves at least so long."""
    return max(depth for depth in range(1, min_words // 2 + 1) if all(
        2 * period * -(-depth // period) <= max(min_words, min_repeats * period)
        for period in range(1, depth)))


def find_runs(words: Words, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; start counts from the text's first word."""
    starts, ends = _repeating_pieces(words, min_words, min_repeats)
    if not len(starts):
        return np.empty((0, 4), np.int64)
    # Each piece is followed by a number of its own, so no equal stretch leaves its piece.
    sizes = ends - starts + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes)
    closing = offsets[1:] - 1
    source[closing] = 0
    numbers = np.unique(words.hashes[source], return_inverse=True)[1]
    numbers[closing] = len(numbers) + np.arange(len(closing))

    suffixes = SuffixArray(numbers)
    least = _least_depth(min_words, min_repeats)
    at, period = _branching_squares(suffixes, least)
    before = suffixes.equal_before(at, at + period)
    start, length = at - before, before + 2 * period
    for shorter in range(least - 1, 0, -1):
        fits = suffixes.equal_after(start, start + shorter) >= length - shorter
        period = np.where(fits, shorter, period)
    keep = (length >= min_words) & (length >= min_repeats * period)
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) > 0) | (np.diff(length) > 0)
    start, length, period = source[start[first]], length[first], period[first]
    text = np.searchsorted(words.bounds, start, "right") - 1
    runs = np.stack([text, start - words.bounds[text], length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: str | None, runs: np.ndarray) -> str:
    """The words joined by single spaces, each run cut to its first period."""
    words = (text or "").encode().split()
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 1] + runs[:, 3], 1)
        np.add.at(dropped, runs[:, 1] + runs[:, 2], -1)
        words = [word for word, gone in zip(words, np.cumsum(dropped)) if not gone]
    return b" ".join(words).decode()


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded size."""
    offsets, start = text_buffer(column)[1], 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield start, stop
        start = stop


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the runs of each text and cut every run to its first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row for each
    input row: ``doc_id``, ``runs`` (array of start, length and period in words, in this order)
    and ``collapsed``, the remaining words joined by single spaces. Words are runs of bytes
    other than space and 0x09-0x0D and keep their case. NULL, empty and blank texts have no
    runs and collapse to an empty string. Rows that repeat a doc_id are treated one by one.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs at least two periods and two words")
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = find_runs(hash_words(part.column(1), keep_case=True), min_words, min_repeats)
                bounds = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1))
                texts = [_collapse(text.as_py(), found[a:b])
                         for text, a, b in zip(part.column(1), bounds[:-1], bounds[1:])]
                fields = [pa.array(found[:, k].copy()) for k in (1, 2, 3)]
                runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                                pa.StructArray.from_arrays(fields, fields=list(run_type)))
                yield pa.RecordBatch.from_arrays([part.column(0), runs, pa.array(texts, pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
             "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
