"""Hard negatives: vectors of another label that score nearly as high as a positive one.

Vectors are compared in blocks, each block of anchors with each block of rows. A vector is
cut into segments, and each segment is summed up by its mean m and deviation s. For two
segments of length n the inner product lies in n * (m1 * m2 -+ s1 * s2), so the sums over all
segments bound the score. Only pairs that can matter by the bounds of few long segments get
those of shorter ones, and only what is still left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwatch.llm.storage import stored

SEGMENTS = (4, 16, 32)  # so many segments a vector on each level
ROWS_A_BLOCK, ANCHORS_A_BLOCK = 8192, 4096
ROW_BLOCKS_A_TASK = 4
ANCHORS_AT_ONCE = 256


class Vectors(NamedTuple):
    """A block of vectors with whole numbers as components, and their segments' summaries."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: tuple  # per level the means and deviations, times the root of the segment length

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows],
                       tuple((mean[rows], deviation[rows]) for mean, deviation in self.summaries))


def summarise(ids: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
    """Mean and deviation of every segment; the last segments are filled up with zeros."""
    width = -(-max(1, values.shape[1]) // SEGMENTS[-1]) * SEGMENTS[-1]
    filled = np.zeros((len(values), width))
    filled[:, :values.shape[1]] = values
    levels = []
    for segments in SEGMENTS:
        parts = filled.reshape(len(values), segments, -1)
        root = np.sqrt(parts.shape[2])
        levels.append((parts.mean(2) * root, parts.std(2) * root))
    return Vectors(ids, labels, values, tuple(levels))


def _exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the quickest arithmetic that is exact for them."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if most < 2**24:
        return (a.astype(np.float32) @ b.T.astype(np.float32)).astype(np.int64)
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -2**63, 2**63 - 1).astype(np.int64)


def scores_within(anchors: Vectors, rows: Vectors, low: np.ndarray,
                  high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores that may lie in each anchor's range from low to high.

    Returns the numbers of the rows that are left, their scores with all anchors, and which of
    these the bounds do not rule out.
    """
    left = np.arange(len(rows.ids))
    possible = np.ones((len(anchors.ids), len(left)), bool)
    lengths = [np.sqrt(np.square(side.values).sum(1)).max(initial=0) for side in (anchors, rows)]
    slack = 1 + 1e-9 * lengths[0] * lengths[1]  # more than the bounds' rounding errors
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.summaries, rows.summaries):
        middle, reach = mean @ row_mean[left].T, deviation @ row_deviation[left].T + slack
        possible &= (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
        useful = possible.any(0)
        if not useful.all():
            left, possible = left[useful], possible[:, useful]
    return left, _exact_scores(anchors.values, rows.values[left]), possible


def _best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of each line's ``count`` highest allowed scores, ties by smaller id."""
    worst = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, worst)
    if scores.shape[1] > count:
        allowed = allowed & (scores >= np.partition(scores, -count, axis=1)[:, -count:].min(1)[:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[line, column], line))
    line, column = line[order], column[order]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    return line[rank < count], column[rank < count]


def _positives_of_blocks(anchors: Vectors, _: None, rows: Vectors, count: int) -> Iterator[list[np.ndarray]]:
    """(anchor, positive, score) of the best other rows of the same label."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        same = rows.take(np.flatnonzero(rows.labels == label))
        members = np.flatnonzero(anchors.labels == label)
        for start in range(0, len(members), ANCHORS_AT_ONCE):
            part = anchors.take(members[start:start + ANCHORS_AT_ONCE])
            # The best of the first rows are a floor for the others.
            first = np.sort(_exact_scores(part.values, same.values[:8 * (count + 1)]), axis=1)
            low = first[:, -count - 1] if first.shape[1] > count else np.full(len(first), -np.inf)
            left, scores, possible = scores_within(part, same, low, np.full(len(low), np.inf))
            ids = same.ids[left]
            line, column = _best(scores, possible & (part.ids[:, None] != ids), ids, count)
            yield [part.ids[line], ids[column], scores[line, column]]


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` % of whole numbers, rounded down; no step leaves 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _negatives_of_blocks(anchors: Vectors, positives: list, rows: Vectors, count: int,
                         percent: tuple[int, int]) -> Iterator[list[np.ndarray]]:
    """(anchor, positive, its score, negative, its score) of the best rows in each positive's range."""
    most = max(map(len, positives), default=0)
    for start in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
        part = anchors.take(np.arange(start, min(start + ANCHORS_AT_ONCE, len(anchors.ids))))
        lists = positives[start:start + ANCHORS_AT_ONCE]
        known = np.array([[k < len(found) for k in range(most)] for found in lists], bool)
        ids, scores = (np.array([[found[k][field] if k < len(found) else 0 for k in range(most)]
                                 for found in lists], np.int64) for field in ("positive_id", "positive_score"))
        low, high = -_share(-scores, percent[0]), _share(scores, percent[1])
        left, row_scores, possible = scores_within(
            part, rows, np.where(known, low, np.inf).min(1), np.where(known, high, -np.inf).max(1))
        possible &= part.labels[:, None] != rows.labels[left]
        for k in range(most):
            within = possible & known[:, k, None] & (row_scores >= low[:, k, None]) & (row_scores <= high[:, k, None])
            line, column = _best(row_scores, within, rows.ids[left], count)
            yield [part.ids[line], ids[line, k], scores[line, k], rows.ids[left][column], row_scores[line, column]]


def _blocks(vectors: DataFrame, rows_a_block: int) -> tuple[DataFrame, int]:
    """The rows dealt into numbered blocks of about equal size, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // rows_a_block))
    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct(*vectors.columns)).alias("members")), blocks)


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def _compare(vectors: DataFrame, anchors: DataFrame, scale: int, width: int,
             compare: Callable[[Vectors, list | None, Vectors], Iterator[list[np.ndarray]]],
             columns: list[str]) -> DataFrame:
    """Run ``compare`` on every block of anchors with every block of vectors."""
    rows, row_blocks = _blocks(vectors, ROWS_A_BLOCK)
    queries, query_blocks = _blocks(anchors, ANCHORS_A_BLOCK)
    tasks = -(-row_blocks // ROW_BLOCKS_A_TASK)  # over which the rows of one anchor block are dealt
    rows = rows.select("members", F.pmod("block", F.lit(tasks)).alias("task"), _numbers(query_blocks).alias("block"))
    queries = queries.select(F.col("members").alias("anchors"), "block", _numbers(tasks).alias("task"))
    pairs = rows.join(queries, ["block", "task"])

    def unpack(members: pa.StructArray) -> Vectors:
        lists = members.field("embedding")
        sizes = np.diff(lists.offsets.to_numpy())
        values = np.zeros((len(members), width))
        line = np.repeat(np.arange(len(sizes)), sizes)
        values[line, np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(
            scale * lists.flatten().to_numpy().astype(np.float64))
        return summarise(members.field("vec_id").to_numpy(), members.field("label").to_numpy(), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, queries in zip(batch.column("members"), batch.column("anchors")):
                positives = (queries.values.field("positives").to_pylist()
                             if "positives" in [field.name for field in queries.values.type] else None)
                for found in compare(unpack(queries.values), positives, unpack(members.values)):
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], columns)

    return pairs.select("members", "anchors").mapInArrow(run, ", ".join(f"{c} bigint" for c in columns))


def _first(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a range of scores.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. ``anchors``
    is a condition on these columns. Components are multiplied by ``scale`` and rounded down; the
    score of two rows is the inner product of the results. Higher scores come first, ties by
    smaller vec_id. An anchor's positives are its best ``positives`` other rows of the same label.
    A negative has another label and a score from ``percent[0]`` to ``percent[1]`` % of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives or negatives gives no row.

    Rows with a NULL id, label, vector or component, or with one that is not finite, take no
    part. Of rows that repeat a vec_id only the smallest label and vector counts. Shorter vectors
    are filled up with zeros. Scores that need more than 64 bits count as the largest number.
    """
    usable = vectors.select("vec_id", "label", "embedding").dropna().filter(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    usable = stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                    .select("vec_id", "row.*"), "vectors")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    queries = usable.filter(anchors)

    found = _compare(usable, queries, scale, width,
                     lambda a, known, b: _positives_of_blocks(a, known, b, positives),
                     ["vec_id", "positive_id", "positive_score"])
    best = (_first(found, ["vec_id"], "positive_score", "positive_id", positives)
            .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = _compare(usable, stored(queries.join(best, "vec_id"), "anchors"), scale, width,
                     lambda a, known, b: _negatives_of_blocks(a, known, b, negatives, percent),
                     ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return (_first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
