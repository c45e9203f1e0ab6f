"""Removes long byte strings that occur earlier in the corpus, by suffix sorting in groups.

Every ``length``-byte string of a text is a window. A window's key is the smallest hash of
the 24-byte runs inside it, so equal windows have equal keys wherever they stand, and the work
can be dealt out by key. Neighbouring windows with one key form a piece.

1. One shuffle by key finds the keys that occur more than once. Later copies of an
   equal piece are covered completely.
2. Where pieces of a key differ, or a piece repeats within itself, the first copy of each is
   fetched, and the suffixes of those with a common half window are sorted. Suffixes that
   agree in a whole window are neighbours then; all but the earliest are covered.
3. The covered spans are cut out of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantwatch.llm.storage import small_side, stored
from grantwatch.llm.suffix_groups import sort_suffixes
from grantwatch.llm.words import _BASE, _INVERSE, _table, mix, text_buffer

RUN = 24
SORTED_BYTES = 1 << 16  # keys are sorted together up to this many bytes
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())]))
_CODES = np.random.default_rng(10).integers(0, 1 << 64, 256, dtype=np.uint64)


class Digests:
    """Hashes of any byte ranges of a text, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _table(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima within blocks of that size."""
    table = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    table[:len(values)] = values
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def cut_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(key, digest, start, windows, periodic) of each piece of one text.

    ``periodic`` marks pieces that may hold a window twice. Long pieces are split at the most
    windows that a single run can be in.
    """
    if len(data) < length:
        return tuple(np.empty(0, kind) for kind in ("u8", "u8", "i8", "i8", "?"))
    digests, width = Digests(data), length - RUN + 1
    places = np.arange(len(data) - RUN + 1)
    runs = digests.of(places, places + RUN)
    keys = _smallest(runs, width)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1])
    sizes = np.diff(np.append(edges, len(keys)))
    parts = -(-sizes // width)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(edges, parts) + within * width
    windows = np.minimum(np.repeat(edges + sizes, parts) - start, width)
    key = keys[start]
    # A run is some window's key if it is as small as the largest key around it.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)])
    largest = ~_smallest(~padded, width)
    chosen = np.flatnonzero(runs == largest)
    near = (np.diff(chosen) < width) & (np.diff(runs[chosen].view(np.int64)) == 0)
    periodic = np.isin(key, runs[chosen[1:][near]])
    return key, digests.of(start, start + windows + length - 1), start, windows, periodic


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    names = ["key", "digest", "doc_id", "version", "start", "windows", "periodic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                data, offsets = text_buffer(rows.column(2))
                found = [cut_pieces(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:])]
                row = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
                key, digest, start, windows, periodic = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)),
                     rows.column(0).take(row), rows.column(1).take(row),
                     pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int16)),
                     pa.array(periodic.astype(bool))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"key bigint, digest bigint, doc_id {kind}, version bigint, "
                                "start int, windows smallint, periodic boolean")


def covered_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For pieces in order of their place: which windows equal one that starts earlier."""
    text: list[int] = []
    begins = []
    for piece in pieces:
        begins.append(len(text))
        text.extend([code + 2 for code in piece])
        text.append(1)
    order = np.array(sort_suffixes([*text, 0]))
    data = np.array([*text, 0]).astype(np.int64)
    ends = np.repeat([b + len(p) for b, p in zip(begins, pieces)], [len(p) + 1 for p in pieces])
    order = order[order < len(text)]
    order = order[ends[order] - order >= length]  # suffixes that still hold a whole window
    digests = Digests(np.maximum(data - 2, 0).astype(np.uint8))
    windows = digests.of(order, order + length)
    first = np.concatenate([[True], windows[1:] != windows[:-1]]) if len(order) else np.empty(0, bool)
    groups = np.flatnonzero(first)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order)))) \
        if len(order) else order
    covered = np.zeros(len(text), bool)
    covered[order[order > earliest]] = True
    return [covered[b:b + len(p) - length + 1] for b, p in zip(begins, pieces)]


def _with_common_half(pieces: list[bytes], key: int, length: int) -> list[int]:
    """Pieces that share half a window around the key's run with another, or are periodic."""
    half, seen, marks = (length - RUN) // 2, {}, []
    for piece in pieces:
        digests = Digests(np.frombuffer(piece, np.uint8))
        places = np.arange(len(piece) - RUN + 1)
        found = np.flatnonzero(digests.of(places, places + RUN).view(np.int64) == key)
        own = {(0, piece[max(0, at - half):at + RUN]) for at in found if at >= half}
        own |= {(1, piece[at:at + RUN + half]) for at in found if at + RUN + half <= len(piece)}
        marks.append((own, len(found) > 1))
        for mark in own:
            seen[mark] = seen.get(mark, 0) + 1
    return [i for i, (own, periodic) in enumerate(marks)
            if periodic or any(seen[mark] > 1 for mark in own)]


def _resolve(contents: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, version, start, size) of covered windows in the first copies of pieces."""
    kind = contents.schema["doc_id"].dataType.simpleString()

    def rows_of(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def solve(block: list[tuple]) -> pa.RecordBatch:
        # Places rank across the keys of a block too, which changes nothing: keys share no window.
        spans = []
        for row, covered in zip(block, covered_windows([row[4] for row in block], length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
            spans += [(row[1], row[2], row[3] + int(a), int(b - a) + length - 1)
                      for a, b in zip(edges[::2], edges[1::2])]
        columns = list(zip(*spans)) or [()] * 4
        kinds = [id_type, pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "version", "start", "size"])

    id_type = {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for key, group in groupby(rows_of(batches), key=lambda row: row[0]):
            group = list(group)
            for i in _with_common_half([row[4] for row in group], key, length):
                block.append(group[i])
                size += len(group[i][4])
            if size >= SORTED_BYTES:
                yield solve(block)
                block, size = [], 0
        if block:
            yield solve(block)

    return (contents.select("key", "doc_id", "version", "start", "piece").repartition("key")
            .sortWithinPartitions("key", "doc_id", "version", "start")
            .mapInArrow(run, f"doc_id {kind}, version bigint, start int, size int"))


def _fetched(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of wanted pieces, cut from their texts."""
    places = wanted.groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("key", "start", "windows")).alias("places"))
    if wanted.count() <= 2_000_000:
        places = F.broadcast(places)
    data = F.col("text").cast("binary")
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_doc"))
                      & (F.col("version") == F.col("_version")))
            .select("doc_id", "version", data.alias("data"), F.inline("places"))
            .select("key", "doc_id", "version", "start", F.substring(
                F.col("data"), F.col("start") + 1, F.col("windows") + (length - 1)).alias("piece")))


def _merged(spans: DataFrame) -> DataFrame:
    """Join the sorted ``spans`` of each text that touch or overlap, so that few are left to be sent around."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for found in batch.column(2).to_pylist():
                own = []
                for item in found:
                    end = item["start"] + item["size"]
                    if own and item["start"] <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], end)
                    else:
                        own.append([item["start"], end])
                merged.append([{"start": a, "size": b - a} for a, b in own])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(merged, SPANS)], batch.schema.names)

    kind = spans.schema["doc_id"].dataType.simpleString()
    return spans.mapInArrow(run, f"doc_id {kind}, version bigint, spans array<struct<start:int,size:int>>")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Cut every byte out that is covered by a ``length``-byte string which also starts earlier.

    Earlier means in a smaller doc_id (NULL first), or in the same document at a smaller offset.
    Strings never cross documents and are judged on the input. ``docs`` needs ``doc_id`` and ``text``. Returns for
    each input row ``doc_id``, ``n_bytes``, the removed ``spans`` (start, size; in bytes, merged) and
    ``kept``, the remaining bytes. NULL counts as an empty text. Rows equal in doc_id and text are the same document
    and get the same result; texts that share a doc_id are ordered by a hash.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    place = ("doc_id", "version", "start")
    by_key = Window.partitionBy("key")
    copies = Window.partitionBy("key", "digest").orderBy(*place)
    pieces = _pieces(texts.select("doc_id", "version", "text"), length).repartition("key")
    shared = stored(pieces.withColumn("copy", F.rank().over(copies))
                    .withColumn("n", F.count("*").over(by_key))
                    .withColumn("differ", F.min("digest").over(by_key) != F.max("digest").over(by_key))
                    .filter((F.col("n") > 1) | F.col("periodic")).drop("n"), "shared-pieces")
    first = stored(shared.filter((F.col("copy") == 1) & (F.col("differ") | F.col("periodic")))
                   .select("key", *place, "windows").distinct(), "first-pieces")
    resolved = _resolve(_fetched(texts, first, length), length)
    copied = shared.filter("copy > 1").select(
        *place, (F.col("windows") + (length - 1)).cast("int").alias("size"))
    spans = copied.unionByName(resolved).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("spans"))
    spans = stored(_merged(spans).withColumnsRenamed({"doc_id": "_doc", "version": "_version"}), "spans")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, found = (text or "").encode(), found or []
                edges = [0, *(edge for span in found for edge in (span["start"], span["start"] + span["size"])),
                         len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(found)
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, SPANS),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return (texts.join(small_side(spans, "spans"), F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, "
                             "spans array<struct<start:int,size:int>>, kept binary"))


def document_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all ``documents`` without 100-byte strings that an earlier place holds."""
    result = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["size"])
    return result.select("doc_id", "n_bytes", removed.alias("n_removed"),
                         F.size("spans").cast("long").alias("n_spans"),
                         F.sha2("kept", 256).alias("kept_sha256"))
