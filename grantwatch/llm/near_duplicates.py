"""Near-duplicate documents found by banded SetSketch registers.

Each document is the set of its distinct word shingles. A sketch register is the
smallest of the set's exponentially distributed hashes on a logarithmic scale,
truncated to one byte: two sets agree in a register about as often as their
Jaccard similarity, and the register of a union is the larger of the two.

1. One pass over the texts gives each document's shingle count, sketch and a
   128-bit digest of its set. Documents with equal sets form one class.
2. Classes that agree in a whole band of registers share a bucket. Band values that a
   counting filter saw in one class only are not moved: they make no bucket.
3. Every class is compared with the oldest class of the bucket that it shares most
   bands with: first by the likelihood of their sketches, then exactly on the full sets.
4. Buckets that are not connected as a whole are split by the registers after the
   band, in several ways, and each part's members are compared with one class of
   its largest component. So a bucket costs as much as it has members.
5. What is still apart is joined exactly. With all shingles in one order, rare ones first,
   two sets of the wanted similarity share some of their first shingles. Classes of different
   components that do are compared on their full sets, so no link is left out. First shingles
   that only sets of one component have are not joined: they can link nothing new.
6. Connected classes form a component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from grantwatch.llm.components import connected_components
from grantwatch.llm.storage import discard, small_side, stored
from grantwatch.llm.words import Words, distinct_per_text, hash_shingles, hash_words, mix

# Sketch shape. At a similarity of 0.8 a band of 5 registers agrees with
# probability 0.33, so 32 bands miss a pair with probability 0.000003.
BANDS, BAND_SIZE = 32, 5
REGISTERS = BANDS * BAND_SIZE
# Ways to split a bucket, each by so many other registers after the band.
SPLITS, SPLIT_SIZE = 5, 4
SCALE = 1.1  # ratio of neighbouring register values
# Estimates of a similarity of 0.8 scatter by about 0.03; pairs estimated this
# far below the threshold are not compared in full.
ESTIMATE_MARGIN = 0.12
# Texts from which the usual shingles are learned. They only decide the order of the
# shingles, so the sample changes the work and not the result.
SAMPLED_TEXTS = 4000
FOLDED_BITS = 2048
# A filter of repeated values has 2**27 places in pages of 2**16: 16 MB, whatever the input.
# The fuller it gets, the more single values it lets pass.
FILTER_BITS, PAGE_BITS = 27, 16
# Sketched pairs whose similarity is estimated at once; each takes about 8 kB meanwhile.
PAIRS_AT_ONCE = 1000

_draw = np.random.default_rng(160)
_FLIPS = _draw.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_FACTORS = _draw.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)


def sketch(shingles: Words) -> np.ndarray:
    """One row of byte registers per text; texts without shingles get zeros."""
    rows = np.zeros((len(shingles.bounds) - 1, REGISTERS), np.uint8)
    filled = np.flatnonzero(np.diff(shingles.bounds))
    if not len(filled):
        return rows
    starts = shingles.bounds[:-1][filled]
    upper = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.stack([np.minimum.reduceat((upper ^ flip) * factor, starts)
                       for flip, factor in zip(_FLIPS, _FACTORS)], axis=1)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    rows[filled] = np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 255)
    return rows


def _set_digests(sets: Words) -> list[bytes | None]:
    """128 bits per text that only depend on its set; None for an empty set."""
    sums = []
    for salt in (1, 2):
        total = np.zeros(len(sets.hashes) + 1, np.uint64)
        np.cumsum(mix(sets.hashes + np.uint64(salt)), out=total[1:])
        sums.append(total[sets.bounds[1:]] - total[sets.bounds[:-1]])
    both = np.stack(sums, axis=1)
    return [row.tobytes() if n else None for row, n in zip(both, np.diff(sets.bounds))]


def _shingle_sets(docs: DataFrame, size: int, with_sets: bool) -> DataFrame:
    """Per document row: doc_id, n_shingles, set_id, and either the sketch or the whole set."""
    last = "shingles array<bigint>" if with_sets else "registers binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = distinct_per_text(hash_shingles(hash_words(part.column(1)), size))
                if with_sets:
                    detail = pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()),
                                                      pa.array(sets.hashes.view(np.int64)))
                else:
                    detail = pa.array([row.tobytes() for row in sketch(sets)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(sets.bounds)),
                     pa.array(_set_digests(sets), pa.binary()), detail],
                    ["doc_id", "n_shingles", "set_id", last.split()[0]])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, "
             f"set_id binary, {last}")


def joint_estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
                   n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sketched sets of known sizes, to 0.01.

    The likelihood counts the registers in which the left sketch is larger, the
    right one is larger, and both agree.
    """
    more, less = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    same = REGISTERS - more - less
    share = (n_left / (n_left + n_right))[:, None]
    other = 1 - share
    guess = np.linspace(0, 1, 101)[None] * np.minimum(share / other, other / share)

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    above, below = chance(share - other * guess), chance(other - share * guess)
    likelihood = (more * np.log(above) + less * np.log(below)
                  + same * np.log(np.clip(1 - above - below, 1e-12, 1)))
    return np.take_along_axis(guess, likelihood.argmax(1)[:, None], 1)[:, 0]


@F.pandas_udf(DoubleType())
def _estimate(left: pd.Series, right: pd.Series, n_left: pd.Series,
              n_right: pd.Series) -> pd.Series:
    if left.empty:
        return pd.Series([], dtype=float)
    registers = [np.frombuffer(b"".join(side), np.uint8).reshape(-1, REGISTERS)
                 for side in (left, right)]
    columns = [*registers, n_left.to_numpy(), n_right.to_numpy()]
    return pd.Series(np.concatenate([joint_estimate(*[column[start:start + PAIRS_AT_ONCE] for column in columns])
                                     for start in range(0, len(left), PAIRS_AT_ONCE)]))


def band_values(registers: pa.Array) -> np.ndarray:
    """One number per sketch and band; sketches that agree in a band have the same one."""
    rows = np.frombuffer(b"".join(registers.to_pylist()), np.uint8).reshape(-1, BANDS, BAND_SIZE).astype(np.int64)
    return (rows << 8 * np.arange(BAND_SIZE)).sum(2) + (np.arange(BANDS) << 8 * BAND_SIZE)


def _filter_places(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _listed(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy()


def repeated_places(rows: DataFrame, numbers: Callable[[pa.Array], np.ndarray] = _listed) -> np.ndarray:
    """Bitmap of the filter's places that more than one number of all rows falls in.

    ``numbers`` gives those of a batch of the only column; by default it is a list column.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros((2, 1 << FILTER_BITS - 3), np.uint8)
        for batch in batches:
            places, times = np.unique(_filter_places(numbers(batch.column(0))), return_counts=True)
            at, bits = places >> 3, (128 >> (places & 7)).astype(np.uint8)
            again = (times > 1) | (once[at] & bits > 0)
            np.bitwise_or.at(more, at[again], bits[again])
            np.bitwise_or.at(once, at, bits)
        for page, seen in enumerate(zip(once.reshape(-1, 1 << PAGE_BITS - 3), more.reshape(-1, 1 << PAGE_BITS - 3))):
            if seen[0].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([page], pa.int32()), *[pa.array([bits.tobytes()], pa.binary()) for bits in seen]],
                    ["page", "once", "more"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by page; each page gives one row."""
        def row():
            return pa.RecordBatch.from_arrays([pa.array([page], pa.int32()), pa.array([more.tobytes()], pa.binary())],
                                              ["page", "more"])

        page = once = more = None
        for batch in batches:
            for next_page, *bits in zip(*[column.to_pylist() for column in batch.columns]):
                next_once, next_more = (np.frombuffer(x, np.uint8) for x in bits)
                if next_page == page:
                    more = more | next_more | (once & next_once)
                    once = once | next_once
                    continue
                if page is not None:
                    yield row()
                page, once, more = next_page, next_once, next_more
        if page is not None:
            yield row()

    pages = (rows.mapInArrow(count, "page int, once binary, more binary")
             .repartition("page").sortWithinPartitions("page").mapInArrow(merge, "page int, more binary").toArrow())
    bitmap = np.zeros((1 << FILTER_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for page, more in zip(pages["page"].to_pylist(), pages["more"].to_pylist()):
        bitmap[page] = np.frombuffer(more, np.uint8)
    return bitmap.ravel()


def _band_members(classes: DataFrame) -> DataFrame:
    """(bucket, set_id, first_doc, next registers) for band values that other classes may have too."""
    bitmap = classes.sparkSession.sparkContext.broadcast(
        repeated_places(classes.select("registers"), lambda column: band_values(column).ravel()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = band_values(batch.column(2))
            at = _filter_places(found.ravel())
            owner, band = np.nonzero(((bitmap.value[at >> 3] << (at & 7).astype(np.uint8)) & 128 > 0).reshape(found.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[owner, band]), *[column.take(pa.array(owner)) for column in batch.columns],
                 pa.array(band * BAND_SIZE, pa.int32())], ["bucket", *batch.schema.names, "start"])

    id_type = classes.schema["first_doc"].dataType.simpleString()
    return (classes.select("set_id", "first_doc", "registers")
            .mapInArrow(run, f"bucket bigint, set_id binary, first_doc {id_type}, registers binary, start int")
            .select("bucket", "set_id", "first_doc", F.substring(
                F.concat("registers", "registers"), F.col("start") + BAND_SIZE + 1, F.lit(SPLITS * SPLIT_SIZE))
                .alias("following")))


def _buckets(classes: DataFrame) -> DataFrame:
    """(bucket, set_id, next registers, oldest set_id) for band values that several classes share."""
    members = _band_members(classes)
    shared = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min(F.struct("first_doc", "set_id")).alias("oldest")).filter("n > 1")
    return members.join(shared, "bucket").select(
        "bucket", "set_id", "following", F.col("oldest.set_id").alias("oldest"))


def _side(table: DataFrame, name: str) -> DataFrame:
    return table.select(F.col("set_id").alias(name),
                        *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "set_id"])


def _verified(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full sets reach the similarity."""
    sketches = classes.select("set_id", "registers", "n_shingles")
    return _similar(stored(
        pairs.join(_side(sketches, "a"), "a").join(_side(sketches, "b"), "b")
        .filter(F.least("n_shingles_a", "n_shingles_b") * 100
                >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
        .filter(_estimate("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")
                >= percent / 100 - ESTIMATE_MARGIN).select("a", "b"), "likely"), sets, percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the stored pairs (a, b) whose full sets reach the similarity.

    Only sets of these pairs are shuffled: once as a, and for each pair as b.
    """
    firsts = small_side(stored(pairs.select("a").distinct(), "first-sets"))
    both = (_side(sets, "b").join(small_side(pairs), "b")
            .join(_side(sets, "a").join(firsts, "a", "left_semi"), "a"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both.filter(common * 100 >= union * percent).select("a", "b")


def _first_pairs(members: DataFrame) -> DataFrame:
    """(a, b): each class b with the oldest class a that it meets in most buckets.

    Copies mostly resemble the original more than each other, and it mostly comes first.
    """
    met = members.filter("set_id != oldest").groupBy("set_id", "oldest").count()
    return met.groupBy(F.col("set_id").alias("b")).agg(
        F.max_by("oldest", F.struct("count", "oldest")).alias("a")).select("a", "b")


def _further_pairs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b): members b of split buckets with a member a of the part's largest component."""
    known = (members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    apart = (known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("bucket"))
    parts = F.array(*[F.xxhash64("bucket", F.lit(way), F.substring(
        "following", way * SPLIT_SIZE + 1, SPLIT_SIZE)) for way in range(SPLITS)])
    known = known.join(apart, "bucket").select("set_id", "component", F.explode(parts).alias("part"))
    groups = known.groupBy("part", "component").agg(
        F.count("*").alias("n"), F.min_by("set_id", F.xxhash64("set_id", "part")).alias("centre"))
    centres = groups.groupBy("part").agg(
        F.count("*").alias("components"),
        F.max_by(F.struct("centre", "component"), F.struct("n", "component")).alias("top")) \
        .filter("components > 1").select("part", "top.centre", F.col("top.component").alias("largest"))
    return (known.join(centres, "part").filter("component != largest")
            .select(F.col("centre").alias("a"), F.col("set_id").alias("b")).distinct())


def _usual_shingles(texts: DataFrame, size: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that several texts of a sample hold, and in how many."""
    found = (_shingle_sets(texts.sample(share, 1), size, True).select(F.explode("shingles").alias("shingle"))
             .groupBy("shingle").count().filter("count > 1").toArrow())
    hashes = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["count"].to_numpy()[order].astype(np.int32)


def rare_prefixes(sets: Words, usual: tuple[np.ndarray, np.ndarray], percent: int,
                  matches: int) -> Words:
    """The first shingles of each set, rare ones first.

    A similar set that is no larger has at least ``matches`` of them among its own first ones.
    """
    sizes = np.diff(sets.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    held = np.zeros(len(sets.hashes), np.int32)
    if len(usual[0]):
        at = np.minimum(np.searchsorted(usual[0], sets.hashes), len(usual[0]) - 1)
        held = np.where(usual[0][at] == sets.hashes, usual[1][at], 0)
    order = np.lexsort((sets.hashes, held, text))
    lengths = np.minimum(sizes, sizes - -(-sizes * percent // 100) + matches)
    keep = np.arange(len(text)) - sets.bounds[:-1][text] < lengths[text]
    return Words(sets.hashes[order][keep], np.concatenate([[0], np.cumsum(lengths)]))


def fold(sets: Words) -> np.ndarray:
    """Parities of each set's hashes in ``FOLDED_BITS`` places; they differ in no more places than the sets do."""
    rows = len(sets.bounds) - 1
    place = (np.repeat(np.arange(rows), np.diff(sets.bounds)) * FOLDED_BITS
             + (mix(sets.hashes) % np.uint64(FOLDED_BITS)).astype(np.int64))
    odd = np.bincount(place, minlength=rows * FOLDED_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, -1)


def _prefixes(texts: DataFrame, size: int, percent: int, matches: int, share: float) -> DataFrame:
    """(set_id, n, folded, prefix) of every text that has shingles."""
    usual = texts.sparkSession.sparkContext.broadcast(_usual_shingles(texts, size, share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = distinct_per_text(hash_shingles(
                    hash_words(batch.slice(start, 500).column(1)), size))
                first, folded = rare_prefixes(sets, usual.value, percent, matches), fold(sets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_digests(sets), pa.binary()), pa.array(np.diff(sets.bounds)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(folded) + 1) * folded.shape[1], pa.int32()),
                         pa.array(folded.ravel())),
                     pa.ListArray.from_arrays(pa.array(first.bounds, pa.int32()),
                                              pa.array(first.hashes.view(np.int64)))],
                    ["set_id", "n", "folded", "prefix"])

    return texts.select("doc_id", "text").mapInArrow(
        run, "set_id binary, n bigint, folded array<bigint>, prefix array<bigint>") \
        .filter("set_id is not null")


def linking_places(known: DataFrame) -> np.ndarray:
    """Bitmap of the places of all ``prefix`` shingles that sets of different components have.

    A shingle's place is its lowest ``FILTER_BITS`` bits.
    """
    place = F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    pages = (known.select("component", F.explode("prefix").alias("shingle")).groupBy("shingle")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
             .groupBy(F.bitmap_bucket_number(place).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    bitmap = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)  # Spark's bitmaps have 2**15 bits
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist()):
        bitmap[page - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _places(known: DataFrame) -> DataFrame:
    """(node, component, n, place, shingle) of the ``prefix`` shingles that can link components."""
    bitmap = known.sparkSession.sparkContext.broadcast(linking_places(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column(3)
            owner, shingles = pc.list_parent_indices(prefix).to_numpy(), prefix.flatten().to_numpy()
            ends = np.cumsum(pc.list_value_length(prefix).to_numpy())
            place = np.arange(len(owner)) - np.concatenate([[0], ends])[owner]
            at = shingles & (1 << FILTER_BITS) - 1
            keep = (bitmap.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
            yield pa.RecordBatch.from_arrays(
                [*[column.take(pa.array(owner[keep])) for column in batch.columns[:3]],
                 pa.array(place[keep], pa.int32()), pa.array(shingles[keep])],
                ["node", "component", "n", "place", "shingle"])

    return known.mapInArrow(run, "node bigint, component bigint, n int, place int, shingle bigint")


def _remaining_pairs(prefixes: DataFrame, labels: DataFrame, percent: int, matches: int) -> DataFrame:
    """(a, b): all classes of different components that can still be similar.

    The smaller set of a pair needs fewer first shingles than the larger one. So shingles of
    a template only meet where little else is in the texts.
    """
    known = prefixes.join(small_side(labels).withColumnRenamed("node", "set_id"), "set_id", "left")
    places = _places(known.select(
        F.xxhash64("set_id").alias("node"), F.xxhash64(F.coalesce("component", "set_id")).alias("component"),
        F.col("n").cast("int").alias("n"), "prefix"))
    # So many shingles can follow in a set, this one included, and so many must be common.
    left = F.col("n") - F.col("place") + (matches - 1)
    places = places.withColumn("left", left).drop("place")
    larger = places.select("shingle", *[F.col(c).alias(f"{c}_a") for c in places.columns if c != "shingle"])
    smaller = (places.filter(F.col("left") * (100 + percent) >= F.col("n") * (2 * percent))
               .select("shingle", *[F.col(c).alias(f"{c}_b") for c in places.columns if c != "shingle"]))
    met = larger.join(smaller, "shingle").filter(
        (F.struct("n_b", "node_b") < F.struct("n_a", "node_a"))
        & (F.col("component_a") != F.col("component_b"))
        & (F.col("n_b") * 100 >= F.col("n_a") * percent)
        & (F.least("left_a", "left_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent))
    pairs = stored(met.groupBy("node_a", "node_b").count().filter(F.col("count") >= matches)
                   .select("node_a", "node_b"), "met-pairs")
    ends = small_side(stored(pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct(), "met-sets"))
    folded = prefixes.select(F.xxhash64("set_id").alias("node"), "set_id", "n", "folded").join(ends, "node", "left_semi")
    for side in "ab":
        pairs = pairs.join(folded.select(F.col("node").alias(f"node_{side}"), F.col("set_id").alias(side),
                                         F.col("n").alias(f"n_{side}"),
                                         F.col("folded").alias(f"folded_{side}")), f"node_{side}")
    differing = sum(F.bit_count(F.col("folded_a")[k].bitwiseXOR(F.col("folded_b")[k]))
                    for k in range(FOLDED_BITS // 64))
    return pairs.filter(differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)) \
        .select("a", "b").distinct()


def _texts_of(docs: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    """The texts that stand for the classes."""
    wanted = stored(classes.select(F.col("first_doc").alias("_wanted")).distinct(), name)
    return docs.select("doc_id", "text").join(
        small_side(wanted), F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")


def _remaining_links(docs: DataFrame, classes: DataFrame, labels: DataFrame, size: int,
                     percent: int) -> DataFrame:
    """(a, b): all similar classes that are in different components."""
    # Different sets of this similarity have at least so many shingles in common.
    matches = min(4, -(-percent // max(1, 100 - percent)))
    share = min(1.0, SAMPLED_TEXTS / max(1, classes.count()))
    prefixes = stored(_prefixes(_texts_of(docs, classes, "class-texts"), size, percent, matches, share),
                      "prefixes")
    pairs = stored(_remaining_pairs(prefixes, labels, percent, matches), "remaining-pairs")
    discard(prefixes)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = _texts_of(docs, classes.join(ends, "set_id", "left_semi"), "remaining-texts")
    sets = stored(_shingle_sets(texts, size, True).filter("set_id is not null")
                  .select("set_id", "shingles"), "sets")
    links = stored(_similar(pairs, sets, percent), "links")
    discard(sets)
    return links


def _link_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of all classes that are linked with another one."""
    members = stored(_buckets(classes), "buckets")
    texts = _texts_of(docs, classes.join(members.select("set_id").distinct(), "set_id", "left_semi"),
                      "candidates")
    sets = stored(_shingle_sets(texts, size, True).filter("set_id is not null")
                  .select("set_id", "shingles"), "sets")
    links = stored(_verified(_first_pairs(members), classes, sets, percent), "links")
    labels = stored(connected_components(links), "components")
    further = _verified(_further_pairs(members, labels), classes, sets, percent)
    links = links.unionByName(stored(further, "links"))
    discard(members, sets)
    labels = stored(connected_components(links), "components")
    remaining = _remaining_links(docs, classes, labels, size, percent)
    if remaining.isEmpty():
        return labels
    return stored(connected_components(links.unionByName(remaining)), "components")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5,
                              percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    doc_id of the group) and ``kept`` (the row has that id). A text with fewer
    words than a shingle is one shingle. NULL, empty and blank texts have none
    and are linked with nothing. Rows that repeat a doc_id are documents of
    their own with that number; a row without doc_id is kept if its group has
    no numbered document.
    """
    sketches = stored(_shingle_sets(docs, shingle_words, False), "sketches")
    classes = stored(sketches.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("n_shingles"),
        F.min("registers").alias("registers")), "classes")
    labels = _link_classes(docs, classes, shingle_words, percent)
    grouped = classes.select("set_id", "first_doc").join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    lowest = (grouped.filter("component is not null").groupBy("component")
              .agg(F.min("first_doc").alias("lowest")))
    grouped = grouped.join(lowest, "component", "left").select(
        "set_id", F.coalesce("lowest", "first_doc").alias("component_id"))
    return (sketches.join(grouped, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles at a similarity of 0.8."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_components(docs, shingle_words=2)
