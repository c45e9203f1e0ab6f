"""Documents with similar shingle sets, joined by PartEnum signatures.

Sets of about equal size share a band. Within a band, sets that reach the similarity differ
in at most k shingles. All possible shingles are partitioned into (k + 1) / 2 parts, so two
such sets differ in at most one shingle in some part. That part is partitioned into three
again, of which two must then be equal. Every two of the three, in every part, make one
signature: similar sets share at least one, without exception.

1. One pass over the texts gives each set's size, digest and parities. Equal sets form one class.
2. Classes that share a signature meet. Each is compared with its closest centre, twice, so that
   large groups soon are one component.
3. What meets and is still in different components is compared in full, pair by pair. So all
   links between components are found, and none within.

Parities are the set's hashes counted modulo 2 in 256 or in 1,024 or more places. They differ in no more places
than the sets do in shingles, so they rule out pairs without loss before full sets are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.llm.components import connected_components
from grantwatch.llm.storage import small_side, stored
from grantwatch.llm.words import Words, distinct_per_text, hash_shingles, hash_words, mix

TEXTS_AT_ONCE = 500
FEW_PLACES, PLACES = 256, 1024  # the second number doubles with the size of larger sets
ROUNDS = 2  # comparisons with the closest centre before all other pairs
MEMBERS_AT_ONCE = 1000  # larger groups of one signature are compared in parts


def most_differences(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles in which two sets of at most this size may differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def size_bands(percent: int) -> np.ndarray:
    """Largest size of each band; similar sets are in the same band or in neighbouring ones."""
    ends = [1]
    while ends[-1] < 1 << 40:
        first = ends[-1] + 1
        ends.append(max(first, first * 100 // percent))
    return np.array(ends)


def signatures(sets: Words, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) for the band of each set and for the next one."""
    sizes = np.diff(sets.bounds)
    ends = size_bands(percent)
    text = np.repeat(np.arange(len(sizes)), sizes)
    spread, content = mix(sets.hashes + np.uint64(11)), mix(sets.hashes + np.uint64(12))
    owners, found = [], []
    for step in (0, 1):
        band = np.searchsorted(ends, sizes) + step
        differences = most_differences(ends[band], percent)
        parts = np.where((differences > 0) & (sizes > 0), differences // 2 + 1, 0)
        first = np.cumsum(parts) - parts
        own = parts[text] > 0
        cell = 3 * first[text[own]] + (spread[own] % (3 * parts[text[own]]).astype(np.uint64)).astype(np.int64)
        sums = np.zeros(3 * int(parts.sum()), np.uint64)
        np.add.at(sums, cell, content[own])
        sums = sums.reshape(-1, 3)
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = (band[owner] << 32) + (np.arange(len(owner)) - first[owner])
        for omitted in range(3):
            pair = sums.sum(1, dtype=np.uint64) - sums[:, omitted]
            found.append(mix(pair ^ mix((place * 3 + omitted).astype(np.uint64))))
            owners.append(owner)
    return np.concatenate(owners), np.concatenate(found)


def _digests(sets: Words) -> np.ndarray:
    """Two 64-bit numbers per text that only depend on its set."""
    digests = np.zeros((len(sets.bounds) - 1, 2), np.uint64)
    for k in range(2):
        total = np.zeros(len(sets.hashes) + 1, np.uint64)
        np.cumsum(mix(sets.hashes + np.uint64(k + 1)), out=total[1:])
        digests[:, k] = total[sets.bounds[1:]] - total[sets.bounds[:-1]]
    return digests


def _parities(sets: Words, places: np.ndarray) -> pa.ListArray:
    """Each set's hashes counted modulo 2 in so many places, a power of two from 64 on."""
    text = np.repeat(np.arange(len(places)), np.diff(sets.bounds))
    ends = np.cumsum(places)
    place = (ends - places)[text] + (mix(sets.hashes) & (places[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=int(places.sum())) & 1
    return _lists(np.packbits(odd.astype(np.uint8)), np.concatenate([[0], ends // 64]))


def _of_sets(docs: DataFrame, size: int, columns: str, make) -> DataFrame:
    """Run ``make(doc_ids, sets)`` on the shingle sets of the texts, some hundred at a time."""
    names = [column.split()[0] for column in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = distinct_per_text(hash_shingles(hash_words(part.column(1)), size))
                yield pa.RecordBatch.from_arrays(make(part.column(0), sets), names)

    return docs.select("doc_id", "text").mapInArrow(run, columns)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _set_ids(sets: Words) -> pa.Array:
    return pa.array([row.tobytes() if size else None
                     for row, size in zip(_digests(sets), np.diff(sets.bounds))], pa.binary())


def _nodes(sets: Words) -> pa.Array:
    """Half of each digest. It stands for the set until a pair is compared in full."""
    return pa.array(_digests(sets)[:, 0].copy().view(np.int64))


def set_summaries(docs: DataFrame, size: int) -> DataFrame:
    """Per document row: doc_id, n_shingles, set_id (NULL without words), its first half and two lists of parities."""
    def make(ids: pa.Array, sets: Words) -> list[pa.Array]:
        sizes = np.diff(sets.bounds)
        places = PLACES << np.ceil(np.log2(np.maximum(1, sizes / PLACES))).astype(np.int64)
        return [ids, pa.array(sizes), _set_ids(sets), _nodes(sets), _parities(sets, np.full(len(sizes), FEW_PLACES)),
                _parities(sets, places)]

    return _of_sets(docs, size, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, "
                                "set_id binary, node bigint, few_parities array<bigint>, parities array<bigint>", make)


def _meetings(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(signature, node) of the signatures that several sets share."""
    def make(_: pa.Array, sets: Words) -> list[pa.Array]:
        owner, signature = signatures(sets, percent)
        return [pa.array(signature.view(np.int64)), _nodes(sets).take(pa.array(owner))]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted; the last one of a batch waits for the next batch."""
        last, met = np.empty((2, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([last, [batch.column(k).to_numpy() for k in range(2)]], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
            rows = rows[:, new]
            same = np.concatenate([[met], rows[0, 1:] == rows[0, :-1]])
            keep = same[:-1] | same[1:]
            yield pa.RecordBatch.from_arrays([pa.array(row[:-1][keep]) for row in rows], ["signature", "node"])
            last, met = rows[:, -1:], bool(same[-1])
        if met:
            yield pa.RecordBatch.from_arrays([pa.array(row) for row in last], ["signature", "node"])

    rows = _of_sets(texts, size, "signature bigint, node bigint", make)
    return (rows.repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(shared, "signature bigint, node bigint"))


def _side(table: DataFrame, key: str, name: str) -> DataFrame:
    return table.select(F.col(key).alias(name), *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != key])


def _differing(fewest: Column) -> Column:
    """Places in which the parities of a and b differ; of the longer list both halves count as one."""
    def shortened(side: str) -> Column:
        words = F.col(f"parities_{side}")
        halves = F.zip_with(F.slice(words, 1, fewest), F.slice(words, fewest + 1, fewest), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(words) > fewest, halves).otherwise(words)

    return F.aggregate(F.zip_with(shortened("a"), shortened("b"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, places: total + places)


def _may_be_similar(differing: Column, percent: int) -> Column:
    """Whether the sizes of a and b and their differing parities allow the similarity."""
    return ((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            & (differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (a, b) as pairs of set_ids, with those left out that parities exclude."""
    classes = classes.select("node", "set_id", "n", "parities")
    both = pairs.join(_side(classes, "node", "a"), "a").join(_side(classes, "node", "b"), "b")
    return both.withColumn("differing", _differing(F.least(F.size("parities_a"), F.size("parities_b")))).filter(
        _may_be_similar(F.col("differing"), percent))


def _apart(meetings: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The meetings of several components, with each node's component."""
    if labels is None:
        return meetings.withColumn("component", F.col("node"))
    known = meetings.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (known.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low != high").select("signature"))
    return known.join(mixed, "signature", "left_semi")


def _closest_centres(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """For each class the most similar of the classes that some signature draws as its centre."""
    centres = meetings.groupBy("signature").agg(F.min_by(
        F.struct("node", "component"), F.xxhash64("signature", "node")).alias("centre"))
    pairs = (meetings.join(centres, "signature").filter(F.col("component") != F.col("centre.component"))
             .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
    return (_possible(pairs, classes, percent).groupBy(F.col("set_id_b").alias("b"))
            .agg(F.min_by("set_id_a", F.struct("differing", "set_id_a")).alias("a")).select("a", "b"))


def _meeting_pairs(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b): all nodes of different components that share a signature and may be similar."""
    sizes = meetings.groupBy("signature").agg(F.count("*").alias("members"))
    members = (meetings.join(sizes, "signature").join(classes.select("node", "n", "few_parities", "parities"), "node")
               .withColumn("parts", F.ceil(F.col("members") / MEMBERS_AT_ONCE).cast("int")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    columns = ["node", "component", "n", "few_parities", "parities"]
    left = members.select("signature", part.alias("part"), *[F.col(c).alias(f"{c}_a") for c in columns])
    right = members.select("signature", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           *[F.col(c).alias(f"{c}_b") for c in columns])
    few = sum(F.bit_count(F.col("few_parities_a")[k].bitwiseXOR(F.col("few_parities_b")[k]))
              for k in range(FEW_PLACES // 64))
    differing = _differing(F.least(F.size("parities_a"), F.size("parities_b")))
    # The few parities are quickly compared, and the others keep large texts on one template apart.
    pairs = left.join(right, ["signature", "part"]).filter(
        (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
        & F.when(_may_be_similar(few, percent), _may_be_similar(differing, percent)).otherwise(False))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _all_pairs(meetings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The same pairs by set_id."""
    ids = classes.select("node", "set_id")
    return (_meeting_pairs(meetings, classes, percent).join(_side(ids, "node", "a"), "a")
            .join(_side(ids, "node", "b"), "b").select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))


def _texts_of(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts that stand for the classes."""
    wanted = stored(classes.select(F.col("first_doc").alias("_wanted")).distinct(), "class-texts")
    return docs.select("doc_id", "text").join(
        small_side(wanted), F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi")


def _links(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose full sets reach the similarity."""
    pairs = stored(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = _texts_of(docs, classes.join(ends, "set_id", "left_semi"))
    sets = stored(_of_sets(texts, size, "set_id binary, shingles array<bigint>",
                           lambda _, sets: [_set_ids(sets), _lists(sets.hashes, sets.bounds)]), "sets")
    moved = sets.join(small_side(pairs).withColumnRenamed("b", "set_id"), "set_id").select(
        "a", F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b"))
    centres = small_side(stored(pairs.select(F.col("a").alias("set_id")).distinct(), "centres"))
    both = moved.join(_side(sets.join(centres, "set_id", "left_semi"), "set_id", "a"), "a")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return stored(both.filter(common * 100 >= union * percent).select("a", "b").distinct(), "links")


def linked_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of the classes' set_ids, for all classes that are linked with another one."""
    nodes = classes.select("node", "set_id", F.col("n_shingles").alias("n"), "few_parities", "parities")
    meetings = stored(_meetings(_texts_of(docs, classes), size, percent), "meetings")
    links = components = labels = None
    for round_ in range(ROUNDS + 1):
        apart = stored(_apart(meetings, labels), "apart")
        pairs = (_closest_centres if round_ < ROUNDS else _all_pairs)(apart, nodes, percent)
        found = _links(pairs, docs, classes, size, percent)
        links = found if links is None else links.unionByName(found)
        components = stored(connected_components(links), "components")
        labels = nodes.select("node", "set_id").join(
            components.select(F.col("node").alias("set_id"), F.xxhash64("component").alias("component")),
            "set_id").select("node", "component")
        meetings = apart.select("signature", "node")
    return components


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents by links between word-shingle sets that are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row for each
    input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest doc_id
    that links lead to, itself included). A text with fewer words than a shingle is one shingle.
    NULL, empty and blank texts have none and are linked with nothing. Rows that repeat a doc_id
    are documents of their own with that number.
    """
    sets = stored(set_summaries(docs, shingle_words), "set-summaries")
    classes = stored(sets.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.min("n_shingles").alias("n_shingles"),
        *[F.min(c).alias(c) for c in ("node", "few_parities", "parities")]), "classes")
    components = linked_classes(docs, classes, shingle_words, percent)
    grouped = classes.select("set_id", "first_doc").join(components.withColumnRenamed("node", "set_id"), "set_id")
    lowest = grouped.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    lowest = grouped.join(lowest, "component").select("set_id", "lowest")
    grouped = classes.select("set_id", "first_doc").join(lowest, "set_id", "left").select(
        "set_id", F.coalesce("lowest", "first_doc").alias("component_id"))
    return sets.join(grouped, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` by four-word shingles at a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
