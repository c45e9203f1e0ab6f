"""Finds benchmark items inside documents.

1. Documents are cut into windows as long as an item, where they may match one.
2. Every window and item gets a 64-bit SimHash of its words. Fingerprints are
   split into five blocks. Two of them that differ in at most 14 bits differ in at
   most two bits of some block, so looking up each item under all block values within two
   bits finds every pair within that radius.
3. The pairs found are compared by their weighted word shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.llm.aligned_windows import aligned_windows, reference_words, shingle_hashes
from grantwatch.llm.storage import small_side, stored

SHINGLE_WORDS, PERCENT = 5, 80
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and number of bits
BLOCK_FLIPS = 2
RADIUS = len(BLOCKS) * (BLOCK_FLIPS + 1) - 1


def simhash(words: str) -> Column:
    """SimHash of an array column of words; a word weighs as much as it occurs."""
    return F.expr(f"""
        aggregate(array(transform({words}, w -> xxhash64(w))), 0L, (none, hashes) ->
          aggregate(sequence(0, 63), 0L, (bits, at) -> bits | if(
            aggregate(hashes, 0, (sum, h) -> sum + if((shiftright(h, at) & 1L) = 1L, 1, -1)) > 0,
            shiftleft(1L, at), 0L)))""")


def _block_values(fingerprint: Column) -> list[Column]:
    return [F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << size) - 1))
            for first, size in BLOCKS]


def _nearby_values(block: int, value: Column) -> Column:
    """The block's value with every choice of up to two bits flipped."""
    size = BLOCKS[block][1]
    masks = [sum(1 << bit for bit in bits) for flips in range(BLOCK_FLIPS + 1)
             for bits in combinations(range(size), flips)]
    return F.transform(F.array(*[F.lit(mask).cast("long") for mask in masks]),
                       lambda mask: F.struct(F.lit(block).alias("block"),
                                             value.bitwiseXOR(mask).alias("value")))


def _item_keys(items: DataFrame) -> DataFrame:
    """Each item under all block values that a fingerprint within the radius can have."""
    keys = [_nearby_values(*entry) for entry in enumerate(_block_values(F.col("item_print")))]
    return items.select("reference", "item_print", F.inline(F.concat(*keys)))


def shared_weight(left: Column, right: Column) -> Column:
    """Shingles that two lists share, repeats included: sum over shingles of the smaller count."""
    def count(shingles: Column, wanted: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == wanted))

    return F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, shingle:
                       total + F.least(count(left, shingle), count(right, shingle)))


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All (doc_id, item_id, similarity, start_word) where a document holds an item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Words are
    compared without case. The similarity is the weighted Jaccard similarity of
    five-word shingles, 0.8 or more, at the best place. NULL or empty texts hold nothing, and
    items of fewer than five words are found nowhere. Repeated rows count once.
    """
    references = stored(reference_words(items, "item_id"), "items")
    prints = references.select("reference", simhash("words").alias("item_print"))
    windows = stored(aligned_windows(docs, references, SHINGLE_WORDS)
                     .withColumn("print", simhash("words")), "windows")
    values = F.array(*[F.struct(F.lit(block).alias("block"), value.alias("value"))
                       for block, value in enumerate(_block_values(F.col("print")))])
    keyed = windows.select("doc_id", "start", "words", "print", F.inline(values))
    close = (keyed.join(small_side(stored(_item_keys(prints), "item-keys")), ["block", "value"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    compared = close.join(small_side(references).withColumnRenamed("words", "item_words"),
                          "reference").select(
        "doc_id", F.col("reference").alias("item_id"), "start",
        shingle_hashes(F.col("words"), SHINGLE_WORDS).alias("left"),
        shingle_hashes(F.col("item_words"), SHINGLE_WORDS).alias("right"))
    shared = compared.withColumn("shared", shared_weight(F.col("left"), F.col("right")))
    union = F.size("left") + F.size("right") - F.col("shared")
    return (shared.filter((F.col("shared") > 0) & (100 * F.col("shared") >= PERCENT * union))
            .select("doc_id", "item_id", (F.col("shared") / union).alias("similarity"), "start")
            .groupBy("doc_id", "item_id").agg(
                F.max("similarity").alias("similarity"),
                F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("start_word")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; a row without doc_id goes if any such row holds one."""
    found = find_benchmark_items(docs, items).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_benchmark_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
