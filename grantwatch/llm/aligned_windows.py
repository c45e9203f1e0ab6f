"""Windows of documents that are as long as a reference passage and line up with it.

Only a window that shares a word shingle with a reference can resemble it, so the
others are never built. Built-in functions only; word order and repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantwatch.llm.quality_rules import bound, words_of
from grantwatch.llm.storage import small_side, stored


def shingle_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; fewer words have none."""
    def joined(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda x, i: F.xxhash64(
            x, *[F.get(hashes, i + k) for k in range(1, size)]))
        return F.slice(runs, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))

    return bound(F.transform(words, lambda word: F.xxhash64(word)), joined)


def reference_words(references: DataFrame, key: str) -> DataFrame:
    """(reference, words) with lower-cased words; rows without a key or words are left out."""
    return references.select(F.col(key).alias("reference"),
                             words_of(F.lower("text")).alias("words")).filter(
        F.col("reference").isNotNull() & (F.size("words") > 0)).distinct()


def aligned_windows(docs: DataFrame, references: DataFrame, size: int) -> DataFrame:
    """Distinct (doc_id, start, words) windows of all documents.

    ``references`` has ``reference`` and ``words``. For each shingle that a text
    shares with one, the window starts where the reference would start and has its length.
    """
    places = stored(references.select(
        F.size("words").alias("length"), F.posexplode(shingle_hashes(F.col("words"), size))
        .alias("place", "shingle")).distinct(), "reference-shingles")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    shingles = texts.select("doc_id", "version", F.posexplode(
        shingle_hashes(words_of(F.lower("text")), size)).alias("at", "shingle"))
    starts = stored(shingles.join(small_side(places), "shingle").select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"),
        F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "length").distinct(),
        "window-starts")
    # The words of a text are made once for all of its windows.
    per_text = starts.groupBy("_doc", "_version").agg(
        F.collect_list(F.struct("start", "length")).alias("places"))
    # Few texts share a shingle; the others are left out before any text is moved.
    found = small_side(stored(starts.select(F.col("_doc").alias("_found")).distinct(), "texts-with-windows"))
    texts = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_semi")
    held = texts.join(per_text, F.col("doc_id").eqNullSafe(F.col("_doc"))
                      & (F.col("version") == F.col("_version")))
    cut = bound(words_of(F.lower("text")), lambda words: F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), F.slice(words, p["start"] + 1, p["length"]).alias("words"))))
    return held.select("doc_id", F.inline(cut)).distinct()
