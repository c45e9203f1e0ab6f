"""Removes paragraphs, lines and sentences that an earlier document, or the same one, already holds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from grantwatch.llm.storage import small_side, stored

# What stands at the end of a unit. Sentences end with their line too.
UNIT_ENDS = {"sentence": r"(?<=[.!?][ \t])|(?<=\n)", "line": r"(?<=\n)", "paragraph": r"(?<=\n\n)"}


def _units(docs: DataFrame, end: str, least_words: int) -> DataFrame:
    """(doc_id, version, start, size, place, words, digest) of every unit; offsets count characters."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(*(column.to_pylist() for column in batch.columns)):
                start = place = 0
                for part in re.split(end, text or ""):
                    words = part.casefold().split()
                    if len(words) >= least_words:
                        digest = blake2b(" ".join(words).encode(), digest_size=16).digest()
                        rows.append((doc_id, version, start, len(part), place, len(words), digest))
                    place += bool(words)
                    start += len(part)
                if len(rows) >= 10_000:
                    yield _table(rows)
                    rows = []
            yield _table(rows)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds)],
            ["doc_id", "version", "start", "size", "place", "words", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = [pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32(),
             pa.int64(), *[pa.int32()] * 4, pa.binary()]
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        split, f"doc_id {kind}, version bigint, start int, size int, place int, words int, digest binary")


def _in_long_runs(least_run: int):
    """Spans (start, size) of the units that stand in an unbroken run of at least so many words."""
    @F.pandas_udf("array<struct<start: int, size: int>>")
    def chosen(units: pd.Series) -> pd.Series:
        def choose(found) -> list[dict]:
            kept, run, words = [], [], 0
            for unit in [*found, None]:
                if run and (unit is None or unit["place"] > run[-1]["place"] + 1):
                    kept += run if words >= least_run else []
                    run, words = [], 0
                if unit is not None:
                    run.append(unit)
                    words += unit["words"]
            return [{"start": int(unit["start"]), "size": int(unit["size"])} for unit in kept]

        return units.map(choose)

    return chosen


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, removed) -> str | None:
        if text is None or removed is None or not len(removed):
            return text
        kept, at = [], 0
        for span in removed:
            kept.append(text[at:span["start"]])
            at = span["start"] + span["size"]
        return "".join([*kept, text[at:]])

    return pd.Series([cut(*row) for row in zip(texts, spans)], dtype=object)


def remove_repeated_units(docs: DataFrame, unit: str = "line", least_words: int = 5,
                          least_run: int = 1) -> DataFrame:
    """Keep the earliest occurrence of each line (paragraph, sentence) and cut out the others.

    Units are compared without letter case and with blanks collapsed; those of fewer than
    ``least_words`` words stay. So do repeated units that, with the repeated ones right before and
    after them, have fewer than ``least_run`` words: stock phrases rather than copied passages. Occurrences rank by doc_id (NULL last), then by place. ``docs`` needs
    ``doc_id`` and ``text``. Returns, for each input row, ``doc_id``, the shortened ``text`` and
    ``removed``: the (start, size) spans cut out, in characters of the original text. Rows equal in
    doc_id and text are the same document and get the same result. NULL stays NULL.
    """
    units = stored(_units(docs, UNIT_ENDS[unit], least_words), "units")
    rank = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "version", "start")
    repeated = stored(units.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
                      .filter("n > 1").select("digest", "first"), "repeated-units")
    removed = (units.join(small_side(repeated), "digest").filter(rank != F.col("first"))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.sort_array(F.collect_set(F.struct("start", "size", "place", "words"))).alias("found"))
               .withColumn("removed", _in_long_runs(least_run)("found")).filter(F.size("removed") > 0).drop("found"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    return (texts.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", _without("text", "removed").alias("text"),
                    F.coalesce("removed", F.array().cast("array<struct<start:int,size:int>>"))
                    .alias("removed")))


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the sentences that an earlier place already holds, in runs of 20 words or more."""
    result = remove_repeated_units(spark.read.parquet(f"{tables_dir}/documents.parquet"), "sentence",
                                   least_words=1, least_run=20)
    removed = F.aggregate("removed", F.lit(0), lambda total, span: total + span["size"])
    return result.select("doc_id", (F.length("text") + removed).alias("n_chars"),
                         removed.alias("n_removed"), F.size("removed").alias("n_spans"), "removed",
                         "text")
