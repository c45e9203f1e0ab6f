"""Rule-based quality filter: a table of thresholds compiled into one projection.

Everything is measured with built-in functions on whole texts, without Python.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from in is it of on or that the this to was with "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "au dans de des du en est et la le les ne pas pour que qui sur un une "
    "con del el es las lo los no para por se su y"
).split()


class Threshold(NamedTuple):
    """Keep a text while the measure is within these percentages of the total.

    ``slack`` is added to the measure before it is held against ``lowest``, which
    spares texts too short to show the share.
    """

    name: str
    measure: str
    total: str
    lowest: float
    highest: float
    slack: int = 0


# Ratios in percent of the total. A mean word length of 2.5 characters is 250 %.
THRESHOLDS = (
    Threshold("word_length", "word_chars", "n_words", 200, 2000),
    Threshold("symbols", "n_symbols", "n_words", 0, 10),
    Threshold("stop_words", "n_stop_words", "n_words", 2, 100, slack=1),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", 0, 40),
)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a computed value several times, also inside lambdas, but compute it once."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space and 0x09-0x0D; NULL has none."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _covered_words(windows: Column) -> Column:
    """Words inside any window that occurs twice: sort windows, mark equal neighbours, add up."""
    def marked(ordered: Column) -> Column:
        def alike(x: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["window"] == x["window"], F.lit(False))

        repeated = F.filter(ordered, lambda x, j: alike(x, j + 1) | alike(x, j - 1))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, j: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda sum_, x: sum_ + x)

    placed = F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at")))
    return bound(F.sort_array(placed), lambda ordered: bound(marked(ordered), total))


def repeated_window_words(words: Column) -> Column:
    """Number of words in five-word windows that a text holds more than once.

    Windows are compared by 64-bit hashes; only texts in which some repeat are sorted.
    """
    def windows(hashes: Column) -> Column:
        joined = F.transform(hashes, lambda x, i: F.xxhash64(
            x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(joined, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))

    return bound(bound(F.transform(words, lambda word: F.xxhash64(word)), windows),
                 lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0)
                 .otherwise(_covered_words(found)))


def _word_measures(words: Column) -> Column:
    stop = F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))
    return F.struct(F.size(words).alias("n_words"),
                    F.length(F.array_join(words, "")).alias("word_chars"),
                    F.size(stop).alias("n_stop_words"),
                    repeated_window_words(words).alias("n_repeat_words"))


def _line_measures(lines: Column) -> Column:
    return F.struct(F.size(lines).alias("n_lines"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))


def measure_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measure and judge every row's whole ``text``.

    Returns ``doc_id``, the measures, ``base_failed`` (under ten words, or over
    20 % of them in repeated windows), ``failed_rules`` (names of the thresholds
    missed) and ``kept``. NULL, empty and blank texts have no words and fail the
    base rule. Repeated rows are judged each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measured = docs.select(
        "doc_id", bound(words_of(F.col("text")), _word_measures).alias("words"),
        bound(lines, _line_measures).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"))
    flat = measured.select("doc_id", "words.*", "lines.*", "n_symbols")
    flat = flat.select("doc_id", *[F.col(c).cast("long") for c in flat.columns[1:]])
    missed = [F.when((100 * (F.col(t.measure) + t.slack) < t.lowest * F.col(t.total))
                     | (100 * F.col(t.measure) > t.highest * F.col(t.total)), t.name)
              for t in thresholds]
    return (flat.withColumn("base_failed", (F.col("n_words") < 10)
                            | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
            .withColumn("failed_rules", F.array_compact(F.array(*missed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all ``documents``."""
    return measure_quality(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines", "failed_rules")
