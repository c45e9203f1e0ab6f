"""Sampling documents so that source, language and topic reach target shares of the tokens.

Iterative proportional fitting scales the token totals of all (source, language,
topic) cells until every marginal matches its target. A document is then drawn
with its cell's factor as probability. A cell cannot give more than it has, so factors
above 1 are held at 1 while the others are fitted. If the targets cannot be met
that way, fewer documents are drawn.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OTHER = "(other)"
Targets = dict[str, dict[str, float]]
TOLERANCE = 1e-4  # of all tokens drawn, by which a marginal may miss its target

# Target token shares of the standard mix; all values not named share the rest.
STANDARD_MIX: Targets = {
    "source": {"src0": 0.1},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2},
    "topic": {"list": 0.05},
}


def form_topic(text: Column) -> Column:
    """Topic by the form of the text: ``list`` for bulleted or tabular text, else ``prose``."""
    return F.when(F.contains(F.coalesce(text, F.lit("")), F.lit(" | ")), "list").otherwise("prose")


def _scale(tokens: np.ndarray, factors: np.ndarray, wanted: float) -> float:
    """Scale for the factors at which their cells give the wanted tokens, none more than it has."""
    there = (tokens > 0) & (factors > 0)
    order = np.argsort(-factors[there])
    tokens, factors = tokens[there][order], factors[there][order]
    if not len(tokens):
        return 1.0
    if wanted >= tokens.sum():
        return 1 / factors[-1]
    full = np.cumsum(tokens) - tokens  # tokens of the cells before this one, if they are taken whole
    rest = np.cumsum((tokens * factors)[::-1])[::-1]
    scales = (wanted - full) / rest
    return float(scales[np.argmax(scales * factors <= 1)])


def rake(totals: np.ndarray, goals: list[np.ndarray], share: float,
         sweeps: int = 300) -> tuple[np.ndarray, float]:
    """Probability for each cell of ``totals`` (one axis per marginal), and the largest miss.

    ``share`` of all tokens is kept, and ``goals`` are the marginals' shares of that.
    """
    factors, kept = np.ones(totals.shape), share * totals.sum()
    miss = 0.0
    for _ in range(sweeps):
        for axis, goal in enumerate(goals):
            for value, part in enumerate(goal):
                cells = (*[slice(None)] * axis, value, ...)
                factors[cells] *= _scale(totals[cells].ravel(), factors[cells].ravel(), part * kept)
        drawn = totals * np.minimum(1, factors)
        miss = max(np.abs(drawn.sum(tuple(k for k in range(totals.ndim) if k != axis)) / kept - goal).max()
                   for axis, goal in enumerate(goals))
        if miss <= TOLERANCE:
            break
    return np.where(totals > 0, np.minimum(1, factors), 0), miss


def probabilities(totals: np.ndarray, targets: list[np.ndarray], share: float) -> np.ndarray:
    """Cell probabilities that meet all targets with ``share`` of the tokens, or the most that allows it.

    Targets of values without tokens are spread over the others in proportion. If no share
    meets the targets, because cells they need are empty, the result comes as near as it can.
    """
    if not totals.sum():
        return np.full(totals.shape, share)
    goals = []
    for axis, target in enumerate(targets):
        there = totals.sum(tuple(k for k in range(totals.ndim) if k != axis)) > 0
        goal = np.where(there, target, 0)
        goals.append(goal / goal.sum() if goal.sum() else there / there.sum())
    found, miss = rake(totals, goals, share)
    if miss <= TOLERANCE:
        return found
    low, high = share / 1024, share
    fitting, miss = rake(totals, goals, low)
    if miss > TOLERANCE:
        return found
    while high - low > share / 1024:
        middle = (low + high) / 2
        tried, miss = rake(totals, goals, middle)
        if miss <= TOLERANCE:
            low, fitting = middle, tried
        else:
            high = middle
    return fitting


def sampling_probabilities(docs: DataFrame, targets: Targets, tokens: Column,
                           share: float) -> DataFrame:
    """Append ``_tokens`` and ``_probability`` to every row.

    ``targets`` names a column for each marginal, and shares for some of its values. All other values, NULL included,
    form one class with the remaining share. So the table of cells is as large as ``targets``
    allows, whatever the data holds. ``share`` of all tokens is expected to be drawn, or less
    where the targets need more of some cell than there is.
    """
    classes = {column: [*shares, OTHER] for column, shares in targets.items()}
    place = [F.coalesce(F.array_position(F.array(*map(F.lit, shares)), F.col(column)) - 1, F.lit(-1))
             .alias(f"_{column}") for column, shares in targets.items()]
    place = [F.when(at < 0, len(names) - 1).otherwise(at).cast("int") for at, names in
             zip(place, classes.values())]
    cell = reduce(lambda sum_, pair: sum_ * len(pair[1]) + pair[0], zip(place, classes.values()),
                  F.lit(0))
    placed = docs.withColumn("_tokens", tokens.cast("long")).withColumn("_cell", cell)
    totals = np.zeros([len(names) for names in classes.values()])
    for row in placed.groupBy("_cell").agg(F.sum("_tokens").alias("n")).collect():
        totals.flat[row["_cell"]] = row["n"] or 0
    chances = probabilities(totals, [np.array([*shares.values(), max(0.0, 1 - sum(shares.values()))])
                                     for shares in targets.values()], share).ravel().tolist()
    return placed.withColumn("_probability", F.get(F.array(*map(F.lit, chances)), F.col("_cell"))) \
        .drop("_cell")


def sample_mixture(docs: DataFrame, targets: Targets, share: float = 0.5, seed: int = 11) -> DataFrame:
    """Draw the documents of a mix; returns ``docs`` columns, ``_tokens`` and ``_probability``.

    Tokens are estimated as a quarter of the UTF-8 bytes; NULL and empty texts weigh nothing, but
    are drawn like the rest of their cell. A row's draw depends on its doc_id, text and ``seed`` only: repeated rows
    are drawn together, and a repeated run gives the same sample. A ``topic`` column is used
    if there is one, and otherwise made from the text for the draw.
    """
    made = "topic" in targets and "topic" not in docs.columns
    table = docs.withColumn("topic", form_topic(F.col("text"))) if made else docs
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0**53)
    drawn = sampling_probabilities(table, targets, tokens, share).filter(draw < F.col("_probability"))
    return drawn.drop("topic") if made else drawn


def reached_shares(drawn: DataFrame, targets: Targets) -> DataFrame:
    """(marginal, value, target, share) of the tokens that ``sample_mixture`` has drawn.

    ``drawn`` needs all marginals as columns and ``_tokens``. Values without tokens are left out.
    """
    marginals = F.array(*[F.struct(
        F.lit(column).alias("marginal"),
        F.when(F.col(column).isin(*shares), F.col(column)).otherwise(OTHER).alias("value"))
        for column, shares in targets.items()])
    wanted = F.create_map(*[F.lit(x) for column, shares in targets.items() for value, share in
                            [*shares.items(), (OTHER, 1 - sum(shares.values()))]
                            for x in (f"{column}={value}", float(share))])
    tokens = drawn.select("_tokens", F.inline(marginals)).groupBy("marginal", "value").agg(
        F.sum("_tokens").alias("tokens"))
    total = F.sum("tokens").over(Window.partitionBy("marginal"))
    return tokens.select("marginal", "value", wanted[F.concat_ws("=", "marginal", "value")].alias("target"),
                         (F.col("tokens") / total).alias("share"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard mix of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return sample_mixture(docs.withColumn("topic", form_topic(F.col("text"))), STANDARD_MIX).select(
        "doc_id", "source", "lang", "topic", F.col("_tokens").alias("n_tokens"),
        F.col("_probability").alias("probability"))
