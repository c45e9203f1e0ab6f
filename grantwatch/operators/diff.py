"""Keyed difference of snapshots: GRANT for rows only in the newer one, REVOKE for the older.

Both snapshots of every pair are tagged with their side and the pair, then a
single window partitioned by (instance, pair, folded key) tells whether the
other side holds an equal key. That is one shuffle for any number of pairs,
instead of two anti joins per pair. With plain equality a row with a NULL key
never matches, so it is reported on both sides; ``null_safe`` makes NULLs equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwatch.functions.text import fold

LATEST, PREVIOUS = 1, 0


def _tag_pairs(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each snapshot row once per pair it belongs to, with its side (one join, one scan)."""
    sides = F.array(
        F.struct(F.col("last_snap_id").alias("snap_id"), F.lit(LATEST).alias("side")),
        F.struct(F.col("prev_snap_id").alias("snap_id"), F.lit(PREVIOUS).alias("side")))
    roles = (pairs.select("instance", "run_id", "discovered_ts", F.explode(sides).alias("_r"))
             .select("instance", "run_id", "discovered_ts",
                     F.col("_r.snap_id").cast("int").alias("snap_id"),
                     F.col("_r.side").alias("_side")))
    return snapshots.join(roles, ["instance", "snap_id"])


def _matched(tagged: DataFrame, keys, text_keys, null_safe: bool) -> DataFrame:
    key_cols = [fold(k) if k in text_keys else F.col(k) for k in keys]
    w = Window.partitionBy("instance", "run_id", *key_cols)
    other_side = F.max(F.when(F.col("_side") == LATEST, 1).otherwise(2)).over(w) \
        + F.min(F.when(F.col("_side") == LATEST, 1).otherwise(2)).over(w)
    # 3 means both sides hold the key: min 1 (latest) and max 2 (previous).
    matched = other_side == 3
    if not null_safe:
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        matched = matched & ~any_null
    return tagged.withColumn("_matched", matched)


def snapshot_changes(snapshots: DataFrame, pairs: DataFrame, keys, text_keys,
                     null_safe: bool = False) -> DataFrame:
    """GRANT/REVOKE rows for every pair; each row keeps its own snap_id and snap_ts.

    ``pairs`` has instance, run_id, last_snap_id, prev_snap_id, discovered_ts.
    The output keeps the snapshot columns plus run_id, permission_change and
    discovered_ts.
    """
    tagged = _matched(_tag_pairs(snapshots, pairs), keys, text_keys, null_safe)
    change = F.when(F.col("_side") == LATEST, F.lit("GRANT")).otherwise(F.lit("REVOKE"))
    return (tagged.filter(~F.col("_matched"))
            .withColumn("permission_change", change)
            .drop("_matched", "_side"))


def unchanged_rows(snapshots: DataFrame, pairs: DataFrame, keys, text_keys,
                   null_safe: bool = False) -> DataFrame:
    """Rows of either snapshot with a key match in the other, tagged 'last' or 'prev'."""
    tagged = _matched(_tag_pairs(snapshots, pairs), keys, text_keys, null_safe)
    side = F.when(F.col("_side") == LATEST, F.lit("last")).otherwise(F.lit("prev"))
    return (tagged.filter(F.col("_matched")).withColumn("side", side)
            .drop("_matched", "_side"))
