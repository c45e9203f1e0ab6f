"""Capture numbering: each (instance, captured_at) of the catalog extracts is one snapshot.

A snapshot number is the capture's rank by time within its instance. The
capture list is tiny (instances x captures), so it is numbered with a window
after a partial-aggregated distinct and joined back; adaptive execution
broadcasts it when its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def capture_numbers(*frames: DataFrame) -> DataFrame:
    """(instance, captured_at, snap_id, snap_ts) for every capture seen in ``frames``."""
    caps = None
    for df in frames:
        part = df.select("instance", "captured_at")
        caps = part if caps is None else caps.unionByName(part)
    caps = caps.filter(F.col("captured_at").isNotNull()).distinct()
    order = Window.partitionBy("instance").orderBy("captured_at")
    return (caps.withColumn("snap_id", F.row_number().over(order).cast("int"))
            .withColumn("snap_ts", F.col("captured_at")))


def latest_captures(captures: DataFrame) -> DataFrame:
    """(instance, captured_at, snap_id, snap_ts) of each instance's newest capture."""
    newest = captures.groupBy("instance").agg(F.max("snap_id").alias("snap_id"))
    return captures.join(newest, ["instance", "snap_id"])


def of_captures(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Only the catalog rows of the given captures, so that no others are joined or shuffled."""
    return df.join(captures.select("instance", "captured_at"), ["instance", "captured_at"], "left_semi")


def join_catalogs(df: DataFrame, catalog: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join catalog rows to a catalog extract with a shuffle, whatever the size of its file.

    Captures repeat each other, so an extract's file is up to a hundred times smaller than its
    rows. The planner goes by the file and would collect and broadcast all of them.
    """
    return df.join(catalog.hint("merge"), keys, how)


def stamp(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Attach snap_id and snap_ts to catalog rows by their (instance, captured_at)."""
    return df.join(captures.select("instance", "captured_at", "snap_id", "snap_ts"),
                   ["instance", "captured_at"])


def capture_pairs(captures: DataFrame, which: str = "consecutive") -> DataFrame:
    """Pairs of snapshots to compare per instance.

    ``consecutive``: every capture k >= 2 against k - 1; ``latest``: only the
    newest against the one before; ``first_last``: the newest against the first.
    Columns: instance, run_id (= newest snap_id of the pair), last_snap_id,
    prev_snap_id, discovered_ts (captured_at of the newer capture).
    """
    c = captures.select("instance", "snap_id", "captured_at")
    if which == "consecutive":
        pairs = c.filter(F.col("snap_id") >= 2).select(
            "instance", F.col("snap_id").alias("last_snap_id"),
            (F.col("snap_id") - 1).alias("prev_snap_id"),
            F.col("captured_at").alias("discovered_ts"))
    else:
        newest = latest_captures(captures).filter(F.col("snap_id") >= 2)
        prev = (F.col("snap_id") - 1) if which == "latest" else F.lit(1)
        pairs = newest.select("instance", F.col("snap_id").alias("last_snap_id"),
                              prev.cast("int").alias("prev_snap_id"),
                              F.col("captured_at").alias("discovered_ts"))
    return pairs.withColumn("run_id", F.col("last_snap_id"))


def paired(captures: DataFrame, pairs: DataFrame) -> DataFrame:
    """The captures that take part in a comparison, so that only their rows are read on."""
    sides = pairs.select("instance", F.explode(F.array("last_snap_id", "prev_snap_id"))
                         .alias("snap_id"))
    return captures.join(sides, ["instance", "snap_id"], "left_semi")


def capture_intervals(captures: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """Each capture's interval (previous capture, this capture], exploded into day buckets.

    One row per (instance, day, capture) the interval touches, so the table is
    bounded by instances x days covered, independent of the event volume. The
    first capture's interval is open below; it is represented by its last day.
    """
    order = Window.partitionBy("instance").orderBy(time_col)
    bounds = captures.select("instance", "snap_id", F.col(time_col).alias("_hi"),
                             F.lag(time_col).over(order).alias("_lo"))
    days = F.sequence(F.to_date(F.coalesce("_lo", "_hi")), F.to_date("_hi"))
    return bounds.select(F.col("instance").alias("_iv_instance"), "snap_id", "_lo", "_hi",
                         F.explode(days).alias("_iv_day"))


def place_in_captures(df: DataFrame, captures: DataFrame, instance_col: str, time_col: str,
                      time_of_capture: str = "captured_at") -> DataFrame:
    """Add ``snap_id``: the first capture of the row's instance at or after its time.

    Rows later than the newest capture, or of instances without captures, get a
    NULL snap_id. This is a bucketed range join: rows and capture intervals
    meet on (instance, day) and a row matches at most one interval, so no row
    is paired with all captures of its instance. Rows before the first capture
    are bucketed on the first capture's day.
    """
    intervals = capture_intervals(captures, time_of_capture)
    first = captures.groupBy(F.col("instance").alias("_f_instance")).agg(
        F.min(time_of_capture).alias("_first"))
    t = F.col(time_col)
    keyed = (df.join(first, F.col(instance_col) == F.col("_f_instance"), "left")
             .withColumn("_day", F.when(t <= F.col("_first"), F.to_date("_first"))
                         .otherwise(F.to_date(t))))
    cond = [F.col(instance_col) == F.col("_iv_instance"), F.col("_day") == F.col("_iv_day"),
            F.col("_lo").isNull() | (F.col("_lo") < t), t <= F.col("_hi")]
    return (keyed.join(intervals, cond, "left")
            .drop("_f_instance", "_first", "_day", "_iv_instance", "_iv_day", "_lo", "_hi"))
