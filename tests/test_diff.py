"""Snapshot diff semantics and laws on hand-built snapshots (made-up names)."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from grantwatch import jobs
from grantwatch.operators import captures as cap
from grantwatch.operators import diff as dif
from grantwatch.schemas import SERVER_DIFF_KEYS, SERVER_TEXT_COLUMNS

D = dt.datetime(2020, 1, 1)
SCHEMA = ("instance string, snap_id int, snap_ts timestamp_ntz, login_name string, "
          "login_type string, is_disabled boolean, permission_name string, "
          "permission_type string, create_date timestamp_ntz, modify_date timestamp_ntz")


def _snap(spark, rows):
    full = [("i", s, dt.datetime(2026, 9, s), l, "SQL_LOGIN", dis, p, "SERVER", D, m)
            for s, l, dis, p, m in rows]
    return spark.createDataFrame(full, SCHEMA)


def _changes(spark, snaps, null_safe=False):
    caps = snaps.select("instance", F.col("snap_ts").alias("captured_at"), "snap_id").distinct()
    pairs = cap.capture_pairs(caps, "consecutive")
    out = dif.snapshot_changes(snaps, pairs, SERVER_DIFF_KEYS, SERVER_TEXT_COLUMNS, null_safe)
    return Counter((r.permission_change, r.snap_id, r.login_name, r.permission_name)
                   for r in out.collect())


def test_grant_revoke_and_traps(spark):
    snaps = _snap(spark, [
        (1, "old", False, "VIEW", D), (2, "new", False, "VIEW", D),           # revoke / grant
        (1, "edit", False, "VIEW", D), (2, "edit", False, "VIEW", dt.datetime(2021, 1, 1)),
        (1, "Ann", False, "VIEW", D), (2, "ann ", False, "view", D),          # case, spaces
        (1, None, False, "VIEW", D), (2, None, False, "VIEW", D),              # NULL key
    ])
    assert _changes(spark, snaps) == Counter([
        ("GRANT", 2, None, "VIEW"), ("GRANT", 2, "new", "VIEW"),
        ("REVOKE", 1, None, "VIEW"), ("REVOKE", 1, "old", "VIEW")])
    assert _changes(spark, snaps, null_safe=True) == Counter([
        ("GRANT", 2, "new", "VIEW"), ("REVOKE", 1, "old", "VIEW")])


def test_empty_latest_snapshot_revokes_everything(spark):
    snaps = _snap(spark, [(1, "a", False, "VIEW", D), (1, "b", True, "ALTER", D)])
    caps = spark.createDataFrame([("i", dt.datetime(2026, 9, 1), 1), ("i", dt.datetime(2026, 9, 2), 2)],
                                 "instance string, captured_at timestamp_ntz, snap_id int")
    pairs = cap.capture_pairs(caps, "consecutive")
    out = dif.snapshot_changes(snaps, pairs, SERVER_DIFF_KEYS, SERVER_TEXT_COLUMNS).collect()
    assert sorted(r.permission_change for r in out) == ["REVOKE", "REVOKE"]


def test_diff_laws_on_extracts(spark, sf001):
    """prev keys - REVOKE + GRANT = last keys (non-NULL keys); a snapshot against itself is empty."""
    snaps = jobs.server_snapshot(spark, sf001)
    changes = jobs.server_change_history(spark, sf001)

    def keys(df):
        return {tuple(str(r[k]).lower().rstrip(" ") if k in SERVER_TEXT_COLUMNS else r[k]
                      for k in SERVER_DIFF_KEYS)
                for r in df.collect() if all(r[k] is not None for k in SERVER_DIFF_KEYS)}

    for row in changes.select("instance", "run_id").distinct().collect():
        inst, k = row.instance, row.run_id
        prev = keys(snaps.filter((F.col("instance") == inst) & (F.col("snap_id") == k - 1)))
        last = keys(snaps.filter((F.col("instance") == inst) & (F.col("snap_id") == k)))
        ch = changes.filter((F.col("instance") == inst) & (F.col("run_id") == k))
        grants = keys(ch.filter(F.col("permission_change") == "GRANT"))
        revokes = keys(ch.filter(F.col("permission_change") == "REVOKE"))
        assert (prev - revokes) | grants == last
        break
    same = snaps.filter(F.col("snap_id") == 1)
    pairs = spark.createDataFrame([(r.instance, 1, 1, None, 1) for r in
                                   same.select("instance").distinct().collect()],
                                  "instance string, last_snap_id int, prev_snap_id int, "
                                  "discovered_ts timestamp_ntz, run_id int")
    out = dif.snapshot_changes(same, pairs, SERVER_DIFF_KEYS, SERVER_TEXT_COLUMNS, null_safe=True)
    assert out.count() == 0
