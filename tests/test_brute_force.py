"""Window, id and graph jobs checked against straightforward Python over collected rows."""

import collections
import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from grantwatch import jobs
from grantwatch.operators import captures as cap
from grantwatch.operators.ids import assign_row_ids
from grantwatch.operators.roles import role_closure
from grantwatch.sources.tables import Tables


def test_row_ids_are_dense_and_ordered(spark):
    rows = [("a" if i % 3 else "b", i % 7, f"x{i % 5}") for i in range(500)]
    rows += [("a", 1, "x1")] * 3  # exact repeats take consecutive ids
    df = spark.createDataFrame(rows, "k string, o int, t string").repartition(7)
    got = assign_row_ids(df, ["k"], ["o", "t"]).toPandas()
    for key, part in got.groupby("k"):
        part = part.sort_values("id")
        assert list(part["id"]) == list(range(1, len(part) + 1))
        order = list(zip(part["o"], part["t"]))
        assert order == sorted(order)


def test_row_ids_continue_after_base(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, o int")
    base = spark.createDataFrame([("a", 10)], "k string, base_id long")
    got = {(r.k, r.o): r.id for r in assign_row_ids(df, ["k"], ["o"], base=base).collect()}
    assert got == {("a", 1): 11, ("a", 2): 12, ("b", 1): 1}


def test_late_events_brute_force(spark, odd):
    ev = Tables(spark, odd).audit_events.select(
        "server_instance_name", "file_name", "audit_file_offset", "event_time").distinct().toPandas()
    want = set()
    for inst, part in ev.groupby("server_instance_name"):
        newest = None
        for r in part.sort_values(["file_name", "audit_file_offset"]).itertuples():
            if newest is not None and r.event_time < newest:
                want.add((r.file_name, r.audit_file_offset, r.event_time, newest))
            newest = r.event_time if newest is None else max(newest, r.event_time)
    got = {(r.file_name, r.audit_file_offset, pd.Timestamp(r.event_time), pd.Timestamp(r.newest_before))
           for r in jobs.late_audit_events(spark, odd).collect()}
    assert got == want


def test_fragments_brute_force(spark, odd):
    ev = Tables(spark, odd).audit_events.select(
        "server_instance_name", "event_time", "session_id", "transaction_id", "action_id",
        "sequence_number", "statement").distinct().collect()
    groups = collections.defaultdict(list)
    for r in ev:
        groups[(r.server_instance_name, r.event_time, r.session_id, r.transaction_id,
                r.action_id)].append(r)
    want = {}
    for key, rs in groups.items():
        if max(r.sequence_number for r in rs) > 1:
            rs = sorted(rs, key=lambda r: (r.sequence_number, r.statement or ""))
            want[key] = (len({r.sequence_number for r in rs}),
                         "".join(r.statement or "" for r in rs))
    got = {(r.instance, r.event_time, r.session_id, r.transaction_id, r.action_id):
           (r.fragments, r.statement) for r in jobs.long_statement_fragments(spark, odd).collect()}
    assert got == want


def test_role_closure_brute_force(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 2), (5, 5), (6, 7)]
    t = dt.datetime(2026, 9, 6)
    df = spark.createDataFrame([("i", t, "db", r, m) for m, r in edges],
                               "instance string, captured_at timestamp_ntz, database_name string, "
                               "role_principal_id int, member_principal_id int")
    got = {(r.member_principal_id, r.role_principal_id): r.depth
           for r in role_closure(df).collect()}
    adj = collections.defaultdict(set)
    for m, r in edges:
        adj[m].add(r)
    want = {}
    for start in {m for m, _ in edges}:
        frontier, depth, seen = {start}, 0, set()
        while frontier:
            depth += 1
            nxt = set()
            for node in frontier:
                for r in adj[node]:
                    if (start, r) not in want:
                        want[(start, r)] = depth
                        nxt.add(r)
            frontier = nxt - seen
            seen |= nxt
    assert got == want


def test_place_in_captures(spark):
    caps = spark.createDataFrame([("i", dt.datetime(2026, 9, 6), 1), ("i", dt.datetime(2026, 9, 13), 2)],
                                 "instance string, captured_at timestamp_ntz, snap_id int")
    ev = spark.createDataFrame([("i", dt.datetime(2026, 9, 1)), ("i", dt.datetime(2026, 9, 6)),
                                ("i", dt.datetime(2026, 9, 7)), ("i", dt.datetime(2026, 9, 20)),
                                ("j", dt.datetime(2026, 9, 1))], "inst string, t timestamp_ntz")
    got = sorted((r.inst, r.t.day, r.snap_id) for r in
                 cap.place_in_captures(ev, caps, "inst", "t").collect())
    assert got == [("i", 1, 1), ("i", 6, 1), ("i", 7, 2), ("i", 20, None), ("j", 1, None)]


def test_run_series_ingests_each_kept_event_once(spark, sf001):
    """Events up to each instance's last capture are ingested by exactly one run."""
    from grantwatch.plans.series import RunSeries
    s = RunSeries(Tables(spark, sf001))
    last = s.captures.groupBy("instance").agg(F.max("captured_at").alias("last"))
    expected = (s.kept_events.join(last, "instance")
                .filter(F.col("raw_event_time") <= F.col("last")).count())
    assert s.ingested_events.count() == expected
    per_run = s.counts.agg(F.sum("audit_events")).first()[0]
    assert per_run == expected
