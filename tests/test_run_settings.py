"""Runs that reject rows, follow patterns or are purged later. All names and events are made up."""

import datetime as dt

import pytest
from grantwatch.plans.store import  HistoryStore
from grantwatch.plans.timeline import append_timeline, timeline_between, timeline_rows
from grantwatch.schemas import INPUT_SCHEMAS
from grantwatch.session import scratch_path
from grantwatch.sources.tables import Tables

CAPTURES = [dt.datetime(2026, 9, 6, 2) + dt.timedelta(weeks=k) for k in range(4)]
D = dt.datetime(2020, 1, 1)
COUNTS = ("run_id", "server_rows", "database_rows", "audit_events", "rejected", "server_changes")


def event(at, statement="ALTER LOGIN", action="AL", file="E:\\A\\one.sqlaudit", principal="ann", database=None):
    values = {"event_time": at, "sequence_number": 1, "action_id": action, "class_type": "SL", "succeeded": True,
              "is_column_permission": False, "session_id": 60, "session_server_principal_name": principal,
              "server_instance_name": "i", "database_name": database, "statement": statement, "file_name": file}
    return tuple(values.get(name) for name in INPUT_SCHEMAS["audit_events"].names)


@pytest.fixture
def catalog(spark):
    """Extracts of one instance with a domain login, a local login and a database, for some captures."""
    def build(captures, events):
        rows = {name: [] for name in INPUT_SCHEMAS}
        for k, at in enumerate(captures):
            newest = 1 + CAPTURES.index(at)
            rows["server_principals"] += [("i", at, 10, "0x01", "K\\ann", "WINDOWS_LOGIN", False, D, D),
                                          ("i", at, 11, "0x02", "bo", "SQL_LOGIN", False, D, D)]
            rows["server_permissions"] += [("i", at, who, 1, f"P{newest}" + "x" * (200 if newest == 2 and who == 11 else 0),
                                            "SERVER", "GRANT") for who in (10, 11)]
            rows["database_principals"] += [("i", at, name, 5, "0x01", "ann", "WINDOWS_USER") for name in ("main", "web")]
            rows["database_permissions"] += [("i", at, name, who, "CONNECT", "DATABASE", "GRANT", 0)
                                             for name in ("main", "web") for who in (5, 99)]
        rows["logins"] = [("i", "0x01", "K\\ann"), ("i", "0x02", "bo")]
        rows["instances"] = [("i", "15.0", "E", "own@fleet.example", "S")]
        rows["audit_events"] = events
        rows["audit_actions"] = [("AL", "ALTER", "X", "SERVER_PRINCIPAL_CHANGE_GROUP"), ("ZZ", "ODD", "X", "NO_SUCH_GROUP")]
        tables = Tables(spark, "/nonexistent")
        tables._cache.update({name: spark.createDataFrame(values, INPUT_SCHEMAS[name]) for name, values in rows.items()})
        return tables
    return build


def test_timeline_rows_are_ordered_and_only_their_dates_are_read(spark):
    columns = "instance string, {} timestamp_ntz, {} string, {} string, {} string, {} string, {} string"
    at = [dt.datetime(2026, 10, 1, h) for h in (0, 1, 1, 1, 23)] + [dt.datetime(2026, 9, 30, 23), dt.datetime(2026, 10, 2)]
    events = [("i", t, "ALTER", who, None, None, "x") for t in at for who in ("b", None, "B")] + [("i", at[1], "ALTER", "b", None, None, "x")]
    changes = [("i", at[1], "GRANT", "ann", None, None, "p"), ("j", at[4], "REVOKE", None, None, None, "p")]
    event_names = ["event_time", "action_name", "session_server_principal_name", "target_server_principal_name",
                   "database_name", "statement"]
    change_names = ["discovered_ts", "permission_change", "login_name", "principal_name", "database_name", "permission_name"]
    change_rows = spark.createDataFrame(changes, columns.format(*change_names))
    path = scratch_path(spark, "test-timeline")
    append_timeline(timeline_rows(spark.createDataFrame(events, columns.format(*event_names)), change_rows, change_rows), path)
    found = timeline_between(spark, path, "2026-10-01", "2026-10-02")
    want = [(i, t, "event", a, who, target, db, text) for i, t, a, who, target, db, text in events]
    want += [(i, t, "server_change", a, None, who, None, p) for i, t, a, who, _, db, p in changes]
    want += [(i, t, "database_change", a, None, who, db, p) for i, t, a, _, who, db, p in changes]
    want = sorted((row for row in want if row[1].day == 1), key=lambda row: [(v is not None, v) for v in row])
    got = sorted(map(tuple, found.collect()))
    assert [row[:1] + row[2:] for row in got] == want
    assert [row[1] for row in got] == [*range(1, len(want) - 1), 1, 2]
    plan = found._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(on_date" in plan
