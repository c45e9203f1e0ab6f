"""Hand-built catalogs and audit rows for the documented traps (all names are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from grantwatch.operators import audit as au
from grantwatch.plans.series import RunSeries
from grantwatch.schemas import INPUT_SCHEMAS
from grantwatch.sources.tables import Tables

C1, C2 = dt.datetime(2026, 9, 6, 2), dt.datetime(2026, 9, 13, 2)
D = dt.datetime(2020, 1, 1)


def _tables(spark, principals, members, permissions, logins, instances=None, events=None):
    t = Tables(spark, "/nonexistent")
    t._cache.update({
        "server_principals": spark.createDataFrame(principals, INPUT_SCHEMAS["server_principals"]),
        "server_role_members": spark.createDataFrame(members, INPUT_SCHEMAS["server_role_members"]),
        "server_permissions": spark.createDataFrame(permissions,
                                                    INPUT_SCHEMAS["server_permissions"]),
        "logins": spark.createDataFrame(logins, INPUT_SCHEMAS["logins"]),
        "instances": spark.createDataFrame(instances or [("i", "15.0", "E", "a@b", "S")],
                                           INPUT_SCHEMAS["instances"]),
    })
    for name in ("database_principals", "database_role_members", "database_permissions"):
        t._cache[name] = spark.createDataFrame([], INPUT_SCHEMAS[name])
    t._cache["audit_events"] = spark.createDataFrame(events or [], INPUT_SCHEMAS["audit_events"])
    t._cache["audit_actions"] = spark.createDataFrame([("AL", "ALTER", "X", "G")],
                                                      INPUT_SCHEMAS["audit_actions"])
    t._cache["audit_classes"] = spark.createDataFrame([], INPUT_SCHEMAS["audit_classes"])
    t._cache["audit_exceptions"] = spark.createDataFrame([], INPUT_SCHEMAS["audit_exceptions"])
    return t


def _login(cap, disabled):
    return ("i", cap, 10, "0x01", "ann", "SQL_LOGIN", disabled, D, D)


def _role(cap):
    return ("i", cap, 3, None, "sysadmin", "SERVER_ROLE", False, D, D)


def test_disabling_a_login_changes_only_its_direct_permissions(spark):
    principals = [_login(C1, False), _role(C1), _login(C2, True), _role(C2)]
    members = [("i", c, 3, 10) for c in (C1, C2)]
    permissions = [("i", c, 10, 1, "CONNECT SQL", "SERVER", "GRANT") for c in (C1, C2)]
    t = _tables(spark, principals, members, permissions, [("i", "0x01", "ann")])
    changes = RunSeries(t).server_changes.collect()
    got = sorted((r.permission_change, r.permission_name, r.is_disabled) for r in changes)
    assert got == [("GRANT", "CONNECT SQL", True), ("REVOKE", "CONNECT SQL", False)]


def test_one_capture_gives_no_changes_but_counts_events(spark):
    event = (dt.datetime(2026, 9, 5), 1, "AL", "SL", True, False, 60, "ann", "ann", None, None,
             "i", None, None, None, "ALTER LOGIN", "", None, 1, 0, None, None, None, "f", 1)
    t = _tables(spark, [_login(C1, False)], [], [], [], events=[event])
    counts = RunSeries(t).counts.collect()
    assert [(r.run_id, r.comparable, r.server_changes, r.audit_events) for r in counts] == \
        [(1, False, 0, 1)]


def test_cursor_ingests_strictly_later_events_shifted(spark):
    stored = spark.createDataFrame([("i", dt.datetime(2026, 10, 1, 12, 0))],
                                   "instance string, event_time timestamp_ntz")
    rows = []
    for k, minute in enumerate((59, 0, 1)):
        hour = 9 if minute == 59 else 10
        rows.append((dt.datetime(2026, 10, 1, hour, minute), 1, "AL", "SL", True, False, 60, "u",
                     "u", None, None, "i", None, None, None, "s", "", None, 1, 0, None, None, None,
                     "f", k))
    events = spark.createDataFrame(rows, INPUT_SCHEMAS["audit_events"])
    actions = spark.createDataFrame([("AL", "ALTER", "X", "G")], INPUT_SCHEMAS["audit_actions"])
    classes = spark.createDataFrame([], INPUT_SCHEMAS["audit_classes"])
    exceptions = spark.createDataFrame([], INPUT_SCHEMAS["audit_exceptions"])
    got = au.ingest_audit_increment(events, stored, actions, classes, exceptions).collect()
    assert [r.event_time for r in got] == [dt.datetime(2026, 10, 1, 12, 1)]
