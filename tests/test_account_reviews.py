"""Membership and account reviews against plain Python loops over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from grantwatch import jobs
from grantwatch.operators.accounts import login_access_review, shared_account_drift
from grantwatch.schemas import INPUT_SCHEMAS
from grantwatch.sources.tables import Tables

C1, C2 = dt.datetime(2026, 9, 6, 2), dt.datetime(2026, 9, 13, 2)
D = dt.datetime(2020, 1, 1)


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(spark, folder):
    read = Tables(spark, folder)
    return {name: getattr(read, name).distinct().collect() for name in INPUT_SCHEMAS}


def captures_of(tables):
    found = defaultdict(set)
    for name in ("server_principals", "database_principals"):
        for r in tables[name]:
            found[r.instance].add(r.captured_at)
    return {instance: sorted(times) for instance, times in found.items()}


def member_records(tables):
    """(instance, change, database, role, member, time, file, offset, actor) of each record, once."""
    names = defaultdict(set)
    for r in tables["audit_actions"]:
        names[fold(r.action_id)].add(r.name.strip(" ").upper())
    return {(r.server_instance_name, change, r.database_name, r.object_name,
             r.target_server_principal_name if r.database_name is None else r.database_principal_name,
             r.event_time, r.file_name, r.audit_file_offset, r.session_server_principal_name)
            for r in tables["audit_events"] if r.succeeded and r.sequence_number == 1
            for change in names[fold(r.action_id)] & {"ADD MEMBER", "DROP MEMBER"}}


def test_role_change_actors(spark, folder, tables):
    names = {(r.instance, r.captured_at, None, r.principal_id): r.name for r in tables["server_principals"]}
    names |= {(r.instance, r.captured_at, r.database_name, r.principal_id): r.name
              for r in tables["database_principals"]}
    held = defaultdict(dict)
    for table in ("server_role_members", "database_role_members"):
        for r in tables[table]:
            database = r.database_name if table.startswith("database") else None
            ends = [names.get((r.instance, r.captured_at, database, i))
                    for i in (r.role_principal_id, r.member_principal_id)]
            if None not in ends:
                row = (database, *ends)
                spelled = held[r.instance, r.captured_at].setdefault(tuple(map(fold, row)), row)
                held[r.instance, r.captured_at][tuple(map(fold, row))] = tuple(
                    a if a is None else min(a, b) for a, b in zip(spelled, row))
    records = member_records(tables)
    want = []
    for instance, times in captures_of(tables).items():
        for k, (before, now) in enumerate(zip(times, times[1:]), 2):
            old, new = held[instance, before], held[instance, now]
            for change, has, lacks in (("ADD MEMBER", new, old), ("DROP MEMBER", old, new)):
                for key in has.keys() - lacks.keys():
                    found = [(r[5], r[6], r[7], r[8]) for r in records if r[0] == instance and r[1] == change
                             and tuple(map(fold, r[2:5])) == key and before < r[5] <= now]
                    newest = max(found, default=(None,) * 4, key=lambda r: r[:3])
                    want.append((instance, k, *has[key], change, len(found), newest[3], newest[0]))
    got = [tuple(r) for r in jobs.role_change_actors(spark, folder).collect()]
    assert Counter(got) == Counter(want)
    assert want


def test_short_lived_memberships(spark, folder, tables):
    captures = defaultdict(set)
    for r in tables["server_principals"]:
        captures[r.instance].add(r.captured_at)
    active = defaultdict(set)
    for r in tables["audit_events"]:
        if r.sequence_number == 1:
            active[r.server_instance_name, fold(r.session_server_principal_name)].add(
                (r.event_time, r.file_name, r.audit_file_offset))
    series = defaultdict(list)
    for r in member_records(tables):
        if r[3] is not None and r[4] is not None:
            series[(r[0], *map(fold, r[2:5]))].append(r)
    want = []
    for (instance, *_, member), rows in series.items():
        added = None
        for r in sorted(rows, key=lambda r: r[5:8]):
            if r[1] == "ADD MEMBER":
                added = added or r
            elif added:
                span = (added[5], r[5])
                if not any(span[0] <= t <= span[1] for t in captures[instance]):
                    events = sum(span[0] <= t[0] <= span[1] for t in active[instance, member])
                    want.append((instance, *added[2:5], *span, added[8], r[8], events))
                added = None
    got = [tuple(r) for r in jobs.short_lived_memberships(spark, folder).collect()]
    assert Counter(got) == Counter(want)
    assert want


def reached(edges, start):
    """The roles at the end of any chain of memberships."""
    found, todo = set(), [start]
    while todo:
        for role in edges[todo.pop()] - found:
            found.add(role)
            todo.append(role)
    return found


def test_login_access_review(spark, folder, tables):
    newest = {}
    for r in tables["server_principals"]:
        newest[r.instance] = max(newest.get(r.instance, r.captured_at), r.captured_at)

    def latest(name):
        return [r for r in tables[name] if newest.get(r.instance) == r.captured_at]

    edges, held, last = defaultdict(set), defaultdict(set), {}
    for r in latest("server_role_members"):
        edges[r.instance, None, r.member_principal_id].add((r.instance, None, r.role_principal_id))
    for r in latest("database_role_members"):
        edges[r.instance, r.database_name, r.member_principal_id].add((r.instance, r.database_name, r.role_principal_id))
    for r in latest("database_permissions"):
        if r.class_desc == "DATABASE":
            held[r.instance, r.database_name, r.grantee_principal_id].add((r.permission_name, r.state_desc))
    for r in tables["audit_events"]:
        key = r.server_instance_name, fold(r.session_server_principal_name)
        last[key] = max(last.get(key, r.event_time), r.event_time)
    names = {(r.instance, None, r.principal_id): r.name for r in latest("server_principals")}
    want = {}
    for login in latest("server_principals"):
        if login.type_desc == "SERVER_ROLE":
            continue
        users = [r for r in latest("database_principals") if r.instance == login.instance
                 and r.sid is not None and r.sid == login.sid]
        rights = {(user.database_name, *right) for user in users if not user.type_desc.endswith("_ROLE")
                  for key in [(user.instance, user.database_name, user.principal_id)]
                  for who in [key, *reached(edges, key)]
                  for right in held[who]}
        denied = {right[:2] for right in rights if right[2] == "DENY"}
        roles = {names[role] for role in reached(edges, (login.instance, None, login.principal_id)) if role in names}
        want[login.instance, login.principal_id] = (
            login.name, login.type_desc, login.is_disabled, sorted(roles), len({u.database_name for u in users}),
            len({right[:2] for right in rights} - denied), last.get((login.instance, fold(login.name))))
    got = jobs.login_access_review(spark, folder).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)


# ------------------------------------------------- small catalogs, all names made up

def frame(spark, name, rows):
    return spark.createDataFrame(rows, INPUT_SCHEMAS[name])


def principal(instance, number, name, kind="SQL_LOGIN", sid=None, disabled=False):
    return (instance, C2, number, sid, name, kind, disabled, D, D)


def test_a_deny_beats_a_grant_of_another_role(spark):
    logins = frame(spark, "server_principals", [principal("i", 1, "ann", sid="0x01"), principal("i", 2, "bo", sid=None)] * 2)
    users = frame(spark, "database_principals",
                  [("i", C2, "d", 5, "0x01", "ann", "SQL_USER")]
                  + [("i", C2, "d", k, None, f"role{k}", "DATABASE_ROLE") for k in (6, 7, 8)])
    edges = frame(spark, "database_role_members", [("i", C2, "d", 6, 5), ("i", C2, "d", 7, 6), ("i", C2, "d", 6, 7),
                                                   ("i", C2, "d", 8, 5)])
    rights = frame(spark, "database_permissions",
                   [("i", C2, "d", 7, "SELECT", "DATABASE", "GRANT", 0), ("i", C2, "d", 8, "SELECT", "DATABASE", "DENY", 0),
                    ("i", C2, "d", 7, "INSERT", "DATABASE", "GRANT", 0), ("i", C2, "d", 5, "INSERT", "DATABASE", "GRANT", 0)])
    got = login_access_review(logins, frame(spark, "server_role_members", [("i", C2, 9, 1)]), users, edges, rights,
                              frame(spark, "audit_events", [])).collect()
    assert {(r.name, tuple(r.server_roles), r.databases, r.database_permissions, r.last_active) for r in got} \
        == {("ann", (), 1, 1, None), ("bo", (), 0, 0, None)}
    assert len(got) == 2


def test_only_accounts_on_several_instances_drift(spark):
    people = [principal(i, 10, "K\\sync", "WINDOWS_LOGIN", "0xAA") for i in "abc"]
    people += [principal(i, 3, name, "SERVER_ROLE") for i, name in zip("abc", ["Ops", "ops ", "ops"])]
    people += [principal("a", 11, "K\\solo", "WINDOWS_LOGIN", "0xBB"), principal("a", 12, "sa", sid="0xCC")]
    members = [("a", C2, 3, 10), ("b", C2, 3, 10), ("b", C2, 3, 10), ("a", C2, 3, 11), ("c", C2, 77, 10)]
    rights = [(i, C2, 10, 1, "CONNECT SQL", "SERVER", "GRANT") for i in "abc"]
    got = shared_account_drift(frame(spark, "server_principals", people), frame(spark, "server_role_members", members),
                               frame(spark, "server_permissions", rights)).collect()
    assert {tuple(r) for r in got} == {("0xAA", "Ops", "SERVER_ROLE", i, i != "c", 2, 3) for i in "abc"}
    assert len(got) == 3


def test_an_instance_without_server_principals_is_not_numbered(spark, tmp_path):
    rows = {name: [] for name in INPUT_SCHEMAS}
    rows["server_principals"] = [principal("i", 1, "ann")]
    rows["database_principals"] = [(i, at, "d", 5, None, "ann", "SQL_USER") for i in "ij" for at in (C1, C2)]
    for name, values in rows.items():
        frame(spark, name, values).write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in jobs.snapshot_pair(spark, str(tmp_path)).collect()] == [("i", 2, 1, True)]
    assert {r.instance for r in jobs.stamp_snapshot(spark, str(tmp_path)).collect()} == {"i"}
