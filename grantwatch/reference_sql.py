"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each query runs over the extracts registered as views under their table names.
They are written independently of the Spark code, in the set-based style of
the original procedure (NOT EXISTS, NOT IN, UNION, EXCEPT), so comparing the
two checks the Spark plans against a second formulation.
"""

from __future__ import annotations

FOLD = "lower(rtrim({}))"


def _f(col: str) -> str:
    return FOLD.format(col)


CAPTURES = """
caps AS (
  SELECT instance, captured_at, CAST(row_number() OVER (PARTITION BY instance ORDER BY captured_at)
         AS INTEGER) AS snap_id
  FROM (SELECT DISTINCT instance, captured_at FROM server_principals)),
lg AS (SELECT DISTINCT instance, sid, login_name FROM logins)"""

SERVER_ROWS = """
srv_rows AS (
  SELECT m.instance, m.captured_at, lg.login_name, p.type_desc AS login_type, r.is_disabled,
         r.name AS permission_name, r.type_desc AS permission_type, p.create_date, p.modify_date,
         p.name AS principal_name
  FROM server_role_members m
  JOIN server_principals r ON r.instance = m.instance AND r.captured_at = m.captured_at
                          AND r.principal_id = m.role_principal_id
  JOIN server_principals p ON p.instance = m.instance AND p.captured_at = m.captured_at
                          AND p.principal_id = m.member_principal_id
  LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid
  UNION ALL
  SELECT x.instance, x.captured_at, lg.login_name, p.type_desc, p.is_disabled, x.permission_name,
         x.class_desc, p.create_date, p.modify_date, p.name
  FROM server_permissions x
  JOIN server_principals p ON p.instance = x.instance AND p.captured_at = x.captured_at
                          AND p.principal_id = x.grantee_principal_id
  LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid)"""

SERVER_SNAP = f"""
srv_snap AS (
  SELECT s.instance, c.snap_id, s.captured_at AS snap_ts, min(login_name) AS login_name,
         min(login_type) AS login_type, is_disabled, min(permission_name) AS permission_name,
         min(permission_type) AS permission_type, create_date, modify_date
  FROM srv_rows s JOIN caps c ON c.instance = s.instance AND c.captured_at = s.captured_at
  GROUP BY s.instance, c.snap_id, s.captured_at, {_f('login_name')}, {_f('login_type')},
           is_disabled, {_f('permission_name')}, {_f('permission_type')}, create_date, modify_date)"""

SERVER_COLS = ("login_name, login_type, is_disabled, permission_name, permission_type, "
               "create_date, modify_date")


def _server_key_match(a: str, b: str, null_safe: bool = False) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    parts = [f"{_f(a + '.' + c)} {eq} {_f(b + '.' + c)}"
             for c in ("login_name", "login_type", "permission_name", "permission_type")]
    parts += [f"{a}.{c} {eq} {b}.{c}" for c in ("is_disabled", "create_date")]
    return " AND ".join(parts)


def _server_changes(pair_filter: str, null_safe: bool = False) -> str:
    """GRANT/REVOKE rows for pairs (last, prev) chosen by ``pair_filter`` over caps c."""
    cols = ", ".join(f"s.{c.strip()}" for c in SERVER_COLS.split(","))
    return f"""
WITH {CAPTURES}, {SERVER_ROWS}, {SERVER_SNAP},
pairs AS (
  SELECT c.instance, c.snap_id AS last_id, p.snap_id AS prev_id, c.captured_at AS discovered_ts
  FROM caps c JOIN caps p ON p.instance = c.instance
  WHERE {pair_filter})
SELECT x.last_id AS run_id, s.instance, 'GRANT' AS permission_change, x.discovered_ts, s.snap_ts,
       s.snap_id, {cols}
FROM srv_snap s JOIN pairs x ON s.instance = x.instance AND s.snap_id = x.last_id
WHERE NOT EXISTS (SELECT 1 FROM srv_snap o WHERE o.instance = s.instance AND o.snap_id = x.prev_id
                  AND {_server_key_match('o', 's', null_safe)})
UNION ALL
SELECT x.last_id AS run_id, s.instance, 'REVOKE', x.discovered_ts, s.snap_ts, s.snap_id, {cols}
FROM srv_snap s JOIN pairs x ON s.instance = x.instance AND s.snap_id = x.prev_id
WHERE NOT EXISTS (SELECT 1 FROM srv_snap o WHERE o.instance = s.instance AND o.snap_id = x.last_id
                  AND {_server_key_match('o', 's', null_safe)})
"""


LATEST_PAIR = ("c.snap_id = (SELECT max(snap_id) FROM caps m WHERE m.instance = c.instance) "
               "AND p.snap_id = c.snap_id - 1")
CONSECUTIVE_PAIRS = "p.snap_id = c.snap_id - 1"
FIRST_LAST_PAIR = ("c.snap_id = (SELECT max(snap_id) FROM caps m WHERE m.instance = c.instance) "
                   "AND c.snap_id >= 2 AND p.snap_id = 1")

SERVER_SNAPSHOT = f"WITH {CAPTURES}, {SERVER_ROWS}, {SERVER_SNAP}\nSELECT * FROM srv_snap"


def _drop_run_id(sql: str) -> str:
    cols = ", ".join(["instance", "permission_change", "discovered_ts", "snap_ts", "snap_id",
                      *[c.strip() for c in SERVER_COLS.split(",")]])
    return f"SELECT {cols} FROM ({sql})"


DB_CAPTURES = """
dcaps AS (
  SELECT instance, captured_at, CAST(row_number() OVER (PARTITION BY instance ORDER BY captured_at)
         AS INTEGER) AS snap_id
  FROM (SELECT DISTINCT instance, captured_at FROM database_principals)),
lg AS (SELECT DISTINCT instance, sid, login_name FROM logins)"""

DB_ROWS = """
db_role AS (
  SELECT DISTINCT r.instance, r.captured_at, r.database_name, u.name AS principal_name,
         lg.login_name, ro.name AS permission_name, ro.type_desc AS permission_type
  FROM database_role_members r
  LEFT JOIN database_principals u ON u.instance = r.instance AND u.captured_at = r.captured_at
        AND u.database_name = r.database_name AND u.principal_id = r.member_principal_id
  LEFT JOIN database_principals ro ON ro.instance = r.instance AND ro.captured_at = r.captured_at
        AND ro.database_name = r.database_name AND ro.principal_id = r.role_principal_id
  LEFT JOIN lg ON lg.instance = r.instance AND lg.sid = u.sid),
db_direct AS (
  SELECT DISTINCT x.instance, x.captured_at, x.database_name, u.name AS principal_name,
         lg.login_name, x.permission_name, x.class_desc AS permission_type
  FROM database_permissions x
  LEFT JOIN database_principals u ON u.instance = x.instance AND u.captured_at = x.captured_at
        AND u.database_name = x.database_name AND u.principal_id = x.grantee_principal_id
  LEFT JOIN lg ON lg.instance = x.instance AND lg.sid = u.sid
  WHERE x.class_desc = 'DATABASE'),
db_rows AS (SELECT * FROM db_role UNION ALL SELECT * FROM db_direct)"""

DB_SNAP = f"""
db_snap AS (
  SELECT f.instance, c.snap_id, f.captured_at AS snap_ts, min(principal_name) AS principal_name,
         min(login_name) AS login_name, min(database_name) AS database_name,
         min(permission_name) AS permission_name, min(permission_type) AS permission_type
  FROM (SELECT instance, captured_at, principal_name, coalesce(login_name, 'N/A') AS login_name,
               coalesce(database_name, 'N/A') AS database_name,
               coalesce(permission_name, 'N/A') AS permission_name, permission_type
        FROM db_rows WHERE principal_name IS NOT NULL AND permission_type IS NOT NULL) f
  JOIN dcaps c ON c.instance = f.instance AND c.captured_at = f.captured_at
  GROUP BY f.instance, c.snap_id, f.captured_at, {_f('principal_name')}, {_f('login_name')},
           {_f('database_name')}, {_f('permission_name')}, {_f('permission_type')})"""

DB_COLS = "principal_name, login_name, database_name, permission_name, permission_type"


def _db_key_match(a: str, b: str) -> str:
    return " AND ".join(f"{_f(a + '.' + c.strip())} = {_f(b + '.' + c.strip())}"
                        for c in DB_COLS.split(","))


def _database_changes(pair_filter: str) -> str:
    cols = ", ".join(f"s.{c.strip()}" for c in DB_COLS.split(","))
    return f"""
WITH {DB_CAPTURES}, {DB_ROWS}, {DB_SNAP},
pairs AS (
  SELECT c.instance, c.snap_id AS last_id, p.snap_id AS prev_id, c.captured_at AS discovered_ts
  FROM dcaps c JOIN dcaps p ON p.instance = c.instance
  WHERE {pair_filter.replace('caps m', 'dcaps m')})
SELECT x.last_id AS run_id, s.instance, 'GRANT' AS permission_change, x.discovered_ts, s.snap_ts,
       s.snap_id, {cols}
FROM db_snap s JOIN pairs x ON s.instance = x.instance AND s.snap_id = x.last_id
WHERE NOT EXISTS (SELECT 1 FROM db_snap o WHERE o.instance = s.instance AND o.snap_id = x.prev_id
                  AND {_db_key_match('o', 's')})
UNION ALL
SELECT x.last_id, s.instance, 'REVOKE', x.discovered_ts, s.snap_ts, s.snap_id, {cols}
FROM db_snap s JOIN pairs x ON s.instance = x.instance AND s.snap_id = x.prev_id
WHERE NOT EXISTS (SELECT 1 FROM db_snap o WHERE o.instance = s.instance AND o.snap_id = x.last_id
                  AND {_db_key_match('o', 's')})
"""


DATABASE_SNAPSHOT = f"WITH {DB_CAPTURES}, {DB_ROWS}, {DB_SNAP}\nSELECT * FROM db_snap"

HISTORY_NAMES = ("session_server_principal_name, server_principal_name, "
                 "target_server_principal_name, database_principal_name, server_instance_name, "
                 "database_name, schema_name, object_name")

DECODED = f"""
SELECT e.server_instance_name AS instance, e.event_time, a.name AS action_name, e.succeeded,
       e.is_column_permission, e.session_id, c.class_type_desc,
       {', '.join('e.' + c.strip() for c in HISTORY_NAMES.split(','))}, e.statement,
       e.additional_information, e.sequence_number, e.file_name, e.audit_file_offset, e.action_id
FROM audit_events e
LEFT JOIN (SELECT DISTINCT action_id, name FROM audit_actions) a
       ON {_f('a.action_id')} = {_f('e.action_id')}
LEFT JOIN audit_classes c ON {_f('c.class_type')} = {_f('e.class_type')}"""

NOISE_FREE = (f"SELECT * FROM ({DECODED}) d WHERE session_id > 50 AND sequence_number = 1 "
              f"AND action_name IS NOT NULL AND {_f('action_name')} <> 'impersonate'")

NOT_ALLOW_LISTED = f"""
{_f("replace(replace(d.statement, chr(13), ''), chr(10), '')")} NOT IN (
  SELECT {_f("trim(x.statement, ' ')")} FROM audit_exceptions x
  WHERE {_f('x.session_server_principal_name')} = {_f('d.session_server_principal_name')})"""

KEPT = f"""
SELECT d.instance, d.event_time + INTERVAL 2 HOUR AS event_time, d.action_name, d.succeeded,
       d.is_column_permission, d.session_id, d.class_type_desc,
       {', '.join('d.' + c.strip() for c in HISTORY_NAMES.split(','))}, d.statement,
       d.additional_information
FROM ({NOISE_FREE}) d
WHERE {NOT_ALLOW_LISTED}"""

SUPPRESS_EXCEPTIONS = f"""
SELECT d.file_name, d.audit_file_offset, d.event_time, d.session_server_principal_name,
       d.statement
FROM audit_events d
WHERE {NOT_ALLOW_LISTED}"""

QUERIES: dict[str, str] = {
    "server_snapshot": SERVER_SNAPSHOT,
    "server_changes": _drop_run_id(_server_changes(LATEST_PAIR)),
    "snapshot_diff": _drop_run_id(_server_changes(FIRST_LAST_PAIR)),
    "snapshot_diff_null_safe": "SELECT DISTINCT * FROM ("
                               + _drop_run_id(_server_changes(LATEST_PAIR, null_safe=True)) + ")",
    "server_change_history": _server_changes(CONSECUTIVE_PAIRS),
    "database_snapshot": DATABASE_SNAPSHOT,
    "database_changes": "SELECT * EXCLUDE (run_id) FROM (" + _database_changes(LATEST_PAIR) + ")",
    "database_change_history": _database_changes(CONSECUTIVE_PAIRS),
    "decode_audit_events": DECODED,
    "filter_audit_noise": NOISE_FREE,
    "suppress_exceptions": SUPPRESS_EXCEPTIONS,
    "ingest_audit_stream": KEPT,
    "ingest_audit_stream_restart": KEPT,
    "ingest_audit_batch": KEPT,
    "history_between": f"SELECT * FROM ({KEPT}) k WHERE event_time >= TIMESTAMP '2026-10-01 00:00:00'"
                       " AND event_time < TIMESTAMP '2026-10-08 00:00:00'",
    "statement_preview": f"SELECT instance, event_time, statement, coalesce(substring(statement, 1, 79),"
                         f" 'n/a') || ' /cut' AS preview FROM ({KEPT}) k",
    "action_dictionary": "SELECT DISTINCT action_id, name FROM audit_actions",
    "shift_event_time": "SELECT file_name, audit_file_offset, event_time,"
                        " event_time + INTERVAL 2 HOUR AS local_time FROM audit_events",
    "normalize_statements": """
SELECT 'event' AS side, CAST(NULL AS BIGINT) AS exception_id, file_name, audit_file_offset,
       replace(replace(statement, chr(13), ''), chr(10), '') AS match_text FROM audit_events
UNION ALL
SELECT 'exception', exception_id, NULL, NULL, trim(statement, ' ') FROM audit_exceptions""",
    "version_tier": """
SELECT instance, product_version, v AS version_prefix,
       CASE WHEN v < 11 THEN 'legacy' WHEN v >= 11 THEN 'current' END AS tier
FROM (SELECT instance, product_version,
             TRY_CAST(trim(substring(product_version, 1, 4)) AS DECIMAL(5,3)) AS v FROM instances)""",
    "duplicate_audit_rows": """
SELECT file_name, audit_file_offset, min(server_instance_name) AS instance,
       min(event_time) AS event_time, count(*) AS copies
FROM audit_events GROUP BY file_name, audit_file_offset HAVING count(*) > 1""",
    "next_snapshot_id": """
SELECT i.instance, CAST(coalesce(n, 0) + 1 AS INTEGER) AS next_snap_id
FROM instances i LEFT JOIN (SELECT instance, count(DISTINCT captured_at) AS n
                            FROM server_principals GROUP BY instance) c ON c.instance = i.instance""",
    "snapshot_pair": """
SELECT instance, CAST(n AS INTEGER) AS last_snap_id, CAST(n - 1 AS INTEGER) AS prev_snap_id,
       n >= 2 AS comparable
FROM (SELECT instance, count(DISTINCT captured_at) AS n FROM server_principals GROUP BY instance)""",
    "scan_audit_log": """
SELECT file_name, min(server_instance_name) AS instance, count(*) AS rows,
       min(audit_file_offset) AS first_offset, max(audit_file_offset) AS last_offset,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM audit_events WHERE lower(file_name) LIKE '%fleet\\_audit\\_%.sqlaudit' ESCAPE '\\'
GROUP BY file_name""",
    "orphaned_database_users": """
SELECT d.instance, d.captured_at, d.database_name, d.principal_id, d.name, d.type_desc, d.sid
FROM database_principals d
WHERE d.captured_at = (SELECT max(captured_at) FROM database_principals m
                       WHERE m.instance = d.instance)
  AND d.type_desc IN ('SQL_USER', 'WINDOWS_USER', 'WINDOWS_GROUP')
  AND d.sid IS NOT NULL AND d.sid <> '0x00'
  AND NOT EXISTS (SELECT 1 FROM server_principals s WHERE s.instance = d.instance
                  AND s.captured_at = d.captured_at AND s.sid = d.sid)""",
    "failed_event_summary": f"""
SELECT instance, action_name, min(session_server_principal_name) AS principal,
       count(*) AS failures, min(event_time) AS first_failure, max(event_time) AS last_failure
FROM ({DECODED}) d WHERE succeeded = false
GROUP BY instance, action_name, {_f('session_server_principal_name')}""",
    "resolve_logins": """
WITH lg AS (SELECT DISTINCT instance, sid, login_name FROM logins)
SELECT 'server' AS level, p.instance, p.captured_at, CAST(NULL AS VARCHAR) AS database_name,
       p.principal_id, p.name, p.sid, lg.login_name
FROM server_principals p LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid
UNION ALL
SELECT 'database', p.instance, p.captured_at, p.database_name, p.principal_id, p.name, p.sid,
       lg.login_name
FROM database_principals p LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid""",
}


# --------------------------------------------------------------- run series

KEPT_RAW = f"""
SELECT d.instance, d.event_time AS raw_time, d.event_time + INTERVAL 2 HOUR AS event_time,
       d.action_name, d.succeeded, d.is_column_permission, d.session_id, d.class_type_desc,
       {', '.join('d.' + c.strip() for c in HISTORY_NAMES.split(','))}, d.statement,
       d.additional_information, d.file_name, d.audit_file_offset, d.action_id
FROM ({NOISE_FREE}) d
WHERE {NOT_ALLOW_LISTED}"""

RUNS = """
runs AS (
  SELECT instance, CAST(row_number() OVER w AS INTEGER) AS run_id, captured_at AS as_of,
         lag(captured_at) OVER w AS prev_as_of
  FROM (SELECT DISTINCT instance, captured_at FROM server_principals)
  WINDOW w AS (PARTITION BY instance ORDER BY captured_at))"""

INGESTED = f"""
ingested AS (
  SELECT k.*, r.run_id FROM ({KEPT_RAW}) k
  JOIN runs r ON r.instance = k.instance AND k.raw_time <= r.as_of
             AND (r.prev_as_of IS NULL OR k.raw_time > r.prev_as_of)
  WHERE k.raw_time > TIMESTAMP '1990-01-01 23:59:59')"""

RUN_COUNTS = f"""
WITH {RUNS}, {INGESTED},
s AS (SELECT instance, run_id, count(*) AS n FROM ({_server_changes(CONSECUTIVE_PAIRS)}) GROUP BY ALL),
d AS (SELECT instance, run_id, count(*) AS n FROM ({_database_changes(CONSECUTIVE_PAIRS)}) GROUP BY ALL),
e AS (SELECT instance, run_id, count(*) AS n FROM ingested GROUP BY ALL)
SELECT r.instance, r.run_id, r.run_id AS snap_id, r.as_of, r.run_id >= 2 AS comparable,
       coalesce(s.n, 0) AS server_changes, coalesce(d.n, 0) AS database_changes,
       coalesce(e.n, 0) AS audit_events
FROM runs r LEFT JOIN s USING (instance, run_id) LEFT JOIN d USING (instance, run_id)
LEFT JOIN e USING (instance, run_id)"""

CURRENT = """(SELECT instance, max(run_id) AS run_id FROM runs GROUP BY instance)"""

SERVER_IDS = f"""
SELECT *, row_number() OVER (PARTITION BY instance ORDER BY run_id, permission_change, login_name
       NULLS FIRST, permission_name NULLS FIRST, login_type NULLS FIRST, is_disabled NULLS FIRST,
       permission_type NULLS FIRST, create_date NULLS FIRST, modify_date NULLS FIRST, snap_id) AS id
FROM ({_server_changes(CONSECUTIVE_PAIRS)})"""

DATABASE_IDS = f"""
SELECT *, row_number() OVER (PARTITION BY instance ORDER BY run_id, permission_change,
       principal_name, database_name, permission_name, login_name, permission_type, snap_id) AS id
FROM ({_database_changes(CONSECUTIVE_PAIRS)})"""

TOP_EVENTS = f"""
WITH {RUNS}, {INGESTED}
SELECT * FROM (
  SELECT i.*, CAST(row_number() OVER (PARTITION BY i.instance ORDER BY i.event_time DESC,
         i.file_name DESC, i.audit_file_offset DESC, i.action_name DESC) AS INTEGER) AS rank
  FROM ingested i JOIN {CURRENT} c ON c.instance = i.instance AND c.run_id = i.run_id)
WHERE rank <= 10"""

TS = "strftime({}, '%Y-%m-%d %H:%M:%S')"


def _ts(col: str) -> str:
    return f"coalesce({TS.format(col)}, 'n/a')"


def _flag(col: str) -> str:
    return f"CASE WHEN {col} THEN '1' ELSE '0' END"


def _cell(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'n/a')"


SERVER_CELLS = (f"instance, id, permission_change AS change, {_ts('discovered_ts')} AS discovered, "
                f"{_cell('login_name')} AS login, {_cell('login_type')} AS login_type, "
                f"{_flag('is_disabled')} AS disabled, {_cell('permission_name')} AS permission, "
                f"{_cell('permission_type')} AS permission_type, {_ts('create_date')} AS created, "
                f"{_ts('modify_date')} AS modified")

LATEST_SERVER = f"""
WITH {RUNS}, x AS ({SERVER_IDS})
SELECT CAST(row_number() OVER (PARTITION BY x.instance ORDER BY x.id DESC) AS INTEGER) AS rank, x.*
FROM x JOIN {CURRENT} c ON c.instance = x.instance AND c.run_id = x.run_id"""

LATEST_DATABASE = f"""
WITH {RUNS}, x AS ({DATABASE_IDS})
SELECT CAST(row_number() OVER (PARTITION BY x.instance ORDER BY x.id DESC) AS INTEGER) AS rank, x.*
FROM x JOIN {CURRENT} c ON c.instance = x.instance AND c.run_id = x.run_id"""

QUERIES.update({
    "audit_run": RUN_COUNTS,
    "run_counts": f"""
SELECT instance, run_id, server_changes, database_changes, audit_events,
       server_changes > 0 AS has_server_section, database_changes > 0 AS has_database_section,
       audit_events > 0 AS has_audit_sections
FROM ({RUN_COUNTS}) a
WHERE run_id = (SELECT max(run_id) FROM ({RUN_COUNTS}) b WHERE b.instance = a.instance)""",
    "audit_summary": f"""
WITH {RUNS}, {INGESTED},
g AS (SELECT i.instance, min(session_server_principal_name) AS session_server_principal_name,
             succeeded, count(*) AS events
      FROM ingested i JOIN {CURRENT} c ON c.instance = i.instance AND c.run_id = i.run_id
      GROUP BY i.instance, {_f('session_server_principal_name')}, succeeded)
SELECT *, CAST(row_number() OVER (PARTITION BY instance ORDER BY events DESC,
       session_server_principal_name NULLS FIRST, succeeded NULLS FIRST) AS INTEGER) AS rank FROM g""",
    "latest_audit_entries": TOP_EVENTS,
    "assign_row_ids": SERVER_IDS,
    "latest_changes": LATEST_SERVER,
    "format_for_report": f"SELECT {SERVER_CELLS} FROM ({SERVER_IDS})",
    "server_change_rows": f"SELECT instance, rank, CAST(id AS VARCHAR) AS id, * EXCLUDE "
                          f"(instance, rank, id) FROM (SELECT rank, {SERVER_CELLS} "
                          f"FROM ({LATEST_SERVER}))",
    "database_change_rows": f"""
SELECT instance, rank, CAST(id AS VARCHAR) AS id, permission_change AS change,
       {_ts('discovered_ts')} AS discovered, {_cell('principal_name')} AS principal,
       {_cell('login_name')} AS login, {_cell('database_name')} AS database,
       {_cell('permission_name')} AS permission, {_cell('permission_type')} AS permission_type
FROM ({LATEST_DATABASE})""",
    "audit_entry_rows": f"""
WITH {RUNS}, {INGESTED},
t AS (SELECT i.*, count(*) OVER (PARTITION BY i.instance) AS total FROM ingested i
      JOIN {CURRENT} c ON c.instance = i.instance AND c.run_id = i.run_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY instance ORDER BY event_time DESC,
             file_name DESC, audit_file_offset DESC, action_name DESC) AS INTEGER) AS rank FROM t)
SELECT instance, rank, {_ts('event_time')} AS time, {_cell('action_name')} AS action,
       {_flag('succeeded')} AS succeeded, {_flag('is_column_permission')} AS column_permission,
       {_cell('class_type_desc')} AS class, {_cell('session_server_principal_name')} AS session_principal,
       {_cell('target_server_principal_name')} AS target_principal,
       {_cell('database_name')} AS database, {_cell('schema_name')} AS schema,
       {_cell('object_name')} AS object,
       coalesce(substring(statement, 1, 79), 'n/a') || ' /cut' AS preview, total
FROM r WHERE rank <= 10""",
    "stamp_snapshot": f"""
WITH {RUNS}
SELECT r.instance, r.run_id AS snap_id, r.as_of AS snap_ts,
       (SELECT count(*) FROM audit_events e WHERE e.server_instance_name = r.instance
          AND e.event_time <= r.as_of AND (r.prev_as_of IS NULL OR e.event_time > r.prev_as_of))
       AS event_rows
FROM runs r""",
    "audit_history_backfill": f"""
SELECT CAST(row_number() OVER (PARTITION BY instance ORDER BY event_time, file_name,
       audit_file_offset, action_name) AS BIGINT) AS id, 1 AS snap_id,
       * EXCLUDE (raw_time, file_name, audit_file_offset, action_id)
FROM ({KEPT_RAW})""",
})


# ------------------------------------------------------------ grants, policy, findings

POLICY_VALUES = """
policy(tier, scope, action_group) AS (
  SELECT t.tier, s.scope, g.action_group
  FROM (VALUES ('legacy'), ('current')) t(tier), (VALUES ('server'), ('database')) s(scope),
       (VALUES ('APPLICATION_ROLE_CHANGE_PASSWORD_GROUP'), ('AUDIT_CHANGE_GROUP'),
               ('DATABASE_OBJECT_OWNERSHIP_CHANGE_GROUP'), ('DATABASE_OBJECT_PERMISSION_CHANGE_GROUP'),
               ('DATABASE_OWNERSHIP_CHANGE_GROUP'), ('DATABASE_PERMISSION_CHANGE_GROUP'),
               ('DATABASE_PRINCIPAL_CHANGE_GROUP'), ('DATABASE_PRINCIPAL_IMPERSONATION_GROUP'),
               ('DATABASE_ROLE_MEMBER_CHANGE_GROUP'), ('SCHEMA_OBJECT_OWNERSHIP_CHANGE_GROUP'),
               ('SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP')) g(action_group)
  UNION ALL
  SELECT t.tier, 'server', g.action_group
  FROM (VALUES ('legacy'), ('current')) t(tier),
       (VALUES ('LOGIN_CHANGE_PASSWORD_GROUP'), ('SERVER_OBJECT_OWNERSHIP_CHANGE_GROUP'),
               ('SERVER_OBJECT_PERMISSION_CHANGE_GROUP'), ('SERVER_PERMISSION_CHANGE_GROUP'),
               ('SERVER_PRINCIPAL_CHANGE_GROUP'), ('SERVER_PRINCIPAL_IMPERSONATION_GROUP'),
               ('SERVER_ROLE_MEMBER_CHANGE_GROUP')) g(action_group)
  UNION ALL
  SELECT 'current', s.scope, g.action_group
  FROM (VALUES ('server'), ('database')) s(scope),
       (VALUES ('USER_CHANGE_PASSWORD_GROUP'), ('USER_DEFINED_AUDIT_GROUP')) g(action_group)),
tiers AS (
  SELECT instance, CASE WHEN v < 11 THEN 'legacy' WHEN v >= 11 THEN 'current' END AS tier
  FROM (SELECT instance, TRY_CAST(trim(substring(product_version, 1, 4)) AS DECIMAL(5,3)) AS v
        FROM instances)),
scoped AS (
  SELECT e.*, t.tier, CASE WHEN e.database_name IS NOT NULL THEN 'database' ELSE 'server' END
         AS scope
  FROM audit_events e LEFT JOIN tiers t ON t.instance = e.server_instance_name)"""

QUERIES.update({
    "apply_capture_policy": f"""
WITH {POLICY_VALUES}
SELECT server_instance_name AS instance, file_name, audit_file_offset, action_id, tier, scope
FROM scoped s
WHERE EXISTS (SELECT 1 FROM audit_actions a JOIN policy p ON p.action_group = a.containing_group_name
              WHERE rtrim(a.action_id) = rtrim(s.action_id) AND p.tier = s.tier
                AND p.scope = s.scope)""",
    "capture_policy_coverage": f"""
WITH {POLICY_VALUES},
groups AS (SELECT DISTINCT rtrim(action_id) AS aid, containing_group_name AS action_group
           FROM audit_actions)
SELECT s.server_instance_name AS instance, s.tier, s.scope, g.action_group,
       count(*) FILTER (WHERE p.tier IS NOT NULL) AS kept,
       count(*) FILTER (WHERE p.tier IS NULL) AS dropped
FROM scoped s LEFT JOIN groups g ON g.aid = rtrim(s.action_id)
LEFT JOIN policy p ON p.tier = s.tier AND p.scope = s.scope AND p.action_group = g.action_group
GROUP BY ALL""",
    "deny_entries": """
SELECT DISTINCT 'server' AS level, x.instance, CAST(NULL AS VARCHAR) AS database_name,
       p.name AS grantee, x.permission_name, x.class_desc
FROM server_permissions x
LEFT JOIN server_principals p ON p.instance = x.instance AND p.captured_at = x.captured_at
      AND p.principal_id = x.grantee_principal_id
WHERE x.state_desc = 'DENY'
  AND x.captured_at = (SELECT max(captured_at) FROM server_principals m WHERE m.instance = x.instance)
UNION
SELECT DISTINCT 'database', x.instance, x.database_name, p.name, x.permission_name, x.class_desc
FROM database_permissions x
LEFT JOIN database_principals p ON p.instance = x.instance AND p.captured_at = x.captured_at
      AND p.database_name = x.database_name AND p.principal_id = x.grantee_principal_id
WHERE x.state_desc = 'DENY'
  AND x.captured_at = (SELECT max(captured_at) FROM database_principals m
                       WHERE m.instance = x.instance)""",
    "disabled_login_grants": """
WITH latest AS (SELECT * FROM server_principals p WHERE captured_at =
                  (SELECT max(captured_at) FROM server_principals m WHERE m.instance = p.instance)),
dis AS (SELECT * FROM latest WHERE is_disabled AND type_desc <> 'SERVER_ROLE')
SELECT DISTINCT d.instance, d.name AS login, r.name AS permission, 'role' AS via
FROM dis d JOIN server_role_members m ON m.instance = d.instance AND m.captured_at = d.captured_at
      AND m.member_principal_id = d.principal_id
JOIN latest r ON r.instance = m.instance AND r.principal_id = m.role_principal_id
UNION
SELECT DISTINCT d.instance, d.name, x.permission_name, 'direct'
FROM dis d JOIN server_permissions x ON x.instance = d.instance AND x.captured_at = d.captured_at
      AND x.grantee_principal_id = d.principal_id""",
    "server_role_grants": f"""
WITH {CAPTURES}
SELECT m.instance, c.snap_id, lg.login_name, p.type_desc AS login_type, r.is_disabled,
       r.name AS permission_name, r.type_desc AS permission_type, p.create_date, p.modify_date
FROM server_role_members m
JOIN caps c ON c.instance = m.instance AND c.captured_at = m.captured_at
JOIN server_principals r ON r.instance = m.instance AND r.captured_at = m.captured_at
      AND r.principal_id = m.role_principal_id
JOIN server_principals p ON p.instance = m.instance AND p.captured_at = m.captured_at
      AND p.principal_id = m.member_principal_id
LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid""",
    "server_direct_grants": f"""
WITH {CAPTURES}
SELECT DISTINCT x.instance, c.snap_id, lg.login_name, p.type_desc AS login_type, p.is_disabled,
       x.permission_name, x.class_desc AS permission_type, p.create_date, p.modify_date
FROM server_permissions x
JOIN caps c ON c.instance = x.instance AND c.captured_at = x.captured_at
JOIN server_principals p ON p.instance = x.instance AND p.captured_at = x.captured_at
      AND p.principal_id = x.grantee_principal_id
LEFT JOIN lg ON lg.instance = p.instance AND lg.sid = p.sid""",
    "database_role_grants": f"""
WITH {DB_CAPTURES}, {DB_ROWS}
SELECT DISTINCT r.instance, c.snap_id, principal_name, login_name, database_name, permission_name,
       permission_type
FROM db_role r JOIN dcaps c ON c.instance = r.instance AND c.captured_at = r.captured_at""",
    "database_direct_grants": f"""
WITH {DB_CAPTURES}, {DB_ROWS}
SELECT DISTINCT r.instance, c.snap_id, principal_name, login_name, database_name, permission_name,
       permission_type
FROM db_direct r JOIN dcaps c ON c.instance = r.instance AND c.captured_at = r.captured_at""",
    "fill_missing": f"""
WITH {DB_CAPTURES}, {DB_ROWS},
u AS (SELECT DISTINCT r.instance, c.snap_id, principal_name, login_name, database_name,
             permission_name, permission_type
      FROM db_role r JOIN dcaps c ON c.instance = r.instance AND c.captured_at = r.captured_at
      UNION ALL
      SELECT DISTINCT r.instance, c.snap_id, principal_name, login_name, database_name,
             permission_name, permission_type
      FROM db_direct r JOIN dcaps c ON c.instance = r.instance AND c.captured_at = r.captured_at)
SELECT instance, snap_id, principal_name, coalesce(login_name, 'N/A') AS login_name,
       coalesce(database_name, 'N/A') AS database_name,
       coalesce(permission_name, 'N/A') AS permission_name, permission_type FROM u""",
    "late_audit_events": """
WITH r AS (SELECT DISTINCT server_instance_name AS instance, file_name, audit_file_offset,
                  event_time FROM audit_events),
m AS (SELECT *, max(event_time) OVER (PARTITION BY instance ORDER BY file_name, audit_file_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM r)
SELECT instance, file_name, audit_file_offset, event_time, newest_before,
       CAST(epoch_us(newest_before) - epoch_us(event_time) AS DOUBLE) / 1e6 AS lag_seconds
FROM m WHERE event_time < newest_before""",
    "long_statement_fragments": """
WITH d AS (SELECT DISTINCT server_instance_name, event_time, session_id, transaction_id,
                  action_id, sequence_number, statement FROM audit_events),
g AS (SELECT server_instance_name AS instance, event_time, session_id, transaction_id, action_id,
             CAST(count(DISTINCT sequence_number) AS INTEGER) AS fragments,
             string_agg(coalesce(statement, ''), '' ORDER BY sequence_number,
                        coalesce(statement, '')) AS statement,
             max(sequence_number) AS top
      FROM d GROUP BY ALL)
SELECT instance, event_time, session_id, transaction_id, action_id, fragments,
       coalesce(statement, '') AS statement, CAST(length(coalesce(statement, '')) AS INTEGER)
       AS length
FROM g WHERE top > 1""",
    "top_principals_approx": """
WITH c AS (SELECT server_instance_name AS instance, session_server_principal_name AS principal,
                  count(*) AS n FROM audit_events GROUP BY ALL),
t AS (SELECT instance, sum(n) AS total FROM c GROUP BY instance)
SELECT c.instance, c.principal, CAST(n AS DOUBLE) AS est_events, n / total AS share
FROM c JOIN t USING (instance) WHERE principal IS NOT NULL AND n >= 0.05 * total""",
    "load_database_catalogs": """
SELECT 'database_principals' AS table_name, instance, captured_at, database_name, count(*) AS rows
FROM database_principals GROUP BY ALL
UNION ALL
SELECT 'database_role_members', instance, captured_at, database_name, count(*)
FROM database_role_members GROUP BY ALL
UNION ALL
SELECT 'database_permissions', instance, captured_at, database_name, count(*)
FROM database_permissions GROUP BY ALL""",
    "load_server_catalog": """
SELECT 'server_principals' AS table_name, instance, captured_at, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM server_principals d
        WHERE d.instance = s.instance AND d.captured_at = s.captured_at)) AS distinct_rows
FROM server_principals s GROUP BY instance, captured_at
UNION ALL
SELECT 'server_role_members', instance, captured_at, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM server_role_members d
        WHERE d.instance = s.instance AND d.captured_at = s.captured_at))
FROM server_role_members s GROUP BY instance, captured_at
UNION ALL
SELECT 'server_permissions', instance, captured_at, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM server_permissions d
        WHERE d.instance = s.instance AND d.captured_at = s.captured_at))
FROM server_permissions s GROUP BY instance, captured_at
UNION ALL
SELECT 'logins', instance, CAST(NULL AS TIMESTAMP), count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM logins d WHERE d.instance = s.instance))
FROM logins s GROUP BY instance""",
    "nested_role_closure": """
WITH RECURSIVE e AS (SELECT DISTINCT instance, captured_at, database_name, member_principal_id,
                            role_principal_id FROM database_role_members),
walk(instance, captured_at, database_name, member_principal_id, role_principal_id, depth) AS (
  SELECT instance, captured_at, database_name, member_principal_id, role_principal_id, 1 FROM e
  UNION
  SELECT w.instance, w.captured_at, w.database_name, w.member_principal_id, e.role_principal_id,
         w.depth + 1
  FROM walk w JOIN e ON e.instance = w.instance AND e.captured_at = w.captured_at
       AND e.database_name = w.database_name AND e.member_principal_id = w.role_principal_id
  WHERE w.depth < 64)
SELECT instance, captured_at, database_name, member_principal_id, role_principal_id,
       CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY ALL""",
})


# ------------------------------------------------------------ timelines, scopes, rules

QUERIES.update({
    "unchanged_rows": f"""
WITH {CAPTURES}, {SERVER_ROWS}, {SERVER_SNAP},
last AS (SELECT instance, max(snap_id) AS l FROM caps GROUP BY instance HAVING max(snap_id) >= 2)
SELECT s.instance, 'last' AS side, s.snap_id, {', '.join('s.' + c.strip() for c in SERVER_COLS.split(','))}
FROM srv_snap s JOIN last USING (instance)
WHERE s.snap_id = last.l AND EXISTS (SELECT 1 FROM srv_snap o WHERE o.instance = s.instance
      AND o.snap_id = last.l - 1 AND {_server_key_match('o', 's')})
UNION ALL
SELECT s.instance, 'prev', s.snap_id, {', '.join('s.' + c.strip() for c in SERVER_COLS.split(','))}
FROM srv_snap s JOIN last USING (instance)
WHERE s.snap_id = last.l - 1 AND EXISTS (SELECT 1 FROM srv_snap o WHERE o.instance = s.instance
      AND o.snap_id = last.l AND {_server_key_match('o', 's')})""",
    "grant_timeline": f"""
WITH {CAPTURES}, {SERVER_ROWS}, {SERVER_SNAP},
k AS (SELECT instance, snap_id, {_f('login_name')} AS k1, {_f('login_type')} AS k2, is_disabled,
             {_f('permission_name')} AS k3, {_f('permission_type')} AS k4, create_date,
             login_name, login_type, permission_name, permission_type FROM srv_snap),
g AS (SELECT instance, snap_id, k1, k2, is_disabled, k3, k4, create_date,
             min(min(login_name)) OVER grant_w AS login_name,
             min(min(login_type)) OVER grant_w AS login_type,
             min(min(permission_name)) OVER grant_w AS permission_name,
             min(min(permission_type)) OVER grant_w AS permission_type,
             snap_id - row_number() OVER (PARTITION BY instance, k1, k2, is_disabled, k3, k4,
                                          create_date ORDER BY snap_id) AS island
      FROM k GROUP BY instance, snap_id, k1, k2, is_disabled, k3, k4, create_date
      WINDOW grant_w AS (PARTITION BY instance, k1, k2, is_disabled, k3, k4, create_date)),
i AS (SELECT instance, login_name, login_type, is_disabled, permission_name, permission_type,
             create_date, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id
      FROM g GROUP BY instance, k1, k2, is_disabled, k3, k4, create_date, island, login_name,
               login_type, permission_name, permission_type)
SELECT i.*, f.captured_at AS first_seen, l.captured_at AS last_seen,
       i.last_snap_id < (SELECT max(snap_id) FROM caps m WHERE m.instance = i.instance) AS ended
FROM i JOIN caps f ON f.instance = i.instance AND f.snap_id = i.first_snap_id
JOIN caps l ON l.instance = i.instance AND l.snap_id = i.last_snap_id""",
    "filter_server_scope": f"""
WITH {CAPTURES}, {SERVER_ROWS.replace('srv_rows AS (', 'all_rows AS (')},
srv_rows AS (SELECT * FROM all_rows
             WHERE regexp_full_match(lower(rtrim(principal_name)), 'kestrel\\\\svc.*'))
, {SERVER_SNAP.strip()}
SELECT * FROM srv_snap""",
    "filter_database_scope": f"""
WITH {DB_CAPTURES}, {DB_ROWS},
u AS (SELECT DISTINCT r.instance, c.snap_id, principal_name, login_name, database_name,
             permission_name, permission_type
      FROM db_rows r JOIN dcaps c ON c.instance = r.instance AND c.captured_at = r.captured_at)
SELECT DISTINCT instance, snap_id, principal_name, coalesce(login_name, 'N/A') AS login_name,
       coalesce(database_name, 'N/A') AS database_name,
       coalesce(permission_name, 'N/A') AS permission_name, permission_type
FROM u
WHERE (lower(rtrim(coalesce(login_name, ''))) LIKE 'app\\_%' ESCAPE '\\'
       OR lower(rtrim(coalesce(principal_name, ''))) LIKE 'app\\_%' ESCAPE '\\')
  AND lower(rtrim(database_name)) LIKE '%hist%'
  AND principal_name IS NOT NULL""",
    "validate_audit_input": """
WITH r AS (
  SELECT server_instance_name AS instance, unnest([
    CASE WHEN event_time IS NULL THEN 'not_null:event_time' END,
    CASE WHEN succeeded IS NULL THEN 'not_null:succeeded' END,
    CASE WHEN is_column_permission IS NULL THEN 'not_null:is_column_permission' END,
    CASE WHEN session_id IS NULL THEN 'not_null:session_id' END,
    CASE WHEN sequence_number < 1 THEN 'min:sequence_number' END,
    CASE WHEN length(statement) > 4000 THEN 'max_length:statement' END,
    CASE WHEN length(additional_information) > 4000 THEN 'max_length:additional_information' END,
    CASE WHEN length(session_server_principal_name) > 128
         THEN 'max_length:session_server_principal_name' END,
    CASE WHEN length(server_principal_name) > 128 THEN 'max_length:server_principal_name' END,
    CASE WHEN length(target_server_principal_name) > 128
         THEN 'max_length:target_server_principal_name' END,
    CASE WHEN length(database_principal_name) > 128 THEN 'max_length:database_principal_name' END,
    CASE WHEN length(server_instance_name) > 128 THEN 'max_length:server_instance_name' END,
    CASE WHEN length(database_name) > 128 THEN 'max_length:database_name' END,
    CASE WHEN length(schema_name) > 128 THEN 'max_length:schema_name' END,
    CASE WHEN length(object_name) > 128 THEN 'max_length:object_name' END]) AS rule
  FROM audit_events)
SELECT instance, rule, count(*) AS failures FROM r WHERE rule IS NOT NULL GROUP BY ALL""",
})


DCAPS_ONLY = DB_CAPTURES.replace(",\nlg AS (SELECT DISTINCT instance, sid, login_name FROM logins)", "")


def _length_rules(spec: dict[str, int]) -> str:
    return ", ".join(f"CASE WHEN length({c}) > {n} THEN 'max_length:{c}' END"
                     for c, n in spec.items())


QUERIES.update({
    "check_contract": f"""
WITH {CAPTURES}, {SERVER_ROWS}, {SERVER_SNAP}, {DCAPS_ONLY}, {DB_ROWS},
db_all AS (
  SELECT f.instance, c.snap_id, min(principal_name) AS principal_name,
         min(login_name) AS login_name, min(database_name) AS database_name,
         min(permission_name) AS permission_name, min(permission_type) AS permission_type
  FROM (SELECT instance, captured_at, principal_name, coalesce(login_name, 'N/A') AS login_name,
               coalesce(database_name, 'N/A') AS database_name,
               coalesce(permission_name, 'N/A') AS permission_name, permission_type
        FROM db_rows) f
  JOIN dcaps c ON c.instance = f.instance AND c.captured_at = f.captured_at
  GROUP BY f.instance, c.snap_id, f.captured_at, {_f('principal_name')}, {_f('login_name')},
           {_f('database_name')}, {_f('permission_name')}, {_f('permission_type')}),
kept AS ({KEPT}),
r AS (
  SELECT 'server_grants' AS table_name, instance, snap_id, unnest([{_length_rules(
      {'login_name': 128, 'permission_name': 128, 'login_type': 60, 'permission_type': 60})}])
      AS rule FROM srv_snap
  UNION ALL
  SELECT 'database_grants', instance, snap_id, unnest([
      CASE WHEN principal_name IS NULL THEN 'not_null:principal_name' END,
      CASE WHEN permission_type IS NULL THEN 'not_null:permission_type' END,
      {_length_rules({'principal_name': 128, 'login_name': 128, 'database_name': 300,
                      'permission_name': 300, 'permission_type': 128})}]) FROM db_all
  UNION ALL
  SELECT 'audit_history', instance, CAST(NULL AS INTEGER), unnest([{_length_rules(
      {'action_name': 128, **{c.strip(): 128 for c in HISTORY_NAMES.split(',')},
       'class_type_desc': 35, 'statement': 4000, 'additional_information': 4000})}]) FROM kept)
SELECT table_name, rule, instance, snap_id, count(*) AS violations
FROM r WHERE rule IS NOT NULL GROUP BY ALL""",
    "effective_database_permissions": """
WITH RECURSIVE latest AS (
  SELECT instance, max(captured_at) AS captured_at FROM database_principals GROUP BY instance),
p AS (SELECT d.* FROM database_principals d JOIN latest USING (instance, captured_at)),
e AS (SELECT DISTINCT m.instance, m.captured_at, m.database_name, m.member_principal_id,
             m.role_principal_id FROM database_role_members m JOIN latest USING (instance, captured_at)),
users AS (SELECT * FROM p WHERE type_desc NOT IN ('DATABASE_ROLE', 'APPLICATION_ROLE')),
walk(instance, captured_at, database_name, member_principal_id, role_principal_id, depth) AS (
  SELECT instance, captured_at, database_name, principal_id, principal_id, 0 FROM users
  UNION
  SELECT w.instance, w.captured_at, w.database_name, w.member_principal_id, e.role_principal_id,
         w.depth + 1
  FROM walk w JOIN e ON e.instance = w.instance AND e.captured_at = w.captured_at
       AND e.database_name = w.database_name AND e.member_principal_id = w.role_principal_id
  WHERE w.depth < 64),
reach AS (SELECT instance, captured_at, database_name, member_principal_id, role_principal_id,
                 min(depth) AS depth FROM walk GROUP BY ALL),
held AS (
  SELECT r.instance, r.database_name, u.name AS "user", x.permission_name, x.state_desc, r.depth,
         g.name AS grantee
  FROM reach r
  JOIN users u ON u.instance = r.instance AND u.captured_at = r.captured_at
       AND u.database_name = r.database_name AND u.principal_id = r.member_principal_id
  JOIN database_permissions x ON x.instance = r.instance AND x.captured_at = r.captured_at
       AND x.database_name = r.database_name AND x.grantee_principal_id = r.role_principal_id
  LEFT JOIN p g ON g.instance = r.instance AND g.database_name = r.database_name
       AND g.principal_id = r.role_principal_id
  WHERE x.class_desc = 'DATABASE'),
m AS (SELECT *, min(depth) OVER (PARTITION BY instance, database_name, "user", permission_name,
                                 state_desc) AS md FROM held)
SELECT instance, database_name, "user", permission_name, state_desc,
       CAST(md AS INTEGER) AS min_depth, min(grantee) AS via
FROM m WHERE depth = md GROUP BY instance, database_name, "user", permission_name, state_desc, md""",
})


QUERIES.update({
    "privileged_logins": """
WITH RECURSIVE latest AS (SELECT * FROM server_principals p WHERE captured_at =
                  (SELECT max(captured_at) FROM server_principals m WHERE m.instance = p.instance)),
lg AS (SELECT * FROM latest WHERE type_desc <> 'SERVER_ROLE'),
edges AS (SELECT DISTINCT instance, captured_at, member_principal_id, role_principal_id
          FROM server_role_members),
chains AS (SELECT * FROM edges UNION
           SELECT c.instance, c.captured_at, c.member_principal_id, e.role_principal_id
           FROM chains c JOIN edges e ON e.instance = c.instance AND e.captured_at = c.captured_at
            AND e.member_principal_id = c.role_principal_id)
SELECT DISTINCT l.instance, l.name AS login, l.type_desc AS login_type, l.is_disabled,
       r.name AS privilege, 'role' AS via
FROM chains m
JOIN latest r ON r.instance = m.instance AND r.captured_at = m.captured_at
     AND r.principal_id = m.role_principal_id
JOIN lg l ON l.instance = m.instance AND l.captured_at = m.captured_at
     AND l.principal_id = m.member_principal_id
WHERE lower(rtrim(r.name)) IN ('sysadmin', 'securityadmin', 'serveradmin', 'setupadmin',
                               'processadmin', 'diskadmin', 'dbcreator', 'bulkadmin')
UNION
SELECT DISTINCT l.instance, l.name, l.type_desc, l.is_disabled, x.permission_name, 'direct'
FROM server_permissions x
JOIN lg l ON l.instance = x.instance AND l.captured_at = x.captured_at
     AND l.principal_id = x.grantee_principal_id
WHERE x.permission_name IN ('CONTROL SERVER', 'ALTER ANY LOGIN', 'IMPERSONATE ANY LOGIN')
  AND x.state_desc <> 'DENY'""",
    "permission_churn": f"""
SELECT instance, run_id, discovered_ts, 'server' AS level, permission_name,
       count(*) FILTER (WHERE permission_change = 'GRANT') AS grants,
       count(*) FILTER (WHERE permission_change = 'REVOKE') AS revokes
FROM ({_server_changes(CONSECUTIVE_PAIRS)}) GROUP BY ALL
UNION ALL
SELECT instance, run_id, discovered_ts, 'database', permission_name,
       count(*) FILTER (WHERE permission_change = 'GRANT'),
       count(*) FILTER (WHERE permission_change = 'REVOKE')
FROM ({_database_changes(CONSECUTIVE_PAIRS)}) GROUP BY ALL""",
})


QUERIES["login_lifecycle"] = f"""
WITH {CAPTURES},
r AS (SELECT p.instance, p.principal_id AS k, p.name, c.snap_id, p.is_disabled,
             p.create_date, p.modify_date
      FROM server_principals p JOIN caps c USING (instance, captured_at)
      WHERE p.type_desc <> 'SERVER_ROLE'),
m AS (SELECT *, lag(snap_id) OVER w AS ps, lag(name) OVER w AS pn, lag(is_disabled) OVER w AS pd,
             lag(create_date) OVER w AS pc, lag(modify_date) OVER w AS pm,
             lead(snap_id) OVER w AS ns
      FROM r WINDOW w AS (PARTITION BY instance, k ORDER BY snap_id)),
ev AS (
  SELECT instance, name AS login, snap_id, 'appeared' AS event FROM m
  WHERE (ps IS NULL AND snap_id > 1) OR ps < snap_id - 1
  UNION ALL SELECT instance, name, snap_id, 'disabled' FROM m
  WHERE ps = snap_id - 1 AND NOT pd AND is_disabled
  UNION ALL SELECT instance, name, snap_id, 'enabled' FROM m
  WHERE ps = snap_id - 1 AND pd AND NOT is_disabled
  UNION ALL SELECT instance, name, snap_id, 'recreated' FROM m
  WHERE ps = snap_id - 1 AND pc <> create_date
  UNION ALL SELECT instance, name, snap_id, 'modified' FROM m
  WHERE ps = snap_id - 1 AND pc = create_date AND pm <> modify_date
  UNION ALL SELECT instance, name, snap_id, 'renamed' FROM m
  WHERE ps = snap_id - 1 AND pn <> name
  UNION ALL SELECT m.instance, m.name, m.snap_id + 1, 'vanished' FROM m
  WHERE (ns IS NULL AND m.snap_id < (SELECT max(snap_id) FROM caps x WHERE x.instance = m.instance))
     OR ns > m.snap_id + 1)
SELECT ev.instance, ev.login, CAST(ev.snap_id AS INTEGER) AS snap_id, c.captured_at, ev.event
FROM ev JOIN caps c ON c.instance = ev.instance AND c.snap_id = ev.snap_id"""


QUERIES["snapshot_between"] = (f"SELECT * FROM ({SERVER_SNAPSHOT}) WHERE snap_ts >= TIMESTAMP "
                               "'2026-10-01 00:00:00' AND snap_ts < TIMESTAMP '2026-10-15 00:00:00'")


QUERIES["unaudited_changes"] = f"""
WITH {RUNS}, {INGESTED},
c AS (SELECT * FROM ({RUN_COUNTS}) WHERE server_changes + database_changes > 0),
e AS (SELECT r.instance, r.run_id, count(*) AS n FROM audit_events x
      JOIN runs r ON r.instance = x.server_instance_name AND x.event_time <= r.as_of
       AND NOT EXISTS (SELECT 1 FROM runs b WHERE b.instance = r.instance AND b.as_of < r.as_of
                       AND x.event_time <= b.as_of)
      WHERE x.succeeded AND x.sequence_number = 1
        AND rtrim(x.action_id) IN (SELECT rtrim(action_id) FROM audit_actions
          WHERE regexp_matches(containing_group_name,
                '(OWNERSHIP|PERMISSION|PRINCIPAL|ROLE_MEMBER)_CHANGE_GROUP$'))
      GROUP BY ALL)
SELECT c.instance, c.run_id, c.as_of, c.server_changes, c.database_changes,
       coalesce(e.n, 0) AS change_events, coalesce(e.n, 0) = 0 AS unaudited
FROM c LEFT JOIN e USING (instance, run_id)"""
