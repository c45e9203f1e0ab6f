"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is the folder holding the exported extracts as
``<table>.parquet``. Jobs that must store something (history tables, stream
checkpoints) write into a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.functions import text as txt
from grantwatch.operators import accounts
from grantwatch.operators import audit as au
from grantwatch.operators import captures as cap
from grantwatch.operators import diff as df_diff
from grantwatch.operators import findings as fnd
from grantwatch.operators import grants as gr
from grantwatch.operators import ids as ids_mod
from grantwatch.operators import memberships as mem
from grantwatch.operators import policy as pol
from grantwatch.operators import report as rep
from grantwatch.operators import roles
from grantwatch.operators import validate as val
from grantwatch.plans import run
from grantwatch.plans import store as store_ops
from grantwatch.plans import timeline
from grantwatch.plans.series import EVENT_ORDER, EVENT_TIEBREAK, RunSeries
from grantwatch.schemas import (AUDIT_HISTORY_COLUMNS, DATABASE_DIFF_KEYS, DATABASE_GRANT_COLUMNS,
                                DATABASE_TEXT_COLUMNS, SERVER_DIFF_KEYS, SERVER_GRANT_COLUMNS,
                                SERVER_TEXT_COLUMNS)
from grantwatch.functions.time import LOCAL_OFFSET_HOURS
from grantwatch.session import scratch_path
from grantwatch.sources import audit_log
from grantwatch.sources import tables as tables_mod
from grantwatch.sources.tables import Tables

SERVER_CHANGE_COLUMNS = ("instance", "permission_change", "discovered_ts", "snap_ts", "snap_id",
                         *SERVER_GRANT_COLUMNS)
DATABASE_CHANGE_COLUMNS = ("instance", "permission_change", "discovered_ts", "snap_ts",
                           "snap_id", *DATABASE_GRANT_COLUMNS)


# ------------------------------------------------------------------ shared inputs

def captures(t: Tables) -> DataFrame:
    """The numbered captures of both catalog levels."""
    return cap.capture_numbers(t.server_principals, t.database_principals)


def server_captures(t: Tables) -> DataFrame:
    """The numbered captures of the instances that have server principals."""
    return captures(t).join(t.server_principals.select("instance").distinct(), "instance", "left_semi")


def server_snapshots(t: Tables, login: str = "%", of: DataFrame | None = None) -> DataFrame:
    """Server snapshots of all captures, or only of the captures ``of``."""
    return gr.server_snapshot(t.server_principals, t.server_role_members, t.server_permissions,
                              t.logins, captures(t) if of is None else of, login)


def database_snapshots(t: Tables, of: DataFrame | None = None) -> DataFrame:
    """Database snapshots of all captures, or only of the captures ``of``."""
    return gr.database_snapshot(t.database_principals, t.database_role_members,
                                t.database_permissions, t.logins,
                                captures(t) if of is None else of)


def server_change_rows_for(t: Tables, which: str, null_safe: bool = False) -> DataFrame:
    caps = captures(t)
    pairs = cap.capture_pairs(caps, which)
    return df_diff.snapshot_changes(server_snapshots(t, of=cap.paired(caps, pairs)), pairs, SERVER_DIFF_KEYS,
                                    SERVER_TEXT_COLUMNS, null_safe)


def database_change_rows_for(t: Tables, which: str) -> DataFrame:
    caps = captures(t)
    pairs = cap.capture_pairs(caps, which)
    return df_diff.snapshot_changes(database_snapshots(t, cap.paired(caps, pairs)), pairs, DATABASE_DIFF_KEYS,
                                    DATABASE_TEXT_COLUMNS)


# --------------------------------------------------------------- snapshot jobs

def server_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-level permission snapshot of every capture."""
    return server_snapshots(Tables(spark, tables_dir))


def database_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database-level snapshot of every capture."""
    return database_snapshots(Tables(spark, tables_dir))


def server_role_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.server_role_grants(t.server_principals, t.server_role_members, t.logins,
                                 captures(t))


def server_direct_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.server_direct_grants(t.server_principals, t.server_permissions, t.logins,
                                   captures(t))


def database_role_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.database_role_grants(t.database_principals, t.database_role_members, t.logins,
                                   captures(t))


def database_direct_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.database_direct_grants(t.database_principals, t.database_permissions, t.logins,
                                     captures(t))


def resolve_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every server and database principal with its login name from the directory."""
    t = Tables(spark, tables_dir)
    cols = ["level", "instance", "captured_at", "database_name", "principal_id", "name", "sid"]
    server = t.server_principals.select(
        F.lit("server").alias("level"), "instance", "captured_at",
        F.lit(None).cast("string").alias("database_name"), "principal_id", "name", "sid")
    database = t.database_principals.select(F.lit("database").alias("level"), *cols[1:])
    return gr.resolve_logins(server.unionByName(database), t.logins).select(*cols, "login_name")


SERVER_SCOPE_EXAMPLE = "KESTREL\\svc%"


def filter_server_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server snapshot rows of the service accounts of the KESTREL domain."""
    return server_snapshots(Tables(spark, tables_dir), login=SERVER_SCOPE_EXAMPLE)


DATABASE_SCOPE_EXAMPLE = ("app[_]%", "%hist%")


def filter_database_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database grants of application logins in history databases."""
    t = Tables(spark, tables_dir)
    rows = gr.database_grant_rows(t.database_principals, t.database_role_members,
                                  t.database_permissions, t.logins, captures(t))
    login, database = DATABASE_SCOPE_EXAMPLE
    rows = gr.filter_database_scope(rows, login, database)
    rows = gr.fill_missing(rows).filter(F.col("principal_name").isNotNull()).distinct()
    return rows.select("instance", "snap_id", *DATABASE_GRANT_COLUMNS)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = gr.database_grant_rows(t.database_principals, t.database_role_members,
                                  t.database_permissions, t.logins, captures(t))
    return gr.fill_missing(rows).select("instance", "snap_id", *DATABASE_GRANT_COLUMNS)


# ------------------------------------------------------------------- diff jobs

def _append_change_log(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Append change rows to a change log partitioned by run and read the log back."""
    path = scratch_path(spark, name)
    store_ops.append_history(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def server_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server GRANT/REVOKE rows between each instance's latest capture and the one before,
    appended to a server change log."""
    rows = server_change_rows_for(Tables(spark, tables_dir), "latest")
    stored = _append_change_log(spark, rows.select("run_id", *SERVER_CHANGE_COLUMNS),
                                "server-change-log")
    return stored.select(*SERVER_CHANGE_COLUMNS)


def database_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database GRANT/REVOKE rows between each instance's two newest captures, appended to a
    database change log."""
    rows = database_change_rows_for(Tables(spark, tables_dir), "latest")
    stored = _append_change_log(spark, rows.select("run_id", *DATABASE_CHANGE_COLUMNS),
                                "database-change-log")
    return stored.select(*DATABASE_CHANGE_COLUMNS)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server changes between each instance's first and last capture."""
    rows = server_change_rows_for(Tables(spark, tables_dir), "first_last")
    return rows.select(*SERVER_CHANGE_COLUMNS)


def snapshot_diff_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = server_change_rows_for(Tables(spark, tables_dir), "latest", null_safe=True)
    return rows.select(*SERVER_CHANGE_COLUMNS).distinct()


def unchanged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    caps = captures(t)
    pairs = cap.capture_pairs(caps, "latest")
    rows = df_diff.unchanged_rows(server_snapshots(t, of=cap.paired(caps, pairs)), pairs, SERVER_DIFF_KEYS,
                                  SERVER_TEXT_COLUMNS)
    return rows.select("instance", "side", "snap_id", *SERVER_GRANT_COLUMNS)


def server_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = server_change_rows_for(Tables(spark, tables_dir), "consecutive")
    return rows.select("run_id", *SERVER_CHANGE_COLUMNS)


def database_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = database_change_rows_for(Tables(spark, tables_dir), "consecutive")
    return rows.select("run_id", *DATABASE_CHANGE_COLUMNS)


def next_snapshot_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    counts = t.server_principals.groupBy("instance").agg(
        F.countDistinct("captured_at").alias("_n"))
    return (t.instances.select("instance").join(counts, "instance", "left")
            .select("instance", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("next_snap_id")))


def snapshot_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    caps = server_captures(Tables(spark, tables_dir))
    last = caps.groupBy("instance").agg(F.max("snap_id").alias("last_snap_id"))
    return last.select("instance", "last_snap_id",
                       (F.col("last_snap_id") - 1).cast("int").alias("prev_snap_id"),
                       (F.col("last_snap_id") >= 2).alias("comparable"))


# ------------------------------------------------------------------ audit jobs

def _audit(t: Tables):
    return t.audit_events, t.audit_actions, t.audit_classes, t.audit_exceptions


def decode_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return au.decode_audit_events(t.audit_events, t.audit_actions, t.audit_classes)


def filter_audit_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return au.filter_audit_noise(au.decode_audit_events(t.audit_events, t.audit_actions,
                                                        t.audit_classes))


def suppress_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    kept = au.suppress_exceptions(t.audit_events, t.audit_exceptions)
    return kept.select("file_name", "audit_file_offset", "event_time",
                       "session_server_principal_name", "statement")


def normalize_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return au.normalize_statements(t.audit_events, t.audit_exceptions)


def shift_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.shift_event_time(Tables(spark, tables_dir).audit_events)


def action_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.action_dictionary(Tables(spark, tables_dir).audit_actions)


def kept_audit_events(t: Tables) -> DataFrame:
    return au.kept_events(*_audit(t))


def ingest_audit_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept event of the whole log in one batch (the stream's result, without a cursor)."""
    return kept_audit_events(Tables(spark, tables_dir)).select(*AUDIT_HISTORY_COLUMNS)


HISTORY_WINDOW = ("2026-10-01 00:00:00", "2026-10-08 00:00:00")


def history_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept audit history (local time) of the first week of October 2026.

    The local-time range is turned into the source-time range first, so it
    reaches the Parquet scan of the audit log instead of filtering after decoding.
    """
    lo, hi = HISTORY_WINDOW
    t = Tables(spark, tables_dir)
    raw = store_ops.history_between(t.audit_events, "event_time", lo, hi,
                                    shift_hours=-LOCAL_OFFSET_HOURS)
    history = au.kept_events(raw, t.audit_actions, t.audit_classes, t.audit_exceptions)
    return store_ops.history_between(history.select(*AUDIT_HISTORY_COLUMNS), "event_time", lo, hi)


def incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything stored about the first week of October 2026, in order: events and changes."""
    t = Tables(spark, tables_dir)
    path = scratch_path(spark, "timeline")
    timeline.append_timeline(timeline.timeline_rows(
        kept_audit_events(t), server_change_rows_for(t, "consecutive"), database_change_rows_for(t, "consecutive")), path)
    return timeline.timeline_between(spark, path, *HISTORY_WINDOW)


SNAPSHOT_WINDOW = ("2026-10-01 00:00:00", "2026-10-15 00:00:00")


def snapshot_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server snapshots captured in the first half of October 2026.

    Captures are numbered over the whole series, but only the extracts of the
    captures in range are read (the range reaches each Parquet scan).
    """
    lo, hi = SNAPSHOT_WINDOW
    t = Tables(spark, tables_dir)

    def in_range(df: DataFrame) -> DataFrame:
        return store_ops.history_between(df, "captured_at", lo, hi)

    return gr.server_snapshot(in_range(t.server_principals), in_range(t.server_role_members),
                              in_range(t.server_permissions), t.logins, captures(t))


def statement_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_audit_events(Tables(spark, tables_dir))
    return kept.select("instance", "event_time", "statement",
                       txt.statement_preview("statement").alias("preview"))


def late_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.late_audit_events(Tables(spark, tables_dir).audit_events)


def long_statement_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.long_statement_fragments(Tables(spark, tables_dir).audit_events)


def duplicate_audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.duplicate_audit_rows(Tables(spark, tables_dir).audit_events)


def failed_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return au.failed_event_summary(au.decode_audit_events(t.audit_events, t.audit_actions,
                                                          t.audit_classes))


def active_principals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.active_principals_approx(Tables(spark, tables_dir).audit_events)


def top_principals_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.top_principals(Tables(spark, tables_dir).audit_events)


def scan_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.scan_audit_log(Tables(spark, tables_dir).audit_events)


def version_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pol.instance_tiers(Tables(spark, tables_dir).instances)


def apply_capture_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pol.apply_capture_policy(t.audit_events, t.audit_actions, t.instances,
                                    pol.capture_policy(spark))


def capture_policy_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pol.capture_policy_coverage(t.audit_events, t.audit_actions, t.instances,
                                       pol.capture_policy(spark))


def validate_audit_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule failures per instance; valid rows and quarantined rows are stored first."""
    t = Tables(spark, tables_dir)
    valid, quarantine = val.validate_audit_input(t.audit_events)
    valid.write.parquet(scratch_path(spark, "audit-valid"))
    path = scratch_path(spark, "audit-quarantine")
    quarantine.write.mode("overwrite").parquet(path)
    return val.quarantine_summary(spark.read.schema(quarantine.schema).parquet(path))


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    server = server_snapshots(t)
    db_rows = gr.database_grant_rows(t.database_principals, t.database_role_members,
                                     t.database_permissions, t.logins, captures(t))
    database = gr.finish_database_snapshot(db_rows, drop_missing=False)
    history = kept_audit_events(t).withColumn("snap_id", F.lit(None).cast("int"))
    return val.check_contract({"server_grants": server, "database_grants": database,
                               "audit_history": history})


def load_server_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables_mod.load_server_catalog(Tables(spark, tables_dir))


def load_database_catalogs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables_mod.load_database_catalogs(Tables(spark, tables_dir))


# ---------------------------------------------------------------- finding jobs

def orphaned_database_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fnd.orphaned_database_users(t.database_principals, t.server_principals)


def disabled_login_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fnd.disabled_login_grants(t.server_principals, t.server_role_members,
                                     t.server_permissions)


def deny_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fnd.deny_entries(t.server_principals, t.server_permissions, t.database_principals,
                            t.database_permissions)


def grant_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fnd.grant_timeline(server_snapshots(t), captures(t))


def nested_role_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    closure = roles.role_closure(Tables(spark, tables_dir).database_role_members)
    return closure.select("instance", "captured_at", "database_name", "member_principal_id",
                          "role_principal_id", "depth")


def effective_database_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    newest = t.database_principals.groupBy("instance").agg(F.max("captured_at").alias("captured_at"))

    def latest(df):
        return df.join(newest, ["instance", "captured_at"], "left_semi")

    return roles.effective_permissions(latest(t.database_principals),
                                       latest(t.database_role_members),
                                       latest(t.database_permissions))


def stamp_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    caps = server_captures(t)
    placed = cap.place_in_captures(t.audit_events.select("server_instance_name", "event_time"),
                                   caps, "server_instance_name", "event_time")
    counts = (placed.filter(F.col("snap_id").isNotNull())
              .groupBy(F.col("server_instance_name").alias("instance"), "snap_id")
              .agg(F.count(F.lit(1)).alias("event_rows")))
    return (caps.select("instance", "snap_id", "snap_ts")
            .join(counts, ["instance", "snap_id"], "left")
            .select("instance", "snap_id", "snap_ts",
                    F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows")))


# ------------------------------------------------------------------ run series

def _series(spark: SparkSession, tables_dir: str) -> RunSeries:
    return RunSeries(Tables(spark, tables_dir))


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _series(spark, tables_dir).server_changes_with_ids
    return rows.select("run_id", "instance", "id", *SERVER_CHANGE_COLUMNS[1:])


def latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    rows = _current_run_rows(s.server_changes_with_ids, s)
    return rows.select("rank", "instance", "id", *SERVER_CHANGE_COLUMNS[1:])


def _current_run_rows(rows: DataFrame, s: RunSeries) -> DataFrame:
    """Rows of each instance's current run, ranked 1 = highest id (ids are gap-free per run)."""
    current = rows.join(s.current_runs.select("instance", "run_id"), ["instance", "run_id"],
                        "left_semi")
    top = current.groupBy("instance").agg(F.max("id").alias("_top"))
    return (current.join(top, "instance")
            .withColumn("rank", (F.col("_top") - F.col("id") + 1).cast("int")).drop("_top"))


def format_for_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.server_change_cells(_series(spark, tables_dir).server_changes_with_ids)


def server_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    cells = rep.server_change_cells(_current_run_rows(s.server_changes_with_ids, s), keep=("rank",))
    return cells.select("instance", "rank", F.col("id").cast("string").alias("id"),
                        *[c for c in cells.columns if c not in ("instance", "rank", "id")])


def database_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    cells = rep.database_change_cells(_current_run_rows(s.database_changes_with_ids, s),
                                      keep=("rank",))
    return cells.select("instance", "rank", F.col("id").cast("string").alias("id"),
                        *[c for c in cells.columns if c not in ("instance", "rank", "id")])


def _current_top_events(s: RunSeries) -> DataFrame:
    return s.top_events.join(s.current_runs.select("instance", "run_id"),
                             ["instance", "run_id"], "left_semi")


def latest_audit_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = _current_top_events(_series(spark, tables_dir))
    return top.select("rank", *AUDIT_HISTORY_COLUMNS)


def audit_entry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    top = _current_top_events(s)
    totals = s.counts.select("instance", "run_id", F.col("audit_events").alias("total"))
    cells = rep.audit_entry_cells(top.join(totals, ["instance", "run_id"]),
                                  keep=("rank", "total"))
    return cells.select("instance", "rank", "time", "action", "succeeded", "column_permission",
                        "class", "session_principal", "target_principal", "database", "schema",
                        "object", "preview", "total")


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    rows = s.event_summary.join(s.current_runs.select("instance", "run_id"),
                                ["instance", "run_id"], "left_semi")
    return rows.select("instance", "session_server_principal_name", "succeeded", "events", "rank")


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _series(spark, tables_dir)
    rows = s.counts.join(s.current_runs.select("instance", "run_id"), ["instance", "run_id"],
                         "left_semi")
    return rows.select("instance", "run_id", "server_changes", "database_changes", "audit_events",
                       (F.col("server_changes") > 0).alias("has_server_section"),
                       (F.col("database_changes") > 0).alias("has_database_section"),
                       (F.col("audit_events") > 0).alias("has_audit_sections"))


def security_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HTML digest of every run of every instance."""
    return _series(spark, tables_dir).reports


def render_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report row of every run as an escaped HTML table row with aligned cells."""
    return _series(spark, tables_dir).rendered_rows


def audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole capture series into a fresh store and return the committed ledger."""
    store = scratch_path(spark, "audit-store")
    ledger = run.run_audit(spark, Tables(spark, tables_dir), store)
    return ledger.select("instance", "run_id", "snap_id", "as_of", "comparable", "server_changes",
                         "database_changes", "audit_events")


SCOPED_RUN = {"login": "KESTREL\\%", "database": "[^mt]%", "recipients": "dba@fleet.example",
              "audit_files": "E:\\SQLAudit\\FLEET_AUDIT_*.sqlaudit", "capture_policy": True}


def scoped_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the series for domain accounts only, with one recipient, some files and the capture policy."""
    ledger = run.run_audit(spark, Tables(spark, tables_dir), scratch_path(spark, "audit-store"), **SCOPED_RUN)
    return ledger.select("instance", "run_id", "as_of", "server_changes", "database_changes", "audit_events",
                         "recipients")


def report_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the capture series into a fresh store and return the queued mails."""
    store_root = scratch_path(spark, "audit-store")
    run.run_audit(spark, Tables(spark, tables_dir), store_root)
    outbox = store_ops.HistoryStore(spark, store_root).read(store_ops.OUTBOX)
    return outbox.select("instance", "run_id", "recipients", "subject", "body_format", "body")


def fleet_report_mails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue each recipient's daily reports on all their instances, in parts of at most 500 rows.

    The outbox has a folder per date, so that queueing a day again replaces only that day's mails.
    """
    series = _series(spark, tables_dir)
    mails = rep.render_mails(series.rendered_rows, series.runs, series.t.instances)
    path = scratch_path(spark, "mails")
    store_ops.append_history(mails, path, "report_date")
    return spark.read.schema(mails.schema).parquet(path).select(*mails.columns)


def server_snapshot_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every run's server snapshot with row ids and read the stored table back."""
    rows = _series(spark, tables_dir).server_grants_with_ids()
    path = scratch_path(spark, "server-grants")
    store_ops.append_history(rows, path)
    return spark.read.parquet(path).select("instance", "id", "run_id", "snap_id", "snap_ts",
                                           *SERVER_GRANT_COLUMNS)


def database_snapshot_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _series(spark, tables_dir).database_grants_with_ids()
    path = scratch_path(spark, "database-grants")
    store_ops.append_history(rows, path)
    return spark.read.parquet(path).select("instance", "id", "run_id", "snap_id", "snap_ts",
                                           *DATABASE_GRANT_COLUMNS)


def audit_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run over the whole archive: every kept event, numbered per instance, stored."""
    kept = kept_audit_events(Tables(spark, tables_dir)).withColumn("snap_id", F.lit(1))
    rows = ids_mod.assign_row_ids(kept, ["instance"], [*EVENT_ORDER, *EVENT_TIEBREAK],
                                  buckets=[F.to_date("event_time")])
    path = scratch_path(spark, "audit-history")
    store_ops.append_history(rows.select("id", "snap_id", *AUDIT_HISTORY_COLUMNS), path,
                             partition_col="snap_id")
    return spark.read.parquet(path).select("id", "snap_id", *AUDIT_HISTORY_COLUMNS)


def privileged_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins of each instance's newest capture that hold administrative roles or permissions."""
    t = Tables(spark, tables_dir)
    return fnd.privileged_logins(t.server_principals, t.server_role_members, t.server_permissions)


def permission_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GRANT and REVOKE counts per instance, run, level and permission over the capture series."""
    s = _series(spark, tables_dir)

    def counts(rows: DataFrame, level: str) -> DataFrame:
        return (rows.groupBy("instance", "run_id", "discovered_ts", "permission_name")
                .agg(F.count_if(F.col("permission_change") == "GRANT").alias("grants"),
                     F.count_if(F.col("permission_change") == "REVOKE").alias("revokes"))
                .withColumn("level", F.lit(level)))

    out = counts(s.server_changes, "server").unionByName(counts(s.database_changes, "database"))
    return out.select("instance", "run_id", "discovered_ts", "level", "permission_name", "grants",
                      "revokes")


def login_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per server login, the captures where it appeared, vanished, was disabled or enabled,
    re-created, modified or renamed."""
    t = Tables(spark, tables_dir)
    return fnd.login_lifecycle(t.server_principals, captures(t))


def unaudited_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose permissions changed, with the number of captured security-change events;
    runs with none are gaps in the audit trail."""
    s = _series(spark, tables_dir)
    return fnd.unaudited_changes(s.counts, s.t.audit_events, s.captures, s.t.audit_actions)


# ------------------------------------------------------------- account reviews

def role_change_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who made each role membership change that shows between two captures."""
    t = Tables(spark, tables_dir)
    held = mem.capture_memberships(t.server_principals, t.server_role_members, t.database_principals,
                                   t.database_role_members, captures(t))
    return mem.role_change_actors(held, mem.membership_records(t.audit_events, t.audit_actions), captures(t))


def short_lived_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role memberships added and dropped again between two captures."""
    t = Tables(spark, tables_dir)
    return mem.short_lived_memberships(mem.membership_records(t.audit_events, t.audit_actions), t.audit_events,
                                       t.server_principals)


def login_access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login with its roles, the databases and permissions it reaches, and its last activity."""
    t = Tables(spark, tables_dir)
    return accounts.login_access_review(t.server_principals, t.server_role_members, t.database_principals,
                                        t.database_role_members, t.database_permissions, t.audit_events)


def shared_account_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rights that a domain account holds on some of its instances only."""
    t = Tables(spark, tables_dir)
    return accounts.shared_account_drift(t.server_principals, t.server_role_members, t.server_permissions)
