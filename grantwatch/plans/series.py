"""The audit run series, declared as one plan over every capture of every instance.

Each instance runs once per catalog capture, in capture order: run r uses
capture r (run_id = snap_id = r, as_of = its captured_at), snapshots both
levels, diffs them against run r - 1, and ingests the kept audit events after
the instance's cursor up to as_of. The cursor of run r is the greatest event
time ingested by earlier runs, so run r ingests exactly the kept events whose
source time falls after the previous capture (or after the stored cursor for
the first pending run) and at or before its own capture. Placing every event
in its run is a bucketed range join on (instance, day); nothing loops over runs.

``RunSeries`` exposes each product as a lazy DataFrame; ``grantwatch.plans.run``
stores them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwatch.functions.text import fold
from grantwatch.functions.time import EMPTY_HISTORY_CURSOR, ts_literal
from grantwatch.operators import audit as au
from grantwatch.operators import captures as cap
from grantwatch.operators import diff as dif
from grantwatch.operators import grants as gr
from grantwatch.operators import report as rep
from grantwatch.operators.ids import assign_row_ids
from grantwatch.schemas import (AUDIT_HISTORY_COLUMNS, DATABASE_DIFF_KEYS,
                                DATABASE_GRANT_COLUMNS, DATABASE_TEXT_COLUMNS, SERVER_DIFF_KEYS,
                                SERVER_GRANT_COLUMNS, SERVER_TEXT_COLUMNS)
from grantwatch.session import checkpoint_root
from grantwatch.sources.tables import Tables

TOP_EVENTS = 10  # audit events listed per report

SERVER_CHANGE_ORDER = ("permission_change", "login_name", "permission_name", "login_type",
                       "is_disabled", "permission_type", "create_date", "modify_date", "snap_id")
DATABASE_CHANGE_ORDER = ("permission_change", "principal_name", "database_name",
                         "permission_name", "login_name", "permission_type", "snap_id")
SERVER_GRANT_ORDER = ("login_name", "permission_name", "login_type", "is_disabled",
                      "permission_type", "create_date", "modify_date")
DATABASE_GRANT_ORDER = ("principal_name", "database_name", "permission_name", "login_name",
                        "permission_type")
EVENT_ORDER = ("event_time", "file_name", "audit_file_offset", "action_name")
# Id buckets: runs split by change kind, and events by run and day of their (local) time.
CHANGE_BUCKETS = ("run_id", "permission_change")


def event_buckets():
    return [F.col("run_id"), F.to_date("event_time")]


EVENT_TIEBREAK = ("succeeded", "is_column_permission", "session_id", "class_type_desc",
                  "session_server_principal_name", "server_principal_name",
                  "target_server_principal_name", "database_principal_name", "database_name",
                  "schema_name", "object_name", "statement", "additional_information")


class RunSeries:
    """All runs of all instances over the given extracts (see the module notes)."""

    def __init__(self, tables: Tables, login: str = "%", database: str = "%",
                 cursor: DataFrame | None = None,
                 empty_cursor: dt.datetime = EMPTY_HISTORY_CURSOR):
        self.t = tables
        self.login, self.database = login, database
        self.base_cursor = cursor  # (instance, cursor) from stored history, if any
        self.empty_cursor = empty_cursor

    # -------------------------------------------------------------- captures

    @cached_property
    def captures(self) -> DataFrame:
        """Capture numbers, materialised once (instances x captures rows) and reused by every
        step, instead of re-deriving them from the principals extract at each use."""
        checkpoint_root(self.t.spark)
        return cap.capture_numbers(self.t.server_principals,
                                   self.t.database_principals).checkpoint()

    @cached_property
    def runs(self) -> DataFrame:
        """instance, run_id, snap_id, as_of, comparable."""
        return self.captures.select("instance", F.col("snap_id").alias("run_id"), "snap_id",
                                    F.col("captured_at").alias("as_of"),
                                    (F.col("snap_id") >= 2).alias("comparable"))

    @cached_property
    def current_runs(self) -> DataFrame:
        newest = self.runs.groupBy("instance").agg(F.max("run_id").alias("run_id"))
        return self.runs.join(newest, ["instance", "run_id"], "left_semi")

    # ------------------------------------------------------------- snapshots

    @cached_property
    def server_snapshots(self) -> DataFrame:
        t = self.t
        return gr.server_snapshot(t.server_principals, t.server_role_members,
                                  t.server_permissions, t.logins, self.captures, self.login)

    @cached_property
    def database_snapshots(self) -> DataFrame:
        t = self.t
        return gr.database_snapshot(t.database_principals, t.database_role_members,
                                    t.database_permissions, t.logins, self.captures,
                                    self.login, self.database)

    # --------------------------------------------------------------- changes

    @cached_property
    def pairs(self) -> DataFrame:
        return cap.capture_pairs(self.captures, "consecutive")

    @cached_property
    def server_changes(self) -> DataFrame:
        rows = dif.snapshot_changes(self.server_snapshots, self.pairs, SERVER_DIFF_KEYS,
                                    SERVER_TEXT_COLUMNS)
        return rows.select("run_id", "instance", "permission_change", "discovered_ts", "snap_ts",
                           "snap_id", *SERVER_GRANT_COLUMNS)

    @cached_property
    def database_changes(self) -> DataFrame:
        rows = dif.snapshot_changes(self.database_snapshots, self.pairs, DATABASE_DIFF_KEYS,
                                    DATABASE_TEXT_COLUMNS)
        return rows.select("run_id", "instance", "permission_change", "discovered_ts", "snap_ts",
                           "snap_id", *DATABASE_GRANT_COLUMNS)

    @cached_property
    def server_changes_with_ids(self) -> DataFrame:
        return assign_row_ids(self.server_changes, ["instance"], ["run_id", *SERVER_CHANGE_ORDER],
                              buckets=CHANGE_BUCKETS)

    @cached_property
    def database_changes_with_ids(self) -> DataFrame:
        return assign_row_ids(self.database_changes, ["instance"],
                              ["run_id", *DATABASE_CHANGE_ORDER], buckets=CHANGE_BUCKETS)

    # ------------------------------------------------------------ audit log

    @cached_property
    def kept_events(self) -> DataFrame:
        t = self.t
        return au.kept_events(t.audit_events, t.audit_actions, t.audit_classes,
                              t.audit_exceptions)

    @cached_property
    def ingested_events(self) -> DataFrame:
        """Kept events with the run_id (= snap_id) of the run that ingests them."""
        placed = cap.place_in_captures(self.kept_events, self.captures, "instance",
                                       "raw_event_time")
        placed = placed.filter(F.col("snap_id").isNotNull())
        if self.base_cursor is not None:
            cur = self.base_cursor.withColumnRenamed("instance", "_c_instance")
            placed = (placed.join(cur, F.col("instance") == F.col("_c_instance"), "left")
                      .filter(F.col("raw_event_time")
                              > F.coalesce("cursor", ts_literal(self.empty_cursor)))
                      .drop("_c_instance", "cursor"))
        else:
            placed = placed.filter(F.col("raw_event_time") > ts_literal(self.empty_cursor))
        return placed.withColumn("run_id", F.col("snap_id"))

    @cached_property
    def events_with_ids(self) -> DataFrame:
        """Ingested events numbered per instance across runs in run order."""
        return assign_row_ids(self.ingested_events, ["instance"],
                              ["run_id", *EVENT_ORDER, *EVENT_TIEBREAK], buckets=event_buckets())

    # --------------------------------------------------------------- counts

    @cached_property
    def counts(self) -> DataFrame:
        """Per instance and run: change and event counts deciding the report sections."""
        s = self.server_changes.groupBy("instance", "run_id").agg(
            F.count(F.lit(1)).alias("server_changes"))
        d = self.database_changes.groupBy("instance", "run_id").agg(
            F.count(F.lit(1)).alias("database_changes"))
        e = self.ingested_events.groupBy("instance", "run_id").agg(
            F.count(F.lit(1)).alias("audit_events"))
        out = (self.runs.join(s, ["instance", "run_id"], "left")
               .join(d, ["instance", "run_id"], "left").join(e, ["instance", "run_id"], "left"))
        return out.select("instance", "run_id", "snap_id", "as_of", "comparable",
                          *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                            for c in ("server_changes", "database_changes", "audit_events")])

    # --------------------------------------------------------------- report

    @cached_property
    def top_events(self) -> DataFrame:
        """The ten newest events of every run, rank 1 = newest (top-k per run)."""
        newest = Window.partitionBy("instance", "run_id").orderBy(
            *[F.col(c).desc() for c in ("event_time", "file_name", "audit_file_offset",
                                        "action_name", *EVENT_TIEBREAK)])
        return (self.ingested_events.withColumn("rank", F.row_number().over(newest))
                .filter(F.col("rank") <= TOP_EVENTS)
                .withColumn("rank", F.col("rank").cast("int")))

    @cached_property
    def event_summary(self) -> DataFrame:
        """Events per run, session principal (folded) and success flag, ranked largest first."""
        grouped = (self.ingested_events.withColumn("_pkey", fold("session_server_principal_name"))
                   .groupBy("instance", "run_id", "_pkey", "succeeded")
                   .agg(F.min("session_server_principal_name")
                        .alias("session_server_principal_name"),
                        F.count(F.lit(1)).alias("events")))
        order = Window.partitionBy("instance", "run_id").orderBy(
            F.col("events").desc(), F.col("session_server_principal_name").asc_nulls_first(),
            F.col("succeeded").asc_nulls_first())
        return (grouped.withColumn("rank", F.row_number().over(order).cast("int"))
                .drop("_pkey"))

    @cached_property
    def rendered_rows(self) -> DataFrame:
        """Every report row of every run as escaped HTML: instance, run_id, section, rank, html.

        Change rows rank by descending id (newest first), audit rows by recency,
        summary rows by event count.
        """
        server = rep.render_rows(rep.server_change_cells(
            self.server_changes_with_ids, keep=("run_id",)), rep.SERVER_SECTION)
        server = server.select("instance", "run_id", "section", (-F.col("id")).alias("rank"),
                               "html")
        database = rep.render_rows(rep.database_change_cells(
            self.database_changes_with_ids, keep=("run_id",)), rep.DATABASE_SECTION)
        database = database.select("instance", "run_id", "section", (-F.col("id")).alias("rank"),
                                   "html")
        events = rep.render_rows(rep.audit_entry_cells(
            self.top_events_with_ids, keep=("run_id", "rank", "id")), rep.EVENTS_SECTION)
        events = events.select("instance", "run_id", "section", F.col("rank").cast("bigint"),
                               "html")
        summary = self.event_summary.select(
            "instance", "run_id", F.col("rank").cast("bigint").alias("rank"),
            F.coalesce("session_server_principal_name", F.lit("n/a")).alias("session_principal"),
            F.when(F.col("succeeded"), "1").otherwise("0").alias("succeeded"),
            F.col("events").cast("string").alias("events"))
        summary = rep.render_rows(summary, rep.SUMMARY_SECTION).select(
            "instance", "run_id", "section", "rank", "html")
        return server.unionByName(database).unionByName(events).unionByName(summary)

    @cached_property
    def reports(self) -> DataFrame:
        """The HTML digest of every run with at least one section."""
        return rep.render_report(self.rendered_rows, self.counts)

    @cached_property
    def top_events_with_ids(self) -> DataFrame:
        """Top events per run with their per-instance event ids."""
        newest = Window.partitionBy("instance", "run_id").orderBy(F.col("id").desc())
        return (self.events_with_ids.withColumn("rank", F.row_number().over(newest))
                .filter(F.col("rank") <= TOP_EVENTS)
                .withColumn("rank", F.col("rank").cast("int")))

    def outbox(self) -> DataFrame:
        return rep.report_outbox(self.reports, self.counts, self.t.instances)

    # ------------------------------------------------------ stored snapshots

    def server_grants_with_ids(self) -> DataFrame:
        snap = self.server_snapshots.withColumn("run_id", F.col("snap_id"))
        return assign_row_ids(snap, ["instance"], ["run_id", *SERVER_GRANT_ORDER])

    def database_grants_with_ids(self) -> DataFrame:
        snap = self.database_snapshots.withColumn("run_id", F.col("snap_id"))
        return assign_row_ids(snap, ["instance"], ["run_id", *DATABASE_GRANT_ORDER])

    def audit_history_rows(self) -> DataFrame:
        return self.events_with_ids.select("id", "run_id", "snap_id", *AUDIT_HISTORY_COLUMNS)
