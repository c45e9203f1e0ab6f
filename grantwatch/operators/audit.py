"""Audit-log ingestion: decode codes, drop noise and allow-listed statements, shift time.

The action and class dictionaries and the allow-list are small tables shared
by the fleet. They carry no broadcast hint: the planner broadcasts each one
while its size stays under the session's broadcast limit (see
``grantwatch.session``), so the event log is only scanned, filtered and
equi-joined against them; an allow-list that outgrew the limit would be
shuffle-joined instead of being shipped to every task.

Kept events follow the stored history's rules:

* decode: action name from the distinct (action id, name) pairs (a code with
  two names yields two rows; an unknown code yields NULL), class description
  from the class dictionary; codes compare ignoring case and trailing spaces;
* noise: only user sessions (id above 50), first fragments, and a known action
  other than impersonation;
* allow-list: an event is dropped when its principal has allow-list entries and
  its statement is NULL, an entry's statement is NULL, or its statement without
  CR/LF equals an entry trimmed of outer spaces (case and trailing spaces
  ignored); a NULL principal is never suppressed;
* time: event_time moves to local time, two hours ahead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantwatch.functions.text import fold, strip_line_breaks, trim_spaces
from grantwatch.functions.time import EMPTY_HISTORY_CURSOR, to_local, to_source, ts_literal
from grantwatch.schemas import AUDIT_HISTORY_COLUMNS, AUDIT_NAME_COLUMNS

SYSTEM_SESSION_MAX = 50  # session ids 1-50 belong to the server itself
SKIPPED_ACTIONS = ("IMPERSONATE",)  # action names never stored

DECODED_COLUMNS = ("instance", "event_time", "action_name", "succeeded", "is_column_permission",
                   "session_id", "class_type_desc", *AUDIT_NAME_COLUMNS, "statement",
                   "additional_information", "sequence_number", "file_name", "audit_file_offset")


def action_dictionary(actions: DataFrame) -> DataFrame:
    """Distinct (action_id, name) pairs; repeated dictionary rows collapse."""
    return actions.select("action_id", "name").distinct()


def decode_audit_events(events: DataFrame, actions: DataFrame, classes: DataFrame,
                        extra=()) -> DataFrame:
    """Replace action and class codes with labels; keeps every event (and code repeats).

    ``extra`` names further source columns to carry along (such as the action code).
    """
    acts = action_dictionary(actions).select(
        fold("action_id").alias("_a_key"), F.col("name").alias("action_name"))
    cls = classes.select(fold("class_type").alias("_c_key"), "class_type_desc")
    out = (events.withColumn("_a", fold("action_id")).withColumn("_c", fold("class_type"))
           .join(acts, F.col("_a") == F.col("_a_key"), "left")
           .join(cls, F.col("_c") == F.col("_c_key"), "left"))
    return out.select(F.col("server_instance_name").alias("instance"),
                      *[c for c in DECODED_COLUMNS if c != "instance"], *extra)


def filter_audit_noise(decoded: DataFrame, min_session: int = SYSTEM_SESSION_MAX,
                       skip=SKIPPED_ACTIONS) -> DataFrame:
    """Keep user sessions, first fragments, and known actions that are not skipped."""
    return decoded.filter(
        (F.col("session_id") > min_session) & (F.col("sequence_number") == 1)
        & F.col("action_name").isNotNull()
        & ~fold("action_name").isin([s.lower().rstrip(" ") for s in skip]))


def allow_list(exceptions: DataFrame) -> DataFrame:
    """Per folded principal: whether an entry has no statement, and the folded match texts."""
    return (exceptions.filter(F.col("session_server_principal_name").isNotNull())
            .groupBy(fold("session_server_principal_name").alias("_x_key"))
            .agg(F.max(F.col("statement").isNull()).alias("_x_any_null"),
                 F.collect_set(fold(trim_spaces("statement"))).alias("_x_texts")))


def suppress_exceptions(events: DataFrame, exceptions: DataFrame,
                        principal_col: str = "session_server_principal_name",
                        statement_col: str = "statement") -> DataFrame:
    """Drop allow-listed events with NOT IN semantics (see the module notes)."""
    joined = (events.withColumn("_x_principal", fold(principal_col))
              .join(allow_list(exceptions),
                    F.col("_x_principal") == F.col("_x_key"), "left"))
    stmt = F.col(statement_col)
    listed = F.array_contains(F.col("_x_texts"), fold(strip_line_breaks(stmt)))
    drop = F.col("_x_key").isNotNull() & (stmt.isNull() | F.col("_x_any_null") | listed)
    return joined.filter(~drop).drop("_x_principal", "_x_key", "_x_any_null", "_x_texts")


def normalize_statements(events: DataFrame, exceptions: DataFrame) -> DataFrame:
    """The allow-list match text of every event and every allow-list entry."""
    ev = events.select(F.lit("event").alias("side"), F.lit(None).cast("bigint").alias("exception_id"),
                       "file_name", "audit_file_offset",
                       strip_line_breaks("statement").alias("match_text"))
    ex = exceptions.select(F.lit("exception").alias("side"), "exception_id",
                           F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("bigint").alias("audit_file_offset"),
                           trim_spaces("statement").alias("match_text"))
    return ev.unionByName(ex)


def shift_event_time(events: DataFrame) -> DataFrame:
    return events.select("file_name", "audit_file_offset", "event_time",
                         to_local("event_time").alias("local_time"))


def kept_events(events: DataFrame, actions: DataFrame, classes: DataFrame,
                exceptions: DataFrame) -> DataFrame:
    """Events as stored in the audit history, plus source columns used for ordering.

    Output: the history columns (event_time in local time) and raw_event_time,
    file_name, audit_file_offset, action_id.
    """
    decoded = filter_audit_noise(decode_audit_events(events, actions, classes,
                                                     extra=("action_id",)))
    kept = suppress_exceptions(decoded, exceptions)
    return kept.select(*[to_local("event_time").alias("event_time") if c == "event_time" else c
                         for c in AUDIT_HISTORY_COLUMNS],
                       F.col("event_time").alias("raw_event_time"), "file_name",
                       "audit_file_offset", "action_id")


def history_cursor(history: DataFrame) -> DataFrame:
    """Per instance with stored history: latest stored time shifted back to source time."""
    return history.groupBy("instance").agg(to_source(F.max("event_time")).alias("cursor"))


def audit_high_water_mark(history: DataFrame, instances: DataFrame,
                          empty: dt.datetime = EMPTY_HISTORY_CURSOR) -> DataFrame:
    """One cursor per listed instance; instances without history get the fixed early cursor."""
    return (instances.select("instance").join(history_cursor(history), "instance", "left")
            .select("instance", F.coalesce("cursor", ts_literal(empty)).alias("cursor")))


def ingest_audit_increment(events: DataFrame, history: DataFrame, actions: DataFrame,
                           classes: DataFrame, exceptions: DataFrame,
                           empty: dt.datetime = EMPTY_HISTORY_CURSOR) -> DataFrame:
    """Kept events strictly after their instance's cursor; rerunning after storing adds nothing."""
    cursors = history_cursor(history).withColumnRenamed("instance", "_cur_instance")
    fresh = (events.join(cursors, F.col("server_instance_name") == F.col("_cur_instance"), "left")
             .filter(F.col("event_time") > F.coalesce(F.col("cursor"), ts_literal(empty)))
             .drop("_cur_instance", "cursor"))
    return kept_events(fresh, actions, classes, exceptions)


def late_audit_events(events: DataFrame) -> DataFrame:
    """Records written after a newer record of the same instance (in file, offset order).

    Rollover files are bounded in size, so the in-file running maximum is a
    window per file; the maximum over earlier files comes from a per-file
    aggregate (one row per file) with a window per instance. Exact repeats of
    a record share its file and time, so they are collapsed only among the
    (few) late rows instead of shuffling the whole log for a distinct first.
    """
    records = events.select(F.col("server_instance_name").alias("instance"), "file_name",
                            "audit_file_offset", "event_time")
    in_file = Window.partitionBy("instance", "file_name").orderBy("audit_file_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_file = records.groupBy("instance", "file_name").agg(F.max("event_time").alias("_file_max"))
    earlier = Window.partitionBy("instance").orderBy("file_name") \
        .rowsBetween(Window.unboundedPreceding, -1)
    file_prefix = per_file.select("instance", "file_name",
                                  F.max("_file_max").over(earlier).alias("_before_file"))
    out = (records.withColumn("_in_file", F.max("event_time").over(in_file))
           .join(file_prefix, ["instance", "file_name"], "left")
           .withColumn("newest_before", F.greatest("_in_file", "_before_file")))
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("newest_before")) / F.lit(1e6)
    return (out.filter(F.col("event_time") < F.col("newest_before"))
            .select("instance", "file_name", "audit_file_offset", "event_time", "newest_before",
                    lag.cast("double").alias("lag_seconds"))
            .distinct())


RECORD_KEYS = ("server_instance_name", "event_time", "session_id", "transaction_id", "action_id")


def long_statement_fragments(events: DataFrame) -> DataFrame:
    """Reassemble statements split into fragments; one row per split record.

    Split records are rare (statements over 4000 characters), so their keys
    are found first from the later fragments, and only their rows are
    de-duplicated and grouped; the bulk of the log is never shuffled.
    """
    split = events.filter(F.col("sequence_number") > 1).select(*RECORD_KEYS).distinct()
    cond = [events[k].eqNullSafe(split[k]) for k in RECORD_KEYS]
    parts = (events.join(split, cond, "left_semi")
             .select(*RECORD_KEYS, "sequence_number", "statement").distinct())
    grouped = parts.groupBy(*RECORD_KEYS).agg(
        F.countDistinct("sequence_number").cast("int").alias("fragments"),
        F.array_sort(F.collect_list(F.struct("sequence_number",
                                             F.coalesce("statement", F.lit("")).alias("s"))))
        .alias("_parts"))
    statement = F.array_join(F.transform("_parts", lambda p: p["s"]), "")
    return grouped.select(F.col("server_instance_name").alias("instance"), "event_time",
                          "session_id", "transaction_id", "action_id", "fragments",
                          statement.alias("statement"),
                          F.length(statement).cast("int").alias("length"))


def duplicate_audit_rows(events: DataFrame) -> DataFrame:
    """Records (file, offset) read more than once, with how many copies."""
    return (events.groupBy("file_name", "audit_file_offset")
            .agg(F.min("server_instance_name").alias("instance"),
                 F.min("event_time").alias("event_time"),
                 F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def principal_groups(df: DataFrame, col: str = "session_server_principal_name") -> DataFrame:
    """Add ``_pkey``: the principal folded for grouping (NULL stays its own group)."""
    return df.withColumn("_pkey", fold(col))


def failed_event_summary(decoded: DataFrame) -> DataFrame:
    """Failed actions per instance, action and principal over the whole log."""
    failed = principal_groups(decoded.filter(F.col("succeeded") == F.lit(False)))
    return (failed.groupBy("instance", "action_name", "_pkey")
            .agg(F.min("session_server_principal_name").alias("principal"),
                 F.count(F.lit(1)).alias("failures"),
                 F.min("event_time").alias("first_failure"),
                 F.max("event_time").alias("last_failure"))
            .select("instance", "action_name", "principal", "failures", "first_failure",
                    "last_failure"))


def active_principals_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct session principals per instance and day (HyperLogLog++)."""
    return (events.groupBy(F.col("server_instance_name").alias("instance"),
                           F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("session_server_principal_name", rsd)
                 .cast("double").alias("estimate")))


def top_principals(events: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Session principals holding at least ``min_share`` of their instance's rows.

    Counts are map-side combined per (instance, principal), so a principal
    holding a third of all rows costs no more than any other; the per-instance
    totals are a second small aggregate.
    """
    per = (events.groupBy(F.col("server_instance_name").alias("instance"),
                          F.col("session_server_principal_name").alias("principal"))
           .agg(F.count(F.lit(1)).alias("_n")))
    totals = per.groupBy("instance").agg(F.sum("_n").alias("_total"))
    return (per.filter(F.col("principal").isNotNull()).join(totals, "instance")
            .filter(F.col("_n") >= F.lit(min_share) * F.col("_total"))
            .select("instance", "principal", F.col("_n").cast("double").alias("est_events"),
                    (F.col("_n") / F.col("_total")).cast("double").alias("share")))
