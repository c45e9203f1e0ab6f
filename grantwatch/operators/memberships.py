"""Role memberships in captures and in the audit log: who changed them, and which came and went.

Captures show the memberships of one moment, audit records each change. Matched up, they name
the actor of a change; the records alone show memberships that lived between two captures.
Names compare ignoring letter case and trailing spaces. A server role has no database name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantwatch.functions.text import fold
from grantwatch.operators.audit import action_dictionary
from grantwatch.operators.captures import capture_pairs, join_catalogs, place_in_captures, stamp
from grantwatch.operators.diff import snapshot_changes

ADD, DROP = "ADD MEMBER", "DROP MEMBER"
MEMBERSHIP = ("database_name", "role", "member")
RECORD = ("file_name", "audit_file_offset")


def _named_edges(principals: DataFrame, members: DataFrame, scope: list[str]) -> DataFrame:
    """Membership edges as names; edges without a role or member are left out."""
    def named(who: str) -> DataFrame:
        return principals.select(*scope, F.col("principal_id").alias(f"{who}_principal_id"), F.col("name").alias(who))

    edges = join_catalogs(members, named("role"), [*scope, "role_principal_id"])
    return join_catalogs(edges, named("member"), [*scope, "member_principal_id"]).select(*scope, "role", "member")


def capture_memberships(server_principals: DataFrame, server_members: DataFrame, database_principals: DataFrame,
                        database_members: DataFrame, captures: DataFrame) -> DataFrame:
    """Distinct (database_name, role, member) of every capture, in the smallest spelling of equal names."""
    scope = ["instance", "captured_at"]
    server = _named_edges(server_principals, server_members, scope).withColumn(
        "database_name", F.lit(None).cast("string"))
    rows = server.unionByName(_named_edges(database_principals, database_members, [*scope, "database_name"]))
    keys = [fold(c).alias(f"_{c}") for c in MEMBERSHIP]
    rows = rows.groupBy(*scope, *keys).agg(*[F.min(c).alias(c) for c in MEMBERSHIP])
    return stamp(rows, captures).select("instance", "snap_id", "snap_ts", *MEMBERSHIP)


def membership_records(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Each successful record of an added or dropped member once, whatever its session.

    Columns: instance, change, database_name, role, member, event_time, actor and the record's
    file and offset. Records without role or member are left out.
    """
    changes = (action_dictionary(actions).withColumn("change", F.upper(F.rtrim("name")))
               .filter(F.col("change").isin(ADD, DROP)).select(fold("action_id").alias("_action"), "change").distinct())
    member = F.when(F.col("database_name").isNull(), F.col("target_server_principal_name")).otherwise(
        F.col("database_principal_name"))
    return (events.filter(F.col("succeeded") & (F.col("sequence_number") == 1))
            .withColumn("_action", fold("action_id")).join(changes, "_action")
            .select(F.col("server_instance_name").alias("instance"), "change", "database_name",
                    F.col("object_name").alias("role"), member.alias("member"), "event_time",
                    F.col("session_server_principal_name").alias("actor"), *RECORD)
            .filter(F.col("role").isNotNull() & F.col("member").isNotNull())
            .dropDuplicates(["change", *RECORD]))


def _same_names(a: str, b: str) -> Column:
    same = F.col(f"{a}.instance") == F.col(f"{b}.instance")
    for name in MEMBERSHIP:
        same &= fold(f"{a}.{name}").eqNullSafe(fold(f"{b}.{name}"))
    return same


def role_change_actors(memberships: DataFrame, records: DataFrame, captures: DataFrame) -> DataFrame:
    """Who made each membership change that shows between an instance's consecutive captures.

    A change belongs to the records of its kind and names after the older capture, up to the
    newer one. ``actor`` and ``changed_at`` are those of the newest; without any they are NULL.
    """
    changes = snapshot_changes(memberships, capture_pairs(captures), MEMBERSHIP, MEMBERSHIP, null_safe=True).select(
        "instance", "run_id", *MEMBERSHIP,
        F.when(F.col("permission_change") == "GRANT", ADD).otherwise(DROP).alias("change"))
    placed = place_in_captures(records, captures, "instance", "event_time").filter("snap_id is not null")
    newest = F.max(F.struct("event_time", *RECORD, "actor"))
    found = placed.groupBy("instance", "snap_id", "change", *[fold(c).alias(c) for c in MEMBERSHIP]).agg(
        F.count("*").alias("events"), newest.alias("newest"))
    matched = changes.alias("c").join(found.alias("e"), _same_names("c", "e")
                                      & (F.col("run_id") == F.col("snap_id")) & (F.col("c.change") == F.col("e.change")),
                                      "left")
    return matched.select("c.instance", "run_id", *[f"c.{name}" for name in MEMBERSHIP], "c.change",
                          F.coalesce("events", F.lit(0)).alias("events"), F.col("newest.actor").alias("actor"),
                          F.col("newest.event_time").alias("changed_at"))


def membership_spans(records: DataFrame) -> DataFrame:
    """From each record that adds a member to the next one that drops it, spelled as when added.

    Further additions of a member, and removals of none, change nothing. A membership that is
    not dropped gives no span.
    """
    order = Window.partitionBy("instance", *[fold(c) for c in MEMBERSHIP]).orderBy("event_time", *RECORD)
    turns = (records.withColumn("_before", F.coalesce(F.lag("change").over(order), F.lit(DROP)))
             .filter(F.col("change") != F.col("_before")))
    return (turns.withColumn("_next", F.lead(F.struct("event_time", "actor")).over(order))
            .filter((F.col("change") == ADD) & F.col("_next").isNotNull())
            .select("instance", *MEMBERSHIP, F.col("event_time").alias("added_at"),
                    F.col("_next.event_time").alias("dropped_at"), F.col("actor").alias("added_by"),
                    F.col("_next.actor").alias("dropped_by")))


def short_lived_memberships(records: DataFrame, events: DataFrame, server_principals: DataFrame) -> DataFrame:
    """Spans in which no capture of the instance was taken, with the member's own records meanwhile.

    Records are looked up by instance, member and day, so a busy account's log is not paired
    with all of its spans.
    """
    captures = server_principals.select(F.col("instance").alias("_instance"), "captured_at").distinct()
    spans = membership_spans(records)
    unseen = spans.join(captures, (F.col("instance") == F.col("_instance"))
                        & F.col("captured_at").between(F.col("added_at"), F.col("dropped_at")), "left_anti")
    days = F.explode(F.sequence(F.to_date("added_at"), F.to_date("dropped_at")))
    lookup = unseen.withColumn("_member", fold("member")).withColumn("_day", days)
    own = events.filter(F.col("sequence_number") == 1).select(
        F.col("server_instance_name").alias("_instance"), fold("session_server_principal_name").alias("_actor"),
        F.to_date("event_time").alias("_on"), "event_time", *RECORD)
    active = lookup.join(own, (F.col("instance") == F.col("_instance")) & (F.col("_member") == F.col("_actor"))
                         & (F.col("_day") == F.col("_on"))
                         & F.col("event_time").between(F.col("added_at"), F.col("dropped_at")), "left")
    return active.groupBy(*spans.columns).agg(F.count_distinct(*RECORD).alias("events_during"))
