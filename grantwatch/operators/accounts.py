"""Reviews of whole accounts: what each login reaches, and where shared accounts differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwatch.functions.text import fold
from grantwatch.operators.findings import latest_capture_rows
from grantwatch.operators.roles import SCOPE, reached_permissions, role_closure

DOMAIN_ACCOUNTS = ("WINDOWS_LOGIN", "WINDOWS_GROUP")
CAPTURE = ["instance", "captured_at"]


def _server_roles(principals: DataFrame, members: DataFrame, logins: DataFrame) -> DataFrame:
    """(instance, principal_id, server_roles): names of all roles reached through memberships."""
    def as_scope(df: DataFrame) -> DataFrame:
        return df.withColumn("database_name", F.lit(""))

    reached = role_closure(as_scope(members), as_scope(logins).withColumnRenamed("principal_id", "member_principal_id"))
    names = principals.select(*CAPTURE, F.col("principal_id").alias("role_principal_id"), F.col("name").alias("_role"))
    return (reached.join(names, [*CAPTURE, "role_principal_id"])
            .groupBy("instance", F.col("member_principal_id").alias("principal_id"))
            .agg(F.array_sort(F.collect_set("_role")).alias("server_roles")))


def login_access_review(server_principals: DataFrame, server_members: DataFrame, database_principals: DataFrame,
                        database_members: DataFrame, database_permissions: DataFrame, events: DataFrame) -> DataFrame:
    """One row per login of each instance's newest capture: what it reaches, and its last activity.

    Database permissions count once per database and name, held directly or through any chain of
    roles. One that any of the login's users also reaches as DENY does not count.
    """
    latest = latest_capture_rows(server_principals).distinct()
    logins = latest.filter(F.col("type_desc") != "SERVER_ROLE")
    current = latest.select(*CAPTURE).distinct()
    members, principals, edges, permissions = (
        df.join(current, CAPTURE, "left_semi")
        for df in (server_members, database_principals, database_members, database_permissions))
    roles = _server_roles(latest, members, logins.select(*CAPTURE, "principal_id"))

    owners = logins.select(*CAPTURE, "sid", F.col("principal_id").alias("_login")).filter("sid is not null")
    users = owners.join(principals, [*CAPTURE, "sid"]).select(
        *SCOPE, "_login", F.col("principal_id").alias("member_principal_id")).distinct()
    databases = users.groupBy("instance", F.col("_login").alias("principal_id")).agg(
        F.count_distinct("database_name").alias("databases"))
    held = (users.join(reached_permissions(principals, edges, permissions), [*SCOPE, "member_principal_id"])
            .groupBy("instance", F.col("_login").alias("principal_id"), "database_name", "permission_name")
            .agg(F.max(F.col("state_desc") == "DENY").alias("denied")).filter("not denied")
            .groupBy("instance", "principal_id").agg(F.count("*").alias("database_permissions")))
    activity = events.groupBy(F.col("server_instance_name").alias("instance"),
                              fold("session_server_principal_name").alias("_name")).agg(
        F.max("event_time").alias("last_active"))

    key = ["instance", "principal_id"]
    return (logins.join(roles, key, "left").join(databases, key, "left").join(held, key, "left")
            .withColumn("_name", fold("name")).join(activity, ["instance", "_name"], "left")
            .select(*key, "name", "type_desc", "is_disabled",
                    F.coalesce("server_roles", F.array().cast("array<string>")).alias("server_roles"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("databases", "database_permissions")], "last_active"))


def shared_account_drift(principals: DataFrame, members: DataFrame, permissions: DataFrame) -> DataFrame:
    """Server roles and permissions that a domain account holds on some of its instances only.

    Accounts are known by their sid. Each right that differs gives a row for every instance where
    the account exists, so the rows also tell where it is missing.
    """
    latest = latest_capture_rows(principals).distinct()
    accounts = latest.filter(F.col("type_desc").isin(*DOMAIN_ACCOUNTS) & F.col("sid").isNotNull()).select(
        *CAPTURE, "sid", "principal_id")
    present = accounts.select("sid", "instance").distinct()
    shared = present.groupBy("sid").agg(F.count("*").alias("present_on")).filter("present_on > 1")

    roles = latest.select(*CAPTURE, F.col("principal_id").alias("role_principal_id"),
                          F.col("name").alias("permission_name"), F.col("type_desc").alias("permission_type"))
    by_role = (accounts.withColumnRenamed("principal_id", "member_principal_id")
               .join(members, [*CAPTURE, "member_principal_id"]).join(roles, [*CAPTURE, "role_principal_id"]))
    direct = (accounts.withColumnRenamed("principal_id", "grantee_principal_id")
              .join(permissions.withColumnRenamed("class_desc", "permission_type"), [*CAPTURE, "grantee_principal_id"]))
    columns = ["sid", "instance", "permission_name", "permission_type"]
    right = [fold("permission_name").alias("_name"), fold("permission_type").alias("_type")]
    rights = by_role.select(*columns).unionByName(direct.select(*columns)).groupBy("sid", "instance", *right).agg(
        F.min("permission_name").alias("permission_name"), F.min("permission_type").alias("permission_type"))
    spellings = rights.groupBy("_name", "_type").agg(F.min("permission_name").alias("permission_name"),
                                                     F.min("permission_type").alias("permission_type"))

    differing = (rights.groupBy("sid", "_name", "_type").agg(F.count("*").alias("held_on"))
                 .join(shared, "sid").filter("held_on < present_on"))
    holders = rights.select("sid", "_name", "_type", "instance", F.lit(True).alias("held"))
    return (differing.join(present, "sid").join(holders, ["sid", "_name", "_type", "instance"], "left")
            .join(spellings, ["_name", "_type"])
            .select("sid", "permission_name", "permission_type", "instance",
                    F.coalesce("held", F.lit(False)).alias("held"), "held_on", "present_on"))
