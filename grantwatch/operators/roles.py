"""Transitive role membership and the permissions it confers.

The closure is computed breadth-first with joins: each round extends the
newest paths by one membership edge and keeps only pairs not reached before,
so every pair appears once with its shortest depth, and cycles end the walk.
The number of rounds is the longest shortest chain; each round's result is
checkpointed into the shared checkpoint folder to cut the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwatch.session import checkpoint_root

SCOPE = ("instance", "captured_at", "database_name")
ROLE_TYPES = ("DATABASE_ROLE", "APPLICATION_ROLE")


def role_closure(members: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Every (member, role) pair reachable by one or more edges, with the shortest depth.

    ``start`` (scope and ``member_principal_id``) restricts the members that are followed.
    Chains may have any length: each round must reach new pairs, so the walk ends.
    """
    checkpoint_root(members.sparkSession)
    edges = members.select(*SCOPE, "member_principal_id",
                           "role_principal_id").distinct().checkpoint()
    pair = [*SCOPE, "member_principal_id", "role_principal_id"]
    fresh = edges if start is None else edges.join(start, [*SCOPE, "member_principal_id"],
                                                   "left_semi")
    reached, depth = fresh.withColumn("depth", F.lit(1)), 1
    while True:
        depth += 1
        step = (fresh.select(*SCOPE, "member_principal_id",
                             F.col("role_principal_id").alias("_via"))
                .join(edges.withColumnRenamed("member_principal_id", "_via"), [*SCOPE, "_via"])
                .select(*pair).distinct())
        fresh = step.join(reached, pair, "left_anti").checkpoint()
        if fresh.isEmpty():
            return reached
        reached = reached.unionByName(fresh.withColumn("depth", F.lit(depth)))


def reached_permissions(principals: DataFrame, members: DataFrame, permissions: DataFrame) -> DataFrame:
    """Each DATABASE-class permission row that a user reaches: directly (depth 0) or via any role chain.

    Columns: the scope, ``member_principal_id`` and ``user``, ``role_principal_id`` (the grantee),
    ``depth``, ``permission_name`` and ``state_desc``.
    """
    users = principals.filter(~F.col("type_desc").isin(*ROLE_TYPES)).select(
        *SCOPE, F.col("principal_id").alias("member_principal_id"), F.col("name").alias("user"))
    closure = role_closure(members, users)
    reach = (users.select(*SCOPE, "member_principal_id",
                          F.col("member_principal_id").alias("role_principal_id"),
                          F.lit(0).alias("depth"))
             .unionByName(closure))
    perms = (permissions.filter(F.col("class_desc") == "DATABASE")
             .select(*SCOPE, F.col("grantee_principal_id").alias("role_principal_id"),
                     "permission_name", "state_desc"))
    return (reach.join(perms, [*SCOPE, "role_principal_id"])
            .join(users, [*SCOPE, "member_principal_id"]))


def effective_permissions(principals: DataFrame, members: DataFrame,
                          permissions: DataFrame) -> DataFrame:
    """DATABASE-class permissions each user holds directly (depth 0) or via any role chain."""
    names = principals.select(*SCOPE, F.col("principal_id").alias("role_principal_id"),
                              F.col("name").alias("_grantee_name"))
    held = reached_permissions(principals, members, permissions).join(
        names, [*SCOPE, "role_principal_id"], "left")
    best = F.min(F.struct(F.col("depth"), F.col("_grantee_name")))
    return (held.groupBy("instance", "database_name", "user", "permission_name", "state_desc")
            .agg(best.alias("_best"))
            .select("instance", "database_name", "user", "permission_name", "state_desc",
                    F.col("_best.depth").cast("int").alias("min_depth"),
                    F.col("_best._grantee_name").alias("via")))
