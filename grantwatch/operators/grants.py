"""Who holds which permission: grant rows and snapshots at server and database level.

Server level: role memberships (member beside the role) and explicit server
permissions. Database level: role memberships and DATABASE-class permissions
of every database. A snapshot is the distinct union of both kinds per capture,
where names compare ignoring letter case and trailing spaces and the
binary-smallest spelling of equal names is kept.

Permission state and securable are not read: a DENY is listed as held, and a
permission on several endpoints or objects is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwatch.functions.text import fold, like
from grantwatch.operators.captures import join_catalogs, of_captures, stamp
from grantwatch.schemas import (DATABASE_GRANT_COLUMNS, DATABASE_TEXT_COLUMNS,
                                SERVER_GRANT_COLUMNS, SERVER_TEXT_COLUMNS)

MISSING_NAME = "N/A"  # stored in place of a missing login, database or permission name


def login_directory(logins: DataFrame) -> DataFrame:
    """Distinct (instance, sid, login_name); exact repeated export rows collapse."""
    return logins.select(F.col("instance").alias("_lg_instance"), F.col("sid").alias("_lg_sid"),
                         "login_name").distinct()


def resolve_logins(df: DataFrame, logins: DataFrame, sid_col: str = "sid",
                   instance_col: str = "instance") -> DataFrame:
    """Add ``login_name`` for each row's security identifier; NULL when unknown.

    The directory grows with the instances, so it is shuffled and never collected for a broadcast.
    """
    directory = login_directory(logins).hint("merge")
    cond = [F.col(instance_col) == F.col("_lg_instance"), F.col(sid_col) == F.col("_lg_sid")]
    return df.join(directory, cond, "left").drop("_lg_instance", "_lg_sid")


def fold_distinct(df: DataFrame, text_cols, other_cols) -> DataFrame:
    """Distinct rows where text compares folded; each text column keeps its smallest spelling."""
    keys = [F.col(c) for c in other_cols] + [fold(c).alias(f"_k_{c}") for c in text_cols]
    out = df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in text_cols])
    return out.drop(*[f"_k_{c}" for c in text_cols])


# ---------------------------------------------------------------- server level

def _server_role_rows(principals: DataFrame, members: DataFrame, logins: DataFrame) -> DataFrame:
    role = principals.select("instance", "captured_at",
                             F.col("principal_id").alias("role_principal_id"),
                             F.col("name").alias("_role_name"),
                             F.col("type_desc").alias("_role_type"),
                             F.col("is_disabled").alias("_role_disabled"))
    member = principals.select("instance", "captured_at",
                               F.col("principal_id").alias("member_principal_id"),
                               F.col("sid").alias("_member_sid"),
                               F.col("name").alias("principal_name"),
                               F.col("type_desc").alias("login_type"),
                               "create_date", "modify_date")
    rows = members.select("instance", "captured_at", "role_principal_id", "member_principal_id")
    rows = join_catalogs(rows, role, ["instance", "captured_at", "role_principal_id"])
    rows = join_catalogs(rows, member, ["instance", "captured_at", "member_principal_id"])
    rows = resolve_logins(rows, logins, "_member_sid")
    return rows.select("instance", "captured_at", "login_name", "login_type",
                       F.col("_role_disabled").alias("is_disabled"),
                       F.col("_role_name").alias("permission_name"),
                       F.col("_role_type").alias("permission_type"),
                       "create_date", "modify_date", "principal_name")


def _server_direct_rows(principals: DataFrame, permissions: DataFrame,
                        logins: DataFrame) -> DataFrame:
    grantee = principals.select("instance", "captured_at",
                                F.col("principal_id").alias("grantee_principal_id"),
                                F.col("sid").alias("_grantee_sid"),
                                F.col("name").alias("principal_name"),
                                F.col("type_desc").alias("login_type"),
                                "is_disabled", "create_date", "modify_date")
    rows = permissions.select("instance", "captured_at", "grantee_principal_id",
                              "permission_name", F.col("class_desc").alias("permission_type"))
    rows = join_catalogs(rows, grantee, ["instance", "captured_at", "grantee_principal_id"])
    rows = resolve_logins(rows, logins, "_grantee_sid")
    return rows.select("instance", "captured_at", *SERVER_GRANT_COLUMNS, "principal_name")


def server_role_grants(principals, members, logins, captures) -> DataFrame:
    """One row per membership edge whose role and member exist; the flag is the role's."""
    rows = stamp(_server_role_rows(principals, members, logins), captures)
    return rows.select("instance", "snap_id", *SERVER_GRANT_COLUMNS)


def server_direct_grants(principals, permissions, logins, captures) -> DataFrame:
    """Distinct explicit server permissions attributed to the grantee; grantor and state ignored."""
    rows = stamp(_server_direct_rows(principals, permissions, logins), captures)
    return rows.select("instance", "snap_id", *SERVER_GRANT_COLUMNS).distinct()


def server_grant_rows(principals, members, permissions, logins) -> DataFrame:
    """Role and direct rows of every capture, still carrying the principal's own name."""
    return (_server_role_rows(principals, members, logins)
            .unionByName(_server_direct_rows(principals, permissions, logins)))


def filter_server_scope(rows: DataFrame, login: str = "%") -> DataFrame:
    """Keep rows whose principal name (not the resolved login) matches a LIKE pattern."""
    if login == "%":
        return rows.filter(F.col("principal_name").isNotNull())
    return rows.filter(like("principal_name", login))


def server_snapshot(principals, members, permissions, logins, captures,
                    login: str = "%") -> DataFrame:
    """Server snapshot of every capture: instance, snap_id, snap_ts and the grant columns."""
    principals, members, permissions = (of_captures(df, captures) for df in (principals, members, permissions))
    rows = filter_server_scope(server_grant_rows(principals, members, permissions, logins), login)
    rows = fold_distinct(rows.drop("principal_name"), SERVER_TEXT_COLUMNS,
                         ["instance", "captured_at", "is_disabled", "create_date", "modify_date"])
    return stamp(rows, captures).select("instance", "snap_id", "snap_ts", *SERVER_GRANT_COLUMNS)


# -------------------------------------------------------------- database level

def _database_role_rows(principals, members, logins) -> DataFrame:
    keys = ["instance", "captured_at", "database_name"]
    member = principals.select(*keys, F.col("principal_id").alias("member_principal_id"),
                               F.col("name").alias("principal_name"),
                               F.col("sid").alias("_member_sid"))
    role = principals.select(*keys, F.col("principal_id").alias("role_principal_id"),
                             F.col("name").alias("permission_name"),
                             F.col("type_desc").alias("permission_type"))
    rows = members.select(*keys, "role_principal_id", "member_principal_id")
    rows = join_catalogs(rows, member, keys + ["member_principal_id"], "left")
    rows = join_catalogs(rows, role, keys + ["role_principal_id"], "left")
    rows = resolve_logins(rows, logins, "_member_sid")
    return rows.select(*keys, *DATABASE_GRANT_COLUMNS)


def _database_direct_rows(principals, permissions, logins) -> DataFrame:
    keys = ["instance", "captured_at", "database_name"]
    grantee = principals.select(*keys, F.col("principal_id").alias("grantee_principal_id"),
                                F.col("name").alias("principal_name"),
                                F.col("sid").alias("_grantee_sid"))
    rows = (permissions.filter(F.col("class_desc") == "DATABASE")
            .select(*keys, "grantee_principal_id", "permission_name",
                    F.col("class_desc").alias("permission_type")))
    rows = join_catalogs(rows, grantee, keys + ["grantee_principal_id"], "left")
    rows = resolve_logins(rows, logins, "_grantee_sid")
    return rows.select(*keys, *DATABASE_GRANT_COLUMNS)


def database_role_grants(principals, members, logins, captures) -> DataFrame:
    """Distinct membership rows per database; a missing member or role leaves NULLs."""
    rows = stamp(_database_role_rows(principals, members, logins), captures)
    return rows.select("instance", "snap_id", *DATABASE_GRANT_COLUMNS).distinct()


def database_direct_grants(principals, permissions, logins, captures) -> DataFrame:
    """Distinct DATABASE-class permission rows per database with grantee and login."""
    rows = stamp(_database_direct_rows(principals, permissions, logins), captures)
    return rows.select("instance", "snap_id", *DATABASE_GRANT_COLUMNS).distinct()


def database_grant_rows(principals, members, permissions, logins, captures,
                        distinct: bool = True) -> DataFrame:
    """Union of role rows and direct rows (each distinct unless ``distinct`` is off), unfilled.

    The snapshot turns ``distinct`` off: its own case-folded distinct subsumes
    the exact one, which would cost two more shuffles of the database catalogs.
    """
    if distinct:
        return (database_role_grants(principals, members, logins, captures)
                .unionByName(database_direct_grants(principals, permissions, logins, captures)))
    cols = ["instance", "snap_id", *DATABASE_GRANT_COLUMNS]
    role = stamp(_database_role_rows(principals, members, logins), captures).select(*cols)
    direct = stamp(_database_direct_rows(principals, permissions, logins), captures).select(*cols)
    return role.unionByName(direct)


def fill_missing(df: DataFrame, cols=("login_name", "database_name", "permission_name"),
                 token: str = MISSING_NAME) -> DataFrame:
    """Replace NULLs in the given name columns with the stored token."""
    return df.fillna(token, subset=list(cols))


def filter_database_scope(rows: DataFrame, login: str = "%", database: str = "%",
                          escape: str | None = None) -> DataFrame:
    """Keep rows whose login OR principal matches ``login`` and whose database matches."""
    who = (like(F.coalesce(F.col("login_name"), F.lit("")), login, escape)
           | like(F.coalesce(F.col("principal_name"), F.lit("")), login, escape))
    return rows.filter(who & like("database_name", database, escape))


def finish_database_snapshot(rows: DataFrame, drop_missing: bool = True) -> DataFrame:
    """Fill missing names, drop rows without principal or type, and fold-distinct."""
    rows = fill_missing(rows)
    if drop_missing:
        rows = rows.filter(F.col("principal_name").isNotNull()
                           & F.col("permission_type").isNotNull())
    return fold_distinct(rows, DATABASE_TEXT_COLUMNS, ["instance", "snap_id"])


def database_snapshot(principals, members, permissions, logins, captures, login: str = "%",
                      database: str = "%", escape: str | None = None,
                      drop_missing: bool = True) -> DataFrame:
    """Database snapshot of every capture: instance, snap_id, snap_ts and the grant columns.

    ``drop_missing`` leaves out rows without principal or type, which cannot be stored.
    """
    principals, members, permissions = (of_captures(df, captures) for df in (principals, members, permissions))
    rows = database_grant_rows(principals, members, permissions, logins, captures,
                               distinct=False)
    if login != "%" or database != "%":
        rows = filter_database_scope(rows, login, database, escape)
    snap = finish_database_snapshot(rows, drop_missing)
    ts = captures.select("instance", "snap_id", "snap_ts")
    return snap.join(ts, ["instance", "snap_id"]).select(
        "instance", "snap_id", "snap_ts", *DATABASE_GRANT_COLUMNS)
