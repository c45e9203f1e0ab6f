"""Stored runs when instances join late, captures arrive alone, or a run is committed again."""

from pyspark.sql import functions as F

from grantwatch import jobs
from grantwatch.operators.roles import role_closure
from grantwatch.plans.store import HISTORY_TABLES, LEDGER, HistoryStore
from grantwatch.session import scratch_path
from grantwatch.sources.tables import Tables
from tests.compare import diff_multisets, rows_of_spark

CATALOGS = ("server_principals", "server_role_members", "server_permissions",
            "database_principals", "database_role_members", "database_permissions")


def extracts(spark, folder, instances, first=1, last=99):
    """The extracts of some instances, with only their captures ``first`` to ``last``."""
    full = Tables(spark, folder)
    chosen = (jobs.captures(full).filter(F.col("instance").isin(instances))
              .filter(F.col("snap_id").between(first, last)).select("instance", "captured_at"))
    part = Tables(spark, folder)
    for name in CATALOGS:
        part._cache[name] = getattr(full, name).join(chosen, ["instance", "captured_at"],
                                                     "left_semi")
    return part


def some_instances(spark, folder, captures, n):
    rows = (jobs.captures(Tables(spark, folder)).groupBy("instance").count()
            .filter(F.col("count") >= captures).orderBy("instance").limit(n).collect())
    return [r.instance for r in rows]


def contents(store, instance):
    """Every committed row of an instance, by table."""
    return {name: rows_of_spark(df := store.read(name).filter(F.col("instance") == instance),
                                df.columns) for name in (*HISTORY_TABLES, LEDGER)}


def same(left, right):
    return all(diff_multisets(left[name], right[name]) == ([], []) for name in left)


def test_a_run_committed_again_replaces_only_its_own_rows(spark):
    store = HistoryStore(spark, scratch_path(spark, "test-again"))
    row = "'{}' instance, 1 run_id, 1 snap_id, {} server_changes"

    def commit(instance, changes):
        writer = HistoryStore(spark, store.root)
        writer.commit(spark.sql("select " + row.format(instance, changes)))

    commit("a", 5)
    commit("b", 6)
    commit("a", 7)
    assert {(r.instance, r.server_changes) for r in store.ledger().collect()} == {("a", 7), ("b", 6)}


def test_role_chains_of_any_length_are_followed(spark):
    edges = spark.range(70).selectExpr(
        "'i' instance", "timestamp_ntz'2026-09-06' captured_at", "'d' database_name",
        "cast(id as int) member_principal_id", "cast(id + 1 as int) role_principal_id")
    ends = role_closure(edges).filter("member_principal_id = 0 and role_principal_id = 70")
    assert [r.depth for r in ends.collect()] == [70]
