"""Plan checks: no Python UDF, no cartesian product, no single-partition exchange."""

import inspect
import re

import pytest

from grantwatch import jobs

# Jobs that write while being built are checked through their parts elsewhere.
WRITING = {"audit_run", "report_outbox", "server_snapshot_capture", "database_snapshot_capture",
           "audit_history_backfill", "validate_audit_input", "server_changes", "database_changes",
           "nested_role_closure", "effective_database_permissions"}
PLANNED = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                 if fn.__module__ == jobs.__name__ and not name.startswith("_")
                 and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
                 and name not in WRITING)
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "SinglePartition")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_distributed(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan, f"{name} plans {word}"


# Jobs whose only joins are against the small lookup tables (dictionaries,
# allow-list, capture policy, instance tiers): with no broadcast hints, the
# session's broadcast limit must still pick broadcast joins, so the event log
# is never shuffled to meet them.
LOOKUP_JOINS = ("decode_audit_events", "filter_audit_noise", "suppress_exceptions",
                "ingest_audit_batch", "apply_capture_policy", "capture_policy_coverage")


@pytest.mark.parametrize("name", LOOKUP_JOINS)
def test_lookup_joins_are_broadcast(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for word in ("SortMergeJoin", "ShuffledHashJoin"):
        assert word not in plan, f"{name} plans {word}"


# Jobs that look up principals of the catalogs. An extract's file is much smaller than its
# rows, so even a small file must not let the planner collect and broadcast them.
CATALOG_JOINS = ("check_contract", "database_role_grants", "fill_missing", "permission_churn", "render_rows",
                 "run_counts", "security_report", "unaudited_changes", "role_change_actors",
                 "database_change_history", "database_change_rows", "database_snapshot")


@pytest.mark.parametrize("name", CATALOG_JOINS)
def test_catalogs_are_not_broadcast(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin(\(skew=true\))? \[[^]]*principal_id", plan)
    assert not re.search(r"BroadcastHashJoin \[[^]]*principal_id", plan)


@pytest.mark.parametrize("name", ("database_role_grants", "fill_missing", "resolve_logins", "run_counts",
                                  "permission_churn", "unaudited_changes"))
def test_login_directory_is_not_broadcast(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin(\(skew=true\))? \[[^]]*sid", plan)
    assert not re.search(r"BroadcastHashJoin \[[^]]*sid", plan)
