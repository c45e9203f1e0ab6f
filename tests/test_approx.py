"""Approximate jobs stay within their stated tolerance of the exact answer."""

from grantwatch import jobs
from tests.compare import duckdb_views


def test_active_principals_within_tolerance(spark, odd):
    got = {(r.instance, r.day): r.estimate for r in jobs.active_principals_approx(spark, odd).collect()}
    exact = dict(((i, d), n) for i, d, n in duckdb_views(odd).sql(
        "SELECT server_instance_name, CAST(event_time AS DATE), "
        "count(DISTINCT session_server_principal_name) FROM audit_events GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def test_top_principals_bounds(spark, odd):
    rows = jobs.top_principals_approx(spark, odd).collect()
    exact = duckdb_views(odd).sql(
        "WITH c AS (SELECT server_instance_name AS i, session_server_principal_name AS p, "
        "count(*) AS n FROM audit_events GROUP BY ALL) "
        "SELECT i, p, n, sum(n) OVER (PARTITION BY i) FROM c").fetchall()
    got = {(r.instance, r.principal): r.est_events for r in rows}
    for inst, principal, n, total in exact:
        if principal is None:
            continue
        if n >= 0.05 * total:
            assert abs(got[(inst, principal)] - n) <= 0.01 * total
        if n < 0.04 * total:
            assert (inst, principal) not in got
