"""Every job that has reference SQL returns the same rows as DuckDB over the same extracts."""

import pytest

from grantwatch import jobs
from grantwatch.reference_sql import QUERIES
from tests.compare import diff_multisets, duckdb_views, rows_of_duckdb, rows_of_spark

# Jobs whose result the batch path states directly (streams are checked in test_streaming).
JOB_FOR = {name: getattr(jobs, name) for name in QUERIES if hasattr(jobs, name)}
JOB_FOR["ingest_audit_stream"] = jobs.ingest_audit_batch
JOB_FOR.pop("ingest_audit_stream_restart", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_FOR))
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    df = JOB_FOR[name](spark, tables_dir)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duckdb(duckdb_views(tables_dir), QUERIES[name], cols)
    only_spark, only_duck = diff_multisets(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
