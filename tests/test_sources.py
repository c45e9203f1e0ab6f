"""Readers: declared schemas, other formats (exact round trip) and schema drift."""

import pytest
from pyspark.sql import functions as F

from grantwatch.session import scratch_path
from grantwatch.sources.tables import SchemaMismatch, Tables, read_table
from tests.compare import diff_multisets, rows_of_spark


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_other_formats_round_trip(spark, odd, fmt):
    root = scratch_path(spark, f"test-{fmt}")
    original = Tables(spark, odd).server_principals
    # Exports must carry microseconds for an exact round trip.
    writer = original.write.format(fmt).option("timestampNTZFormat",
                                               "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(f"{root}/server_principals")
    back = read_table(spark, root, "server_principals", fmt=fmt)
    assert back.schema == original.schema
    cols = original.columns
    assert diff_multisets(rows_of_spark(back, cols), rows_of_spark(original, cols)) == ([], [])


def test_schema_drift_fails_the_read(spark, odd):
    root = scratch_path(spark, "test-drift")
    t = Tables(spark, odd)
    t.logins.drop("login_name").write.parquet(f"{root}/logins.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "logins")
    t.instances.withColumn("site", F.lit(1)).write.parquet(f"{root}/instances.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "instances")


def test_a_replaced_file_is_checked_again(spark, odd):
    root = scratch_path(spark, "test-replaced")
    logins = Tables(spark, odd).logins
    logins.write.parquet(f"{root}/logins.parquet")
    read_table(spark, root, "logins")
    logins.drop("login_name").write.mode("overwrite").parquet(f"{root}/logins.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "logins")


def test_csv_header_without_a_declared_column_fails(spark, odd):
    root = scratch_path(spark, "test-header")
    Tables(spark, odd).logins.drop("sid").write.option("header", "true").csv(f"{root}/logins")
    with pytest.raises(Exception, match="CSV header|CSV_HEADER"):
        read_table(spark, root, "logins", fmt="csv").collect()
