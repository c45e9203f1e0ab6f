"""One timeline of stored audit events and permission changes, searchable by time.

Rows are stored in a folder per date, so a lookup reads the dates of its window only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.operators.ids import assign_row_ids
from grantwatch.plans.store import WRITERS_PER_RUN, history_between

COLUMNS = ("kind", "action", "actor", "subject", "database_name", "detail")
SCHEMA = "instance string, at timestamp_ntz, " + ", ".join(f"{c} string" for c in COLUMNS) + ", on_date date"


def timeline_rows(events: DataFrame, server_changes: DataFrame, database_changes: DataFrame) -> DataFrame:
    """History events and change rows of both levels in common columns."""
    def rows(df: DataFrame, kind: str, at: str, **values: str | Column) -> DataFrame:
        nothing = F.lit(None).cast("string")
        return df.select("instance", F.col(at).alias("at"), F.lit(kind).alias("kind"),
                         *[F.col(values[c]).alias(c) if c in values else nothing.alias(c) for c in COLUMNS[1:]])

    return reduce(DataFrame.unionByName, [
        rows(events, "event", "event_time", action="action_name", actor="session_server_principal_name",
             subject="target_server_principal_name", database_name="database_name", detail="statement"),
        rows(server_changes, "server_change", "discovered_ts", action="permission_change", subject="login_name",
             detail="permission_name"),
        rows(database_changes, "database_change", "discovered_ts", action="permission_change",
             subject="principal_name", database_name="database_name", detail="permission_name")])


def append_timeline(rows: DataFrame, path: str) -> None:
    """Add rows to the timeline; each date goes to few files."""
    (rows.withColumn("on_date", F.to_date("at"))
     .repartition("on_date", F.pmod(F.xxhash64("instance"), F.lit(WRITERS_PER_RUN)))
     .write.mode("append").partitionBy("on_date").parquet(path))


def timeline_between(spark: SparkSession, path: str, lo: str, hi: str) -> DataFrame:
    """The rows with lo <= at < hi, numbered per instance by time and then by all other columns."""
    stored = spark.read.schema(SCHEMA).parquet(path).filter(
        F.col("on_date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
    found = history_between(stored, "at", lo, hi).drop("on_date")
    ordered = assign_row_ids(found, ["instance"], ["at", *COLUMNS], "position", buckets=[F.date_trunc("hour", "at")])
    return ordered.select("instance", "position", "at", *COLUMNS)
