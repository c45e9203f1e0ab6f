"""The history store: Parquet tables partitioned by run and batch, plus a commit ledger.

Parquet has no cross-table transactions, and all instances share a run's folder. So
nothing that is stored is ever overwritten: every call of the run appends its rows under
a new ``batch_id``, and then its rows in the ``runs`` ledger. The newest ledger row of an
(instance, run) names its valid batch, and readers see only that one. Rows of a batch
that was not committed stay invisible.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.functions.time import ts_literal
from grantwatch.schemas import STORED_SCHEMAS

HISTORY_TABLES = ("server_grants", "database_grants", "audit_history", "server_change_log",
                  "database_change_log")
LEDGER = "runs"
OUTBOX = "outbox"
QUARANTINE = "quarantine"
WRITERS_PER_RUN = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def append_history(df: DataFrame, path: str, partition_col: str = "run_id") -> None:
    """Write a run's rows so that rewriting the same run replaces only that run's partition."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


class HistoryStore:
    """Tables below one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Sorts by time, so that the newest commit of a run is its largest batch.
        self.batch_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def write(self, df: DataFrame, table: str) -> None:
        """Append rows under this store's batch; each run's rows go to few files."""
        (df.select(*[c for c in df.columns if c != "batch_id"], F.lit(self.batch_id).alias("batch_id"))
         .repartition("run_id", F.pmod(F.xxhash64("instance"), F.lit(WRITERS_PER_RUN)))
         .write.mode("append").partitionBy("run_id", "batch_id").parquet(self.path(table)))

    def ledger(self) -> DataFrame | None:
        """The valid ledger row of every committed (instance, run)."""
        rows = self.read_raw(LEDGER)
        if rows is None:
            return None
        newest = rows.groupBy("instance", "run_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(newest, ["instance", "run_id", "batch_id"], "left_semi")

    def read_raw(self, table: str) -> DataFrame | None:
        """All batches, committed or not; a table without rows is empty."""
        if not self.exists(table):
            return None
        return self.spark.read.schema(STORED_SCHEMAS[table]).parquet(self.path(table))

    def read(self, table: str, ledger: DataFrame | None = None) -> DataFrame | None:
        """Committed rows only; a ledger that was read before saves reading it again."""
        ledger = self.ledger() if ledger is None else ledger
        raw = self.read_raw(table)
        if raw is None or ledger is None:
            return None
        return raw.join(ledger.select("instance", "run_id", "batch_id"),
                        ["instance", "run_id", "batch_id"], "left_semi")

    def commit(self, ledger_rows: DataFrame) -> None:
        """Append the ledger rows of the runs just stored; this is the commit point."""
        self.write(ledger_rows, LEDGER)

    def unused_batches(self) -> DataFrame:
        """(table_name, run_id, batch_id) of the folders that no reader sees any more.

        Purged, replaced and interrupted runs leave them. They can be deleted while no run is writing.
        """
        used = self.ledger().select("run_id", "batch_id").distinct()
        found = [self.read_raw(table).select(F.lit(table).alias("table_name"), "run_id", "batch_id").distinct()
                 for table in (*HISTORY_TABLES, OUTBOX, QUARANTINE) if self.exists(table)]
        return reduce(DataFrame.unionByName, found).join(used, ["run_id", "batch_id"], "left_anti") \
            .select("table_name", "run_id", "batch_id")

    def row_counts(self) -> DataFrame:
        """Committed rows per (table, instance, run_id) across the history tables."""
        parts = []
        for table in HISTORY_TABLES:
            df = self.read(table)
            if df is not None:
                parts.append(df.groupBy(F.lit(table).alias("table_name"), "instance", "run_id")
                             .agg(F.count(F.lit(1)).alias("rows")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def history_between(df: DataFrame, time_col: str, lo, hi, shift_hours: int = 0) -> DataFrame:
    """Rows with lo <= time < hi (bounds moved by ``shift_hours``); a literal range on a
    stored column reaches the Parquet scan as pushed filters."""
    lo_c, hi_c = ts_literal(lo), ts_literal(hi)
    if shift_hours:
        lo_c = F.timestamp_add("HOUR", F.lit(shift_hours), lo_c)
        hi_c = F.timestamp_add("HOUR", F.lit(shift_hours), hi_c)
    return df.filter((F.col(time_col) >= lo_c) & (F.col(time_col) < hi_c))
