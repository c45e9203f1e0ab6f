"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwatch.session import scratch_path

# Rows of one or two numbers each that a side may have to be sent to every task:
# at 16 bytes a row this is 32 MB. Above it the planner joins by shuffling.
SMALL_SIDE_ROWS = 2_000_000

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below ``spark.checkpoint.dir`` once and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote, after their last use."""
    for table in tables:
        jvm = table.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def small_side(keys: DataFrame, items: str | None = None) -> DataFrame:
    """Mark a stored key table for broadcasting if it was counted to be small enough.

    The elements of the list column ``items`` count as rows too.
    """
    rows = keys.count()
    if items and rows <= SMALL_SIDE_ROWS:
        rows += keys.agg(F.sum(F.size(items))).first()[0] or 0
    return F.broadcast(keys) if rows <= SMALL_SIDE_ROWS else keys
