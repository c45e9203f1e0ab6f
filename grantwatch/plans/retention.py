"""Retention: remove old rows from the stored history without changing what the next run finds.

The store is append-only. Runs that lose rows are written again, without them, under a new
batch; then new ledger rows name that batch. So readers see either all old rows or none, and an
interrupted purge changes nothing. ``HistoryStore.unused_batches`` lists what can be deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantwatch.functions.time import ts_literal
from grantwatch.plans.run import largest_ids
from grantwatch.plans.store import HISTORY_TABLES, OUTBOX, QUARANTINE, HistoryStore

TIME_OF = {"server_grants": "snap_ts", "database_grants": "snap_ts", "audit_history": "event_time",
           "server_change_log": "discovered_ts", "database_change_log": "discovered_ts"}


def _marked(rows: DataFrame, table: str, cutoff, last_runs: DataFrame) -> DataFrame:
    """Add ``expired``. What the next run continues from never is: the snapshots of an
    instance's latest run, and its events of the greatest stored time."""
    expired = F.col(TIME_OF[table]) < ts_literal(cutoff)
    if table == "audit_history":
        newest = rows.groupBy("instance").agg(F.max("event_time").alias("_last"))
        rows, expired = rows.join(newest, "instance"), expired & (F.col("event_time") < F.col("_last"))
    elif TIME_OF[table] == "snap_ts":
        rows, expired = rows.join(last_runs, "instance"), expired & (F.col("run_id") < F.col("_last"))
    return rows.withColumn("expired", expired).drop("_last")


def purge_history(store: HistoryStore, cutoff) -> DataFrame:
    """Remove the rows of all history tables whose time is before ``cutoff``.

    Returns ``kept`` and ``removed`` per table_name, instance and run_id. The ledger keeps every
    run, and the largest row ids, so that later rows do not use the ids of removed ones again.
    """
    ledger = store.ledger().checkpoint()
    last_runs = ledger.groupBy("instance").agg(F.max("run_id").alias("_last"))
    marked = {table: _marked(store.read(table, ledger), table, cutoff, last_runs) for table in HISTORY_TABLES}
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(table).alias("table_name"), "instance", "run_id").agg(
            F.count_if(~F.col("expired")).alias("kept"), F.count_if("expired").alias("removed"))
        for table, rows in marked.items()]).checkpoint()
    run = ["instance", "run_id"]
    changed = counts.filter("removed > 0").select(*run).distinct().checkpoint()
    if not changed.isEmpty():
        writer = HistoryStore(store.spark, store.root)
        for table, rows in marked.items():
            writer.write(rows.filter(~F.col("expired")).drop("expired").join(changed, run, "left_semi"), table)
        for table in (OUTBOX, QUARANTINE):
            if store.exists(table):
                writer.write(store.read(table, ledger).join(changed, run, "left_semi"), table)
        ids = largest_ids(store, ledger).groupBy("instance").agg(
            F.map_from_entries(F.collect_list(F.struct("table_name", "base_id"))).alias("last_ids"))
        writer.commit(ledger.join(changed, run, "left_semi").drop("last_ids").join(ids, "instance", "left"))
    return counts
