"""Diff each catalog capture against its instance's previous one as captures stream in.

Captures land as files in per-table folders (``server_principals``,
``server_role_members``, ``server_permissions``, ``logins``); the principals
file of a capture is written last, so its arrival means the capture is
complete. The stream watches the principals folder. Each micro-batch:

1. finds the captures it brings that were not processed before (a capture
   arriving twice adds nothing);
2. builds their server snapshots from the capture's files;
3. takes each instance's previous snapshot from the state table (the snapshot
   of its last processed capture) and diffs consecutive captures;
4. writes change rows, then snapshot state, then the processed-capture list,
   each as the batch's own partition, so a replayed batch overwrites exactly
   what a failed attempt left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantwatch.operators import diff as dif
from grantwatch.operators import grants as gr
from grantwatch.plans.store import append_history, path_exists
from grantwatch.schemas import (INPUT_SCHEMAS, SERVER_DIFF_KEYS, SERVER_GRANT_COLUMNS,
                                SERVER_TEXT_COLUMNS)

CHANGE_COLUMNS = ("run_id", "instance", "permission_change", "discovered_ts", "snap_ts", "snap_id",
                  *SERVER_GRANT_COLUMNS)


def _read(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{landing_dir}/{name}")


def _state(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < epoch)


def process_capture_batch(batch: DataFrame, epoch: int, landing_dir: str, state_dir: str,
                          changes_dir: str) -> None:
    spark = batch.sparkSession
    caps_path, snaps_path = f"{state_dir}/captures", f"{state_dir}/snapshots"
    seen = _state(spark, caps_path, epoch)
    arrived = batch.select("instance", "captured_at").distinct()
    if seen is not None:
        arrived = arrived.join(seen.select("instance", "captured_at"),
                               ["instance", "captured_at"], "left_anti")
    arrived = arrived.checkpoint()
    if arrived.isEmpty():
        return
    # Number the new captures after the instance's processed ones.
    done = (seen.groupBy("instance").agg(F.max("snap_id").alias("_done"))
            if seen is not None else None)
    order = Window.partitionBy("instance").orderBy("captured_at")
    new_caps = arrived.withColumn("_rank", F.row_number().over(order))
    if done is not None:
        new_caps = new_caps.join(done, "instance", "left")
    else:
        new_caps = new_caps.withColumn("_done", F.lit(None).cast("int"))
    new_caps = new_caps.select("instance", "captured_at",
                               (F.coalesce("_done", F.lit(0)) + F.col("_rank")).cast("int")
                               .alias("snap_id"),
                               F.col("captured_at").alias("snap_ts")).checkpoint()

    def of_new(df: DataFrame) -> DataFrame:
        return df.join(new_caps.select("instance", "captured_at"), ["instance", "captured_at"],
                       "left_semi")

    principals = of_new(batch.select(*INPUT_SCHEMAS["server_principals"].fieldNames()))
    snaps = gr.server_snapshot(principals, of_new(_read(spark, landing_dir, "server_role_members")),
                               of_new(_read(spark, landing_dir, "server_permissions")),
                               _read(spark, landing_dir, "logins"), new_caps).checkpoint()
    # Previous snapshot of each instance: its last processed capture's rows.
    previous = None
    if seen is not None and done is not None:
        stored = _state(spark, snaps_path, epoch)
        if stored is not None:
            previous = stored.join(done.withColumnRenamed("_done", "snap_id"),
                                   ["instance", "snap_id"], "left_semi").drop("batch_id")
    all_snaps = snaps if previous is None else snaps.unionByName(previous)
    caps_known = new_caps.select("instance", "snap_id", "captured_at")
    pairs = caps_known.select("instance", F.col("snap_id").alias("last_snap_id"),
                              (F.col("snap_id") - 1).alias("prev_snap_id"),
                              F.col("captured_at").alias("discovered_ts"),
                              F.col("snap_id").alias("run_id")).filter(F.col("prev_snap_id") >= 1)
    changes = dif.snapshot_changes(all_snaps, pairs, SERVER_DIFF_KEYS, SERVER_TEXT_COLUMNS)
    tag = F.lit(epoch).cast("bigint").alias("batch_id")
    append_history(changes.select(*CHANGE_COLUMNS, tag), changes_dir, "batch_id")
    append_history(snaps.select("*", tag), snaps_path, "batch_id")
    append_history(new_caps.select("*", tag), caps_path, "batch_id")


def start_server_change_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                               state_dir: str, changes_dir: str, available_now: bool = True,
                               processing_time: str = "1 minute") -> StreamingQuery:
    stream = spark.readStream.schema(INPUT_SCHEMAS["server_principals"]).parquet(
        f"{landing_dir}/server_principals")
    writer = (stream.writeStream
              .foreachBatch(lambda b, e: process_capture_batch(b, e, landing_dir, state_dir,
                                                               changes_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    return writer.start()
