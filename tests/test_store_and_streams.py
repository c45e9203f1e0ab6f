"""Stored runs, retries and streams: what readers see after restarts and repeats."""

import datetime as dt

from pyspark.sql import functions as F

from grantwatch import jobs
from grantwatch.plans.store import HistoryStore, append_history
from grantwatch.session import scratch_path
from grantwatch.sources.tables import Tables
from grantwatch.streaming.audit_stream import start_audit_ingest, start_audit_summary
from grantwatch.schemas import AUDIT_HISTORY_COLUMNS
from tests.compare import diff_multisets, rows_of_spark


class Stop(Exception):
    pass


def test_append_history_replaces_only_its_run(spark):
    path = scratch_path(spark, "test-append")
    df = spark.createDataFrame([("i", r, n) for r in (1, 2, 3) for n in range(r * 2)],
                               "instance string, run_id int, n int")
    for r in (1, 2, 3, 2):
        append_history(df.filter(F.col("run_id") == r), path)
    counts = {r.run_id: r["count"] for r in spark.read.parquet(path).groupBy("run_id").count().collect()}
    assert counts == {1: 2, 2: 4, 3: 6}


def _land(spark, events, path, lo, hi):
    files = sorted(r.file_name for r in events.select("file_name").distinct().collect())
    chosen = files[int(len(files) * lo):int(len(files) * hi)]
    (events.filter(F.col("file_name").isin(chosen)).repartition(3, "file_name")
     .write.mode("append").parquet(path))


def test_stream_restart_equals_batch(spark, odd):
    t = Tables(spark, odd)
    root = scratch_path(spark, "test-stream")
    for lo, hi in ((0, 0.5), (0.5, 1.0)):
        _land(spark, t.audit_events, f"{root}/landing", lo, hi)
        q = start_audit_ingest(spark, f"{root}/landing", f"{root}/ckpt", f"{root}/out",
                               t.audit_actions, t.audit_classes, t.audit_exceptions,
                               max_files_per_trigger=2)
        q.awaitTermination()
        q = start_audit_summary(spark, f"{root}/landing", f"{root}/ckpt2", f"{root}/summary",
                                t.audit_actions, t.audit_classes, t.audit_exceptions)
        q.awaitTermination()
    streamed = spark.read.parquet(f"{root}/out")
    batch = jobs.ingest_audit_batch(spark, odd)
    cols = list(AUDIT_HISTORY_COLUMNS)
    assert diff_multisets(rows_of_spark(streamed, cols), rows_of_spark(batch, cols)) == ([], [])
    summary = spark.read.parquet(f"{root}/summary")
    assert summary.agg(F.sum("events")).first()[0] == batch.count()
