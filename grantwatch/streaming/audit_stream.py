"""Structured Streaming ingestion of audit event files as they arrive.

The stream reads exported audit files with the declared schema, applies the
same decoding, noise filter, allow-list and time shift as the batch path
(stream-static broadcast joins against the fixed-size dictionaries), and
appends kept events to a Parquet history table. Progress lives in the
checkpoint: a restart resumes after the last committed batch, files already
processed are not read again, and the file sink's commit log makes a replayed
batch write nothing twice. Unlike the batch cursor, late files are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantwatch.functions.text import fold
from grantwatch.operators.audit import kept_events
from grantwatch.schemas import AUDIT_HISTORY_COLUMNS, INPUT_SCHEMAS


def read_audit_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INPUT_SCHEMAS["audit_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_audit_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       history_dir: str, actions: DataFrame, classes: DataFrame,
                       exceptions: DataFrame, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once the folder is drained."""
    stream = read_audit_stream(spark, landing_dir, max_files_per_trigger)
    kept = kept_events(stream, actions, classes, exceptions).select(*AUDIT_HISTORY_COLUMNS)
    writer = (kept.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    return writer.start(history_dir)


def start_audit_summary(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                        summary_dir: str, actions: DataFrame, classes: DataFrame,
                        exceptions: DataFrame, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    """Running kept-event counts per (instance, principal, outcome), kept in checkpointed state.

    Principals group ignoring case and trailing spaces and show their smallest
    spelling. Each trigger rewrites the (small, bounded) summary table whole.
    """
    stream = read_audit_stream(spark, landing_dir, max_files_per_trigger)
    kept = kept_events(stream, actions, classes, exceptions)
    summary = (kept.groupBy("instance", fold("session_server_principal_name").alias("_pkey"),
                            "succeeded")
               .agg(F.min("session_server_principal_name").alias("principal"),
                    F.count(F.lit(1)).alias("events"),
                    F.max("event_time").alias("last_event")))

    def publish(batch: DataFrame, _epoch: int) -> None:
        (batch.select("instance", "principal", "succeeded", "events", "last_event")
         .write.mode("overwrite").parquet(summary_dir))

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=processing_time)
    return writer.start()
