"""File-stream drivers for the webhook, report and audit jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemetra.jobs import audit as audit_job
from telemetra.jobs import reports as report_job
from telemetra.jobs import webhooks as webhook_job
from telemetra.operators import reports as R
from telemetra.operators import webhooks as W
from telemetra.sources.raw import (
    AUDIT_OBJECTS,
    BILLING_SNAPSHOT_SCHEMA,
    USAGE_SNAPSHOT_SCHEMA,
    WEBHOOK_DELIVERIES,
    with_file_lineage,
)

def _run(stream: DataFrame, handle, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def webhook_silver(
    spark: SparkSession, source: str, database: str, checkpoint: str, files_per_batch: int = 64,
    run_id: str = W.DEFAULT_RUN_ID, now: datetime = W.DEFAULT_NOW,
) -> StreamingQuery:
    """Refine bronze webhook files as they arrive; the events table is the dedup state."""
    webhook_job.ensure_tables(spark, database)
    stream = with_file_lineage(
        spark.readStream.schema(WEBHOOK_DELIVERIES).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true").parquet(source)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        webhook_job.refine(batch, database, run_id, now)

    return _run(stream, handle, checkpoint)


def report_silver(
    spark: SparkSession, billing_source: str, usage_source: str, database: str, checkpoint_root: str,
    files_per_batch: int = 32, run_id: str = R.DEFAULT_RUN_ID, now: datetime = R.DEFAULT_NOW,
) -> list[StreamingQuery]:
    """Two snapshot streams (billing, usage) with separate checkpoints into one set of silver tables.

    The conditional upsert makes the final tables independent of batch
    boundaries and arrival order. Run them one after the other: each table
    has a single writer.
    """
    queries = []
    for name, source, schema in (("billing", billing_source, BILLING_SNAPSHOT_SCHEMA), ("usage", usage_source, USAGE_SNAPSHOT_SCHEMA)):
        stream = (
            spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").option("mode", "FAILFAST").json(source)
        )

        def handle(batch: DataFrame, batch_id: int, feed: str = name) -> None:
            if feed == "billing":
                report_job.refine(batch, None, database, run_id, now)
            else:
                report_job.refine(None, batch, database, run_id, now)

        query = _run(stream, handle, f"{checkpoint_root.rstrip('/')}/{name}")
        query.awaitTermination()
        queries.append(query)
    return queries


def audit_bronze(
    spark: SparkSession, source: str, bronze_path: str, quarantine_path: str, checkpoint: str, files_per_batch: int = 16
) -> StreamingQuery:
    """Normalise audit objects as they land; bronze and quarantine are appended per batch (at least once)."""
    stream = (
        spark.readStream.schema(AUDIT_OBJECTS).option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true").parquet(source)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        audit_job.normalize(batch, bronze_path, quarantine_path)

    return _run(stream, handle, checkpoint)
