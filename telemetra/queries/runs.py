"""Batch jobs run end to end over a lake folder (see :mod:`telemetra.queries`).

Each function runs its job into fresh tables or folders under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and returns the job's
result rows.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.jobs import activity as activity_job
from telemetra.jobs import audit as audit_job
from telemetra.jobs import audit_silver as audit_silver_job
from telemetra.jobs import reports as report_job
from telemetra.jobs import roster as roster_job
from telemetra.jobs import webhooks as webhook_job
from telemetra.operators import audit as AU
from telemetra.operators import envelope as E
from telemetra.operators import identity as I
from telemetra.operators import reports as R
from telemetra.plans import lake_health as H
from telemetra.queries import audit as audit_queries
from telemetra.queries import reports as report_queries
from telemetra.queries import webhooks as webhook_queries
from telemetra.session import checkpoint_dir
from telemetra.sources import raw
from telemetra.sources.tables import stage


def fresh_database(spark: SparkSession, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{checkpoint_dir(spark)}/tables/{name}'")
    return name


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    return f"{checkpoint_dir(spark)}/{prefix}/{uuid.uuid4().hex}"


def webhook_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "webhooks")
    return webhook_job.refine(raw.webhook_deliveries(spark, root), database)


def webhook_silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "webhooks")
    return webhook_job.backfill(raw.webhook_deliveries(spark, root), database, date(2026, 6, 1), date(2026, 8, 31))


def event_activity_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries by hour, refreshed once for each arrival day in order."""
    database = fresh_database(spark, "activity")
    activity_job.ensure_tables(spark, database)
    arrived = stage(activity_job.attempts(raw.webhook_deliveries(spark, root)), "arrival")
    for (arrival,) in sorted(arrived.select("arrival").distinct().collect()):
        activity_job.refresh(arrived.where(F.col("arrival") == arrival), arrival, database)
    return activity_job.hourly_activity(spark, database)


def webhook_envelope_capture(spark: SparkSession, root: str) -> DataFrame:
    captured = E.capture(raw.webhook_requests(spark, root))
    E.append_bronze(captured, fresh_folder(spark, "webhook-bronze"))
    return E.flat(captured)


def report_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "reports")
    return report_job.refine(report_queries.billing_bronze(spark, root), report_queries.usage_bronze(spark, root), database)


def report_silver_backfill(spark: SparkSession, root: str) -> DataFrame:
    database = fresh_database(spark, "reports")
    return report_job.backfill(
        report_queries.billing_bronze(spark, root), report_queries.usage_bronze(spark, root), database,
        date(2026, 6, 1), date(2026, 8, 30),
    )


def billing_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return report_job.record_adjustments(report_queries.billing_changes(spark, root), fresh_database(spark, "ledger"))


def audit_bronze_normalize(spark: SparkSession, root: str) -> DataFrame:
    objects = raw.audit_objects(spark, root)
    folder = fresh_folder(spark, "audit")
    bronze, quarantine = audit_job.normalize(objects, f"{folder}/bronze", f"{folder}/quarantine")
    return audit_job.run_counts(objects, bronze, quarantine)


def audit_object_replay(
    spark: SparkSession, root: str, prefix: str = "", start_after: str | None = None, end_key: str | None = None, keys: list[str] | None = None
) -> DataFrame:
    """Objects under a key prefix and in the range ``(start_after, end_key]``, and those named by ``keys``, processed again."""
    selected = audit_job.select_replay(raw.audit_objects(spark, root), prefix, start_after, end_key, keys)
    folder = fresh_folder(spark, "audit-replay")
    bronze, quarantine = audit_job.normalize(selected, f"{folder}/bronze", f"{folder}/quarantine")
    return audit_job.replay_summary(selected, bronze, quarantine)


def audit_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    records = audit_queries.bronze(spark, root, *audit_silver_job.RECORD_COLUMNS)
    return audit_silver_job.refine(records, fresh_database(spark, "audit"))


def roster_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return roster_job.publish(raw.roster_pages(spark, root), fresh_folder(spark, "roster"))


def quarantine_breaches(spark: SparkSession, root: str) -> DataFrame:
    webhook_rejects = webhook_queries.webhook_quarantined_events(spark, root).select(
        F.lit("webhook").alias("feed"), F.col("received_at").alias("ts")
    )
    audit_rejects = audit_queries.audit_quarantine_records(spark, root).select(
        F.lit("audit").alias("feed"), F.col("quarantined_at").alias("ts")
    )
    report_rejects = R.report_quarantine(stage(report_queries.labelled_reports(spark, root))).select(
        F.lit("report").alias("feed"), F.col("collected_at").alias("ts")
    )
    return H.breach_windows(webhook_rejects.unionByName(audit_rejects).unionByName(report_rejects))


def lake_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the silver jobs into fresh tables and check what they stored."""
    webhooks, reports = fresh_database(spark, "webhooks"), fresh_database(spark, "reports")
    deliveries = raw.webhook_deliveries(spark, root)
    webhook_job.refine(deliveries, webhooks)
    report_job.refine(report_queries.billing_bronze(spark, root), report_queries.usage_bronze(spark, root), reports)
    families = {family: spark.table(f"`{webhooks}`.{table}") for family, table in webhook_job.FAMILY_TABLES.items()}
    silver = {name: (key, spark.table(f"`{reports}`.{name}")) for name, (key, _) in R.SILVER_TABLES.items()}
    normalized = stage(audit_queries.normalized(spark, root))
    pages = raw.roster_pages(spark, root)
    return H.quality_checks(
        deliveries, spark.table(f"`{webhooks}`.events"), families, AU.bronze_rows(normalized), AU.quarantine_rows(normalized),
        silver, I.snapshot_summary(pages), I.roster_users(pages), I.roster_licenses(pages),
    )
