"""Audit-log queries over a lake folder (see :mod:`telemetra.queries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import audit as AU
from telemetra.plans import audit_analytics as A
from telemetra.plans import audit_dashboards as D
from telemetra.plans import usage_records as U
from telemetra.queries.webhooks import canonical_columns, family
from telemetra.sources import raw


DOCUMENT_COLUMNS = ("document_id", "record_family", "normalized_at", "source_object_key", "source_record_index")


def normalized(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Every decoded record with its typed columns (or those named) and reason (null when it normalises)."""
    return AU.normalize_records(AU.decode_objects(raw.audit_objects(spark, root)), columns=columns or None)


def bronze(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return AU.bronze_rows(normalized(spark, root, *columns))


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    return AU.raw_scan(raw.audit_objects(spark, root))


def usage_metadata(spark: SparkSession, root: str) -> DataFrame:
    return U.usage_records_metadata(bronze(spark, root))


# -- normalisation ------------------------------------------------------------

def audit_bronze_events(spark: SparkSession, root: str) -> DataFrame:
    return bronze(spark, root)


def audit_quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    return AU.quarantine_rows(normalized(spark, root))


def audit_raw_scan(spark: SparkSession, root: str) -> DataFrame:
    return raw_records(spark, root)


# -- questions ----------------------------------------------------------------

def raw_audit_recent(spark: SparkSession, root: str) -> DataFrame:
    return A.raw_recent(raw_records(spark, root))


def raw_audit_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.raw_action_counts(raw_records(spark, root))


def audit_recent(spark: SparkSession, root: str) -> DataFrame:
    records = bronze(
        spark, root, "event_timestamp", "action", "actor", "organization", "repository", "document_id", "record_family", "source_object_key", "source_record_index"
    )
    return A.recent(records)


def audit_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_activity(bronze(spark, root, "event_timestamp", "action_category", "actor", "repository"))


def audit_normalization_latency(spark: SparkSession, root: str) -> DataFrame:
    return A.normalization_latency(bronze(spark, root, "action_category", "normalized_at", "event_timestamp"))


def audit_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicates(bronze(spark, root, "document_id", "source_object_key", "source_object_version", "normalized_at"))


def audit_integrity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.integrity_conflicts(bronze(spark, root, "document_id", "payload_sha256", "normalized_at"))


def audit_api_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return A.api_outcomes(bronze(spark, root, "action", "request_method", "route", "status_code", "actor"))


def audit_object_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return A.object_reconciliation(bronze(spark, root, "source_bucket", "source_object_key", "source_object_version", "source_record_index"))


def audit_webhook_correlation(spark: SparkSession, root: str) -> DataFrame:
    return A.webhook_correlation(bronze(spark, root, "repository_id", "event_timestamp"), canonical_columns(spark, root, "repository_id", "event_at"))


def canonical_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return A.canonical_events(bronze(spark, root))


CANONICAL_KEYS = ("record_family", "document_id", "payload_sha256", "normalized_at", "source_object_key", "source_record_index")


def git_activity_daily(spark: SparkSession, root: str, baseline_days: int = 28) -> DataFrame:
    events = bronze(spark, root, *dict.fromkeys((*CANONICAL_KEYS, *A.GIT_COLUMNS)))
    return A.git_activity_daily(A.canonical_columns(events, A.GIT_COLUMNS, F.col("action").isin(*A.GIT_ACTIONS)), baseline_days)


def actor_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    events = bronze(spark, root, *dict.fromkeys((*CANONICAL_KEYS, *A.ACTOR_COLUMNS)))
    return A.actor_activity_daily(A.canonical_columns(events, A.ACTOR_COLUMNS), canonical_columns(spark, root, "event_at", "sender_id", "sender_login"))


def privileged_changes_near_merge(spark: SparkSession, root: str) -> DataFrame:
    prs = family(spark, root, "pull_requests").where(
        (F.col("event_type") == "pull_request") & (F.col("action") == "closed") & (F.col("merged") == F.lit(True))
    )
    merges = prs.groupBy("repository_id", "pull_request_id").agg(F.max("merged_at").alias("merged_at"))
    return A.privileged_changes_near_merge(bronze(spark, root), merges)


def usage_records_metadata(spark: SparkSession, root: str) -> DataFrame:
    return usage_metadata(spark, root).select(*U.METADATA_COLUMNS)


def usage_request_response_log(spark: SparkSession, root: str) -> DataFrame:
    return U.request_response_log(usage_metadata(spark, root))


def complete_response_tokens(spark: SparkSession, root: str) -> DataFrame:
    return U.complete_response_tokens(usage_metadata(spark, root))


# -- dashboard series -----------------------------------------------------------

def dash_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return D.audit_events(bronze(spark, root, *DOCUMENT_COLUMNS, "actor"))


def dash_audit_top_categories(spark: SparkSession, root: str) -> DataFrame:
    return D.top_categories(bronze(spark, root, *DOCUMENT_COLUMNS, "action_category"))


def dash_audit_operations(spark: SparkSession, root: str) -> DataFrame:
    return D.operations(bronze(spark, root, *DOCUMENT_COLUMNS, "operation_type"))


def dash_audit_delay(spark: SparkSession, root: str) -> DataFrame:
    return D.delay(bronze(spark, root, *DOCUMENT_COLUMNS, "event_timestamp"))


def audit_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_rollup(bronze(spark, root))
