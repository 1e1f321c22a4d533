"""Daily audit dashboard series (one row per normalisation day).

The window applies to ``normalized_at`` before deduplication; each audit
document counts once, as its latest normalised copy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.clocks import whole_seconds_between
from telemetra.plans.audit_analytics import PERCENTILE_ACCURACY, latest_audit_documents

DEFAULT_START = datetime(2026, 6, 1)
DEFAULT_END = datetime(2026, 9, 1)


def _documents(bronze: DataFrame, start: datetime, end: datetime, columns: list[str]) -> DataFrame:
    ts = F.col("normalized_at")
    in_window = bronze.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))
    return latest_audit_documents(in_window, ["normalized_at", *columns]).withColumn(
        "time", F.date_trunc("day", "normalized_at")
    )


def audit_events(bronze: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    return _documents(bronze, start, end, ["actor"]).groupBy("time").agg(
        F.count(F.lit(1)).alias("audit_events"), F.countDistinct("actor").alias("distinct_actors")
    )


def top_categories(bronze: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END, top: int = 10) -> DataFrame:
    """Daily counts for the range's most frequent action categories."""
    docs = _documents(bronze, start, end, ["action_category"]).withColumn(
        "category", F.coalesce(F.col("action_category"), F.lit("Uncategorized"))
    )
    daily = docs.groupBy("time", "category").agg(F.count(F.lit(1)).alias("events"))
    ranked = (
        daily.groupBy("category").agg(F.sum("events").alias("_total"))
        .orderBy(F.col("_total").desc(), F.col("category").asc())
        .limit(top)
        .select("category")
    )
    # At most ``top`` rows: a bounded broadcast.
    return daily.join(F.broadcast(ranked), "category", "left_semi").select("time", "category", "events")


def operations(bronze: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    docs = _documents(bronze, start, end, ["operation_type"])
    return docs.groupBy("time", F.coalesce(F.col("operation_type"), F.lit("Unspecified")).alias("operation")).agg(
        F.count(F.lit(1)).alias("events")
    )


def delay(bronze: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    docs = _documents(bronze, start, end, ["event_timestamp"]).where(
        F.col("event_timestamp").isNotNull() & (F.col("normalized_at") >= F.col("event_timestamp"))
    )
    minutes = whole_seconds_between(F.col("event_timestamp"), F.col("normalized_at")) / 60.0
    return docs.groupBy("time").agg(
        F.percentile_approx(minutes, 0.5, PERCENTILE_ACCURACY).cast("double").alias("median_minutes"),
        F.percentile_approx(minutes, 0.95, PERCENTILE_ACCURACY).cast("double").alias("p95_minutes"),
    )
