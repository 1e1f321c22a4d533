"""Daily dashboard series over webhook family tables.

Each series takes a half-open ``[start, end)`` window that is applied to the
series' own timestamp before any deduplication, and returns one row per UTC
day (``time`` is that day's midnight).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.clocks import day_start, whole_seconds_between
from telemetra.operators.latest import latest_per_key

DEFAULT_START = datetime(2026, 6, 1)
DEFAULT_END = datetime(2026, 9, 1)
PERCENTILE_ACCURACY = 10000


def _window(frame: DataFrame, column: str, start: datetime, end: datetime) -> DataFrame:
    ts = F.col(column)
    return frame.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))


def _median_p95(value: Column, prefix: str) -> list[Column]:
    return [
        F.percentile_approx(value, 0.5, PERCENTILE_ACCURACY).cast("double").alias(f"median_{prefix}"),
        F.percentile_approx(value, 0.95, PERCENTILE_ACCURACY).cast("double").alias(f"p95_{prefix}"),
    ]


def pr_transitions(pull_requests: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Distinct pull requests opened, merged and closed unmerged, each on its own clock."""
    prs = pull_requests.where(F.col("event_type") == "pull_request")
    action = F.col("action")
    series = [
        ("opened", action == "opened", "created_at"),
        ("merged", (action == "closed") & (F.col("merged") == F.lit(True)), "merged_at"),
        ("closed_unmerged", (action == "closed") & (F.col("merged") == F.lit(False)), "closed_at"),
    ]
    parts = None
    for name, condition, clock in series:
        part = _window(prs.where(condition), clock, start, end).select(
            day_start(F.col(clock)).alias("time"), F.lit(name).alias("series"), "pull_request_id"
        )
        parts = part if parts is None else parts.unionByName(part)
    per_series = parts.groupBy("time", "series").agg(F.countDistinct("pull_request_id").alias("n"))
    pivoted = per_series.groupBy("time").agg(
        *[F.coalesce(F.sum(F.when(F.col("series") == name, F.col("n"))), F.lit(0)).alias(name) for name, _, _ in series]
    )
    return pivoted.where((F.col("opened") + F.col("merged") + F.col("closed_unmerged")) > 0)


def _latest_pr_snapshots(prs: DataFrame, columns: list[str]) -> DataFrame:
    return latest_per_key(prs, ["pull_request_id"], ["updated_at", "received_at", "delivery_id"], columns)


def commits_per_pr(pull_requests: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Mean commits per pull request by creation day, from each PR's latest snapshot."""
    prs = _window(
        pull_requests.where((F.col("event_type") == "pull_request") & F.col("commits").isNotNull()), "created_at", start, end
    )
    latest = _latest_pr_snapshots(prs, ["created_at", "commits"])
    return latest.groupBy(day_start(F.col("created_at")).alias("time")).agg(F.avg("commits").alias("avg_commits"))


def pr_change_size(pull_requests: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Mean lines added and deleted per pull request by creation day."""
    prs = _window(
        pull_requests.where(
            (F.col("event_type") == "pull_request") & F.col("additions").isNotNull() & F.col("deletions").isNotNull()
        ),
        "created_at",
        start,
        end,
    )
    latest = _latest_pr_snapshots(prs, ["created_at", "additions", "deletions"])
    return latest.groupBy(day_start(F.col("created_at")).alias("time")).agg(
        F.avg("additions").alias("avg_lines_added"), F.avg("deletions").alias("avg_lines_deleted")
    )


def time_to_merge(pull_requests: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Median and p95 hours from creation to merge per merged pull request, by merge day."""
    merged = _window(
        pull_requests.where(
            (F.col("event_type") == "pull_request") & (F.col("action") == "closed") & (F.col("merged") == F.lit(True))
        ),
        "merged_at",
        start,
        end,
    )
    per_pr = merged.groupBy("pull_request_id").agg(F.min("created_at").alias("created"), F.max("merged_at").alias("merged"))
    valid = per_pr.where(F.col("created").isNotNull() & (F.col("merged") >= F.col("created")))
    hours = whole_seconds_between(F.col("created"), F.col("merged")) / 3600.0
    return valid.groupBy(day_start(F.col("merged")).alias("time")).agg(*_median_p95(hours, "hours"))


def push_activity(pushes: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Push deliveries and forced-push deliveries per event day."""
    return (
        _window(pushes, "event_at", start, end)
        .groupBy(day_start(F.col("event_at")).alias("time"))
        .agg(F.count(F.lit(1)).alias("push_deliveries"), F.count_if(F.col("forced")).alias("forced_push_deliveries"))
    )


def _completed_run_attempts(runs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    completed = _window(
        runs.where(
            (F.col("event_type") == "workflow_run") & (F.col("action") == "completed") & (F.col("status") == "completed")
        ),
        "updated_at",
        start,
        end,
    ).withColumn("_attempt", F.coalesce(F.col("run_attempt"), F.lit(1)))
    return latest_per_key(
        completed, ["workflow_run_id", "_attempt"], ["updated_at", "received_at", "delivery_id"], ["updated_at", "conclusion"]
    )


def workflow_conclusions(runs: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Completed run attempts per day and conclusion (null conclusion reads 'unknown')."""
    latest = _completed_run_attempts(runs, start, end)
    return latest.groupBy(
        day_start(F.col("updated_at")).alias("time"),
        F.coalesce(F.col("conclusion"), F.lit("unknown")).alias("conclusion"),
    ).agg(F.count(F.lit(1)).alias("attempts"))


def workflow_success_rate(runs: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Percentage of completed run attempts that succeeded, per day."""
    latest = _completed_run_attempts(runs, start, end)
    return latest.groupBy(day_start(F.col("updated_at")).alias("time")).agg(
        (100.0 * F.count_if(F.col("conclusion") == "success") / F.count(F.lit(1))).alias("success_rate")
    )


def _completed_jobs(jobs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    completed = _window(
        jobs.where(
            (F.col("event_type") == "workflow_job") & (F.col("action") == "completed") & (F.col("status") == "completed")
        ),
        "completed_at",
        start,
        end,
    )
    return latest_per_key(
        completed,
        ["workflow_job_id"],
        ["completed_at", "received_at", "delivery_id"],
        ["created_at", "started_at", "completed_at"],
    )


def job_minutes(jobs: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Wall-clock minutes of completed jobs per completion day."""
    latest = _completed_jobs(jobs, start, end).where(
        F.col("started_at").isNotNull() & (F.col("completed_at") >= F.col("started_at"))
    )
    seconds = whole_seconds_between(F.col("started_at"), F.col("completed_at"))
    return latest.groupBy(day_start(F.col("completed_at")).alias("time")).agg(
        (F.sum(seconds) / 60.0).alias("execution_minutes")
    )


def job_duration(jobs: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Median and p95 job minutes from start to completion per completion day."""
    latest = _completed_jobs(jobs, start, end).where(
        F.col("started_at").isNotNull() & (F.col("completed_at") >= F.col("started_at"))
    )
    minutes = whole_seconds_between(F.col("started_at"), F.col("completed_at")) / 60.0
    return latest.groupBy(day_start(F.col("completed_at")).alias("time")).agg(*_median_p95(minutes, "minutes"))


def job_queue_wait(jobs: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Median and p95 minutes jobs waited from creation to start, per completion day."""
    latest = _completed_jobs(jobs, start, end).where(
        F.col("created_at").isNotNull() & ~(F.col("started_at") < F.col("created_at")).eqNullSafe(True)
    )
    minutes = whole_seconds_between(F.col("created_at"), F.col("started_at")) / 60.0
    return latest.groupBy(day_start(F.col("completed_at")).alias("time")).agg(*_median_p95(minutes, "minutes"))
