"""Webhook queries over a lake folder (see :mod:`telemetra.queries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import webhooks as W
from telemetra.plans import webhook_activity as A
from telemetra.plans import webhook_bronze as B
from telemetra.plans import webhook_dashboards as D
from telemetra.sources import raw
from telemetra.sources.tables import stage


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return raw.webhook_deliveries(spark, root)


def canonical_with(
    spark: SparkSession, root: str, families: tuple[str, ...] = (), keep_payload: bool = True
) -> DataFrame:
    """Canonical events, carrying typed columns of the named family tables.

    ``keep_payload=False`` leaves the verbatim payload out of the shuffle.
    """
    labelled = W.label_deliveries(_bronze(spark, root), families=families)
    return W.split_batch(labelled, keep_payload=keep_payload).canonical


def canonical_columns(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return W.canonical_columns(W.label_deliveries(_bronze(spark, root)), columns)


def family(spark: SparkSession, root: str, name: str) -> DataFrame:
    return W.family_events(W.label_deliveries(_bronze(spark, root), families=(name,)), name)


# -- refined tables ---------------------------------------------------------

def webhook_canonical_events(spark: SparkSession, root: str) -> DataFrame:
    return canonical_with(spark, root).select(*W.EVENT_COLUMNS)


def webhook_quarantined_events(spark: SparkSession, root: str) -> DataFrame:
    # Invalid rows and conflicts both come from the labelled rows: stage them once.
    labelled = stage(W.label_deliveries(_bronze(spark, root)))
    return W.batch_quarantine(labelled, W.split_batch(labelled))


def family_workflow_runs(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "workflow_runs")


def family_workflow_jobs(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "workflow_jobs")


def family_push_events(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "push_events")


def family_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "pull_requests")


def family_issues(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "issues")


def family_security_alerts(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "security_alerts")


def family_organization_activity(spark: SparkSession, root: str) -> DataFrame:
    return family(spark, root, "organization_activity")


# -- bronze questions -------------------------------------------------------

def webhook_deliveries_flat(spark: SparkSession, root: str) -> DataFrame:
    return B.deliveries_flat(_bronze(spark, root))


def webhook_type_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return B.type_action_counts(_bronze(spark, root))


def most_active_repositories(spark: SparkSession, root: str) -> DataFrame:
    return B.most_active_repositories(_bronze(spark, root))


def pull_request_events_bronze(spark: SparkSession, root: str) -> DataFrame:
    return B.pull_request_events(_bronze(spark, root))


def workflow_outcomes_bronze(spark: SparkSession, root: str) -> DataFrame:
    return B.workflow_outcomes(_bronze(spark, root))


def push_commit_counts_bronze(spark: SparkSession, root: str) -> DataFrame:
    return B.push_commit_counts(_bronze(spark, root))


def webhook_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return B.duplicate_ids(_bronze(spark, root))


def webhook_payload_profile(spark: SparkSession, root: str) -> DataFrame:
    return B.payload_profile(_bronze(spark, root))


def workflow_jobs_view(spark: SparkSession, root: str) -> DataFrame:
    return B.workflow_jobs_view(_bronze(spark, root))


def webhook_month_sample(spark: SparkSession, root: str) -> DataFrame:
    return B.month_sample(_bronze(spark, root))


# -- silver questions -------------------------------------------------------

def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    labelled = stage(W.label_deliveries(_bronze(spark, root)))
    split = W.split_batch(labelled)
    return A.delivery_reconciliation(split.canonical, W.batch_quarantine(labelled, split))


def job_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return A.job_lifecycle(family(spark, root, "workflow_jobs"))


def push_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.push_activity(family(spark, root, "push_events"))


def pull_request_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.pull_request_activity(family(spark, root, "pull_requests"))


def pull_request_time_to_close(spark: SparkSession, root: str) -> DataFrame:
    return A.pull_request_time_to_close(family(spark, root, "pull_requests"))


def security_alert_transitions(spark: SparkSession, root: str) -> DataFrame:
    return A.security_alert_transitions(family(spark, root, "security_alerts"))


def issue_relationship_changes(spark: SparkSession, root: str) -> DataFrame:
    return A.issue_relationship_changes(family(spark, root, "issues"))


def current_pull_request_state(spark: SparkSession, root: str) -> DataFrame:
    return A.current_pull_request_state(family(spark, root, "pull_requests"))


def current_workflow_run_state(spark: SparkSession, root: str) -> DataFrame:
    return A.current_workflow_run_state(family(spark, root, "workflow_runs"))


def push_commits(spark: SparkSession, root: str) -> DataFrame:
    return A.push_commits(canonical_with(spark, root))


def repository_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    events = canonical_with(spark, root, ("workflow_runs", "push_events", "pull_requests"), keep_payload=False)
    return A.repository_daily_rollup(events)


# -- dashboard series -------------------------------------------------------

def dash_pr_transitions(spark: SparkSession, root: str) -> DataFrame:
    return D.pr_transitions(family(spark, root, "pull_requests"))


def dash_commits_per_pr(spark: SparkSession, root: str) -> DataFrame:
    return D.commits_per_pr(family(spark, root, "pull_requests"))


def dash_pr_change_size(spark: SparkSession, root: str) -> DataFrame:
    return D.pr_change_size(family(spark, root, "pull_requests"))


def dash_time_to_merge(spark: SparkSession, root: str) -> DataFrame:
    return D.time_to_merge(family(spark, root, "pull_requests"))


def dash_push_activity(spark: SparkSession, root: str) -> DataFrame:
    return D.push_activity(family(spark, root, "push_events"))


def dash_workflow_conclusions(spark: SparkSession, root: str) -> DataFrame:
    return D.workflow_conclusions(family(spark, root, "workflow_runs"))


def dash_workflow_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return D.workflow_success_rate(family(spark, root, "workflow_runs"))


def dash_job_minutes(spark: SparkSession, root: str) -> DataFrame:
    return D.job_minutes(family(spark, root, "workflow_jobs"))


def dash_job_duration(spark: SparkSession, root: str) -> DataFrame:
    return D.job_duration(family(spark, root, "workflow_jobs"))


def dash_job_queue_wait(spark: SparkSession, root: str) -> DataFrame:
    return D.job_queue_wait(family(spark, root, "workflow_jobs"))


def workflow_job_labels(spark: SparkSession, root: str) -> DataFrame:
    return A.workflow_job_labels(family(spark, root, "workflow_jobs"))


# -- daily flow and usage -----------------------------------------------------

def actions_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    # One pass over the payloads serves both families.
    events = stage(canonical_with(spark, root, ("workflow_runs", "workflow_jobs"), keep_payload=False))
    return A.actions_usage_daily(W.family_table(events, "workflow_runs"), W.family_table(events, "workflow_jobs"))


def pull_request_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.pull_request_flow_daily(family(spark, root, "pull_requests"))


def security_alert_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.security_alert_backlog_daily(stage(family(spark, root, "security_alerts")))
