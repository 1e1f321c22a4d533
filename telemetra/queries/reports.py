"""Billing and usage report queries over a lake folder (see :mod:`telemetra.queries`)."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from telemetra.jobs.reports import write_snapshots
from telemetra.operators import reports as R
from telemetra.plans import report_analytics as A
from telemetra.plans import report_dashboards as D
from telemetra.session import checkpoint_dir
from telemetra.sources import raw
from telemetra.sources.tables import stage


def billing_bronze(spark: SparkSession, root: str) -> DataFrame:
    return R.billing_bronze(raw.report_responses(spark, root))


Days = tuple[date | None, date | None]
EVERY_DAY: Days = (None, None)
SERIES_DAYS: Days = (A.DEFAULT_START, A.DEFAULT_END)


def days_before(days: int) -> Days:
    """The report days that a question about the last ``days`` days before its default date reads."""
    return A.DEFAULT_AS_OF - timedelta(days=days), A.DEFAULT_AS_OF - timedelta(days=1)


def usage_bronze(spark: SparkSession, root: str, report_types: tuple[str, ...] | None = None, days: Days = EVERY_DAY) -> DataFrame:
    """Usage records of the chosen report types (None: all) and report days, first and last included."""
    return R.usage_bronze(
        R.select_reports(raw.report_responses(spark, root), report_types, *days),
        R.select_reports(raw.usage_report_lines(spark, root), report_types, *days),
    )


def labelled_reports(spark: SparkSession, root: str, billing: bool = True, usage: bool = True) -> DataFrame:
    """Validated bronze rows of the chosen feeds, each with its reason (null when valid)."""
    combined = R.combine_bronze(
        billing_bronze(spark, root) if billing else None,
        usage_bronze(spark, root) if usage else None,
    )
    return R.label_reports(combined)


def labelled_usage(spark: SparkSession, root: str, report_types: tuple[str, ...], days: Days) -> DataFrame:
    return R.label_reports(R.combine_bronze(None, usage_bronze(spark, root, report_types, days)))


def enterprise_records(spark: SparkSession, root: str, days: Days = EVERY_DAY) -> DataFrame:
    return R.enterprise_usage_daily(labelled_usage(spark, root, ("enterprise",), days))


def user_records(spark: SparkSession, root: str, days: Days = EVERY_DAY) -> DataFrame:
    return R.user_usage_daily(labelled_usage(spark, root, ("users",), days))


def repository_records(spark: SparkSession, root: str, days: Days = EVERY_DAY) -> DataFrame:
    return R.repository_usage_daily(labelled_usage(spark, root, ("repositories",), days))


# -- bronze -------------------------------------------------------------------

def archived(bronze: DataFrame, source: str) -> DataFrame:
    """Write bronze rows as snapshots into a fresh folder under the shared checkpoint folder and read them back."""
    spark = bronze.sparkSession
    folder = f"{checkpoint_dir(spark)}/report-snapshots/{source}/{uuid.uuid4().hex}"
    write_snapshots(bronze, folder)
    return raw.report_snapshot_files(spark, folder, source)


def billing_bronze_collect(spark: SparkSession, root: str) -> DataFrame:
    """Billing line items, as archived in one snapshot per collection."""
    return archived(billing_bronze(spark, root).select(*R.BILLING_BRONZE_COLUMNS), "billing")


def usage_bronze_collect(spark: SparkSession, root: str) -> DataFrame:
    """Usage records, as archived in one snapshot per collection."""
    return archived(usage_bronze(spark, root).select(*R.USAGE_BRONZE_COLUMNS), "usage")


def report_manifest(spark: SparkSession, root: str) -> DataFrame:
    return R.report_manifest(raw.report_responses(spark, root), raw.usage_report_lines(spark, root))


# -- silver tables ------------------------------------------------------------

def billing_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.billing_usage_daily(labelled_reports(spark, root, usage=False))


def enterprise_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return enterprise_records(spark, root)


def user_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return user_records(spark, root)


def repository_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    return repository_records(spark, root)


def user_team_memberships_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.user_team_memberships_daily(labelled_usage(spark, root, ("user_teams",), EVERY_DAY))


def report_quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    return R.report_quarantine(labelled_reports(spark, root)).select(*R.QUARANTINE_COLUMNS)


# -- questions ----------------------------------------------------------------

def billed_consumption_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.billed_consumption_daily(billing_usage_daily(spark, root))


def latest_billing_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_billing_summary(billing_bronze(spark, root))


def billing_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each later collection of a billing report changed."""
    lines = R.billing_lines(labelled_reports(spark, root, usage=False))
    return A.billing_adjustments(lines, R.billing_collections(raw.report_responses(spark, root)))


def credit_reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.credit_reconciliation_daily(billing_bronze(spark, root), user_records(spark, root))


def latest_usage_coverage(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_usage_coverage(usage_bronze(spark, root))


def report_quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.report_quarantine_summary(report_quarantined_records(spark, root))


def report_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.report_coverage_gaps(raw.report_responses(spark, root))


def enterprise_adoption(spark: SparkSession, root: str) -> DataFrame:
    return A.enterprise_adoption(enterprise_records(spark, root, days_before(30)))


def telemetry_health(spark: SparkSession, root: str) -> DataFrame:
    return A.telemetry_health(enterprise_records(spark, root, SERIES_DAYS))


def agents_window_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.agents_window_usage(enterprise_records(spark, root, days_before(30)))


def breakdown_availability(spark: SparkSession, root: str) -> DataFrame:
    return A.breakdown_availability(enterprise_records(spark, root))


def client_traffic(spark: SparkSession, root: str) -> DataFrame:
    return A.client_traffic(enterprise_records(spark, root, days_before(30)))


def client_model_traffic(spark: SparkSession, root: str) -> DataFrame:
    return A.client_model_traffic(enterprise_records(spark, root, days_before(30)))


def customization_interactions(spark: SparkSession, root: str) -> DataFrame:
    return A.customization_interactions(enterprise_records(spark, root, SERIES_DAYS))


def telemetry_gap_users(spark: SparkSession, root: str) -> DataFrame:
    return A.telemetry_gap_users(user_records(spark, root, days_before(7)))


def adoption_phase_users(spark: SparkSession, root: str) -> DataFrame:
    return A.adoption_phase_users(user_records(spark, root, days_before(30)))


def user_client_usage(spark: SparkSession, root: str) -> DataFrame:
    return A.user_client_usage(user_records(spark, root, days_before(30)))


def customization_breadth(spark: SparkSession, root: str) -> DataFrame:
    return A.customization_breadth(user_records(spark, root, SERIES_DAYS))


def team_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    # Two silver tables come from the same labelled rows: stage them once.
    labelled = stage(labelled_usage(spark, root, ("users", "user_teams"), SERIES_DAYS))
    return A.team_usage_daily(R.user_team_memberships_daily(labelled), R.user_usage_daily(labelled))


def review_stage_times(spark: SparkSession, root: str) -> DataFrame:
    return A.review_stage_times(repository_records(spark, root, SERIES_DAYS))


def review_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return A.review_outcomes(repository_records(spark, root, days_before(30)))


def repository_pr_activity(spark: SparkSession, root: str) -> DataFrame:
    return A.repository_pr_activity(repository_records(spark, root, SERIES_DAYS))


# -- dashboard series -----------------------------------------------------------

def dash_active_users(spark: SparkSession, root: str) -> DataFrame:
    return D.active_users(enterprise_records(spark, root, SERIES_DAYS))


def dash_interactions(spark: SparkSession, root: str) -> DataFrame:
    return D.interactions(enterprise_records(spark, root, SERIES_DAYS))


def dash_acceptance_ratio(spark: SparkSession, root: str) -> DataFrame:
    return D.acceptance_ratio(enterprise_records(spark, root, SERIES_DAYS))


def dash_lines_changed(spark: SparkSession, root: str) -> DataFrame:
    return D.lines_changed(enterprise_records(spark, root, SERIES_DAYS))


def dash_users_by_surface(spark: SparkSession, root: str) -> DataFrame:
    return D.users_by_surface(enterprise_records(spark, root, SERIES_DAYS))


def dash_requests_by_client(spark: SparkSession, root: str) -> DataFrame:
    return D.requests_by_client(enterprise_records(spark, root, SERIES_DAYS))


def dash_client_tokens(spark: SparkSession, root: str) -> DataFrame:
    return D.client_tokens(enterprise_records(spark, root, SERIES_DAYS))


def dash_customization_categories(spark: SparkSession, root: str) -> DataFrame:
    return D.customization_categories(enterprise_records(spark, root, SERIES_DAYS))


def dash_reported_pr_activity(spark: SparkSession, root: str) -> DataFrame:
    return D.reported_pr_activity(enterprise_records(spark, root, SERIES_DAYS))


def dash_interactions_per_user(spark: SparkSession, root: str) -> DataFrame:
    return D.interactions_per_user(enterprise_records(spark, root, SERIES_DAYS))
