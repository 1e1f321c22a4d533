"""Licence roster queries over a lake folder (see :mod:`telemetra.queries`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import identity as I
from telemetra.plans import roster as P
from telemetra.queries import reports
from telemetra.queries.audit import bronze as audit_bronze
from telemetra.queries.webhooks import canonical_columns
from telemetra.sources import raw


def roster_users(spark: SparkSession, root: str) -> DataFrame:
    return I.roster_users(raw.roster_pages(spark, root)).select(*I.USER_COLUMNS)


def roster_licenses(spark: SparkSession, root: str) -> DataFrame:
    return I.roster_licenses(raw.roster_pages(spark, root)).select(*I.LICENSE_COLUMNS)


def license_utilization(spark: SparkSession, root: str) -> DataFrame:
    return P.license_utilization(I.snapshot_summary(raw.roster_pages(spark, root)))


def inactive_users(spark: SparkSession, root: str) -> DataFrame:
    pages = raw.roster_pages(spark, root)
    return P.inactive_users(I.roster_users(pages), I.roster_licenses(pages), audit_bronze(spark, root))


def license_seat_periods(spark: SparkSession, root: str) -> DataFrame:
    pages = raw.roster_pages(spark, root)
    return P.license_seat_periods(I.roster_licenses(pages), I.snapshot_summary(pages))


def license_seat_review(spark: SparkSession, root: str) -> DataFrame:
    pages = raw.roster_pages(spark, root)
    return P.license_seat_review(
        I.roster_users(pages), I.roster_licenses(pages), audit_bronze(spark, root), canonical_columns(spark, root, "event_at", "sender_login"),
        reports.user_usage_daily(spark, root), reports.user_team_memberships_daily(spark, root), reports.billing_usage_daily(spark, root),
    )
