"""Licence utilisation and inactive licensed users."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.plans.audit_analytics import AUTHENTICATION_ACTIONS, DEFAULT_AS_OF, latest_audit_documents


def license_utilization(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("complete")).select(
        "enterprise_slug", "snapshot_date", "total_seats_purchased", "total_seats_consumed",
        (F.col("total_seats_purchased") - F.col("total_seats_consumed")).alias("available_seats"),
    )


def _latest_roster(users: DataFrame, licenses: DataFrame) -> DataFrame:
    """Named users of each enterprise's latest snapshot with their licence."""
    keys = ["enterprise_slug", "snapshot_date", "github_login"]
    latest_day = users.groupBy("enterprise_slug").agg(F.max("snapshot_date").alias("snapshot_date"))
    return (
        users.where(F.col("github_login").isNotNull())
        .join(latest_day, ["enterprise_slug", "snapshot_date"], "left_semi")
        .join(licenses.select(*keys, "license_type"), keys, "inner")
    )


def _last_activity(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Last event per lower-cased login that is more than a sign-in, in the year before ``as_of``."""
    lo = F.lit(as_of - timedelta(days=365)).cast("timestamp")
    hi = F.lit(as_of + timedelta(days=1)).cast("timestamp")
    candidates = bronze.where(
        F.col("actor").isNotNull()
        & ~F.coalesce(F.col("actor_is_bot"), F.lit(False))
        & (F.col("event_timestamp") >= lo)
        & (F.col("event_timestamp") < hi)
    )
    return (
        latest_audit_documents(candidates, ["actor", "action", "event_timestamp"])
        .where(~F.coalesce(F.col("action").isin(*AUTHENTICATION_ACTIONS), F.lit(False)))
        .groupBy(F.lower("actor").alias("_login"))
        .agg(F.max("event_timestamp").alias("last_active_at"))
    )


def inactive_users(
    users: DataFrame, licenses: DataFrame, bronze: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Licensed users of each enterprise's latest snapshot without recent real activity.

    Activity is audit-family events by non-bot actors in the year before
    ``as_of`` (one per document id), excluding authentication-only actions,
    matched to roster logins case-insensitively.
    """
    roster, activity = _latest_roster(users, licenses), _last_activity(bronze, as_of)
    as_of_ts = F.lit(as_of).cast("timestamp")
    joined = roster.withColumn("_login", F.lower("github_login")).join(activity, "_login", "left")
    inactive = joined.where(
        F.col("last_active_at").isNull() | (F.col("last_active_at") < F.lit(as_of - timedelta(days=days)).cast("timestamp"))
    )
    return inactive.select(
        "enterprise_slug", "github_login", "github_name", "license_type", "member_roles", "enterprise_roles",
        "last_active_at", F.timestamp_diff("DAY", F.col("last_active_at"), as_of_ts).alias("inactive_days"),
    ).orderBy(F.col("last_active_at").asc_nulls_first(), F.col("github_login"))


def license_seat_review(
    users: DataFrame, licenses: DataFrame, audit: DataFrame, deliveries: DataFrame, usage: DataFrame, memberships: DataFrame, billing: DataFrame,
    as_of: datetime = DEFAULT_AS_OF, days: int = 30,
) -> DataFrame:
    """For every licensed user: last activity in each feed, and the teams and cost of the last ``days`` days.

    Each feed is folded to one row a login before it is joined, so no user is
    repeated. Logins match whatever their case.
    """
    own = ["enterprise_slug", "_login"]
    last_day = F.lit(as_of.date())
    recent = (F.col("report_day") >= F.date_sub(last_day, days)) & (F.col("report_day") < last_day)
    by_user = F.lower("user_login").alias("_login")
    sent = deliveries.where(F.col("event_at") < F.lit(as_of).cast("timestamp")).groupBy(F.lower("sender_login").alias("_login")).agg(F.max("event_at").alias("last_webhook_at"))
    assisted = usage.where(F.col("report_day") < last_day).groupBy("enterprise_slug", by_user).agg(F.max("report_day").alias("last_assistant_day"))
    teams = memberships.where(recent).groupBy("enterprise_slug", by_user).agg(F.array_sort(F.collect_set("team_slug")).alias("team_slugs"))
    billed = billing.where(recent).groupBy("enterprise_slug", by_user).agg(F.sum("net_amount").cast("decimal(38,12)").alias("net_amount"))
    joined = _latest_roster(users, licenses).withColumn("_login", F.lower("github_login"))
    for side, keys in ((_last_activity(audit, as_of), ["_login"]), (sent, ["_login"]), (assisted, own), (teams, own), (billed, own)):
        joined = joined.join(side, keys, "left")
    return joined.select(
        "enterprise_slug", "github_login", "license_type", F.col("last_active_at").alias("last_audit_at"), "last_webhook_at", "last_assistant_day",
        F.coalesce("team_slugs", F.array().cast("array<string>")).alias("team_slugs"), F.coalesce("net_amount", F.lit(0).cast("decimal(38,12)")).alias("net_amount"),
    )


def license_seat_periods(licenses: DataFrame, summary: DataFrame) -> DataFrame:
    """When each user held a licence without a break, by complete snapshots, and the first snapshot without it."""
    in_order = Window.partitionBy("enterprise_slug").orderBy("snapshot_date")
    snapshots = summary.where("complete").select(
        "enterprise_slug", "snapshot_date", F.row_number().over(in_order).alias("_number"), F.lead("snapshot_date").over(in_order).alias("_next")
    )
    seat = ["enterprise_slug", "github_login", "license_type"]
    held = licenses.where("github_login is not null").select("enterprise_slug", F.lower("github_login").alias("github_login"), "license_type", "snapshot_date").distinct()
    # Snapshot numbers grow as fast as the seat's own count while it is listed in each.
    run = F.col("_number") - F.row_number().over(Window.partitionBy(*seat).orderBy("_number"))
    return held.join(snapshots, ["enterprise_slug", "snapshot_date"]).withColumn("_run", run).groupBy(*seat, "_run").agg(
        F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot"), F.count(F.lit(1)).alias("snapshots"),
        F.max_by("_next", "snapshot_date").alias("missing_since"),
    ).drop("_run")


# Reference SQL (DuckDB dialect) over the raw ``roster_pages`` table for
# :func:`license_utilization` of the published (complete) snapshots.
LICENSE_UTILIZATION_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY enterprise_slug, snapshot_date, page_number ORDER BY collected_at DESC, page_key DESC) AS rn
  FROM roster_pages
),
pages AS (
  SELECT enterprise_slug, TRY_CAST(snapshot_date AS DATE) AS snapshot_date, page_number, http_status,
         CASE WHEN json_valid(body) AND json_type(body, '$.users') = 'ARRAY' THEN json_array_length(body, '$.users') END AS users,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.total_seats_consumed') AS INTEGER) END AS consumed,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.total_seats_purchased') AS INTEGER) END AS purchased
  FROM latest WHERE rn = 1
),
snapshots AS (
  SELECT enterprise_slug, snapshot_date,
         arg_max(purchased, page_number) FILTER (WHERE purchased IS NOT NULL) AS total_seats_purchased,
         arg_max(consumed, page_number) FILTER (WHERE consumed IS NOT NULL) AS total_seats_consumed,
         min(page_number) AS first_page, max(page_number) AS last_page, count(*) AS pages,
         bool_and(http_status = 200 AND users IS NOT NULL) AS all_ok,
         arg_max(users, page_number) AS last_users
  FROM pages
  GROUP BY 1, 2
)
SELECT enterprise_slug, snapshot_date, total_seats_purchased, total_seats_consumed,
       total_seats_purchased - total_seats_consumed AS available_seats
FROM snapshots
WHERE first_page = 1 AND pages = last_page AND all_ok AND last_users < 100
"""
