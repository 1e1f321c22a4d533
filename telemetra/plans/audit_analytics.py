"""Questions over audit bronze rows, raw audit lines and assistant usage records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators.latest import latest_per_key

DEFAULT_RAW_DAY = date(2026, 8, 30)
DEFAULT_AS_OF = datetime(2026, 8, 31)
# Actions that only record authentication, not activity.
AUTHENTICATION_ACTIONS = (
    "user.login",
    "user.failed_login",
    "user.two_factor_authentication_failed",
    "org.saml_sso_auth",
    "business.saml_sso_response",
)
PERCENTILE_ACCURACY = 10000


def raw_recent(raw: DataFrame, day: date = DEFAULT_RAW_DAY, rows: int = 100) -> DataFrame:
    """Latest raw events of one day partition with their source object."""
    in_day = raw.where(
        (F.col("year") == f"{day.year:04d}") & (F.col("month") == f"{day.month:02d}") & (F.col("day") == f"{day.day:02d}")
    )
    return (
        in_day.orderBy(F.col("timestamp_ms").desc_nulls_last(), F.col("source_key"), F.col("document_id"))
        .limit(rows)
        .select(
            F.timestamp_millis("timestamp_ms").alias("event_time"),
            "action", "actor", "org", "repo", "document_id", "source_key",
        )
    )


def raw_action_counts(raw: DataFrame) -> DataFrame:
    """Events and distinct actors per action after keeping one row per document id."""
    latest = latest_per_key(raw, ["document_id"], ["timestamp_ms", "source_key"], ["action", "actor"])
    return latest.groupBy("action").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("actor").alias("distinct_actors"))


def recent(bronze: DataFrame, rows: int = 100) -> DataFrame:
    return (
        bronze.orderBy(F.col("event_timestamp").desc_nulls_last(), F.col("source_object_key"), F.col("source_record_index"))
        .limit(rows)
        .select(
            "event_timestamp", "action", "actor", "organization", "repository", "document_id", "record_family",
            "source_object_key", "source_record_index",
        )
    )


def hourly_activity(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(F.date_trunc("hour", "event_timestamp").alias("event_hour"), "action_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("actor").alias("distinct_actors"),
        F.countDistinct("repository").alias("distinct_repositories"),
    )


def normalization_latency(bronze: DataFrame) -> DataFrame:
    delay = (F.unix_micros("normalized_at") - F.unix_micros("event_timestamp")) / 1_000_000.0
    return bronze.groupBy("action_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.percentile_approx(delay, 0.95, PERCENTILE_ACCURACY).cast("double").alias("p95_delay_seconds"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def duplicates(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("document_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct(F.struct("source_object_key", "source_object_version")).alias("objects"),
            F.min("normalized_at").alias("first_normalized_at"),
            F.max("normalized_at").alias("last_normalized_at"),
        )
        .where(F.col("occurrences") > 1)
    )


def integrity_conflicts(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("document_id")
        .agg(
            F.countDistinct("payload_sha256").alias("payload_hashes"),
            F.count(F.lit(1)).alias("occurrences"),
            F.min("normalized_at").alias("first_normalized_at"),
            F.max("normalized_at").alias("last_normalized_at"),
        )
        .where(F.col("payload_hashes") > 1)
    )


def api_outcomes(bronze: DataFrame) -> DataFrame:
    return (
        bronze.where(F.col("action") == "api.request")
        .groupBy("request_method", "route", "status_code")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("actor").alias("distinct_actors"))
    )


def object_reconciliation(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("source_bucket", "source_object_key", "source_object_version").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("source_record_index").alias("min_record_index"),
        F.max("source_record_index").alias("max_record_index"),
    )


def webhook_correlation(
    bronze: DataFrame, events: DataFrame, start: datetime = datetime(2026, 6, 1), end: datetime = datetime(2026, 9, 11)
) -> DataFrame:
    """Audit and webhook volume per repository id; each side pre-aggregated, then a full join."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    audit = (
        bronze.where(F.col("repository_id").isNotNull() & (F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi))
        .groupBy("repository_id")
        .agg(F.count(F.lit(1)).alias("audit_events"))
    )
    hooks = (
        events.where(F.col("repository_id").isNotNull() & (F.col("event_at") >= lo) & (F.col("event_at") < hi))
        .groupBy("repository_id")
        .agg(F.count(F.lit(1)).alias("webhook_events"))
    )
    return audit.join(hooks, "repository_id", "full").select(
        "repository_id",
        F.coalesce("audit_events", F.lit(0)).cast("bigint").alias("audit_events"),
        F.coalesce("webhook_events", F.lit(0)).cast("bigint").alias("webhook_events"),
    )


CANONICAL_AUDIT_COLUMNS = (
    "event_timestamp", "action", "actor", "organization", "repository", "repository_id", "payload_sha256",
    "source_object_key", "source_record_index", "normalized_at",
)


def canonical_events(bronze: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per audit document id; ids with conflicting payloads are set aside.

    ``extra_columns`` are carried from the kept row as well.
    """
    carried = [*CANONICAL_AUDIT_COLUMNS, *extra_columns]
    audit = bronze.where(F.col("record_family") == "audit")
    grouped = audit.groupBy("document_id").agg(
        F.min("payload_sha256").alias("_min_sha"),
        F.max("payload_sha256").alias("_max_sha"),
        F.count(F.lit(1)).alias("occurrences"),
        F.max_by(F.struct(*carried), F.struct("normalized_at", "source_object_key", "source_record_index")).alias("_row"),
    )
    return grouped.where(F.col("_min_sha") == F.col("_max_sha")).select(
        "document_id", *[F.col(f"_row.{c}").alias(c) for c in carried], "occurrences"
    )


def canonical_columns(bronze: DataFrame, columns: Sequence[str], wanted: Column | None = None) -> DataFrame:
    """Some columns of the canonical events, if given only of ``wanted`` ones.

    The same rows as :func:`canonical_events` keeps, but other events go
    through the shuffle as their id and hash alone.
    """
    row = F.struct(*columns)
    if wanted is not None:
        row = F.when(wanted, row)
    grouped = bronze.where(F.col("record_family") == "audit").groupBy("document_id").agg(
        F.min("payload_sha256").alias("_min_sha"),
        F.max("payload_sha256").alias("_max_sha"),
        F.max_by(row, F.struct("normalized_at", "source_object_key", "source_record_index")).alias("_row"),
    )
    return grouped.where((F.col("_min_sha") == F.col("_max_sha")) & F.col("_row").isNotNull()).select("_row.*")


def latest_audit_documents(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Audit-family rows, one per document id (greatest normalized_at, object key, record index)."""
    return latest_per_key(
        bronze.where(F.col("record_family") == "audit"),
        ["document_id"],
        ["normalized_at", "source_object_key", "source_record_index"],
        columns,
    )


# Action categories whose changes alter repository, organisation or
# enterprise administration.
PRIVILEGED_CATEGORIES = (
    "repo", "protected_branch", "org", "team", "business", "hook", "integration_installation",
    "oauth_access", "personal_access_token", "environment",
)


def privileged_changes_near_merge(
    bronze: DataFrame, merges: DataFrame, window_hours: int = 24, categories: tuple[str, ...] = PRIVILEGED_CATEGORIES
) -> DataFrame:
    """Privileged audit changes on a repository within ``window_hours`` of a pull-request merge there.

    One row per change (never one per change-merge pair): how many merges of
    the repository fall within the window, and the nearest merge before and
    after it. Changes and merges share a timeline partitioned by repository
    and hour; each merge is copied into every hour bucket it can be near, so
    a range-framed window per partition sees all merges that matter while no
    partition holds more than one hour of one repository's changes.
    """
    changes = latest_audit_documents(
        bronze.where(F.col("repository_id").isNotNull() & F.col("event_timestamp").isNotNull()),
        ["event_timestamp", "action", "action_category", "actor", "repository", "repository_id", "operation_type"],
    ).where(F.col("action_category").isin(*categories) & (F.coalesce(F.col("operation_type"), F.lit("")) != "access"))
    reach = window_hours * 3600
    change_rows = changes.select(
        "repository_id", F.floor(F.unix_seconds("event_timestamp") / 3600).alias("_hour"),
        F.unix_seconds("event_timestamp").alias("_t"), F.lit(False).alias("_is_merge"),
        "document_id", "event_timestamp", "action", "actor", "repository", F.lit(None).cast("timestamp").alias("_merged_at"),
    )
    merge_hour = F.floor(F.unix_seconds("merged_at") / 3600)
    merge_rows = merges.where(F.col("merged_at").isNotNull() & F.col("repository_id").isNotNull()).select(
        "repository_id",
        F.explode(F.sequence(merge_hour - window_hours - 1, merge_hour + window_hours + 1)).alias("_hour"),
        F.unix_seconds("merged_at").alias("_t"), F.lit(True).alias("_is_merge"),
        F.lit(None).cast("string").alias("document_id"), F.lit(None).cast("timestamp").alias("event_timestamp"),
        F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("actor"),
        F.lit(None).cast("string").alias("repository"), F.col("merged_at").alias("_merged_at"),
    )
    timeline = change_rows.unionByName(merge_rows)
    ordered = Window.partitionBy("repository_id", "_hour").orderBy("_t")
    around = ordered.rangeBetween(-reach, reach)
    before = ordered.rangeBetween(-reach, 0)
    after = ordered.rangeBetween(0, reach)
    merge_time = F.when(F.col("_is_merge"), F.col("_merged_at"))
    scored = timeline.select(
        "*",
        F.count(merge_time).over(around).alias("merges_within_window"),
        F.max(merge_time).over(before).alias("last_merge_before"),
        F.min(merge_time).over(after).alias("next_merge_after"),
    )
    return scored.where(~F.col("_is_merge") & (F.col("merges_within_window") > 0)).select(
        "repository_id", "repository", "document_id", "event_timestamp", "action", "actor",
        "merges_within_window", "last_merge_before", "next_merge_after",
    )


def daily_rollup(bronze: DataFrame) -> DataFrame:
    """Per UTC event day, organisation and action category over canonical audit events.

    Each document counts once (its latest copy); documents whose copies carry
    different payloads are set aside, as in :func:`canonical_events`.
    """
    rows = canonical_events(bronze, ("action_category", "actor_is_bot", "operation_type"))
    return rows.groupBy(F.to_date("event_timestamp").alias("event_day"), "organization", "action_category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("actor").alias("distinct_actors"),
        F.countDistinct("repository").alias("distinct_repositories"),
        F.count_if(F.coalesce(F.col("actor_is_bot"), F.lit(False))).alias("bot_events"),
        F.count_if(F.col("operation_type").isin("create", "modify", "remove")).alias("changes"),
    )


GIT_COLUMNS = ("event_timestamp", "action", "organization_id", "repository_id", "actor_id", "source_ip")
GIT_ACTIONS = ("git.clone", "git.fetch", "git.push")


def git_activity_daily(events: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Clones, fetches and pushes per repository and day, against the mean of the ``baseline_days`` days before.

    A repository that is read far more than it used to be stands out by its
    ``volume_ratio``. Days without events count as none in the mean, which
    leaves the day itself out.
    """
    group = ("organization_id", "repository_id", "operation")
    git = events.where(F.col("action").isin(*GIT_ACTIONS))
    daily = git.groupBy(F.to_date("event_timestamp").alias("event_day"), *group[:2], F.substring_index("action", ".", -1).alias("operation")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("actor_id").alias("actors"), F.countDistinct("source_ip").alias("source_ips")
    )
    # One row a day and group by now, so a window holds at most as many rows as the lake has days.
    before = Window.partitionBy(*group).orderBy(F.unix_date("event_day")).rangeBetween(-baseline_days, -1)
    baseline = F.coalesce(F.sum("events").over(before), F.lit(0)) / F.lit(float(baseline_days))
    compared = daily.withColumn("baseline_events", baseline)
    ratio = F.when(F.col("baseline_events") > 0, F.col("events") / F.col("baseline_events"))
    return compared.select("event_day", *group, "events", "actors", "source_ips", "baseline_events", ratio.alias("volume_ratio"))


ACTOR_COLUMNS = ("event_timestamp", "actor_id", "actor", "action_category")


def actor_activity_daily(audit: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Audit events by category beside webhook deliveries sent, per account and day.

    ``audit`` has the columns of ``ACTOR_COLUMNS``, ``deliveries`` ``event_at``,
    ``sender_id`` and ``sender_login``. Accounts that one side never shows are
    marked by ``active_on``: an account that pushes but leaves no audit trail,
    or the other way round.
    """
    who = ("activity_day", "actor_id")
    by_category = audit.where("actor_id is not null").groupBy(F.to_date("event_timestamp").alias("activity_day"), "actor_id", "action_category").agg(
        F.count(F.lit(1)).alias("events"), F.max("actor").alias("login")
    )
    sent = deliveries.where("sender_id is not null").groupBy(F.to_date("event_at").alias("activity_day"), F.col("sender_id").alias("actor_id")).agg(
        F.count(F.lit(1)).alias("sent"), F.max("sender_login").alias("login")
    )
    none = F.lit(0).cast("bigint")
    sides = by_category.select(*who, "login", "events", F.struct("action_category", "events").alias("category"), none.alias("sent")).unionByName(
        sent.select(*who, "login", none.alias("events"), F.lit(None).cast("struct<action_category: string, events: bigint>").alias("category"), "sent")
    )
    daily = sides.groupBy(*who).agg(
        F.max("login").alias("login"), F.sum("events").alias("audit_events"),
        # One element for each category seen that day.
        F.sort_array(F.collect_list("category")).alias("audit_categories"), F.sum("sent").alias("webhook_deliveries"),
    )
    account = Window.partitionBy("actor_id")
    audited, sending = (F.max(F.col(c) > 0).over(account) for c in ("audit_events", "webhook_deliveries"))
    return daily.select(
        *who, F.max("login").over(account).alias("actor_login"), "audit_events", "audit_categories", "webhook_deliveries",
        F.when(audited & sending, "both").when(audited, "audit").otherwise("webhook").alias("active_on"),
    )
