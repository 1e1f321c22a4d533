"""Questions over billing and usage silver tables and bronze snapshots.

Day-window parameters are dates; ``as_of`` windows are ``[as_of - n, as_of)``
and ``start``/``end`` windows are inclusive, as each question states.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import lenient_double, lenient_long

DEFAULT_AS_OF = date(2026, 8, 31)
DEFAULT_START = date(2026, 6, 1)
DEFAULT_END = date(2026, 8, 30)
MONEY = "decimal(38,12)"
CUSTOMIZATION_CATEGORIES = ("skill", "custom_agent", "mcp", "slash_cmd", "plugin")

_TOKEN_USAGE = "token_usage struct<prompt_tokens_sum: string, output_tokens_sum: string, avg_tokens_per_request: string>"
CLIENT_BREAKDOWN_SCHEMA = (
    f"array<struct<client: string, request_count: string, session_count: string, {_TOKEN_USAGE}, "
    f"totals_by_model: array<struct<model: string, model_selection_mode: string, request_count: string, {_TOKEN_USAGE}>>>>"
)
REVIEW_TIMES_SCHEMA = (
    "array<struct<authored_by: string, reviewed_by: string, total_merged: string, "
    "median_minutes_ready_to_first_review: string, p90_minutes_ready_to_first_review: string, "
    "median_minutes_first_to_final_review: string, p90_minutes_first_to_final_review: string, "
    "median_minutes_final_review_to_merge: string, p90_minutes_final_review_to_merge: string>>"
)


def _days_before(frame: DataFrame, as_of: date, days: int) -> DataFrame:
    day = F.col("report_day")
    return frame.where((day >= F.lit(as_of - timedelta(days=days))) & (day < F.lit(as_of)))


def _between(frame: DataFrame, start: date, end: date) -> DataFrame:
    day = F.col("report_day")
    return frame.where((day >= F.lit(start)) & (day <= F.lit(end)))


def customization_schema(category: str) -> str:
    return f"array<struct<{category}: string, interaction_count: string>>"


# -- billing ------------------------------------------------------------------

def billed_consumption_daily(billing: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Exact net quantity and amount per day, type, organisation, product, SKU, model."""
    dec = "decimal(38,12)"
    return (
        _between(billing, start, end)
        .groupBy("report_day", "report_type", "organization_login", "product", "sku", "model")
        .agg(F.sum("net_quantity").cast(dec).alias("net_quantity"), F.sum("net_amount").cast(dec).alias("net_amount"))
    )


def _latest_collection_rows(bronze: DataFrame, group: list[str]) -> DataFrame:
    latest = bronze.groupBy(*group).agg(F.max("collection_date").alias("collection_date"))
    return bronze.join(latest, [*group, "collection_date"], "left_semi")


def latest_billing_summary(billing_bronze: DataFrame) -> DataFrame:
    """Net consumption straight from bronze, using each day's whole latest collection."""
    latest = _latest_collection_rows(billing_bronze, ["enterprise_slug", "report_day", "report_type"])
    return latest.groupBy(
        "enterprise_slug", "report_day", "report_type", "organization_login", "product", "sku", "model"
    ).agg(F.sum("net_quantity").alias("net_quantity"), F.sum("net_amount").alias("net_amount"))


def billing_adjustments(lines: DataFrame, collections: DataFrame) -> DataFrame:
    """What each later collection of a billing report changed: lines added, removed or altered, and the amounts moved.

    ``lines`` are those of every collection, ``collections`` names them all,
    so that a line also counts as removed by a collection without items.
    """
    report = ["enterprise_slug", "report_type", "report_day"]
    in_order = Window.partitionBy(*report).orderBy("collection_date")
    steps = collections.select(
        *report, "collection_date", (F.row_number().over(in_order) > 1).alias("_later"), F.lead("collection_date").over(in_order).alias("_next")
    )
    measures = ("net_quantity", "net_amount")
    summed = lines.groupBy(*report, "collection_date", "billing_usage_key", "user_login").agg(
        *[F.sum(F.coalesce(c, F.lit(0).cast(MONEY))).cast(MONEY).alias(c) for c in measures]
    )
    # Each line stands on the later side of its own collection and on the earlier side of the next.
    line = F.struct(*measures)
    sides = F.array(
        F.struct(F.when(F.col("_later"), F.col("collection_date")).alias("collection_date"), F.lit(None).cast(f"struct<net_quantity: {MONEY}, net_amount: {MONEY}>").alias("before"), line.alias("after")),
        F.struct(F.col("_next").alias("collection_date"), line.alias("before"), F.lit(None).cast(f"struct<net_quantity: {MONEY}, net_amount: {MONEY}>").alias("after")),
    )
    compared = (
        summed.join(steps, [*report, "collection_date"])
        .select("billing_usage_key", *report, "user_login", F.inline(sides))
        .where("collection_date is not null")
        .groupBy("billing_usage_key", "collection_date", *report, "user_login")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(F.col("before") != F.col("after"), "changed")
    none = F.lit(0).cast(MONEY)
    return compared.select(
        "billing_usage_key", "collection_date", *report, "user_login", change.alias("change"),
        F.col("before.net_quantity").alias("previous_net_quantity"), F.col("after.net_quantity").alias("net_quantity"),
        F.col("before.net_amount").alias("previous_net_amount"), F.col("after.net_amount").alias("net_amount"),
        (F.coalesce("after.net_amount", none) - F.coalesce("before.net_amount", none)).cast(MONEY).alias("amount_change"),
    ).where("change is not null")


def credit_reconciliation_daily(billing_bronze: DataFrame, user_usage: DataFrame) -> DataFrame:
    """Credits billed per user and day beside the credits the usage report shows; credits without a user share a null login."""
    billed = _latest_collection_rows(billing_bronze.where(F.col("report_type") == "ai_credit"), ["enterprise_slug", "report_day", "report_type"])
    none = F.lit(0).cast(MONEY)
    login = F.nullif(F.lower("user_login"), F.lit("")).alias("user_login")

    def credits(column: str) -> Column:
        return F.coalesce(F.col(column).try_cast(MONEY), none)

    sides = billed.select(F.try_to_date("report_day").alias("report_day"), "enterprise_slug", login, credits("gross_quantity").alias("billed"), none.alias("reported"), F.lit(True).alias("is_billing"))
    sides = sides.unionByName(user_usage.select("report_day", "enterprise_slug", login, none.alias("billed"), credits("ai_credits_used").alias("reported"), F.lit(False).alias("is_billing")))
    found = F.when(~F.max("is_billing"), "usage").when(F.min("is_billing"), "billing").otherwise("both")
    summed = sides.groupBy("report_day", "enterprise_slug", "user_login").agg(
        F.sum("billed").cast(MONEY).alias("billed_credits"), F.sum("reported").cast(MONEY).alias("reported_credits"), found.alias("found_in")
    )
    return summed.select(
        "report_day", "enterprise_slug", "user_login", "billed_credits", "reported_credits",
        (F.col("billed_credits") - F.col("reported_credits")).cast(MONEY).alias("difference"), "found_in",
    )


def latest_usage_coverage(usage_bronze: DataFrame) -> DataFrame:
    """Records and distinct users, repositories and teams in each latest usage collection."""
    latest = _latest_collection_rows(usage_bronze, ["enterprise_slug", "report_day", "report_type"])
    return latest.groupBy("enterprise_slug", "report_day", "report_type", "collection_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("repository_id").alias("distinct_repositories"),
        F.countDistinct("team_id").alias("distinct_teams"),
    )


def report_quarantine_summary(quarantine: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Rejects per report day, source, report type and reason over the recent week."""
    return (
        _days_before(quarantine, as_of, days)
        .groupBy("report_day", "source", "report_type", "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


# Expected re-fetch window per source: (first day back, last day back, report types).
COVERAGE_WINDOWS = (
    ("billing", 7, 1, ("ai_credit", "premium_request")),
    ("usage", 10, 4, ("enterprise", "users", "repositories", "user_teams")),
)


def report_coverage_gaps(responses: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every expected report slot of the re-fetch window per enterprise, with its collections."""
    slots = [
        F.struct(F.lit(source).alias("source"), F.lit(report_type).alias("report_type"),
                 F.lit(as_of - timedelta(days=back)).alias("report_day"))
        for source, first, last, types in COVERAGE_WINDOWS
        for back in range(first, last - 1, -1)
        for report_type in types
    ]
    expected = (
        responses.select("enterprise_slug").distinct()
        .select("enterprise_slug", F.explode(F.array(*slots)).alias("_slot"))
        .select("enterprise_slug", "_slot.*")
    )
    observed = responses.select(
        "enterprise_slug", "source", "report_type", F.try_to_date("report_day").alias("report_day"),
        F.try_to_date("collection_date").alias("collection_date"),
    ).groupBy("enterprise_slug", "source", "report_type", "report_day").agg(
        F.count(F.lit(1)).alias("collections"), F.max("collection_date").alias("latest_collection_date")
    )
    joined = expected.join(observed, ["enterprise_slug", "source", "report_type", "report_day"], "left")
    return joined.select(
        "enterprise_slug", "source", "report_type", "report_day",
        F.coalesce(F.col("collections"), F.lit(0)).cast("bigint").alias("collections"),
        "latest_collection_date",
        (F.coalesce(F.col("collections"), F.lit(0)) == 0).alias("missing"),
    )


# -- enterprise usage ---------------------------------------------------------

def enterprise_adoption(enterprise: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return _days_before(enterprise, as_of, days).select(
        "enterprise_id", "report_day", "daily_active_users", "weekly_active_users", "monthly_active_users",
        "code_generation_activity_count", "code_acceptance_activity_count", "loc_added_sum", "loc_deleted_sum",
        "user_initiated_interaction_count",
    )


def telemetry_health(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _between(enterprise, start, end).select(
        "enterprise_id", "report_day", "missing_client_telemetry_user_count", "below_usage_metrics_minimum_user_count"
    )


def agents_window_usage(enterprise: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return _days_before(enterprise, as_of, days).select(
        "enterprise_id", "report_day", "daily_active_vscode_agent_users", "weekly_active_vscode_agent_users",
        "monthly_active_vscode_agent_users", "vscode_agent_session_count", "vscode_agent_total_user_messages",
    )


def breakdown_availability(enterprise: DataFrame) -> DataFrame:
    breakdown = F.col("totals_by_client_json")
    return enterprise.select(
        "enterprise_id", "report_day", breakdown.isNotNull().alias("has_client_breakdown"),
        F.json_array_length(breakdown).cast("int").alias("client_breakdown_length"),
    )


def _clients(enterprise: DataFrame) -> DataFrame:
    """One row per client element of the enterprise client breakdown."""
    return enterprise.select(
        "enterprise_id", "report_day",
        F.explode(F.from_json(F.col("totals_by_client_json"), CLIENT_BREAKDOWN_SCHEMA)).alias("_c"),
    )


def client_traffic(enterprise: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    c = F.col("_c")
    usage = c.getField("token_usage")
    return _clients(_days_before(enterprise, as_of, days)).select(
        "enterprise_id", "report_day", c.getField("client").alias("client"),
        lenient_long(c.getField("request_count")).alias("request_count"),
        lenient_long(c.getField("session_count")).alias("session_count"),
        lenient_long(usage.getField("prompt_tokens_sum")).alias("prompt_tokens"),
        lenient_long(usage.getField("output_tokens_sum")).alias("output_tokens"),
        lenient_double(usage.getField("avg_tokens_per_request")).alias("avg_tokens_per_request"),
    )


def client_model_traffic(enterprise: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    clients = _clients(_days_before(enterprise, as_of, days))
    models = clients.select(
        "enterprise_id", "report_day", F.col("_c.client").alias("client"),
        F.explode(F.col("_c.totals_by_model")).alias("_m"),
    )
    m = F.col("_m")
    usage = m.getField("token_usage")
    return models.select(
        "enterprise_id", "report_day", "client",
        m.getField("model").alias("model"), m.getField("model_selection_mode").alias("model_selection_mode"),
        lenient_long(m.getField("request_count")).alias("request_count"),
        lenient_long(usage.getField("prompt_tokens_sum")).alias("prompt_tokens"),
        lenient_long(usage.getField("output_tokens_sum")).alias("output_tokens"),
    )


def _element_reshaper(category: str):
    def reshape(element: Column) -> Column:
        return F.struct(element.getField(category).alias("item"), element.getField("interaction_count").alias("n"))

    return reshape


def customization_items(enterprise: DataFrame, categories: tuple[str, ...] = CUSTOMIZATION_CATEGORIES) -> DataFrame:
    """(report_day, category, item, interaction_count) per breakdown element.

    Each category's array is unnested on its own (no cross product), in one
    pass over the input: the arrays are first reshaped to a common element
    shape and tagged with their category.
    """
    unknown = set(categories) - set(CUSTOMIZATION_CATEGORIES)
    if unknown:
        raise ValueError(f"unknown customization categories {sorted(unknown)}")
    tagged = [
        F.struct(
            F.lit(category).alias("category"),
            F.transform(
                F.from_json(F.col(f"totals_by_{category}_json"), customization_schema(category)),
                _element_reshaper(category),
            ).alias("elements"),
        )
        for category in categories
    ]
    per_category = enterprise.select("report_day", F.explode(F.array(*tagged)).alias("_t"))
    elements = per_category.select("report_day", F.col("_t.category").alias("category"), F.explode("_t.elements").alias("_e"))
    return elements.select(
        "report_day", "category", F.col("_e.item").alias("item"), lenient_long(F.col("_e.n")).alias("interaction_count")
    )


def customization_interactions(
    enterprise: DataFrame, category: str = "skill", start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    return (
        customization_items(_between(enterprise, start, end), (category,))
        .groupBy("report_day", "category", "item")
        .agg(F.sum("interaction_count").alias("interactions"))
    )


# -- user usage ---------------------------------------------------------------

def telemetry_gap_users(users: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    unmet = F.from_json(F.get_json_object(F.col("usage_metrics_requirements_json"), "$.unmet"), "array<string>")
    staged = _days_before(users, as_of, days).withColumn("unmet_requirements", unmet)
    qualifies = (F.col("client_telemetry_present") == F.lit(False)) | (F.coalesce(F.size("unmet_requirements"), F.lit(0)) > 0)
    return staged.where(qualifies).select(
        "enterprise_id", "report_day", "user_id", "user_login", "client_telemetry_present", "unmet_requirements"
    )


def adoption_phase_users(users: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return (
        _days_before(users, as_of, days)
        .groupBy("report_day", "ai_adoption_phase_number", "ai_adoption_phase")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("ai_credits_used").cast("decimal(38,12)").alias("ai_credits_used"),
            F.sum("user_initiated_interaction_count").alias("interactions"),
            F.sum("code_acceptance_activity_count").alias("acceptances"),
        )
    )


def user_client_usage(users: DataFrame, client: str = "vscode", as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    elements = _days_before(users, as_of, days).select(
        "enterprise_id", "report_day", "user_id", "user_login",
        F.explode(F.from_json(F.col("totals_by_client_json"), CLIENT_BREAKDOWN_SCHEMA)).alias("_c"),
    )
    return elements.where(F.col("_c.client") == F.lit(client)).select(
        "enterprise_id", "report_day", "user_id", "user_login", F.col("_c.client").alias("client"),
        lenient_long(F.col("_c.request_count")).alias("request_count"),
        lenient_long(F.col("_c.session_count")).alias("session_count"),
    )


def customization_breadth(users: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _between(users, start, end).select(
        "enterprise_id", "report_day", "user_id", "user_login",
        *[f"distinct_{k}_use_count" for k in CUSTOMIZATION_CATEGORIES],
    )


def team_usage_daily(
    memberships: DataFrame, users: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """Distinct users, credits, interactions and acceptances per team and day."""
    keys = ["report_day", "enterprise_id", "user_id"]
    teams = _between(memberships, start, end).select(*keys, "team_id", "team_slug")
    usage = _between(users, start, end).select(
        *keys, "ai_credits_used", "user_initiated_interaction_count", "code_acceptance_activity_count"
    )
    return teams.join(usage, keys, "inner").groupBy("report_day", "enterprise_id", "team_id").agg(
        F.max("team_slug").alias("team_slug"),
        F.countDistinct("user_id").alias("users"),
        F.sum("ai_credits_used").cast("decimal(38,12)").alias("ai_credits_used"),
        F.sum("user_initiated_interaction_count").alias("interactions"),
        F.sum("code_acceptance_activity_count").alias("acceptances"),
    )


# -- repository usage ---------------------------------------------------------

def review_stage_times(repositories: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    elements = _between(repositories, start, end).select(
        "enterprise_id", "report_day", "repository_id", "repository_full_name",
        F.explode(F.from_json(F.col("pull_request_review_times_json"), REVIEW_TIMES_SCHEMA)).alias("_e"),
    )
    e = F.col("_e")
    stages = ("ready_to_first_review", "first_to_final_review", "final_review_to_merge")
    return elements.select(
        "enterprise_id", "report_day", "repository_id", "repository_full_name",
        e.getField("authored_by").alias("authored_by"), e.getField("reviewed_by").alias("reviewed_by"),
        lenient_long(e.getField("total_merged")).alias("total_merged"),
        *[
            lenient_double(e.getField(f"{stat}_minutes_{stage}")).alias(f"{stat}_minutes_{stage}")
            for stage in stages
            for stat in ("median", "p90")
        ],
    )


def review_outcomes(repositories: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Code-review comments addressed and merges without a later human change request."""
    no_change = F.col("copilot_review_merged_no_human_change_request")
    grouped = _days_before(repositories, as_of, days).groupBy("repository_full_name").agg(
        F.sum("copilot_review_comments_evaluated").alias("evaluated_comments"),
        F.sum("copilot_review_comments_addressed").alias("addressed_comments"),
        F.sum(no_change).alias("_no_change"),
        F.sum(F.when(no_change.isNotNull(), F.col("pull_requests_merged_reviewed_by_copilot"))).alias("_reviewed_merges"),
    )
    return grouped.select(
        "repository_full_name", "evaluated_comments", "addressed_comments",
        _percent(F.col("addressed_comments"), F.col("evaluated_comments")).alias("addressed_percent"),
        _percent(F.col("_no_change"), F.col("_reviewed_merges")).alias("no_later_human_change_request_percent"),
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, 100.0 * numerator / denominator).cast("double")


def repository_pr_activity(repositories: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _between(repositories, start, end).select(
        "enterprise_id", "report_day", "repository_id", "repository_full_name",
        "pull_requests_created", "pull_requests_reviewed", "pull_requests_merged",
        "pull_requests_created_by_copilot", "pull_requests_reviewed_by_copilot", "median_minutes_to_merge",
    )


# Reference SQL (DuckDB dialect) over the raw ``report_responses`` table for
# :func:`report_coverage_gaps` with the default ``as_of``.
COVERAGE_GAPS_SQL = """
WITH enterprises AS (SELECT DISTINCT enterprise_slug FROM report_responses),
slots AS (
  SELECT 'billing' AS source, t.report_type, DATE '2026-08-31' - CAST(d.back AS INTEGER) AS report_day
  FROM (VALUES ('ai_credit'), ('premium_request')) t(report_type), range(1, 8) d(back)
  UNION ALL
  SELECT 'usage', t.report_type, DATE '2026-08-31' - CAST(d.back AS INTEGER)
  FROM (VALUES ('enterprise'), ('users'), ('repositories'), ('user_teams')) t(report_type), range(4, 11) d(back)
),
observed AS (
  SELECT enterprise_slug, source, report_type, TRY_CAST(report_day AS DATE) AS report_day,
         count(*) AS collections, max(TRY_CAST(collection_date AS DATE)) AS latest_collection_date
  FROM report_responses
  GROUP BY 1, 2, 3, 4
)
SELECT e.enterprise_slug, s.source, s.report_type, s.report_day,
       coalesce(o.collections, 0) AS collections, o.latest_collection_date,
       coalesce(o.collections, 0) = 0 AS missing
FROM enterprises e, slots s
LEFT JOIN observed o
  ON o.enterprise_slug = e.enterprise_slug AND o.source = s.source
 AND o.report_type = s.report_type AND o.report_day = s.report_day
"""
