"""Daily dashboard series over enterprise usage records.

One row per report day in the inclusive ``[start, end]`` range; ``time`` is
the day's midnight UTC. Sums over enterprises ignore nulls and stay null
when every input is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import lenient_long
from telemetra.plans.report_analytics import (
    CLIENT_BREAKDOWN_SCHEMA,
    CUSTOMIZATION_CATEGORIES,
    DEFAULT_END,
    DEFAULT_START,
    customization_items,
)


def _daily(enterprise: DataFrame, start: date, end: date, *aggs: Column) -> DataFrame:
    day = F.col("report_day")
    in_range = enterprise.where((day >= F.lit(start)) & (day <= F.lit(end)))
    return in_range.groupBy(F.col("report_day").cast("timestamp").alias("time")).agg(*aggs)


def _ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    return F.when(denominator != 0, scale * numerator / denominator).cast("double")


def active_users(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _daily(enterprise, start, end, *[F.sum(c).alias(c) for c in ("daily_active_users", "weekly_active_users", "monthly_active_users")])


def interactions(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _daily(
        enterprise, start, end,
        F.sum("user_initiated_interaction_count").alias("interactions"),
        F.sum("code_generation_activity_count").alias("generations"),
        F.sum("code_acceptance_activity_count").alias("acceptances"),
    )


def acceptance_ratio(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    ratio = _ratio(F.sum("code_acceptance_activity_count"), F.sum("code_generation_activity_count"), 100.0)
    return _daily(enterprise, start, end, ratio.alias("acceptance_ratio"))


def lines_changed(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _daily(enterprise, start, end, F.sum("loc_added_sum").alias("lines_added"), F.sum("loc_deleted_sum").alias("lines_deleted"))


def users_by_surface(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _daily(
        enterprise, start, end,
        F.sum("daily_active_cli_users").alias("cli_users"),
        F.sum("daily_active_copilot_app_users").alias("copilot_app_users"),
        F.sum("daily_active_copilot_cloud_agent_users").alias("cloud_agent_users"),
        F.sum("daily_active_copilot_code_review_users").alias("code_review_users"),
    )


def reported_pr_activity(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _daily(
        enterprise, start, end,
        *[F.sum(c).alias(c) for c in (
            "pull_requests_created", "pull_requests_reviewed", "pull_requests_created_by_copilot", "pull_requests_reviewed_by_copilot",
        )],
    )


def interactions_per_user(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    ratio = _ratio(F.sum("user_initiated_interaction_count"), F.sum("daily_active_users"))
    return _daily(enterprise, start, end, ratio.alias("interactions_per_user"))


def _client_elements(enterprise: DataFrame, start: date, end: date) -> DataFrame:
    day = F.col("report_day")
    return enterprise.where((day >= F.lit(start)) & (day <= F.lit(end))).select(
        F.col("report_day").cast("timestamp").alias("time"),
        F.explode(F.from_json(F.col("totals_by_client_json"), CLIENT_BREAKDOWN_SCHEMA)).alias("_c"),
    )


def requests_by_client(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _client_elements(enterprise, start, end).groupBy("time", F.col("_c.client").alias("client")).agg(
        F.sum(lenient_long(F.col("_c.request_count"))).alias("requests")
    )


def client_tokens(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    return _client_elements(enterprise, start, end).groupBy("time").agg(
        F.sum(lenient_long(F.col("_c.token_usage.prompt_tokens_sum"))).alias("prompt_tokens"),
        F.sum(lenient_long(F.col("_c.token_usage.output_tokens_sum"))).alias("output_tokens"),
    )


def customization_categories(enterprise: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Interactions per category; each category's array is unnested on its own."""
    day = F.col("report_day")
    in_range = enterprise.where((day >= F.lit(start)) & (day <= F.lit(end)))
    return (
        customization_items(in_range, CUSTOMIZATION_CATEGORIES)
        .groupBy(F.col("report_day").cast("timestamp").alias("time"), "category")
        .agg(F.sum("interaction_count").alias("interactions"))
    )
