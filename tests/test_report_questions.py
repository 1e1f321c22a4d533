"""Answers to billing and usage questions on small made-up tables: nulls, ties and window edges."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from telemetra.plans import report_analytics as A
from telemetra.plans import report_dashboards as D
from tests.conftest import rows

FIRST, LAST, AS_OF = date(2026, 6, 1), date(2026, 8, 30), date(2026, 8, 31)
MIDNIGHT = datetime(2026, 6, 1)


def usage(spark, columns: str, *records):
    return spark.createDataFrame(list(records), f"enterprise_id string, report_day date, {columns}")


def test_billed_consumption_sums_exact_decimals_in_the_range(spark):
    schema = (
        "report_day date, report_type string, organization_login string, product string, sku string, model string, "
        "net_quantity decimal(38,12), net_amount decimal(38,12)"
    )
    key = ("ai_credit", None, "p", "s", "m")
    billing = spark.createDataFrame(
        [(FIRST, *key, Decimal("0.1"), Decimal("1")), (FIRST, *key, Decimal("0.2"), None), (LAST, *key, None, None),
         (AS_OF, *key, Decimal("9"), Decimal("9")), (date(2026, 5, 31), *key, Decimal("9"), Decimal("9"))], schema)
    assert rows(A.billed_consumption_daily(billing)) == [(FIRST, *key, Decimal("0.3"), Decimal("1")), (LAST, *key, None, None)]


def test_latest_collection_replaces_the_whole_day(spark):
    billing = spark.createDataFrame(
        [("e", "2026-07-01", "ai_credit", "2026-07-02", "o", "p", "old", "m", 1.0, 1.0),
         ("e", "2026-07-01", "ai_credit", "2026-07-03", "o", "p", "s", "m", 2.0, None),
         ("e", "2026-07-01", "ai_credit", "2026-07-03", "o", "p", "s", "m", 3.0, 4.0)],
        "enterprise_slug string, report_day string, report_type string, collection_date string, organization_login string, "
        "product string, sku string, model string, net_quantity double, net_amount double")
    assert rows(A.latest_billing_summary(billing)) == [("e", "2026-07-01", "ai_credit", "o", "p", "s", "m", 5.0, 4.0)]
    records = spark.createDataFrame(
        [("e", "d", "users", "1", 1, None, None), ("e", "d", "users", "2", 1, None, 5), ("e", "d", "users", "2", 1, None, 6), ("e", "d", "users", "2", None, 7, 6)],
        "enterprise_slug string, report_day string, report_type string, collection_date string, user_id long, repository_id long, team_id long")
    assert rows(A.latest_usage_coverage(records)) == [("e", "d", "users", "2", 3, 1, 1, 2)]


def test_quarantine_summary_covers_the_week_before(spark):
    rejects = spark.createDataFrame(
        [(date(2026, 8, 24), "usage", "users", "r"), (date(2026, 8, 30), "usage", "users", "r"), (date(2026, 8, 30), "usage", "users", "r"),
         (date(2026, 8, 23), "usage", "users", "r"), (AS_OF, "usage", "users", "r"), (None, "usage", "users", "r")],
        "report_day date, source string, report_type string, reason string")
    assert rows(A.report_quarantine_summary(rejects)) == [(date(2026, 8, 24), "usage", "users", "r", 1), (date(2026, 8, 30), "usage", "users", "r", 2)]


def test_enterprise_records_in_their_windows(spark):
    names = ["daily_active_users", "weekly_active_users", "monthly_active_users", "code_generation_activity_count",
             "code_acceptance_activity_count", "loc_added_sum", "loc_deleted_sum", "user_initiated_interaction_count"]
    edge, outside = date(2026, 8, 1), date(2026, 7, 31)
    days = (outside, edge, LAST, AS_OF)
    adoption = usage(spark, ", ".join(f"{n} long" for n in names), *[("1", day, *range(8)) for day in days])
    assert rows(A.enterprise_adoption(adoption)) == [("1", edge, *range(8)), ("1", LAST, *range(8))]
    names = ["daily_active_vscode_agent_users", "weekly_active_vscode_agent_users", "monthly_active_vscode_agent_users",
             "vscode_agent_session_count", "vscode_agent_total_user_messages"]
    agents = usage(spark, ", ".join(f"{n} long" for n in names), *[("1", day, 1, None, 3, 4, 5) for day in days])
    assert rows(A.agents_window_usage(agents)) == [("1", edge, 1, None, 3, 4, 5), ("1", LAST, 1, None, 3, 4, 5)]
    health = usage(spark, "missing_client_telemetry_user_count long, below_usage_metrics_minimum_user_count long",
                   ("1", date(2026, 5, 31), 1, 1), ("1", FIRST, 2, None), ("1", LAST, 0, 3), ("1", AS_OF, 4, 4))
    assert rows(A.telemetry_health(health)) == [("1", FIRST, 2, None), ("1", LAST, 0, 3)]


CLIENTS = json.dumps([
    {"client": "cli", "request_count": 4, "session_count": 2, "token_usage": {"prompt_tokens_sum": 10, "output_tokens_sum": 5, "avg_tokens_per_request": 3.75},
     "totals_by_model": [{"model": "m1", "model_selection_mode": "auto", "request_count": 3, "token_usage": {"prompt_tokens_sum": 7}}, {"model": "m2"}]},
    {"client": "vscode", "request_count": "x"},
])


def test_client_breakdowns(spark):
    enterprise = usage(spark, "totals_by_client_json string", ("1", LAST, CLIENTS), ("2", LAST, None), ("3", LAST, "[]"), ("4", date(2026, 7, 31), CLIENTS))
    assert rows(A.client_traffic(enterprise)) == [("1", LAST, "cli", 4, 2, 10, 5, 3.75), ("1", LAST, "vscode", None, None, None, None, None)]
    assert rows(A.client_model_traffic(enterprise)) == [("1", LAST, "cli", "m1", "auto", 3, 7, None), ("1", LAST, "cli", "m2", None, None, None, None)]
    assert [r[2:] for r in rows(A.breakdown_availability(enterprise))] == [(True, 2), (False, None), (True, 0), (True, 2)]
    day = datetime(2026, 8, 30)
    assert rows(D.requests_by_client(enterprise, LAST, LAST)) == [(day, "cli", 4), (day, "vscode", None)]
    assert rows(D.client_tokens(enterprise, LAST, LAST)) == [(day, 10, 5)]
    users = usage(spark, "user_id long, user_login string, totals_by_client_json string", ("1", LAST, 5, "u", CLIENTS), ("1", AS_OF, 5, "u", CLIENTS))
    assert rows(A.user_client_usage(users, "cli")) == [("1", LAST, 5, "u", "cli", 4, 2)]


def test_customizations_are_unnested_one_category_at_a_time(spark):
    skills = json.dumps([{"skill": "a", "interaction_count": 2}, {"skill": "a", "interaction_count": 3}, {"skill": "b"}])
    schema = ", ".join(f"totals_by_{c}_json string" for c in A.CUSTOMIZATION_CATEGORIES)
    enterprise = usage(spark, schema, ("1", FIRST, skills, None, '[{"mcp": "x", "interaction_count": 7}]', "[]", None), ("2", FIRST, skills, None, None, None, None))
    assert rows(A.customization_interactions(enterprise)) == [(FIRST, "skill", "a", 10), (FIRST, "skill", "b", None)]
    assert rows(D.customization_categories(enterprise)) == [(MIDNIGHT, "mcp", 7), (MIDNIGHT, "skill", 10)]
    breadth = usage(spark, "user_id long, user_login string, " + ", ".join(f"distinct_{c}_use_count long" for c in A.CUSTOMIZATION_CATEGORIES),
                    ("1", FIRST, 1, "u", 1, 2, 3, None, 0), ("1", AS_OF, 1, "u", 1, 2, 3, 4, 5))
    assert rows(A.customization_breadth(breadth)) == [("1", FIRST, 1, "u", 1, 2, 3, None, 0)]


def test_users_with_telemetry_gaps(spark):
    users = usage(
        spark, "user_id long, user_login string, client_telemetry_present boolean, usage_metrics_requirements_json string",
        ("1", LAST, 1, "absent", False, None), ("1", LAST, 2, "unmet", True, '{"unmet": ["version"]}'), ("1", LAST, 3, "met", True, '{"unmet": []}'),
        ("1", LAST, 4, "unknown", None, None), ("1", date(2026, 8, 23), 5, "old", False, None))
    assert rows(A.telemetry_gap_users(users)) == [("1", LAST, 1, "absent", False, None), ("1", LAST, 2, "unmet", True, ["version"])]


def test_adoption_phases_and_teams(spark):
    schema = ("user_id long, ai_adoption_phase_number int, ai_adoption_phase string, ai_credits_used decimal(38,12), "
              "user_initiated_interaction_count long, code_acceptance_activity_count long")
    users = usage(spark, schema, ("1", LAST, 1, 2, "two", Decimal("0.5"), 3, None), ("1", LAST, 2, 2, "two", Decimal("0.25"), None, None), ("1", LAST, 3, None, None, None, 1, 1))
    assert rows(A.adoption_phase_users(users)) == [(LAST, 2, "two", 2, Decimal("0.75"), 3, None), (LAST, None, None, 1, None, 1, 1)]
    members = usage(spark, "user_id long, team_id long, team_slug string", ("1", LAST, 1, 8, "t"), ("1", LAST, 2, 8, "t"), ("1", LAST, 1, 9, "s"), ("1", LAST, 7, 9, "s"), ("2", LAST, 1, 9, "s"))
    assert rows(A.team_usage_daily(members, users)) == [(LAST, "1", 8, "t", 2, Decimal("0.75"), 3, None), (LAST, "1", 9, "s", 1, Decimal("0.5"), 3, None)]


def test_repository_reviews(spark):
    times = json.dumps([{"authored_by": "a", "reviewed_by": "b", "total_merged": 2, "median_minutes_ready_to_first_review": 1.5, "p90_minutes_final_review_to_merge": 9}])
    reviews = usage(spark, "repository_id long, repository_full_name string, pull_request_review_times_json string", ("1", FIRST, 1, "o/r", times), ("1", LAST, 1, "o/r", None))
    assert rows(A.review_stage_times(reviews)) == [("1", FIRST, 1, "o/r", "a", "b", 2, 1.5, None, None, None, None, 9.0)]
    outcomes = usage(
        spark, "repository_full_name string, copilot_review_comments_evaluated long, copilot_review_comments_addressed long, "
        "copilot_review_merged_no_human_change_request long, pull_requests_merged_reviewed_by_copilot long",
        ("1", LAST, "o/r", 4, 1, 1, 2), ("1", LAST, "o/r", 4, 1, None, 50), ("1", LAST, "o/z", 0, 0, None, 3))
    assert rows(A.review_outcomes(outcomes)) == [("o/r", 8, 2, 25.0, 50.0), ("o/z", 0, 0, None, None)]
    counted = ["pull_requests_created", "pull_requests_reviewed", "pull_requests_merged", "pull_requests_created_by_copilot", "pull_requests_reviewed_by_copilot"]
    activity = usage(spark, "repository_id long, repository_full_name string, " + ", ".join(f"{c} long" for c in counted) + ", median_minutes_to_merge double",
                     ("1", FIRST, 1, "o/r", 1, 2, 3, 4, None, 5.5), ("1", AS_OF, 1, "o/r", 1, 2, 3, 4, 5, 5.5))
    assert rows(A.repository_pr_activity(activity)) == [("1", FIRST, 1, "o/r", 1, 2, 3, 4, None, 5.5)]


def test_daily_series_sum_over_enterprises(spark):
    cases = [
        (D.active_users, ["daily_active_users", "weekly_active_users", "monthly_active_users"], (4, 6, None)),
        (D.interactions, ["user_initiated_interaction_count", "code_generation_activity_count", "code_acceptance_activity_count"], (4, 6, None)),
        (D.lines_changed, ["loc_added_sum", "loc_deleted_sum"], (4, 6)),
        (D.users_by_surface, ["daily_active_cli_users", "daily_active_copilot_app_users", "daily_active_copilot_cloud_agent_users", "daily_active_copilot_code_review_users"], (4, 6, None, 10)),
        (D.reported_pr_activity, ["pull_requests_created", "pull_requests_reviewed", "pull_requests_created_by_copilot", "pull_requests_reviewed_by_copilot"], (4, 6, None, 10)),
        (D.acceptance_ratio, ["code_acceptance_activity_count", "code_generation_activity_count"], (400 / 6,)),
        (D.interactions_per_user, ["user_initiated_interaction_count", "daily_active_users"], (4 / 6,)),
    ]
    for series, names, expected in cases:
        first, second = (1, 2, None, 4)[: len(names)], (3, 4, None, 6)[: len(names)]
        table = usage(spark, ", ".join(f"{n} long" for n in names), ("1", FIRST, *first), ("2", FIRST, *second), ("1", AS_OF, *first))
        assert rows(series(table)) == [(MIDNIGHT, *expected)], series.__name__
    nothing = usage(spark, "code_acceptance_activity_count long, code_generation_activity_count long", ("1", FIRST, 3, 0))
    assert rows(D.acceptance_ratio(nothing)) == [(MIDNIGHT, None)]
