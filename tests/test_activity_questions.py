"""Answers to webhook and audit questions on small made-up tables: nulls, ties and window edges."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from telemetra.plans import audit_analytics as AA
from telemetra.plans import audit_dashboards as AD
from telemetra.plans import roster
from telemetra.plans import webhook_dashboards as WD
from tests.conftest import rows

NOON, DAY = datetime(2026, 8, 30, 12), datetime(2026, 8, 30)
HOUR = timedelta(hours=1)
BEFORE, END = datetime(2026, 5, 31, 23), datetime(2026, 9, 1)

PULL_REQUESTS = (
    "event_type string, action string, pull_request_id long, merged boolean, created_at timestamp, merged_at timestamp, "
    "closed_at timestamp, updated_at timestamp, received_at timestamp, delivery_id string, commits long, additions long, deletions long"
)


def pull_request(action, number, merged=None, created=NOON, merged_at=None, closed=None, updated=NOON, delivery_id="d", commits=None, added=None, deleted=None, kind="pull_request"):
    return (kind, action, number, merged, created, merged_at, closed, updated, NOON, delivery_id, commits, added, deleted)


def test_pull_request_transitions_follow_their_own_clocks(spark):
    prs = spark.createDataFrame([
        pull_request("opened", 1), pull_request("opened", 1), pull_request("opened", 2, created=BEFORE), pull_request("opened", 3, created=END),
        pull_request("closed", 1, True, merged_at=NOON + 24 * HOUR, closed=NOON), pull_request("closed", 4, False, closed=NOON),
        pull_request("closed", 5, None, closed=NOON), pull_request("opened", 6, kind="pull_request_review"),
    ], PULL_REQUESTS)
    assert rows(WD.pr_transitions(prs)) == [(DAY, 1, 0, 1), (datetime(2026, 8, 31), 0, 1, 0)]


def test_pull_request_size_uses_the_latest_snapshot(spark):
    prs = spark.createDataFrame([
        pull_request("opened", 1, commits=1, added=10, deleted=None), pull_request("edited", 1, updated=NOON + HOUR, commits=3, added=20, deleted=2),
        pull_request("edited", 1, updated=NOON + HOUR, delivery_id="c", commits=9, added=90, deleted=9), pull_request("opened", 2, commits=6, added=1, deleted=1),
        pull_request("edited", 2, updated=NOON + HOUR, commits=None),
    ], PULL_REQUESTS)
    assert rows(WD.commits_per_pr(prs)) == [(DAY, 4.5)]
    assert rows(WD.pr_change_size(prs)) == [(DAY, 10.5, 1.5)]


def test_time_to_merge_leaves_out_impossible_merges(spark):
    prs = spark.createDataFrame([
        pull_request("closed", 1, True, NOON, NOON + 2 * HOUR), pull_request("closed", 1, True, NOON - HOUR, NOON + HOUR),
        pull_request("closed", 2, True, NOON, NOON - HOUR), pull_request("closed", 3, True, None, NOON), pull_request("closed", 4, False, NOON, NOON + HOUR),
    ], PULL_REQUESTS)
    assert rows(WD.time_to_merge(prs)) == [(DAY, 3.0, 3.0)]


def test_workflow_run_outcomes(spark):
    schema = "event_type string, action string, status string, workflow_run_id long, run_attempt int, updated_at timestamp, received_at timestamp, delivery_id string, conclusion string"
    done = ("workflow_run", "completed", "completed")
    runs = spark.createDataFrame([
        (*done, 1, None, NOON, NOON, "a", "failure"), (*done, 1, 1, NOON, NOON, "b", "success"), (*done, 1, 2, NOON, NOON, "a", None),
        (*done, 2, 1, END, NOON, "a", "success"), ("workflow_run", "completed", "queued", 3, 1, NOON, NOON, "a", "success"),
    ], schema)
    assert rows(WD.workflow_conclusions(runs)) == [(DAY, "success", 1), (DAY, "unknown", 1)]
    assert rows(WD.workflow_success_rate(runs)) == [(DAY, 50.0)]


def test_job_times(spark):
    schema = "event_type string, action string, status string, workflow_job_id long, created_at timestamp, started_at timestamp, completed_at timestamp, received_at timestamp, delivery_id string"
    done, minute = ("workflow_job", "completed", "completed"), timedelta(minutes=1)
    jobs = spark.createDataFrame([
        (*done, 1, NOON, NOON + minute, NOON + 3 * minute, NOON, "a"), (*done, 1, NOON, NOON + minute, NOON + 2 * minute, NOON, "b"),
        (*done, 2, NOON, NOON + 9 * minute, NOON + 4 * minute, NOON, "a"), (*done, 3, NOON + 2 * minute, NOON, NOON + minute, NOON, "a"),
    ], schema)
    assert rows(WD.job_minutes(jobs)) == [(DAY, 3.0)]
    assert rows(WD.job_duration(jobs)) == [(DAY, 1.0, 2.0)]
    assert rows(WD.job_queue_wait(jobs)) == [(DAY, 1.0, 9.0)]


AUDIT = (
    "document_id string, record_family string, event_timestamp timestamp, normalized_at timestamp, action string, action_category string, operation_type string, "
    "actor string, actor_is_bot boolean, organization string, repository string, repository_id long, payload_sha256 string, source_bucket string, source_object_key string, "
    "source_object_version string, source_record_index int, request_method string, route string, status_code int"
)


def audit(document, at=NOON, normalized=NOON, action="repo.create", actor="u", **other):
    values = dict(
        document_id=document, record_family="audit", event_timestamp=at, normalized_at=normalized, action=action, action_category=action and action.split(".")[0],
        operation_type=None, actor=actor, actor_is_bot=None, organization="o", repository="o/r", repository_id=1, payload_sha256="h", source_bucket="b",
        source_object_key="k", source_object_version=None, source_record_index=0, request_method=None, route=None, status_code=None)
    return tuple((values | other).values())


def test_audit_counts_repeats(spark):
    bronze = spark.createDataFrame([
        audit("1"), audit("1", normalized=NOON + HOUR, source_object_key="k2", payload_sha256="other", source_record_index=4), audit("2", actor=None, repository=None),
        audit("3", None, action="api.request", request_method="GET", route="/x", status_code=200),
    ], AUDIT)
    assert rows(AA.hourly_activity(bronze)) == [(NOON, "repo", 3, 1, 1), (None, "api", 1, 1, 1)]
    assert rows(AA.normalization_latency(bronze)) == [("api", 1, None, None, None), ("repo", 3, 1200.0, 3600.0, 3600.0)]
    assert rows(AA.duplicates(bronze)) == [("1", 2, 2, NOON, NOON + HOUR)]
    assert rows(AA.integrity_conflicts(bronze)) == [("1", 2, 2, NOON, NOON + HOUR)]
    assert rows(AA.api_outcomes(bronze)) == [("GET", "/x", 200, 1, 1)]
    assert rows(AA.object_reconciliation(bronze)) == [("b", "k", None, 3, 0, 0), ("b", "k2", None, 1, 4, 4)]
    newest = [r.document_id for r in AA.recent(bronze).collect()]
    assert (sorted(newest[:2]), newest[2:]) == (["1", "2"], ["1", "3"])
    assert AA.recent(bronze, 2).count() == 2
    assert [r.document_id for r in AA.canonical_events(bronze).orderBy("document_id").collect()] == ["2", "3"]


def test_audit_and_webhook_volume_per_repository(spark):
    bronze = spark.createDataFrame([audit("1"), audit("2", repository_id=2), audit("3", repository_id=None), audit("4", BEFORE)], AUDIT)
    events = spark.createDataFrame([(1, NOON), (1, NOON), (3, NOON), (None, NOON), (1, datetime(2026, 9, 11))], "repository_id long, event_at timestamp")
    assert rows(AA.webhook_correlation(bronze, events)) == [(1, 1, 2), (2, 1, 0), (3, 0, 1)]


def test_raw_audit_lines(spark):
    raw = spark.createDataFrame([
        ("1", 2000, "a", "u", "k1", "2026", "08", "30"), ("1", 3000, "b", "v", "k1", "2026", "08", "30"), ("2", None, "b", None, "k1", "2026", "08", "30"), ("3", 9000, "b", "u", "k1", "2026", "08", "29"),
    ], "document_id string, timestamp_ms long, action string, actor string, source_key string, year string, month string, day string").selectExpr("*", "'o' org", "'o/r' repo")
    assert rows(AA.raw_action_counts(raw)) == [("b", 3, 2)]
    assert [(r.event_time, r.document_id) for r in AA.raw_recent(raw).collect()] == [(datetime(1970, 1, 1, 0, 0, 3), "1"), (datetime(1970, 1, 1, 0, 0, 2), "1"), (None, "2")]


def test_audit_series_count_each_document_once(spark):
    bronze = spark.createDataFrame([
        audit("1", NOON - HOUR), audit("1", NOON - 2 * HOUR, normalized=NOON + HOUR, operation_type="create"), audit("2", NOON + HOUR, action=None),
        audit("3", normalized=END), audit("4", record_family="copilot_usage"),
    ], AUDIT)
    assert rows(AD.audit_events(bronze)) == [(DAY, 2, 1)]
    assert rows(AD.top_categories(bronze)) == [(DAY, "Uncategorized", 1), (DAY, "repo", 1)]
    assert rows(AD.top_categories(bronze, top=1)) == [(DAY, "Uncategorized", 1)]
    assert rows(AD.operations(bronze)) == [(DAY, "Unspecified", 1), (DAY, "create", 1)]
    assert rows(AD.delay(bronze)) == [(DAY, 180.0, 180.0)]


def test_inactive_licensed_users(spark):
    person = "enterprise_slug string, snapshot_date date, github_login string, github_name string, member_roles string, enterprise_roles string"
    today, earlier = date(2026, 8, 30), date(2026, 8, 1)
    users = spark.createDataFrame([("e", today, login, None, "m", "r") for login in ("Old", "new", "never", "login", None)] + [("e", earlier, "gone", None, "m", "r")], person)
    licenses = users.selectExpr("enterprise_slug", "snapshot_date", "github_login", "'full' license_type")
    last = datetime(2026, 6, 1)
    bronze = spark.createDataFrame([
        audit("1", last, actor="old"), audit("2", actor="new"), audit("3", actor="login", action="user.login"), audit("4", actor="never", actor_is_bot=True),
    ], AUDIT)
    found = [(r.github_login, r.last_active_at, r.inactive_days) for r in roster.inactive_users(users, licenses, bronze).collect()]
    assert found == [("login", None, None), ("never", None, None), ("Old", last, 91)]


METADATA = (
    "event_id string, copilot_record_type string, payload_sha256 string, event_timestamp timestamp, endpoint string, model string, input_tokens long, output_tokens long, "
    "user_id long, usage_complete boolean, normalized_at timestamp, source_object_key string, source_record_index int, github_request_id string, document_id string"
)
