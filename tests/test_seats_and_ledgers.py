"""Seats, billing ledgers and alert backlogs on small tables (all users, amounts and alerts are made up)."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from telemetra.plans import report_analytics as RA
from telemetra.plans import roster

D = [date(2026, 7, day) for day in range(1, 10)]
NOON, DAY = datetime(2026, 7, 1, 12), timedelta(days=1)


def test_seat_periods_end_with_the_next_complete_snapshot(spark):
    summary = spark.createDataFrame([("e", D[0], True), ("e", D[1], False), ("e", D[2], True), ("e", D[5], True), ("e", D[7], True), ("f", D[0], True)], "enterprise_slug string, snapshot_date date, complete boolean")
    held = [("e", "Ann", "full", 0), ("e", "ann", "full", 2), ("e", "ANN", "full", 2), ("e", "ann", "full", 7), ("e", "bob", None, 2), ("e", "bob", None, 5), ("e", "bob", "full", 7), ("f", "ann", "full", 0), ("e", None, "full", 0)]
    licenses = spark.createDataFrame([(e, who, kind, D[at]) for e, who, kind, at in held], "enterprise_slug string, github_login string, license_type string, snapshot_date date")
    assert {tuple(r) for r in roster.license_seat_periods(licenses, summary).collect()} == {
        ("e", "ann", "full", D[0], D[2], 2, D[5]), ("e", "ann", "full", D[7], D[7], 1, None), ("e", "bob", None, D[2], D[5], 2, D[7]),
        ("e", "bob", "full", D[7], D[7], 1, None), ("f", "ann", "full", D[0], D[0], 1, None),
    }


def test_seat_review_joins_every_feed_once(spark):
    users = spark.createDataFrame([("e", D[0], "Old"), ("e", D[1], "Ann"), ("e", D[1], "bob"), ("e", D[1], None)], "enterprise_slug string, snapshot_date date, github_login string")
    audit = spark.createDataFrame(
        [("d1", "audit", NOON, "ANN", "repo.create", False), ("d2", "audit", NOON + DAY, "ann", "user.login", False)],
        "document_id string, record_family string, event_timestamp timestamp, actor string, action string, actor_is_bot boolean",
    ).selectExpr("*", "event_timestamp normalized_at", "'k' source_object_key", "0 source_record_index")
    sent = spark.createDataFrame([(NOON, "ann"), (NOON - DAY, "ann"), (NOON + 9 * DAY, "ann")], "event_at timestamp, sender_login string")
    usage = spark.createDataFrame([("e", D[2], "ann"), ("e", D[8], "ann"), ("f", D[3], "ann")], "enterprise_slug string, report_day date, user_login string")
    teams = spark.createDataFrame([("e", D[2], "ann", "b"), ("e", D[2], "Ann", "a"), ("e", D[3], "ann", "a"), ("e", D[3], "ann", None), ("f", D[3], "ann", "z")], "enterprise_slug string, report_day date, user_login string, team_slug string")
    bills = spark.createDataFrame([("e", D[2], "ann", Decimal("1.1")), ("e", D[3], "ann", Decimal("2.2")), ("e", D[8], "ann", Decimal(9))], "enterprise_slug string, report_day date, user_login string, net_amount decimal(38,12)")
    found = roster.license_seat_review(users, users.selectExpr("*", "'full' license_type"), audit, sent, usage, teams, bills, datetime(2026, 7, 9)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("e", "Ann", "full", NOON, NOON, D[2], ["a", "b"], Decimal("3.3")), ("e", "bob", "full", None, None, None, [], Decimal(0))]


def test_credits_on_one_side_and_both(spark):
    billed = spark.createDataFrame(
        [("e", "2026-07-01", "ai_credit", "2026-07-02", "Ann", 9.0), ("e", "2026-07-01", "ai_credit", "2026-07-03", "Ann", 1.5), ("e", "2026-07-01", "ai_credit", "2026-07-03", "ANN", 1.5),
         ("e", "2026-07-01", "ai_credit", "2026-07-03", "", 2.0), ("e", "2026-07-01", "ai_credit", "2026-07-03", None, None), ("e", "2026-07-01", "premium_request", "2026-07-03", "ann", 7.0)],
        "enterprise_slug string, report_day string, report_type string, collection_date string, user_login string, gross_quantity double")
    usage = spark.createDataFrame([(D[0], "e", "ann", Decimal("2.5")), (D[0], "e", "bob", None)], "report_day date, enterprise_slug string, user_login string, ai_credits_used decimal(38,12)")
    assert {tuple(r)[2:] for r in RA.credit_reconciliation_daily(billed, usage).collect()} == {
        ("ann", Decimal(3), Decimal("2.5"), Decimal("0.5"), "both"), (None, Decimal(2), Decimal(0), Decimal(2), "billing"), ("bob", Decimal(0), Decimal(0), Decimal(0), "usage")}
