"""Licence roster snapshots from hand-built pages (all names are made up)."""

from __future__ import annotations

import json
from datetime import datetime

from telemetra.jobs import roster
from telemetra.operators import identity as I
from telemetra.sources.raw import ROSTER_PAGES


def page(snapshot, number, users, status=200, slug="ent-a", extra=None):
    body = {"users": users, **(extra or {})}
    return {
        "page_key": f"{slug}/{snapshot}/{number}", "enterprise_slug": slug, "snapshot_date": snapshot,
        "collected_at": datetime(2026, 7, 1, 6, number), "page_number": number, "http_status": status,
        "body": json.dumps(body),
    }


def user(i):
    return {"github_com_login": f"user{i}", "github_com_member_roles": None, "license_type": "enterprise",
            "github_com_saml_name_id": f"secret{i}", "visual_studio_subscription_email": "x@example.test"}


def test_complete_snapshot_is_published_without_personal_fields(spark):
    pages = [
        page("2026-07-01", 1, [user(i) for i in range(100)], extra={"total_seats_purchased": 150}),
        page("2026-07-01", 2, [user(100)], extra={"total_seats_consumed": 101}),
        page("2026-07-02", 1, [user(i) for i in range(100)]),
        page("2026-07-02", 2, None, status=502),
        page("2026-07-03", 1, [user(i) for i in range(100)]),
    ]
    frame = spark.createDataFrame(pages, ROSTER_PAGES)
    summary = {str(r["snapshot_date"]): r for r in I.snapshot_summary(frame).collect()}
    assert summary["2026-07-01"]["complete"] is True
    assert (summary["2026-07-01"]["user_count"], summary["2026-07-01"]["page_count"]) == (101, 2)
    assert (summary["2026-07-01"]["total_seats_purchased"], summary["2026-07-01"]["total_seats_consumed"]) == (150, 101)
    assert summary["2026-07-02"]["complete"] is False
    assert summary["2026-07-03"]["complete"] is False
    users = I.roster_users(frame)
    assert users.count() == 101
    assert not any("saml" in c or "email" in c for c in users.columns)
    assert users.first()["member_roles"] == []
    assert I.roster_licenses(frame).count() == 101


def test_publishing_one_enterprise_keeps_the_other(spark, scratch_dir):
    def publish(*pages):
        return roster.publish(spark.createDataFrame(list(pages), ROSTER_PAGES), scratch_dir).count()

    def stored(name):
        return sorted((r.enterprise_slug, str(r.snapshot_date)) for r in spark.read.parquet(f"{scratch_dir}/{name}").collect())

    assert publish(page("2026-07-01", 1, [user(1), user(2)]), page("2026-07-01", 1, [user(3)], slug="ent-b")) == 2
    # A second run of one enterprise replaces its own snapshot, and an incomplete one nothing.
    assert publish(page("2026-07-01", 1, [user(4)], slug="ent-b"), page("2026-07-01", 2, [user(1)])) == 1
    assert stored("enterprise_users_daily") == [("ent-a", "2026-07-01")] * 2 + [("ent-b", "2026-07-01")]
    assert stored("enterprise_license_summary_daily") == [("ent-a", "2026-07-01"), ("ent-b", "2026-07-01")]
    assert "user4" in {r.github_login for r in spark.read.parquet(f"{scratch_dir}/enterprise_licenses_daily").collect()}
