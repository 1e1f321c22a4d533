"""Tables kept current by day and the daily questions over them (all deliveries, records and accounts are made up)."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime, timedelta
from telemetra.plans import audit_analytics as AA
from tests.conftest import rows

NOON = datetime(2026, 7, 4, 12)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def _database(spark, scratch_dir):
    name = f"activity_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch_dir}/{name}'")
    return name


RECORDS = (
    "document_id string, event_timestamp timestamp, action string, actor string, organization string, repository string, repository_id bigint, "
    "payload_sha256 string, source_object_key string, source_record_index int, normalized_at timestamp, source_object_version string, record_family string"
)


def record(document, sha, key, at=NOON, index=0, family="audit"):
    return (document, NOON, "repo.create", "ann", None, "o/r", 7, sha, key, index, at, None, family)


def test_git_volume_against_a_baseline_with_gaps(spark):
    def event(day, action="git.clone", actor=1, repository=7, ip="10.0.0.1"):
        return (NOON + day * DAY, action, 1, repository, actor, ip)

    events = [event(0), event(0, actor=2), event(1), event(4), event(4, ip=None), event(4, actor=None), event(9)]
    events += [event(0, "git.push"), event(0, "git.Clone"), event(2, repository=None)]
    found = AA.git_activity_daily(spark.createDataFrame(events, "event_timestamp timestamp, action string, organization_id bigint, repository_id bigint, actor_id bigint, source_ip string"), 4)
    clones = {r.event_day.day: tuple(r)[4:] for r in found.where("operation = 'clone' and repository_id = 7").collect()}
    assert clones == {4: (2, 2, 1, 0.0, None), 5: (1, 1, 1, 0.5, 2.0), 8: (3, 1, 1, 0.75, 4.0), 13: (1, 1, 1, 0.0, None)}
    assert rows(found.where("operation = 'push' or repository_id is null")) == [
        (date(2026, 7, 4), 1, 7, "push", 1, 1, 1, 0.0, None), (date(2026, 7, 6), 1, None, "clone", 1, 1, 1, 0.0, None)]


def test_accounts_active_on_one_side(spark):
    audit = [(NOON, 1, "ann", "repo"), (NOON, 1, None, "repo"), (NOON, 1, "ann", None), (NOON + DAY, 2, None, "org"), (NOON, None, "x", "repo")]
    sent = [(NOON + DAY, 1, "Ann"), (NOON, 3, "cy"), (NOON, 3, None), (NOON, None, "x")]
    found = AA.actor_activity_daily(
        spark.createDataFrame(audit, "event_timestamp timestamp, actor_id bigint, actor string, action_category string"),
        spark.createDataFrame(sent, "event_at timestamp, sender_id bigint, sender_login string"),
    )
    got = {(r.activity_day.day, r.actor_id): (r.actor_login, r.audit_events, [tuple(c) for c in r.audit_categories], r.webhook_deliveries, r.active_on) for r in found.collect()}
    assert got == {
        (4, 1): ("ann", 3, [(None, 1), ("repo", 2)], 0, "both"), (5, 1): ("ann", 0, [], 1, "both"),
        (5, 2): (None, 1, [("org", 1)], 0, "audit"), (4, 3): ("cy", 0, [], 2, "webhook"),
    }
