"""Billing and usage report refinement on hand-built responses (all values are made up)."""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime
from telemetra.sources.raw import REPORT_RESPONSES, USAGE_REPORT_LINES


def response(source, report_type, day, collected, body, status=200, slug="ent-a", key=None, collection=None):
    collection = collection or collected.date().isoformat()
    return {
        "object_key": key or f"raw/{source}/{report_type}/{day}/{collection}",
        "source": source, "report_type": report_type, "report_day": day, "collection_date": collection,
        "collected_at": collected, "enterprise_slug": slug, "http_status": status, "body": body,
    }


def line(report_type, day, collection, part, number, text, slug="ent-a"):
    return {
        "object_key": f"parts/{report_type}/{day}/{collection}/{part}.ndjson", "enterprise_slug": slug,
        "report_type": report_type, "report_day": day, "collection_date": collection, "part_index": part,
        "line_number": number, "line": text,
    }


_USAGE_SCHEMA = (
    "collection_id string, collection_date string, collected_at timestamp, enterprise_slug string, report_day string, "
    "report_type string, record_index bigint, record_id string, user_id bigint, user_login string, organization_id bigint, "
    "organization_login string, repository_id bigint, repository_full_name string, team_id bigint, team_slug string, "
    "raw_payload string, bronze_object_path string"
)


def _usage_row(day, collection, collected, payload, report_type="enterprise", path_suffix=""):
    return {
        "collection_id": f"usage:{report_type}:{day}:{collection}", "collection_date": collection, "collected_at": collected,
        "enterprise_slug": "ent-a", "report_day": day, "report_type": report_type, "record_index": 0, "record_id": "x",
        "user_id": None, "user_login": None, "organization_id": None, "organization_login": None, "repository_id": None,
        "repository_full_name": None, "team_id": None, "team_slug": None, "raw_payload": payload,
        "bronze_object_path": f"bronze/copilot/ent-a/usage/year=2026/month=07/day=01/report_type={report_type}/collection-{collection}{path_suffix}.ndjson",
    }


def test_collected_reports_are_archived_as_snapshots(spark, scratch_dir):
    from telemetra.queries import reports
    from telemetra.sources.raw import USAGE_REPORT_LINES

    fetched = datetime(2026, 9, 3, 9, 0, 0, 123456)
    body = json.dumps({"usageItems": [{"product": "p", "sku": "s", "netAmount": 2.5}] * 2})
    responses = [response("billing", "ai_credit", "2026-09-01", fetched, body), response("usage", "users", "2026-09-01", fetched, "{}")]
    collected = spark.createDataFrame(responses, REPORT_RESPONSES)
    collected.write.parquet(f"{scratch_dir}/report_responses.parquet")
    usage = collected.where("source = 'usage'").selectExpr("*", "0 part_index", "0 line_number", "'{\"user_id\": 7}' line")
    empty = spark.createDataFrame([], USAGE_REPORT_LINES)
    usage.select(*[usage[f.name].cast(f.dataType) for f in empty.schema]).write.parquet(f"{scratch_dir}/usage_report_lines.parquet")

    for collect, bronze, count in (
        (reports.billing_bronze_collect, reports.billing_bronze, 2),
        (reports.usage_bronze_collect, reports.usage_bronze, 1),
    ):
        found = collect(spark, scratch_dir)
        assert found.inputFiles() and all("/year=2026/month=09/day=01/" in file and file.endswith(".json") for file in found.inputFiles())
        assert sorted(found.collect()) == sorted(bronze(spark, scratch_dir).select(*found.columns).collect())
        assert found.count() == count


def test_no_reports_give_an_empty_archive(spark):
    from telemetra.queries.reports import archived
    from telemetra.sources.raw import BILLING_SNAPSHOT_SCHEMA

    assert archived(spark.createDataFrame([], BILLING_SNAPSHOT_SCHEMA), "billing").count() == 0
