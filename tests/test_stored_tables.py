"""What is written and read back, and answers over it (all deliveries, reports and users are made up)."""

from __future__ import annotations

import json
import os
import uuid
from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F
from telemetra.plans import lake_health
from telemetra.sources.raw import AUDIT_OBJECTS
from telemetra.sources.tables import stage
from telemetra.streaming import jobs as streams
from tests.test_audit import gz, obj
from tests.test_reports import _USAGE_SCHEMA, _usage_row

NOON = datetime(2026, 7, 4, 12)


def test_quality_checks_find_planted_faults(spark):
    bronze = spark.createDataFrame([("a", "{}"), (" ", "{"), (None, "{}")], "id string, raw_payload string")
    events = spark.createDataFrame([("a", "push"), ("a", "push"), ("b", "push"), ("c", "issues")], "delivery_id string, event_type string")
    audit = spark.createDataFrame([("d", NOON, "1"), ("d", None, "2")], "document_id string, event_timestamp timestamp, payload_sha256 string")
    keyed = spark.createDataFrame([("k",), ("k",)], "key string")
    seats = spark.createDataFrame([("e", NOON, "ann", False), ("e", NOON, "bob", True)], "enterprise_slug string, snapshot_date timestamp, github_login string, complete boolean")
    found = lake_health.quality_checks(
        bronze, events, {"push_events": spark.createDataFrame([("a",), ("z",)], "delivery_id string")}, audit, audit.limit(0), {"t": ("key", keyed)}, seats, seats, seats.where("complete")
    )
    assert {r.check_name: r.violations for r in found.collect()} == {
        "bronze_rows_with_delivery_id": 2, "bronze_payload_is_json": 1, "canonical_delivery_id_unique": 1, "family_rows_have_canonical_event": 1,
        "canonical_events_have_family_row": 1, "audit_event_time_present": 1, "audit_document_single_payload": 1, "audit_records_quarantined": 0,
        "silver_key_unique": 1, "roster_snapshot_complete": 1, "roster_user_has_licence": 1,
    }


def test_report_and_audit_streams_take_in_what_is_new(spark, scratch_dir):
    database = f"stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch_dir}/tables'")
    spark.createDataFrame([], _USAGE_SCHEMA).write.json(f"{scratch_dir}/billing")

    def users(day, collection, active):
        row = _usage_row(day, collection, datetime.fromisoformat(collection), json.dumps({"enterprise_id": "7", "daily_active_users": active}))
        spark.createDataFrame([row], _USAGE_SCHEMA).write.mode("append").json(f"{scratch_dir}/usage")
        streams.report_silver(spark, f"{scratch_dir}/billing", f"{scratch_dir}/usage", database, f"{scratch_dir}/checkpoints")
        spark.catalog.refreshTable(f"`{database}`.enterprise_usage_daily")
        return sorted((r.report_day.day, r.daily_active_users) for r in spark.table(f"`{database}`.enterprise_usage_daily").collect())

    assert users("2026-07-01", "2026-07-08", 5) == [(1, 5)]
    assert users("2026-07-01", "2026-07-05", 1) == [(1, 5)]
    assert users("2026-07-02", "2026-07-05", 2) == [(1, 5), (2, 2)]

    def audited(name):
        given = [obj(f"2026/07/04/12/00/{name}.json.log.gz", gz('{"@timestamp": 1783166400000, "action": "x.y"}\n{"action": "z"}')), obj("2026/07/04/12/00/_check-1", b"")]
        spark.createDataFrame(given, AUDIT_OBJECTS).write.mode("append").parquet(f"{scratch_dir}/objects")
        streams.audit_bronze(spark, f"{scratch_dir}/objects", f"{scratch_dir}/bronze", f"{scratch_dir}/rejects", f"{scratch_dir}/progress").awaitTermination()
        rejects = [(r.reason, r.source_record_index) for r in spark.read.parquet(f"{scratch_dir}/rejects").collect()]
        return sorted(r.source_object_key[17:18] for r in spark.read.parquet(f"{scratch_dir}/bronze").collect()), rejects

    reject = ("missing_event_timestamp", 1)
    assert audited("a") == (["a"], [reject]) and audited("b") == (["a", "b"], [reject] * 2)


def test_staged_frames_hand_long_rows_to_python_in_bounded_batches(spark):
    @F.pandas_udf("bigint")
    def handed(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    rows = spark.range(0, 300, 1, 1).select(F.repeat(F.col("id").cast("string"), 40_000).alias("text"))
    found = stage(rows.select(handed("text").alias("characters"))).agg(F.count("*"), F.max("characters")).first()
    assert found[0] == 300 and found[1] <= 5_000_000
    assert spark.conf.get(setting) == before
