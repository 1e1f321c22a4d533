"""Batch jobs against catalog tables (all rows are made up)."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

import pytest

from telemetra.jobs import audit as audit_job
from telemetra.queries import runs
from telemetra.sources.raw import AUDIT_OBJECTS
from telemetra.sources.tables import ensure_table, upsert
from tests.test_audit import gz, obj


def _database(spark, scratch_dir, prefix):
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{scratch_dir}/{name}'")
    return name


def _snapshot(spark, database):
    return {
        table: sorted(tuple(r) for r in spark.table(f"`{database}`.{table}").collect())
        for table in ("events", "quarantined_events", "push_events")
    }


def test_upsert_moves_rows_and_drops_emptied_days(spark, scratch_dir):
    database = _database(spark, scratch_dir, "up")
    table = f"`{database}`.t"
    ensure_table(spark, table, [("id", "int"), ("note", "string"), ("day", "date")], "day")

    def put(*rows):
        upsert(table, spark.createDataFrame([(i, note, date(2026, 7, day)) for i, note, day in rows], "id int, note string, day date"), "id", "day")
        return sorted((r.id, r.note, r.day.day) for r in spark.table(table).collect())

    assert put((1, "a", 1), (2, "a", 1), (3, "a", 2)) == [(1, "a", 1), (2, "a", 1), (3, "a", 2)]
    assert put((1, "b", 2), (3, "b", 3)) == [(1, "b", 2), (2, "a", 1), (3, "b", 3)]
    assert put((2, "c", 2)) == [(1, "b", 2), (2, "c", 2), (3, "b", 3)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["day=2026-07-02", "day=2026-07-03"]
    assert put() == [(1, "b", 2), (2, "c", 2), (3, "b", 3)]


def test_replay_selects_by_prefix_range_and_name(spark, scratch_dir):
    names = [f"2026/07/0{d}/12/00/a.json.log.gz" for d in (1, 2, 3)]
    spark.createDataFrame([obj(name, gz('{"@timestamp": 1783166400000, "action": "x.y"}')) for name in names], AUDIT_OBJECTS).write.parquet(f"{scratch_dir}/audit_objects.parquet")

    def replayed(**chosen):
        found = runs.audit_object_replay(spark, scratch_dir, **chosen).collect()
        assert all((r.records_normalized, r.records_quarantined, r.object_rejected) == (1, 0, False) for r in found)
        return sorted(names.index(r.object_key) for r in found)

    assert replayed() == [0, 1, 2] and replayed(prefix="2026/07/02/") == [1]
    assert replayed(start_after=names[0], end_key=names[1]) == [1] and replayed(keys=[names[2]], prefix="2026/07/01/") == [0, 2]


def test_audit_hours_get_few_files(spark, scratch_dir):
    objects = [obj(f"2026/07/04/{n:02}/00/{i}.json.log.gz", gz('{"@timestamp": 1783166400000, "action": "x.y"}'), modified=datetime(2026, 7, 4, n)) for n in range(12) for i in range(5)]
    given = spark.createDataFrame(objects, AUDIT_OBJECTS).repartition(10)
    audit_job.normalize(given, f"{scratch_dir}/bronze", f"{scratch_dir}/quarantine")
    written = spark.read.parquet(f"{scratch_dir}/bronze")
    assert written.count() == 60 and len(written.inputFiles()) <= 12 + int(spark.conf.get("spark.sql.shuffle.partitions"))
