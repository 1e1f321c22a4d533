"""Audit object decoding and record normalisation (all records are made up)."""

from __future__ import annotations

import gzip
import hashlib
import json
from datetime import datetime


def obj(key, content, size=None, version="v1", modified=datetime(2026, 7, 4, 12, 0, 0)):
    return {
        "object_key": key, "bucket": "bucket-a", "object_version": version,
        "size_bytes": len(content) if size is None else size, "last_modified": modified, "content": content,
    }


def gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def test_replay_counts_unversioned_objects(spark):
    from telemetra.jobs.audit import replay_summary

    selected = spark.createDataFrame([("k", None), ("k", "v")], "object_key string, object_version string")
    bronze = spark.createDataFrame([("k", None)] * 3, "source_object_key string, source_object_version string")
    rejects = spark.createDataFrame([("k", "v", None)], "source_object_key string, source_object_version string, source_record_index int")
    found = {r.object_version: tuple(r)[2:] for r in replay_summary(selected, bronze, rejects).collect()}
    assert found == {None: (3, 0, False), "v": (0, 1, True)}
