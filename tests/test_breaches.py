"""Quarantine breach windows, read as a batch and as a stream (timestamps are made up)."""

from __future__ import annotations

import os
from datetime import datetime

from telemetra.plans.lake_health import breach_windows


def test_windows_match_between_batch_and_stream(spark, scratch_dir):
    rows = [
        ("webhook", datetime(2026, 7, 4, 10, 5)), ("webhook", datetime(2026, 7, 4, 10, 55)),
        ("webhook", datetime(2026, 7, 4, 11, 0)), ("audit", datetime(2026, 7, 4, 10, 4, 59)),
        ("audit", datetime(2026, 7, 4, 10, 5)), ("report", datetime(2026, 7, 4, 23, 59)), ("report", None),
    ]
    frame = spark.createDataFrame(rows, "feed string, ts timestamp")
    batch = sorted(tuple(r) for r in breach_windows(frame).collect())
    assert batch == [
        ("audit", datetime(2026, 7, 4, 10, 0), datetime(2026, 7, 4, 10, 5), 1),
        ("audit", datetime(2026, 7, 4, 10, 5), datetime(2026, 7, 4, 10, 10), 1),
        ("report", datetime(2026, 7, 4), datetime(2026, 7, 5), 1),
        ("webhook", datetime(2026, 7, 4, 10), datetime(2026, 7, 4, 11), 2),
        ("webhook", datetime(2026, 7, 4, 11), datetime(2026, 7, 4, 12), 1),
    ]
    source = os.path.join(scratch_dir, "rejects")
    frame.write.parquet(source)
    stream = spark.readStream.schema("feed string, ts timestamp").parquet(source)
    query = (
        breach_windows(stream).writeStream.outputMode("complete").format("memory").queryName("breaches_check")
        .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.table("breaches_check").collect())
    assert streamed == batch
