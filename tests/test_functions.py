"""Column helpers and table evolution."""

from __future__ import annotations

import hashlib
import re
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.functions.text import lenient_long, nonempty, pipe_key
from telemetra.sources.tables import ensure_table


def _expected_long(text):
    match = re.match(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$", text)
    if not match:
        return None
    value = int(match.group(1))
    return value if -(2**63) <= value < 2**63 else None


_texts = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{1,21}(\.[0-9]{0,3})?\s?\Z"),
    st.text(alphabet="0123456789.+-eE x", max_size=8),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(_texts, min_size=200, max_size=200))
def test_lenient_long_matches_the_rule(spark, samples):
    frame = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in frame.select(lenient_long(F.col("t"))).collect()]
    assert got == [_expected_long(s) for s in samples]


def test_nonempty_and_keys(spark):
    frame = spark.createDataFrame([("  a ",), ("   ",), (None,)], "t string")
    assert [r[0] for r in frame.select(nonempty(F.col("t"))).collect()] == ["a", None, None]
    key = frame.select(pipe_key(F.col("t"), F.lit("x"))).collect()
    assert key[2][0] == hashlib.sha256("|x".encode()).hexdigest()


def test_table_widening_keeps_rows(spark, scratch_dir):
    database = f"evolve_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch_dir}/{database}'")
    table = f"`{database}`.t"
    ensure_table(spark, table, [("k", "string"), ("v", "bigint"), ("day", "date")], "day")
    spark.sql(f"INSERT INTO {table} VALUES ('a', 1, DATE '2026-07-01')")
    wider = [("k", "string"), ("v", "bigint"), ("extra", "string"), ("day", "date")]
    ensure_table(spark, table, wider, "day")
    ensure_table(spark, table, wider, "day")
    rows = spark.table(table).collect()
    assert [(r["k"], r["v"], r["extra"]) for r in rows] == [("a", 1, None)]
