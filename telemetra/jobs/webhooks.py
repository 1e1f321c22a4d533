"""Webhook silver job: bronze deliveries -> canonical, family and quarantine tables.

One run labels its input once (the single payload parse), stages the
labelled rows, then upserts quarantine, events and the seven family tables
by ``delivery_id`` and returns the run's disposition counts. The stored
events table is the deduplication state across runs: a survivor whose hash
differs from its stored row is quarantined instead of replacing it, so
replaying a run changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import webhooks as W
from telemetra.sources.tables import beside_stored, ensure_database, ensure_table, replace_rows, stage, upsert

FAMILY_TABLES = {
    "workflow_runs": "actions_workflow_runs",
    "workflow_jobs": "actions_workflow_jobs",
    "push_events": "push_events",
    "pull_requests": "pull_requests",
    "issues": "issues",
    "security_alerts": "security_alerts",
    "organization_activity": "organization_activity",
}
COUNT_COLUMNS = (
    "source_rows", "canonical_rows", "duplicate_rows", "invalid_rows", "batch_conflicts", "target_conflicts",
    "quarantined_rows", "workflow_run_rows", "workflow_job_rows", "push_rows", "pull_request_rows", "issue_rows",
    "security_alert_rows", "organization_activity_rows",
)
PARTITION = "day"

#: What a run reads of the stored events.
EVENT_STATE = ("payload_sha256", "received_at", "bronze_object_path", PARTITION)

_TYPES = {
    "s": "string", "l": "bigint", "i": "int", "b": "boolean", "t": "timestamp", "j": "string", "a": "array<string>",
}
_EVENT_TYPES = {
    "received_at": "timestamp", "event_at": "timestamp", "normalized_at": "timestamp", "organization_id": "bigint",
    "enterprise_id": "bigint", "repository_id": "bigint", "sender_id": "bigint", "signature_valid": "boolean",
    "payload_version": "int",
}


def event_columns() -> list[tuple[str, str]]:
    return [(c, _EVENT_TYPES.get(c, "string")) for c in W.EVENT_COLUMNS] + [(PARTITION, "date")]


def family_columns(family: str) -> list[tuple[str, str]]:
    core = [(c, _EVENT_TYPES.get(c, "string")) for c in W.FAMILY_CORE_COLUMNS]
    extra = []
    if family == "security_alerts":
        extra.append(("alert_kind", "string"))
    if family == "organization_activity":
        extra.append(("subject_type", "string"))
    fields = [(f.name, _TYPES[f.kind]) for f in W.FAMILY_FIELDS[family]]
    return core + extra + fields + [(PARTITION, "date")]


QUARANTINE_COLUMNS = [
    ("quarantine_id", "string"), ("delivery_id", "string"), ("event_type", "string"), ("reason", "string"),
    ("payload_sha256", "string"), ("bronze_object_path", "string"), ("received_at", "timestamp"),
    ("processing_run_id", "string"), ("quarantined_at", "timestamp"), (PARTITION, "date"),
]


def ensure_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create or widen the declared silver tables, keeping their rows."""
    ensure_database(spark, database, location)
    ensure_table(spark, f"`{database}`.events", event_columns(), PARTITION)
    ensure_table(spark, f"`{database}`.quarantined_events", QUARANTINE_COLUMNS, PARTITION)
    for family, table in FAMILY_TABLES.items():
        ensure_table(spark, f"`{database}`.{table}", family_columns(family), PARTITION)


def newer_delivery(rows: DataFrame) -> Column:
    """A stored delivery is replaced only by one that was received no earlier, so replaying an old file changes nothing."""
    known = [c for c in ("received_at", "bronze_object_path") if c in rows.columns]
    return F.struct(*known) >= F.struct(*(F.col(f"_stored_{c}").alias(c) for c in known))


def refine(
    bronze: DataFrame, database: str, run_id: str = W.DEFAULT_RUN_ID, now: datetime = W.DEFAULT_NOW
) -> DataFrame:
    """Refine one batch of bronze rows into the tables of ``database``; returns one row of counts."""
    spark = bronze.sparkSession
    ensure_tables(spark, database)
    labelled = stage(W.label_deliveries(bronze, run_id, now, families=tuple(FAMILY_TABLES)))
    events_table = f"`{database}`.events"
    split = W.split_batch(labelled)
    # The one shuffle by delivery id: it finds conflicts within the batch and the stored event of each id,
    # and so settles the counts, recency and the days to rewrite. Payloads are stored once, not once a step.
    per_id = beside_stored(split.per_id, spark.table(events_table), "delivery_id", EVENT_STATE)
    settled = stage(
        per_id.select(
            "_row.*", "_rows", (F.col("_min_sha") != F.col("_max_sha")).alias("_conflicting"),
            *[f"_stored_{c}" for c in ("delivery_id", *EVENT_STATE)],
        ).withColumn(PARTITION, F.to_date("received_at"))
    )
    accepted, target_rejects = W.target_conflicts(settled.where(~F.col("_conflicting")))
    invalid = labelled.where(F.col("reason").isNotNull()).select(*W.EVENT_COLUMNS, "reason")
    conflicts = W.batch_conflicts(split.valid, settled.where("_conflicting"))
    rejected = invalid.unionByName(conflicts.select(*W.EVENT_COLUMNS, "reason")).unionByName(
        target_rejects.select(*W.EVENT_COLUMNS, "reason")
    )
    quarantine = stage(W.quarantine_rows(rejected, now).withColumn(PARTITION, F.to_date("quarantined_at")))

    counts = _counts(labelled, settled, target_rejects, quarantine, accepted)
    upsert(f"`{database}`.quarantined_events", quarantine, "quarantine_id", PARTITION)
    fresh = accepted.where(F.col("_stored_delivery_id").isNull() | newer_delivery(accepted))
    replace_rows(events_table, fresh, "delivery_id", PARTITION)
    for family, table in FAMILY_TABLES.items():
        rows = W.family_table(accepted, family).withColumn(PARTITION, F.to_date("received_at"))
        upsert(f"`{database}`.{table}", rows, "delivery_id", PARTITION, keep_incoming=newer_delivery(rows))
    return counts


def _counts(labelled: DataFrame, settled: DataFrame, target_rejects: DataFrame, quarantine: DataFrame, accepted: DataFrame) -> DataFrame:
    spark = labelled.sparkSession
    source = labelled.agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(F.col("reason").isNotNull()).alias("invalid_rows")
    ).first()
    per_id = settled.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("valid"),
        F.coalesce(F.sum(F.when(F.col("_conflicting"), F.col("_rows"))), F.lit(0)).alias("conflicts"),
    ).first()
    target = target_rejects.count()
    canonical = accepted.count()
    families = W.family_row_counts(accepted).first()
    row = {
        "source_rows": source["source_rows"],
        "canonical_rows": canonical,
        "duplicate_rows": per_id["valid"] - per_id["conflicts"] - target - canonical,
        "invalid_rows": source["invalid_rows"],
        "batch_conflicts": per_id["conflicts"],
        "target_conflicts": target,
        "quarantined_rows": quarantine.count(),
        **{name: families[name] for name in families.asDict()},
    }
    schema = ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    return spark.createDataFrame([tuple(int(row[c]) for c in COUNT_COLUMNS)], schema)


def select_arrival_days(bronze: DataFrame, start: date, end: date) -> DataFrame:
    """Bronze rows whose arrival partition lies in ``[start, end]`` (a partition filter)."""
    if start is None or end is None:
        raise ValueError("both start and end dates are required")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    day = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    return bronze.where((day >= F.lit(start.isoformat())) & (day <= F.lit(end.isoformat())))


def backfill(
    bronze: DataFrame, database: str, start: date, end: date, run_id: str = W.DEFAULT_RUN_ID, now: datetime = W.DEFAULT_NOW
) -> DataFrame:
    """Reprocess an inclusive range of arrival days into existing tables.

    Incremental (streaming) progress lives in the stream's own checkpoint
    and is not touched.
    """
    selected = select_arrival_days(bronze, start, end)
    return refine(selected, database, run_id, now).select(*COUNT_COLUMNS[:7])
