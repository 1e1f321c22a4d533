"""Lake-wide health: quarantine breach windows and data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.webhooks import FAMILY_EVENT_TYPES

# Alarm window per feed.
BREACH_WINDOWS = (("webhook", "1 hour"), ("audit", "5 minutes"), ("report", "1 day"))


def breach_windows(rejects: DataFrame) -> DataFrame:
    """Tumbling UTC windows with at least one reject, per feed.

    ``rejects`` holds ``feed`` and ``ts``; rows without a time are left out.
    Works the same on a batch or a streaming frame (update/complete mode).
    """
    parts = None
    for feed, width in BREACH_WINDOWS:
        counted = (
            rejects.where((F.col("feed") == feed) & F.col("ts").isNotNull())
            .groupBy(F.col("feed"), F.window("ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("rejects"))
            .select("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rejects")
        )
        parts = counted if parts is None else parts.unionByName(counted)
    return parts


def _check(name: str, subject: str, violations: Column, checked: Column) -> list[Column]:
    return [
        F.lit(name).alias("check_name"), F.lit(subject).alias("subject"),
        violations.cast("bigint").alias("violations"), checked.cast("bigint").alias("checked"),
    ]


def quality_checks(
    bronze: DataFrame, events: DataFrame, families: dict[str, DataFrame], audit_bronze: DataFrame,
    audit_quarantine: DataFrame, silver: dict[str, tuple[str, DataFrame]], roster_summary: DataFrame,
    roster_users: DataFrame, roster_licenses: DataFrame,
) -> DataFrame:
    """One row per check: completeness, uniqueness and referential rules with violation counts.

    ``events``, ``families`` and ``silver`` are the stored tables, where a run
    that stopped half-way or a second writer would show.
    """
    results = []
    results.append(bronze.agg(*_check("bronze_rows_with_delivery_id", "webhook_deliveries",
                                      F.count_if(F.trim(F.col("id")) == "") + F.count_if(F.col("id").isNull()), F.count(F.lit(1)))))
    results.append(bronze.agg(*_check("bronze_payload_is_json", "webhook_deliveries",
                                      F.count_if(F.get_json_object("raw_payload", "$").isNull()), F.count(F.lit(1)))))
    per_id = events.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n"))
    results.append(per_id.agg(*_check("canonical_delivery_id_unique", "events", F.count_if(F.col("n") > 1), F.count(F.lit(1)))))
    for name, family in families.items():
        orphans = family.join(events, "delivery_id", "left_anti")
        results.append(orphans.agg(*_check("family_rows_have_canonical_event", name, F.count(F.lit(1)), F.lit(None))))
        missing = events.where(F.col("event_type").isin(*FAMILY_EVENT_TYPES[name])).join(family, "delivery_id", "left_anti")
        results.append(missing.agg(*_check("canonical_events_have_family_row", name, F.count(F.lit(1)), F.lit(None))))
    results.append(audit_bronze.agg(*_check("audit_event_time_present", "audit_bronze_events",
                                            F.count_if(F.col("event_timestamp").isNull()), F.count(F.lit(1)))))
    per_doc = audit_bronze.groupBy("document_id").agg(F.countDistinct("payload_sha256").alias("h"))
    results.append(per_doc.agg(*_check("audit_document_single_payload", "audit_bronze_events", F.count_if(F.col("h") > 1), F.count(F.lit(1)))))
    results.append(audit_quarantine.agg(*_check("audit_records_quarantined", "audit_quarantine", F.count(F.lit(1)), F.lit(None))))
    for name, (key, table) in silver.items():
        keyed = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        results.append(keyed.agg(*_check("silver_key_unique", name, F.count_if(F.col("n") > 1), F.count(F.lit(1)))))
    results.append(roster_summary.agg(*_check("roster_snapshot_complete", "roster", F.count_if(~F.col("complete")), F.count(F.lit(1)))))
    keys = ["enterprise_slug", "snapshot_date", "github_login"]
    unlicensed = roster_users.join(roster_licenses.select(*keys), keys, "left_anti")
    results.append(unlicensed.agg(*_check("roster_user_has_licence", "roster", F.count(F.lit(1)), F.lit(None))))
    out = results[0]
    for other in results[1:]:
        out = out.unionByName(other)
    return out.withColumn("passed", F.col("violations") == 0)
