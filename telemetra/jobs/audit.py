"""Audit bronze job: normalise objects, append bronze by hour and quarantine by date and reason.

Bronze is append-only and not deduplicated; replaying an object appends its
rows again (at-least-once), which the audit questions tolerate.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import audit as AU
from telemetra.sources.tables import spread_by_folder, stage


def normalize(objects: DataFrame, bronze_path: str | None = None, quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode and normalise ``objects``; append to the given folders when set.

    Returns (bronze rows, quarantine rows), both read back from staged output.
    """
    # Objects are compressed, so that few of them fill a file: dealt out anew, they occupy every core.
    tasks = int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    normalized = stage(AU.normalize_records(AU.decode_objects(AU.select_objects(objects).repartition(tasks))))
    bronze = AU.bronze_rows(normalized)
    quarantine = AU.quarantine_rows(normalized)
    if bronze_path:
        hours = {name: F.date_format("normalized_at", pattern) for name, pattern in (("year", "yyyy"), ("month", "MM"), ("day", "dd"), ("hour", "HH"))}
        spread_by_folder(bronze.withColumns(hours), list(hours), "payload_sha256").write.mode("append").partitionBy(*hours).parquet(bronze_path)
    if quarantine_path:
        dated = quarantine.withColumn("date", F.to_date("quarantined_at"))
        spread_by_folder(dated, ["date", "reason"], "source_object_key").write.mode("append").partitionBy("date", "reason").parquet(quarantine_path)
    return bronze, quarantine


def run_counts(objects: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """objects_processed, records_normalized, records_quarantined for one run."""
    spark = objects.sparkSession
    processed = AU.select_objects(objects).count()
    return spark.createDataFrame(
        [(processed, bronze.count(), quarantine.count())],
        "objects_processed bigint, records_normalized bigint, records_quarantined bigint",
    )


def select_replay(objects: DataFrame, prefix: str = "", start_after: str | None = None, end_key: str | None = None,
                  keys: list[str] | None = None) -> DataFrame:
    """Objects chosen by prefix, key range ``(start_after, end_key]`` or, besides those, explicit keys."""
    key = F.col("object_key")
    ranged = [key.startswith(prefix)] if prefix else []
    ranged += [key > F.lit(start_after)] if start_after is not None else []
    ranged += [key <= F.lit(end_key)] if end_key is not None else []
    condition = reduce(and_, ranged) if ranged else F.lit(not keys)
    if keys:
        condition = condition | key.isin(*keys)
    return AU.select_objects(objects.where(condition))


def replay_summary(selected: DataFrame, bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per replayed object version: records normalised and quarantined, and whole-object rejection."""
    name = [F.col("source_object_key").alias("object_key"), F.col("source_object_version").alias("object_version")]
    none, one, no = F.lit(0).alias("normalized"), F.lit(1), F.lit(False).alias("whole")
    facts = selected.select("object_key", "object_version", none, F.lit(0).alias("quarantined"), no)
    facts = facts.union(bronze.select(*name, one, F.lit(0), F.lit(False)))
    facts = facts.union(quarantine.select(*name, F.lit(0), one, F.col("source_record_index").isNull()))
    # Grouping takes the null version of unversioned objects as one value; a join would not match it.
    return facts.groupBy("object_key", "object_version").agg(
        F.sum("normalized").alias("records_normalized"),
        F.sum("quarantined").alias("records_quarantined"),
        F.max("whole").alias("object_rejected"),
    )
