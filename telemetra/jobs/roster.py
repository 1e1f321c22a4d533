"""Roster publish job: complete snapshots -> users, licences and summary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import identity as I
from telemetra.sources.tables import dynamic_partition_overwrite


def publish(pages: DataFrame, target: str | None = None) -> DataFrame:
    """Write the three tables partitioned by snapshot date (when ``target`` is set); return the summary.

    Each run replaces only the snapshot dates it publishes; incomplete
    snapshots publish nothing.
    """
    summary = I.published_snapshots(pages)
    if target:
        tables = {
            "enterprise_users_daily": I.roster_users(pages).select(*I.USER_COLUMNS),
            "enterprise_licenses_daily": I.roster_licenses(pages).select(*I.LICENSE_COLUMNS),
            "enterprise_license_summary_daily": summary,
        }
        with dynamic_partition_overwrite(pages.sparkSession):
            for name, frame in tables.items():
                (
                    frame.withColumn("snapshot_day", F.col("snapshot_date")).withColumn("snapshot_enterprise", F.col("enterprise_slug"))
                    .write.mode("overwrite").partitionBy("snapshot_day", "snapshot_enterprise").parquet(f"{target.rstrip('/')}/{name}")
                )
    return summary
