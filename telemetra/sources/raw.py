"""Declared schemas and readers for the raw feeds.

Every feed is read with an explicit schema (kept as DDL text): no inference pass, columns that a
file lacks come back as typed nulls, and partition text such as ``month=09``
stays a zero-padded string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WEBHOOK_DELIVERIES = (
    "id string, received_at_epoch_ms bigint, event_type string, action string, "
    "repository struct<id: bigint, name: string, full_name: string, html_url: string>, "
    "sender struct<id: bigint, login: string, type: string>, raw_payload string, "
    "signature_valid boolean, trust_state string, bronze_object_path string, "
    "object_modified_at timestamp, year string, month string, day string"
)

WEBHOOK_REQUESTS = (
    "capture_id string, received_at_epoch_ms bigint, content_type string, "
    "headers map<string, string>, body string"
)

AUDIT_OBJECTS = (
    "object_key string, bucket string, object_version string, size_bytes bigint, "
    "last_modified timestamp, content binary"
)

REPORT_RESPONSES = (
    "object_key string, source string, report_type string, report_day string, "
    "collection_date string, collected_at timestamp, enterprise_slug string, "
    "http_status int, body string"
)

USAGE_REPORT_LINES = (
    "object_key string, enterprise_slug string, report_type string, report_day string, "
    "collection_date string, part_index int, line_number int, line string"
)

ROSTER_PAGES = (
    "page_key string, enterprise_slug string, snapshot_date string, collected_at timestamp, "
    "page_number int, http_status int, body string"
)

# Bronze report snapshots as written by the report jobs (NDJSON).
BILLING_SNAPSHOT_SCHEMA = (
    "collection_id string, collection_date string, collected_at timestamp, enterprise_slug string, report_day string, "
    "report_type string, organization_login string, user_login string, product string, sku string, model string, "
    "unit_type string, price_per_unit double, gross_quantity double, gross_amount double, discount_quantity double, "
    "discount_amount double, net_quantity double, net_amount double, cost_center_id string, cost_center_name string, "
    "raw_payload string, bronze_object_path string"
)
USAGE_SNAPSHOT_SCHEMA = (
    "collection_id string, collection_date string, collected_at timestamp, enterprise_slug string, report_day string, "
    "report_type string, record_index bigint, record_id string, user_id bigint, user_login string, organization_id bigint, "
    "organization_login string, repository_id bigint, repository_full_name string, team_id bigint, team_slug string, "
    "raw_payload string, bronze_object_path string"
)

SCHEMAS = {
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "webhook_requests": WEBHOOK_REQUESTS,
    "audit_objects": AUDIT_OBJECTS,
    "report_responses": REPORT_RESPONSES,
    "usage_report_lines": USAGE_REPORT_LINES,
    "roster_pages": ROSTER_PAGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def webhook_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "webhook_deliveries")


def webhook_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "webhook_requests")


def audit_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "audit_objects")


def report_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "report_responses")


def usage_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "usage_report_lines")


def roster_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "roster_pages")


def with_file_lineage(frame: DataFrame, partitions_from_path: bool = True) -> DataFrame:
    """Fill bronze lineage from the file each row was read from.

    ``bronze_object_path`` and ``object_modified_at`` keep their stored value
    and otherwise take the file's path and modification time; the arrival
    partition falls back to the ``year=/month=/day=`` segments of the path
    (``partitions_from_path``; leave it off when the reader already discovers
    the partition folders, so filters on them still prune partitions).
    Apply it to the file (or streaming) frame itself, before any sink.
    """
    from pyspark.sql import functions as F

    path = F.col("_metadata.file_path")
    columns = set(frame.columns)

    def keep(name: str, fallback):
        return F.coalesce(F.col(name), fallback) if name in columns else fallback

    segment = {name: F.regexp_extract(path, rf"/{name}=([0-9]+)/", 1) for name in ("year", "month", "day")}
    partitions = ("year", "month", "day") if partitions_from_path else ()
    return frame.select(
        *[c for c in frame.columns if c not in ("bronze_object_path", "object_modified_at", *partitions)],
        keep("bronze_object_path", path).alias("bronze_object_path"),
        (F.col("object_modified_at") if "object_modified_at" in columns else F.col("_metadata.file_modification_time")).alias("object_modified_at"),
        *[keep(name, F.lpad(F.nullif(segment[name], F.lit("")), 4 if name == "year" else 2, "0")).alias(name) for name in partitions],
    )


def webhook_bronze_files(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Bronze webhook Parquet files under ``path`` (batch or stream) with file lineage."""
    reader = (spark.readStream if stream else spark.read).schema(WEBHOOK_DELIVERIES)
    return with_file_lineage(reader.parquet(path), partitions_from_path=stream)


def report_snapshot_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Bronze billing or usage NDJSON snapshots under ``path``.

    Read with the declared schema and ``FAILFAST``: a malformed line stops
    the read instead of silently becoming nulls. Partition folders stay
    strings (``month=09`` is not turned into 9).
    """
    schema = {"billing": BILLING_SNAPSHOT_SCHEMA, "usage": USAGE_SNAPSHOT_SCHEMA}[source]
    return (
        spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", "true").json(path)
    )
