"""Declared silver tables and keyed upserts on plain Parquet.

Tables live in the session catalog, partitioned by a day column. Parquet
tables have no MERGE, so an upsert looks up the incoming keys once, among the
key columns of the whole table, and then overwrites the days the rows land in
and the days their keys leave (a key can move). Spark writes the new contents
beside the old ones and puts them in place when all tasks have ended, so a
failed run leaves the table as it was. A day left with no rows is dropped
through the catalog. Rows are never deleted otherwise. Writers are
single-writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import checkpoint_dir


#: Bytes that a Python worker gets at a time while a frame is staged: enough to be fast, however long the rows are.
BATCH_BYTES = 4 << 20
#: Payloads are most of what is staged and stored, and text that this codec makes much smaller than Spark's default.
CODEC = "zstd"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Within the block, the session has this setting."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def ensure_table(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], partition: str) -> None:
    """Create the declared table if absent, else add any missing declared columns.

    Existing rows and columns unknown to the declaration are kept; new
    columns read as null in old rows. Running it again changes nothing.
    """
    if not spark.catalog.tableExists(table):
        body = ", ".join(f"`{name}` {type_name}" for name, type_name in columns)
        spark.sql(f"CREATE TABLE {table} ({body}) USING parquet OPTIONS (compression '{CODEC}') PARTITIONED BY (`{partition}`)")
        return
    existing = {f.name for f in spark.table(table).schema.fields}
    missing = [(name, type_name) for name, type_name in columns if name not in existing]
    if missing:
        body = ", ".join(f"`{name}` {type_name}" for name, type_name in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({body})")


def _stage_path(spark: SparkSession) -> str:
    return f"{checkpoint_dir(spark)}/staging/{uuid.uuid4().hex}"


def stage(frame: DataFrame, partition: str | None = None) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    This freezes its contents (later reads see exactly these rows even if
    sources change) and cuts lineage, so it survives lost executors. With
    ``partition``, a text column, later reads of one value read only its rows.
    Python functions in the frame get their rows in batches of bounded size.
    """
    spark = frame.sparkSession
    path = _stage_path(spark)
    writer = frame.hint("rebalance", partition).write.partitionBy(partition) if partition else frame.write
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        writer.mode("errorifexists").parquet(path, compression=CODEC)
    # With the schema given, no job has to read it from the files, and partition texts that look like dates stay texts.
    return spark.read.schema(frame.schema).parquet(path)


def beside_stored(incoming: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Incoming rows with some columns of the stored row of their key, prefixed ``_stored_`` (null if there is none)."""
    prior = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in dict.fromkeys((key, *columns))])
    return incoming.join(prior, incoming[key] == prior[f"_stored_{key}"], "left")


def upsert(table: str, incoming: DataFrame, key: str, partition: str, keep_incoming: Column | None = None) -> None:
    """Insert or replace rows of ``table`` by ``key``; never deletes other rows.

    ``incoming`` must hold one row per key and every table column.
    ``keep_incoming`` (over ``incoming`` columns and the stored row's columns
    prefixed ``_stored_``) decides whether an incoming row replaces a stored
    one; by default it always does.
    """
    stored = incoming.sparkSession.table(table)
    matched = beside_stored(incoming.select(*stored.columns), stored, key, stored.columns)
    if keep_incoming is not None:
        matched = matched.where(F.col(f"_stored_{key}").isNull() | keep_incoming)
    replace_rows(table, stage(matched.select(*stored.columns, f"_stored_{key}", f"_stored_{partition}")), key, partition)


def replace_rows(table: str, matched: DataFrame, key: str, partition: str, withdrawn: Column | None = None) -> None:
    """Put staged rows in the place of the stored rows of their keys.

    ``matched`` comes from :func:`beside_stored`, with at least the key and
    partition of the stored rows, and holds only rows to be written. The
    stored row of a ``withdrawn`` row is taken out without a new one.
    """
    spark = matched.sparkSession
    stored = spark.table(table)
    lands, leaves = (
        F.struct(F.col(day).alias("day"), F.lit(filled).alias("filled")) for day, filled in ((partition, True), (f"_stored_{partition}", False))
    )
    withdrawn = F.lit(False) if withdrawn is None else withdrawn
    places = F.filter(F.array(lands, leaves), lambda place: F.when(place.filled, ~withdrawn).otherwise(F.col(f"_stored_{key}").isNotNull()))
    # One row per affected day: the days become literals, so only those partitions are read.
    days = {r.day: r.filled for r in matched.select(F.inline(places)).groupBy("day").agg(F.max("filled").alias("filled")).collect()}
    if not days:
        return
    affected = F.col(partition).isin([d for d in days if d is not None])
    if None in days:
        affected = affected | F.col(partition).isNull()
    kept = stored.where(affected).join(matched.select(key), key, "left_anti").select(*stored.columns)
    # Days that rows only leave are not written again; those with no other rows are dropped.
    left = [day for day, filled in days.items() if not filled]
    emptied = set(left) - {r[0] for r in kept.where(F.col(partition).isin(left)).select(partition).distinct().collect()} if left else ()
    overwrite_partitions(kept.unionByName(matched.where(~withdrawn).select(*stored.columns)), table, partition)
    for day in emptied:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{partition}` = '{day}')")
    spark.catalog.refreshTable(table)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwrite replaces only the partitions it writes."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def overwrite_partitions(frame: DataFrame, table: str, partition: str) -> None:
    """Replace only the partitions present in ``frame``, which may read the table itself.

    The rows are rebalanced on the partition column first: adaptive execution
    then sizes the write tasks by bytes, so small days are written as few
    files and a large day is still split over several tasks.
    """
    with dynamic_partition_overwrite(frame.sparkSession):
        frame.hint("rebalance", partition).write.insertInto(table, overwrite=True)


def spread_by_folder(frame: DataFrame, folders: Sequence[str], within: str) -> DataFrame:
    """Rows in order of the folders they are to be written to, dealt evenly over all shuffle partitions.

    Each task writes a few neighbouring folders, so a folder gets few files
    however many there are, and one that holds a large share of all rows is
    split by ``within``.
    """
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartitionByRange(tasks, *folders, within)


def newer_snapshot(collection_date: str = "collection_date", collected_at: str = "collected_at") -> Column:
    """An incoming report row wins if its collection is later, or the same day and not older."""
    stored_date, stored_at = F.col(f"_stored_{collection_date}"), F.col(f"_stored_{collected_at}")
    mine_date, mine_at = F.col(collection_date), F.col(collected_at)
    return F.coalesce((mine_date > stored_date) | ((mine_date == stored_date) & (mine_at >= stored_at)), F.lit(False))
