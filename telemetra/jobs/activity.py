"""Hourly webhook activity, kept current as deliveries arrive.

Two tables hold the result: ``counted_deliveries`` remembers for each delivery
id what every arrival day brought and the hour that counts it, and
``event_activity_hourly`` holds the counts, one partition an hour. A refresh
takes the rows of one arrival day, finds the hours they enter or leave and
writes those hours again, and no others. The hours are written before the
deliveries: if a refresh fails, what was counted before still stands, and
running it again gives the same hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import webhooks as W
from telemetra.sources.tables import beside_stored, ensure_database, ensure_table, overwrite_partitions, replace_rows, stage

COUNTED, HOURLY = "counted_deliveries", "event_activity_hourly"
# Up to so many arrived rows have their ids broadcast to find what is stored of them; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Ordered as structs: of several copies of a delivery the last received counts, then the greatest path.
COPY = (
    "struct<received_at: timestamp, bronze_object_path: string, event_hour: timestamp, organization_id: bigint, event_type: string, "
    "action: string, repository_id: bigint, sender_id: bigint, payload_length: bigint>"
)
COUNTED_COLUMNS = [
    ("delivery_id", "string"),
    ("arrivals", f"array<struct<arrival: string, attempts: bigint, least_sha: string, greatest_sha: string, latest: {COPY}>>"),
    ("event_hour", "timestamp"),
    ("day", "date"),
]
GROUP = ("event_hour", "organization_id", "event_type", "action")
HOURLY_COLUMNS = [
    ("event_hour", "timestamp"), ("organization_id", "bigint"), ("event_type", "string"), ("action", "string"), ("deliveries", "bigint"),
    ("attempts", "bigint"), ("repositories", "bigint"), ("senders", "bigint"), ("avg_payload_length", "double"), ("max_payload_length", "bigint"),
]


def ensure_tables(spark: SparkSession, database: str) -> None:
    ensure_database(spark, database)
    ensure_table(spark, f"`{database}`.{COUNTED}", COUNTED_COLUMNS, "day")
    ensure_table(spark, f"`{database}`.{HOURLY}", [*HOURLY_COLUMNS, ("hour", "string")], "hour")


def attempts(bronze: DataFrame) -> DataFrame:
    """The valid deliveries of some bronze rows by ``arrival`` day, with what the counts need of them."""
    labelled = W.label_deliveries(bronze, carried=("year", "month", "day"))
    return labelled.where(F.col("reason").isNull()).select(
        "delivery_id", "payload_sha256", "received_at", "bronze_object_path", F.date_trunc("hour", "event_at").alias("event_hour"),
        "organization_id", "event_type", "action", "repository_id", "sender_id", F.char_length("raw_payload").cast("bigint").alias("payload_length"),
        F.concat_ws("-", "year", "month", "day").alias("arrival"),
    )


def agreed() -> Column:
    """Whether all copies of a delivery have the same payload."""
    return F.array_min("arrivals.least_sha") == F.array_max("arrivals.greatest_sha")


def refresh(arrived: DataFrame, arrival: str, database: str) -> None:
    """Bring the hourly table up to date with the :func:`attempts` of one arrival day.

    A delivery id counts once, in the hour of its latest copy, and not at all
    while its copies differ in payload. What the same day brought before is
    replaced, so repeating a refresh changes nothing.
    """
    spark = arrived.sparkSession
    counted, hourly = f"`{database}`.{COUNTED}", f"`{database}`.{HOURLY}"
    latest = F.struct(*[F.col(c) for c in spark.table(counted).schema["arrivals"].dataType.elementType["latest"].dataType.names])
    brought = arrived.groupBy("delivery_id").agg(
        F.struct(
            F.lit(arrival).alias("arrival"), F.count(F.lit(1)).alias("attempts"), F.min("payload_sha256").alias("least_sha"),
            F.max("payload_sha256").alias("greatest_sha"), F.max(latest).alias("latest"),
        ).alias("brought")
    )
    # Most stored deliveries are of no concern to one day's: they are left out where they are read, before the shuffle of the join.
    ids = arrived.select("delivery_id")
    known = spark.table(counted).join(F.broadcast(ids) if arrived.count() <= BROADCAST_ROWS else ids, "delivery_id", "left_semi")
    matched = beside_stored(brought, known, "delivery_id", ("arrivals", "event_hour", "day"))
    others = F.filter("_stored_arrivals", lambda a: a.arrival != arrival)
    merged = matched.withColumn("arrivals", F.when(F.col("_stored_arrivals").isNull(), F.array("brought")).otherwise(F.concat(others, F.array("brought"))))
    changed = merged.select(
        "delivery_id", "arrivals", F.array_max("arrivals.latest").event_hour.alias("event_hour"),
        F.to_date(F.array_max("arrivals.latest").event_hour).alias("day"), "_stored_delivery_id", "_stored_event_hour", "_stored_day",
    )
    changed = stage(changed)
    # One row per hour touched, with whether a changed delivery counts there; a lake has few hours against its deliveries.
    places = F.array(F.struct(F.col("event_hour").alias("hour"), agreed().alias("filled")), F.struct(F.col("_stored_event_hour").alias("hour"), F.lit(False).alias("filled")))
    hours = {r.hour: r.filled for r in changed.select(F.inline(places)).where("hour is not null").groupBy("hour").agg(F.max("filled").alias("filled")).collect()}
    if not hours:
        return
    touched = F.col("event_hour").isin(list(hours)) & F.col("day").isin(sorted({h.date() for h in hours}))
    kept = spark.table(counted).where(touched).join(changed.select("delivery_id"), "delivery_id", "left_anti").where(agreed())
    overwrite_partitions(_hourly(kept.unionByName(changed.where(touched & agreed()).select(*kept.columns))), hourly, "hour")
    unsure = [hour for hour, filled in hours.items() if not filled]
    if unsure:
        filled = {r[0] for r in kept.where(F.col("event_hour").isin(unsure)).select("event_hour").distinct().collect()}
        for hour in set(unsure) - filled:
            spark.sql(f"ALTER TABLE {hourly} DROP IF EXISTS PARTITION (hour = '{hour:%Y-%m-%d-%H}')")
    replace_rows(counted, changed, "delivery_id", "day")


def _hourly(deliveries: DataFrame) -> DataFrame:
    """Counts of deliveries by hour, organisation, type and action."""
    rows = deliveries.select(
        F.array_max("arrivals.latest").alias("latest"), F.aggregate("arrivals.attempts", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("attempts")
    )
    counts = rows.select("latest.*", "attempts").groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("attempts").alias("attempts"),
        F.countDistinct("repository_id").alias("repositories"),
        F.countDistinct("sender_id").alias("senders"),
        F.avg("payload_length").alias("avg_payload_length"),
        F.max("payload_length").alias("max_payload_length"),
    )
    return counts.withColumn("hour", F.date_format("event_hour", "yyyy-MM-dd-HH"))


def hourly_activity(spark: SparkSession, database: str) -> DataFrame:
    """The hourly table as it stands."""
    return spark.table(f"`{database}`.{HOURLY}").select(*[name for name, _ in HOURLY_COLUMNS])
