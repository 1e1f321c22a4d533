"""Mix sources to target weights by weighted fair queueing.

Every source's documents are shuffled into a queue. A document's virtual
finish time is the cumulative size of its queue up to and including it,
divided by the source's target, so all sources reach their targets at time 1.
The mix is the documents in order of finish time, cut at the total budget; a
source whose target exceeds its size passes its queue again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.sources.tables import stage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight): the shares of the total size by weight.

    No target exceeds ``max_repeats`` times its source's size; what a capped
    source leaves is shared by the others by weight. With sources ordered by
    the share at which they reach their cap, the size that a unit of weight
    gets if all sources before one are capped is largest at the true answer.
    """
    cap = F.col("source_size") * max_repeats
    everything = Window.partitionBy()
    rising = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(onward)
    shared = sources.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything))
    return shared.withColumn("target", F.least(cap.cast("double"), F.col("unit") * F.col("weight"))).drop("unit")


def mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    source: str = "source",
    doc_id: str = "doc_id",
    output: str = "mix",
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """``documents`` with a struct ``output``: size, source_size, target and ``finish``.

    ``weights`` has one row (source, weight > 0) per source, null included;
    documents of a source without a weight are left out. ``finish`` holds one
    virtual finish time per copy that the mix takes, none for a document left
    out; ordering the exploded rows by it gives the mix. No document is taken
    more than ``max_repeats`` times. Reruns agree: the order within a source
    is a hash of the id. Repeated rows queue separately; sizes of zero take
    no room. A column already named ``output`` is replaced.

    A queue is summed in slices of the hash range: slice totals first, then
    within each slice, so a source that holds most rows is spread over tasks.
    """
    slices = 1 + math.isqrt(documents.count())
    turn = F.xxhash64(F.lit(seed), F.col(doc_id))
    columns = [c for c in documents.columns if c.lower() != output.lower()]
    queued = documents.select(F.struct(*columns).alias("row"), F.struct(
        F.col(source).alias("source"), F.pmod(F.shiftright(turn, 20), F.lit(slices)).alias("slice"), turn.alias("turn"), size.alias("size")).alias("at"))
    queued = queued.select("row", "at.*")

    totals = stage(queued.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sources = totals.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weighted = weights.select(F.col(source).alias("of"), "weight")
    targets = source_targets(sources.join(weighted, F.col("source").eqNullSafe(F.col("of"))).drop("of"), max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    starts = stage(starts.select(F.col("source").alias("of"), F.col("slice").alias("part"), "start", "source_size", "target"))

    placed = queued.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    running = Window.partitionBy("source", "slice").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("through", F.col("start") + F.sum("size").over(running))
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: (n * F.col("source_size") + F.col("through")) / F.col("target"))
    placed = placed.withColumn("finish", F.when(F.col("target") > 0, passes).otherwise(F.array().cast("array<double>")))

    cut = _cut(stage(placed.select("size", "finish")), slices)
    taken = F.filter("finish", lambda time: time <= cut)
    return placed.select("row.*", F.struct("size", "source_size", "target", taken.alias("finish")).alias(output))


def _cut(placed: DataFrame, slices: int) -> float:
    """The last finish time at which everything finished so far fits the budget, the size of all documents."""
    budget = placed.agg(F.sum("size")).first()[0] or 0
    copies = placed.select("size", F.explode("finish").alias("time")).withColumn("span", F.floor(F.col("time") * slices))

    def last_within(column: str, rows: DataFrame, room: int) -> tuple:
        """The last time up to which the sizes, summed by ``column``, fit ``room``, what they take, and the next value."""
        upto = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
        sums = rows.groupBy(column).agg(F.sum("size").alias("size"), F.max("time").alias("last")).withColumn("through", F.sum("size").over(upto))
        fits = F.col("through") <= room
        return tuple(sums.agg(F.max(F.when(fits, F.col("last"))), F.max(F.when(fits, F.col("through"))), F.min(F.when(~fits, F.col(column)))).first())

    last, used, crossing = last_within("span", copies, budget)
    if crossing is None:
        return math.inf
    within, _, _ = last_within("time", copies.where(F.col("span") == crossing), budget - (used or 0))
    return next((time for time in (within, last) if time is not None), -1.0)
