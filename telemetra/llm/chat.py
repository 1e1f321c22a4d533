"""Rebuild conversations from event logs and render them for training.

A log holds the events of many conversations: whole messages, streamed
deltas, edits and regenerations. An edit or regeneration names the event it
replaces, which takes everything between the two out of the conversation.
The messages that are left are rendered with turn markers; the markers'
strings are escaped inside texts, and a mask says which characters are
trained on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
OPEN_TRAINED, CLOSE_TRAINED, OPEN, CLOSE = "<s>", "</s>", "[INST]", "[/INST]"
MESSAGES_A_PART = 1000

#: One turn as :func:`render` writes it: a trained text, or a role and a text.
TURN = re.compile(r"<s>(?P<trained>.*?)</s>|\[INST\](?P<role>(?:[^\\\n]|\\.)*)\n(?P<text>.*?)\[/INST\]", re.S)


def escape(text: str | Column) -> Column:
    """Double every backslash and put one inside every marker, so that no marker is left in the text."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, r"([<\[])(?=/?(?:s>|INST\]))", r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of logged events.

    Events have conv_id, seq, kind, role, text and replaces. ``message``
    starts a message, ``delta`` adds to the one before it, ``edit`` and
    ``regenerate`` start one in place of event ``replaces`` and drop it and
    all that followed. Events are taken by seq, nulls first, then role and
    text; repeated events count as often as they occur. A delta before any
    message starts one. Null texts are empty, a message's role is its first
    event's.
    """
    order = [F.col("seq").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    log = Window.partitionBy("conv_id").orderBy(*order)
    placed = events.withColumn("place", F.row_number().over(log))
    later = Window.partitionBy("conv_id").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = F.coalesce(F.min("replaces").over(later) <= F.col("seq"), F.lit(False))
    kept = placed.withColumn("replaced", replaced).where("not replaced")
    starts = F.when((F.col("kind") != "delta") | (F.row_number().over(Window.partitionBy("conv_id").orderBy("place")) == 1), 1).otherwise(0)
    through = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    numbered = kept.withColumn("starts", starts).withColumn("message", F.sum("starts").over(through))
    pieces = F.array_sort(F.collect_list(F.struct("place", F.coalesce("text", F.lit("")).alias("text"))))
    folded = numbered.groupBy("conv_id", "message").agg(F.min_by("role", "place").alias("role"), pieces.alias("pieces"))
    return folded.select("conv_id", "message", "role", F.array_join("pieces.text", "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Training text (conv_id, part, formatted, trained) of conversations.

    ``trained`` lists the character ranges, end exclusive, that count towards
    the loss: the assistant's texts. A very long conversation continues in
    further parts, so no row holds an unbounded one. A null role is empty.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "\\\\\n")
    text = escape("text")
    own = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    turn = F.when(own, F.concat(F.lit(OPEN_TRAINED), text, F.lit(CLOSE_TRAINED))).otherwise(F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE)))
    turns = messages.select("conv_id", F.floor((F.col("message") - 1) / MESSAGES_A_PART).alias("part"), F.struct("message", turn.alias("turn"), own.alias("own")).alias("at"))
    joined = turns.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("at")).alias("turns"))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def place(done: Column, at: Column) -> Column:
        end = done.end + F.length(at.turn)
        span = F.struct((done.end + len(OPEN_TRAINED)).alias("start"), (end - len(CLOSE_TRAINED)).alias("end"))
        return F.struct(end.alias("end"), F.when(at.own, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    trained = F.aggregate("turns", start, place, lambda done: done.spans)
    return joined.select("conv_id", "part", F.array_join("turns.turn", "").alias("formatted"), trained.alias("trained"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered part."""
    return [(TRAINED_ROLE, unescape(t["trained"])) if t["trained"] is not None else (unescape(t["role"]), unescape(t["text"])) for t in TURN.finditer(formatted)]
