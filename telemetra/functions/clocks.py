"""Clock parsing rules.

Two epoch conventions exist in the feeds and are kept apart:

* webhook payload times: ISO-8601 first; otherwise a plain number whose text
  has 13 or more characters is epoch milliseconds, shorter is seconds; the
  result is cut to whole seconds.
* audit event times: a number (or numeric text) whose magnitude is at least
  1e11 is milliseconds, else seconds, kept to the millisecond; otherwise
  ISO-8601 where a missing offset means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second Spark can represent as a timestamp (9999-12-31T23:59:59Z).
MAX_EPOCH_SECONDS = 253402300799


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 (with or without offset, naive = session zone UTC) or null."""
    return F.try_to_timestamp(text)


def webhook_timestamp(text: Column) -> Column:
    """Payload time: ISO-8601, else epoch seconds/milliseconds by text length."""
    raw = text.cast("string")
    numeric = raw.try_cast("double")
    seconds = F.floor(numeric / F.when(F.length(raw) >= 13, F.lit(1000.0)).otherwise(F.lit(1.0)))
    epoch = F.when(
        raw.rlike(r"^[0-9]+(\.[0-9]+)?$") & (seconds <= F.lit(MAX_EPOCH_SECONDS)),
        F.timestamp_seconds(seconds),
    )
    return F.coalesce(iso_timestamp(raw), epoch)


def epoch_millis_timestamp(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp, null when out of range."""
    return F.when(F.abs(millis) <= F.lit(MAX_EPOCH_SECONDS * 1000), F.timestamp_millis(millis))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from start to end (truncated toward zero)."""
    return F.timestamp_diff("SECOND", start, end)


def day_start(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts``, as a timestamp."""
    return F.date_trunc("day", ts)
