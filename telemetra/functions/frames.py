"""Frame-level helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(frame: DataFrame) -> DataFrame:
    """Stop later filters from being pushed below this point.

    Catalyst pushes a filter through a projection by substituting the
    projected expressions into the condition. When the projection holds an
    expensive expression such as a ``from_json`` parse, every reference in
    the pushed condition re-evaluates it. Re-emitting the rows through a
    one-element ``inline`` keeps them identical while making every column a
    generator output, which filters are never pushed beneath, so the parse
    runs exactly once per row. Apply it only after the scan-level filters.
    """
    columns = frame.columns
    return frame.select(F.inline(F.array(F.struct(*columns))))
