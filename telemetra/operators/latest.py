"""Newest row per key, expressed as an aggregation.

``max_by`` over a struct of the wanted columns, ordered by a struct of the
ranking columns, keeps one row per key. Unlike ``row_number()`` over a window
it aggregates partially before the shuffle, so a key holding a large share
of all rows is folded on every map task instead of being sorted in one task.
Struct ordering treats a null field as the smallest value, so "greatest,
nulls last" rankings need no extra handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    frame: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``columns`` (default: every column) are carried from the winning row;
    ``count_as`` adds the number of rows seen for the key.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    carried = list(columns) if columns is not None else [c for c in frame.columns if c not in key_names]
    aggs = [F.max_by(F.struct(*carried), F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = frame.groupBy(*key_cols).agg(*aggs)
    group_names = [c for c in grouped.columns if c not in ("_winner", count_as)]
    winner_cols = [F.col(f"_winner.{c}").alias(c) for c in carried if c not in group_names]
    extra = [count_as] if count_as else []
    return grouped.select(*group_names, *winner_cols, *extra)
