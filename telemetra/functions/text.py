"""Lenient text conversions expressed as built-in column expressions.

Values read from schema-on-read JSON arrive as text. These helpers give the
lenient conversions the lake needs (blank -> null, ``'7.9'`` -> 7, unknown
booleans -> null) with ``try_*`` functions so they stay inside whole-stage
code generation and work with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def nonempty(column: Column) -> Column:
    """Trimmed text, with blank or null values as null."""
    trimmed = F.trim(column.cast("string"))
    return F.when(F.length(trimmed) > 0, trimmed)


def lenient_long(column: Column) -> Column:
    """Integer text to bigint; a fraction is truncated; anything else is null."""
    digits = F.regexp_extract(column.cast("string"), _INTEGRAL_TEXT, 1)
    return _try_cast(digits, "bigint")


def lenient_int(column: Column) -> Column:
    """Integer text to int; out of range or not a number is null."""
    digits = F.regexp_extract(column.cast("string"), _INTEGRAL_TEXT, 1)
    return _try_cast(digits, "int")


def lenient_boolean(column: Column) -> Column:
    """``true``/``false`` (and the usual one-letter forms) to boolean, else null."""
    return _try_cast(column.cast("string"), "boolean")


def lenient_double(column: Column) -> Column:
    return _try_cast(column.cast("string"), "double")


def _try_cast(column: Column, type_name: str) -> Column:
    return column.try_cast(type_name)


def null_as_empty(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def sha256_hex(column: Column) -> Column:
    return F.sha2(column, 256)


def pipe_key(*columns: Column) -> Column:
    """Hex SHA-256 of the pipe-joined text forms, null taken as ''.

    The separator is not escaped, matching how the stored keys were defined.
    """
    return F.sha2(F.concat_ws("|", *[null_as_empty(c) for c in columns]), 256)
