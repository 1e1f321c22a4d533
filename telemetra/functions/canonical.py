"""Canonical JSON text: keys sorted, compact separators.

Report records and audit records are identified by the SHA-256 of this text,
so it has to be byte-for-byte the standard-library form (number spelling,
escaping). That formatting is what Python's ``json`` module produces, so the
conversion is a small Python UDF; everything around it stays in
Catalyst expressions.
"""

from __future__ import annotations

import sys

import json

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf
from pyspark.sql.types import BooleanType, StringType

# Ship this module's functions by value with the UDFs that use them, so
# executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_text(text: str | None, ensure_ascii: bool) -> str | None:
    """Key-sorted compact JSON of ``text``, or None when it is not JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=ensure_ascii)


def _reads(text: str | None) -> bool:
    try:
        json.loads(text)
    except (TypeError, ValueError, RecursionError):
        return False
    return True


# A worker of a plain UDF holds a hundred texts at a time and loads neither Arrow nor pandas, which take more memory than the texts.
_canonical_ascii = udf(lambda text: canonical_text(text, True), StringType(), useArrow=False)
_canonical_utf8 = udf(lambda text: canonical_text(text, False), StringType(), useArrow=False)
_is_json = udf(_reads, BooleanType(), useArrow=False)


def is_json(text: Column) -> Column:
    """Whether :func:`canonical_json` would give a text, without making it."""
    return _is_json(text)


def canonical_json(text: Column, ensure_ascii: bool = True) -> Column:
    """Canonical JSON of a text column (null when the text is not JSON)."""
    return _canonical_ascii(text) if ensure_ascii else _canonical_utf8(text)
