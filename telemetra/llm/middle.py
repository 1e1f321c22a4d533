"""Fill-in-the-middle examples: a text cut in three, its middle moved to the end.

A model that reads prefix and suffix first learns to write what stands
between them. Cuts and forms are drawn from a hash of the document's id, so
reruns agree and no state is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from telemetra.llm.columns import unused

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Any one character, line ends included.
CHARACTER = "(?s:.)"

#: Units matched at once; a repeated capture of about ten times as many runs out of match memory.
RUN_UNITS = 1_000_000


def unit_ends(text: str, unit: str = CHARACTER, run: int = RUN_UNITS) -> np.ndarray | None:
    """Where each unit of ``text`` ends, or None where it is not made of units alone.

    One match of the repeated unit keeps every repetition. Texts longer than
    ``run`` are matched in runs of as many units.
    """
    if len(text) <= run:
        found = regex.compile(f"({unit})*").fullmatch(text)
        return None if found is None else np.array(found.ends(1), np.int32)
    repeated, ends, at = regex.compile(f"({unit}){{1,{run}}}+"), [], 0
    while at < len(text):
        found = repeated.match(text, at)
        if found is None or found.end() == at:
            return None
        ends.append(np.array(found.ends(1), np.int32))
        at = found.end()
    return np.concatenate(ends)


def _cuts(text: Column, one: Column, other: Column, unit: str) -> Column:
    """Units of the text and the character offsets after ``one`` and ``other`` of them, each modulo n + 1."""

    @arrow_udf("struct<n: bigint, first: int, last: int>")
    def compute(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for content, *draws in zip(texts, ones.to_pylist(), others.to_pylist()):
            ends = unit_ends(content.as_py() or "", unit)
            if ends is None:
                rows.append((None, None, None))
                continue
            taken = sorted(draw % (len(ends) + 1) for draw in draws)
            rows.append((len(ends), *(int(ends[k - 1]) if k else 0 for k in taken)))
        n, first, last = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["n", "first", "last"])

    return compute(text, one, other)


def fill_in_middle(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 1, changed: int = 90, suffix_first: int = 20,
    unit: str = CHARACTER, output: str = "example",
) -> DataFrame:
    """Add ``output``: ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the example's ``text``.

    Of a hundred documents ``changed`` are cut, and of a hundred cut ones
    ``suffix_first`` take the form ``spm`` (suffix, prefix, middle), the others
    ``psm``. The rest stay ``plain``, as do empty texts, texts that hold a mark
    and texts not made of ``unit`` alone (``n`` is null there). A null text
    counts as empty and a null id as an id of its own; repeated rows, and
    documents with equal ids, draw the same numbers. Other columns are kept.
    """
    kept, cut, whole = documents.columns, unused(documents.columns, "cut"), unused(documents.columns, "whole")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(doc_id).cast("string")).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    content = F.coalesce(F.col(whole), F.lit(""))
    found = documents.withColumn(whole, F.col(text)).withColumn(cut, _cuts(F.col(text), draws[0], draws[1], unit))
    first, last = F.col(f"{cut}.first"), F.col(f"{cut}.last")
    marked = F.contains(content, F.lit(PREFIX)) | F.contains(content, F.lit(SUFFIX)) | F.contains(content, F.lit(MIDDLE))
    plain = (content == "") | first.isNull() | marked | (draws[2] % 100 >= changed)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = F.substring(content, F.lit(1), first), F.substring(content, first + 1, last - first)
    suffix = F.substring(content, last + 1, F.length(content))
    example = (
        F.when(form == "plain", content)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    row = F.struct(
        F.col(f"{cut}.n").alias("n"),
        form.alias("form"),
        F.when(~plain, first.cast("bigint")).alias("prefix_chars"),
        F.when(~plain, (last - first).cast("bigint")).alias("middle_chars"),
        example.alias("text"),
    )
    return found.select(*kept, row.alias(output))


def restored(example: str | Column, form: str | Column) -> Column:
    """The text an example was made of. Marks never stand inside a cut text, so they part it exactly."""
    example, form = (F.col(c) if isinstance(c, str) else c for c in (example, form))
    pieces = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = (F.when(form == "psm", pieces[a]).otherwise(pieces[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", example).otherwise(F.concat(prefix, pieces[3], suffix))
