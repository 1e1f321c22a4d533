"""Parse a JSON text column once and read many paths from it.

``get_json_object`` re-parses the document for every path. Instead a field
spec names all the dotted paths a stage needs; they are turned into one
nested ``from_json`` schema whose leaves are strings (or arrays of strings).
A string leaf keeps numbers and booleans as their text and returns objects
and arrays as compact JSON, which is what path extraction gives, so casts
applied afterwards behave the same as on extracted text. Fields of the wrong
shape become null without nulling their siblings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

STRING = "string"
STRING_ARRAY = "array<string>"


def payload_schema(paths: Iterable[str], array_paths: Iterable[str] = ()) -> StructType:
    """Nested schema covering every dotted path, leaves typed as text."""
    tree: dict = {}
    leaves = {p: STRING for p in paths}
    leaves.update({p: STRING_ARRAY for p in array_paths})
    for path, kind in sorted(leaves.items()):
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            child = node.setdefault(part, {})
            if not isinstance(child, dict):
                raise ValueError(f"path {path!r} descends into leaf {part!r}")
            node = child
        if isinstance(node.get(parts[-1]), dict):
            raise ValueError(f"path {path!r} is both a leaf and an object")
        node[parts[-1]] = kind
    return _to_struct(tree)


def _to_struct(tree: dict) -> StructType:
    fields = []
    for name, value in tree.items():
        if isinstance(value, dict):
            data_type = _to_struct(value)
        elif value == STRING_ARRAY:
            data_type = ArrayType(StringType())
        else:
            data_type = StringType()
        fields.append(StructField(name, data_type, True))
    return StructType(fields)


def parse_payload(
    text: Column, paths: Iterable[str], array_paths: Iterable[str] = (), corrupt_field: str | None = None
) -> Column:
    """One ``from_json`` over ``text`` that exposes every requested path.

    With ``corrupt_field`` the struct also carries that text field, set when
    the parser could not read the input as a JSON object.
    """
    schema = payload_schema(paths, array_paths)
    options = {"mode": "PERMISSIVE"}
    if corrupt_field:
        schema = schema.add(corrupt_field, StringType(), True)
        options["columnNameOfCorruptRecord"] = corrupt_field
    return F.from_json(text, schema, options)


def at(parsed: Column | str, path: str) -> Column:
    """Value at a dotted path of a column produced by :func:`parse_payload`.

    Pass the parsed column's name to build the whole nested reference in one
    call instead of one call per path segment.
    """
    if isinstance(parsed, str):
        return F.col(".".join(f"`{part}`" for part in [parsed, *path.split(".")]))
    column = parsed
    for part in path.split("."):
        column = column.getField(part)
    return column
