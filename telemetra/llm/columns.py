"""Helpers for columns added to tables of any schema."""

from __future__ import annotations


def unused(columns: list[str], name: str) -> str:
    """``name`` with as many underscores as make it differ from every column."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
