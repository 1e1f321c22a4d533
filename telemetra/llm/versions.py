"""Compare versions of a document by sketches of its paragraphs.

A sketch is an invertible Bloom lookup table: every paragraph's digest is
added to three cells. Subtracting two sketches cancels what both versions
hold; peeling cells that are left with a single digest then recovers the
paragraphs that differ. A table too small for the difference does not peel
empty, and the comparison is repeated with one twice as large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from telemetra.llm.text import mix

CELLS, HASHES = 24, 3
# A paragraph ends with its line, within a line with each sentence, and after so many words at the latest.
SENTENCE_END, LONGEST = (".", "!", "?"), 16

COMPARED = "old_sketch string, new_sketch string, removed array<bigint>, added array<bigint>, likeness double"


def paragraphs(text: str) -> list[str]:
    """The paragraphs of a text, white space within them as single spaces."""
    found = []
    for line in text.split("\n"):
        words, start = line.split(), 0
        for at, word in enumerate(words, 1):
            if at - start == LONGEST or word.endswith(SENTENCE_END):
                found.append(" ".join(words[start:at]))
                start = at
        if start < len(words):
            found.append(" ".join(words[start:]))
    return found


def digests(text: str | None) -> list[int]:
    """A 64-bit digest per paragraph; the n-th repeat of one has a digest of its own."""
    seen: dict[str, int] = {}
    out = []
    for paragraph in paragraphs(text or ""):
        seen[paragraph] = repeat = seen.get(paragraph, -1) + 1
        out.append(xxhash.xxh64_intdigest(paragraph, repeat))
    return out


class Sketches:
    """Sketches of many documents: ``cells`` cells each, holding a count, a digest sum and a check sum (by exclusive or)."""

    def __init__(self, documents: int, cells: int) -> None:
        self.documents, self.cells = documents, cells
        self.count = np.zeros(documents * cells, np.int64)
        self.keys, self.checks = np.zeros(documents * cells, np.uint64), np.zeros(documents * cells, np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, signs: np.ndarray | int) -> None:
        """Add (or with sign -1 take away) digests; each goes to one cell in each third of its owner's table."""
        third, signs, checks = self.cells // HASHES, np.broadcast_to(signs, len(keys)), mix(keys)
        for number in range(HASHES):
            place = mix(keys + np.uint64(self.cells + number)) % np.uint64(third)
            at = owner * self.cells + number * third + place.astype(np.int64)
            np.add.at(self.count, at, signs)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be recovered: their owners, the digests, their signs; and which owners are left with more."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        pure = np.flatnonzero(np.abs(self.count) == 1)
        while len(pure := pure[mix(self.keys[pure]) == self.checks[pure]]):
            owner = pure // self.cells
            _, first = np.unique(mix(self.keys[pure] ^ mix(owner.astype(np.uint64))), return_index=True)
            batch = owner[first], self.keys[pure[first]], self.count[pure[first]]
            found.append(batch)
            self.add(batch[0], batch[1], -batch[2])
            pure = np.flatnonzero(np.abs(self.count) == 1)
        left = ((self.count != 0) | (self.keys != 0)).reshape(self.documents, self.cells).any(axis=1)
        return *map(np.concatenate, zip(*found)), left

    def texts(self) -> list[str]:
        """Each sketch in hexadecimal: counts (16 bits), digest sums (64) and check sums (32) of its cells."""
        parts = (self.count.astype("<i2"), self.keys.astype("<u8"), self.checks.astype("<u4"))
        return [row.tobytes().hex() for row in np.concatenate([p.reshape(self.documents, -1).view(np.uint8) for p in parts], axis=1)]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in lists], np.int64)
    return np.repeat(np.arange(len(lists)), sizes), np.array([k for x in lists for k in x], np.uint64)


def differences(old: list[list[int]], new: list[list[int]]) -> tuple[list[list[int]], list[list[int]]]:
    """For each pair of versions the digests only in the old and only in the new one."""
    removed, added = [[] for _ in old], [[] for _ in old]
    waiting, cells = np.arange(len(old)), CELLS
    while len(waiting):
        sketch = Sketches(len(waiting), cells)
        sketch.add(*_flat([old[i] for i in waiting]), 1)
        sketch.add(*_flat([new[i] for i in waiting]), -1)
        owner, keys, signs, left = sketch.peel()
        done = ~left[owner]
        for i, key, sign in zip(waiting[owner[done]].tolist(), keys[done].tolist(), signs[done].tolist()):
            (removed if sign > 0 else added)[i].append(key)
        waiting, cells = waiting[left], cells * 2
    return removed, added


def sketches(versions: list[list[int]]) -> list[str]:
    """Fingerprint of each version: its smallest sketch."""
    table = Sketches(len(versions), CELLS)
    table.add(*_flat(versions), 1)
    return table.texts()


def compare_versions(old: str | Column, new: str | Column) -> Column:
    """Column comparing two texts: both sketches, the digests of differing paragraphs, and ``likeness``.

    ``likeness`` is the share of all paragraphs that the other version also
    has: 1 for equal texts and for two without any paragraph. Null is an
    empty text.
    """

    @arrow_udf(COMPARED)
    def compute(olds: pa.Array, news: pa.Array) -> pa.Array:
        columns: list[list] = [[] for _ in range(5)]
        for start in range(0, len(olds), 1000):
            before, after = ([digests(t.as_py()) for t in texts.slice(start, 1000)] for texts in (olds, news))
            removed, added = differences(before, after)
            likeness = [1 - (len(r) + len(a)) / max(1, len(b) + len(n)) for r, a, b, n in zip(removed, added, before, after)]
            signed = [[np.array(sorted(keys), np.uint64).view(np.int64) for keys in side] for side in (removed, added)]
            for column, values in zip(columns, (sketches(before), sketches(after), *signed, likeness)):
                column += values
        kinds = (pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.float64())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["old_sketch", "new_sketch", "removed", "added", "likeness"])

    return compute(old, new)
