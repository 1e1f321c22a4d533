"""Vectorised word splitting over Arrow string columns.

Texts are handled as the UTF-8 bytes Arrow already holds. A word pattern that
is decided byte by byte (ASCII classes, everything above ASCII belongs to a
word) gives the same words on bytes as on characters, so a whole batch is
split and hashed with a few NumPy passes and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Letters, digits and everything above ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
#: Everything but the six ASCII white-space characters.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def flat_strings(column: pa.Array) -> pa.Array:
    """The column as plain large strings, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; a longer text is a slice of its own."""
    column = flat_strings(column)
    if not len(column):
        return
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield column.slice(start, stop - start)
        start = stop


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string slice and the offset of each text in them (one more than texts)."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(29))) * _SPREAD
    return values ^ (values >> np.uint64(32))


class Powers:
    """Powers of the hash factor and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            grown = max(size, CHUNK_BYTES + 1)
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(grown, f)], dtype=np.uint64) for f in (_FACTOR, _INVERSE))
        return cls.up, cls.down


class Words:
    """Words of the texts of one slice, ASCII letters lower-cased.

    ``start`` and ``end`` are byte offsets into ``raw``; ``first[i]`` is the
    index of the first word of text ``i`` (one more entry than texts).
    """

    def __init__(self, column: pa.Array, inside: np.ndarray) -> None:
        data, self.bounds = buffers(column)
        data = _LOWER[data]
        self.data = data
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = inside[data]
        opens, closes = word[:-1].copy(), word[:-1].copy()
        opens[1:] &= ~word[:-2]
        closes &= ~word[1:]
        seams = self.bounds[(self.bounds > 0) & (self.bounds < len(data))]
        opens[seams] = word[seams]
        closes[seams - 1] = word[seams - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def hashes(self) -> np.ndarray:
        """One 64-bit value per word that depends on its bytes alone."""
        up, down = Powers.to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def strings(self) -> pa.Array:
        """The words as an Arrow column."""
        length = self.end - self.start
        depth = np.zeros(len(self.data) + 1, np.int8)
        depth[self.start] += 1
        depth[self.end] -= 1
        inside = np.cumsum(depth[:-1], dtype=np.int8).view(bool)
        offsets = np.r_[0, np.cumsum(length)]
        return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(self.data[inside]))

    def phrase(self, start: int, length: int, raw: bytes) -> bytes:
        """``length`` words from ``start`` joined by single spaces; ``raw`` is ``data`` as bytes."""
        span = slice(start, start + length)
        return b" ".join([raw[a:b] for a, b in zip(self.start[span].tolist(), self.end[span].tolist())])


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit value for each run of ``length`` consecutive word hashes (runs may cross texts)."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i : i + count]
    return mix(total)
