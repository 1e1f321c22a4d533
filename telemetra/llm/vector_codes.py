"""Vectors as a few bytes: each part of a vector becomes the index of its nearest codebook entry.

Everything is counted in whole numbers, so codes, errors and codebooks are
the same on every machine and for every split of the rows. Distances are taken
between Walsh-Hadamard transforms: these keep squared distances but for a
known factor, and gather most of a smooth vector's length in its first few
coefficients, so that most entries drop out before the rest are looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Largest size of a transform's coefficients; no sum of squares then leaves 64 bits.
LARGEST = 1 << 30

#: Rows compared with all entries at once; their sums stay in a core's cache.
BLOCK_ROWS = 256

#: One pair in this many left is few enough to carry pairs singly.
FEW_LEFT = 16


def whole_components(vector: str | Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null for a null vector or one with a null or non-finite component.

    Numbers beyond 32 bits are set to the nearest that fits.
    """

    @arrow_udf("array<int>")
    def compute(column: pa.Array) -> pa.Array:
        length = column.value_lengths().fill_null(0).to_numpy()
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        bounds = np.r_[0, np.cumsum(length)]
        broken = np.r_[0, np.cumsum(~np.isfinite(values))]
        unfit = (broken[bounds[1:]] > broken[bounds[:-1]]) | column.is_null().to_numpy(zero_copy_only=False)
        whole = np.clip(np.floor(np.nan_to_num(values) * scale), -(2**31), 2**31 - 1).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(whole), mask=pa.array(unfit))

    return compute(vector)


def transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, zero-padded to a power of two, fewest sign changes first."""
    width = 1 << max(values.shape[-1] - 1, 0).bit_length()
    values = np.pad(values, [(0, 0)] * (values.ndim - 1) + [(0, width - values.shape[-1])])
    shape, signs, step = values.shape, np.ones((1, 1), np.int8), 1
    while step < width:
        pairs = values.reshape(*shape[:-1], -1, 2, step)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(shape)
        signs, step = np.block([[signs, signs], [signs, -signs]]), 2 * step
    return values[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the lower one on a tie, and the squared distance to it.

    Both are transforms. After each quarter of the coefficients, the entry that
    is nearest so far gives a bound, and entries whose sum exceeds it are out.
    Once few are left, only those are carried on.
    """
    width = rows.shape[1]
    peak = max(int(np.abs(rows).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.int32 if 4 * width * peak**2 < 2**31 else np.int64
    rows, entries, quarter = rows.astype(kind), entries.astype(kind), max(1, width // 4)
    gap, sums = np.empty((len(rows), len(entries)), kind), np.zeros((len(rows), len(entries)), kind)
    for at in range(width):
        np.subtract.outer(rows[:, at], np.ascontiguousarray(entries[:, at]), out=gap)
        np.multiply(gap, gap, out=gap)
        np.add(sums, gap, out=sums)
        if (at + 1) % quarter == 0 and at + 1 < width:
            bound = ((rows - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1, dtype=kind)
            left = sums <= bound[:, None]
            if np.count_nonzero(left) * FEW_LEFT <= left.size:
                return _nearest_left(rows, entries, sums, left, bound, at + 1)
    index = sums.argmin(axis=1)
    return index, sums[np.arange(len(rows)), index].astype(np.int64) // width


def _nearest_left(rows: np.ndarray, entries: np.ndarray, sums: np.ndarray, left: np.ndarray, bound: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Finish the sums of the pairs marked in ``left`` from coefficient ``start`` on."""
    row, entry = np.nonzero(left)
    sums = sums[left]
    for at in range(start, rows.shape[1]):
        gap = rows[row, at] - entries[entry, at]
        sums += gap * gap
        stay = sums <= bound[row]
        row, entry, sums = row[stay], entry[stay], sums[stay]
    # Pairs are in order of row, then entry; each row still has the entry of its bound.
    first = np.lexsort((entry, sums, row))[np.searchsorted(row, np.arange(len(rows)))]
    return entry[first], sums[first].astype(np.int64) // rows.shape[1]


class Codebooks:
    """Entries of each part's codebook, ``entries[part, entry, position]``, and the vector length they are for."""

    def __init__(self, entries: np.ndarray, length: int) -> None:
        self.entries, self.length = entries, length

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def parts(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which vectors have the right length, and those vectors by part."""
        fits = (vectors.value_lengths().fill_null(-1).to_numpy() == self.length) & bool(self.entries.size)
        values = vectors.filter(pa.array(fits)).flatten().to_numpy().astype(np.int64)
        return fits, split(values.reshape(int(fits.sum()), self.length), *self.entries.shape[::2])

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part of each vector, and the squared distances."""
        index, error = np.zeros((2, *parts.shape[:2]), np.int64)
        for part, entries in enumerate(self.entries):
            entries = transform(entries)
            for start in range(0, len(parts), BLOCK_ROWS):
                block = slice(start, start + BLOCK_ROWS)
                index[block, part], error[block, part] = nearest(transform(parts[block, part]), entries)
        return index, error


def split(values: np.ndarray, parts: int, width: int) -> np.ndarray:
    """Rows cut into ``parts`` consecutive parts, the last filled up with zeros.

    Components are held within ``LARGEST`` divided by the padded width (65,536.0 for parts of 9 to 16).
    """
    limit = LARGEST >> (width - 1).bit_length()
    padded = np.pad(values, ((0, 0), (0, parts * width - values.shape[1])))
    return padded.clip(-limit, limit).reshape(len(values), parts, width)


def fit_codebooks(vectors: DataFrame, vector: str, order: str, parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks of ``size`` entries for each of ``parts`` parts, fitted on all rows of ``vectors``.

    ``vector`` holds whole components. The entries start as the vectors with
    the smallest ``order`` (nulls last, then the smaller vector). Each round
    moves every entry to the floor of its parts' mean; entries nothing is
    nearest to stay. Vectors of another length than the first, and nulls, are
    left out. Only entries and their totals reach the driver.
    """
    usable = vectors.where(F.col(vector).isNotNull()).select(F.col(order).alias("place"), F.col(vector).alias("vector"))
    by_place = F.col("place").asc_nulls_last()
    first = usable.orderBy(by_place, "vector").limit(1).collect()
    length = len(first[0].vector) if first else 0
    usable = usable.where(F.size("vector") == length)
    # Ids alone are sorted first, so that no task passes on whole vectors that are not among the smallest.
    last = usable.select("place").orderBy(by_place).limit(size).agg(F.max("place"), F.count("*"), F.count("place")).first()
    early = usable if last[1] > last[2] else usable.where(F.col("place") <= F.lit(last[0]))
    rows = early.orderBy(by_place, "vector").limit(size).collect()
    width = max(1, -(-length // parts))
    start = np.array([r.vector for r in rows], np.int64).reshape(len(rows), length)
    books = Codebooks(split(start, parts, width).transpose(1, 0, 2), length)
    for _ in range(rounds if rows else 0):
        books = Codebooks(_moved(usable.select("vector"), books), length)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries moved to the mean of the parts nearest to them."""
    parts, size, width = books.entries.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            _, values = books.parts(batch.column(0))
            index, _ = books.assign(values)
            for part in range(parts):
                order = np.argsort(index[:, part], kind="stable")
                entry, starts = np.unique(index[order, part], return_index=True)
                if len(entry):
                    total[part, entry, :width] += np.add.reduceat(values[order, part], starts)
                    total[part, entry, width] += np.diff(np.r_[starts, len(order)])
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])

    found = vectors.mapInArrow(totals, "cell bigint, total bigint").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    total = np.zeros(parts * size * (width + 1), object)
    for cell, value in found.collect():
        total[cell] = int(value)
    total = total.reshape(parts, size, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.entries).astype(np.int64)


def encode(books: Codebooks, vector: str | Column) -> Column:
    """``code``, one byte a part, and ``error``, the squared distance to what it stands for.

    Null for a null vector or one of another length than the codebooks'.
    Codebooks may hold 256 entries at most.
    """

    @arrow_udf("struct<code: binary, error: bigint>")
    def compute(column: pa.Array) -> pa.Array:
        fits, values = books.parts(column)
        index, error = books.assign(values)
        codes, errors = np.full(len(column), None, object), np.zeros(len(column), np.int64)
        codes[fits] = [row.tobytes() for row in index.astype(np.uint8)]
        errors[fits] = error.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(errors)], ["code", "error"], mask=pa.array(~fits))

    return compute(vector)
