"""Near-duplicate documents by fingerprints that differ in few bits.

A document's fingerprint holds, for each of 64 bits, the majority over the
hashes of its word shingles. Fingerprints within three bits of each other are
found by fuzzy hashing with the perfect binary Golay code: the 64 bits are
cut into three segments, each decoded to the index of its nearest codeword
and to the few other codewords one bit further away. Two segments that
differ in at most one bit always share such an index, and three differing
bits leave two of the three segments with at most one each, so joining on
pairs of segment indices finds every link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from telemetra.llm.columns import unused
from telemetra.llm.components import smallest_reachable
from telemetra.llm.text import flat_strings
from telemetra.sources.tables import stage

MAX_DISTANCE = 3
HASH_SEED = 42

# The perfect (23, 12) Golay code: generator x^11+x^10+x^6+x^5+x^4+x^2+1.
CODE_BITS, CHECK_BITS, GENERATOR = 23, 11, 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def majority(hashes: list[int]) -> int:
    """64 bits, each set if it is set in more than half of the hashes."""
    if not hashes:
        return 0
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Fingerprint of one text: words split at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode().translate(_LOWER).split()
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    return majority([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """Fingerprint column (bigint, the 64 bits as a signed number); no words give zero."""

    @arrow_udf("bigint")
    def compute(texts: pa.Array) -> pa.Array:
        values = [fingerprint_of(t.as_py(), shingle) for t in flat_strings(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: zero for codewords, else the error's syndrome."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


def error_table() -> np.ndarray:
    """For each syndrome, the error to the nearest codeword and those of weight 4 where it has weight 3.

    Every word is within three bits of exactly one codeword. Rows are padded
    with -1; a row whose nearest error has weight 3 holds six errors.
    """
    table = np.full((1 << CHECK_BITS, 6), -1, np.int64)
    table[0, 0] = 0
    used = np.zeros(1 << CHECK_BITS, np.int64)
    used[0] = 6
    for weight in range(1, 5):
        for places in combinations(range(CODE_BITS), weight):
            error = sum(1 << p for p in places)
            syndrome = int(remainder(np.array([error]))[0])
            if used[syndrome] < 6:
                table[syndrome, used[syndrome]] = error
                used[syndrome] = 6 if weight < 3 else used[syndrome] + 1
    return table


_ERRORS: list[np.ndarray] = []


def codeword_indices(segment: np.ndarray) -> np.ndarray:
    """Up to six 12-bit codeword indices for each segment, the nearest first, -1 where there are fewer."""
    if not _ERRORS:
        _ERRORS.append(error_table())
    errors = _ERRORS[0][remainder(segment)]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> CHECK_BITS)


def _lists(keys: list[np.ndarray]) -> pa.Array:
    """One list per row of the keys that are not -1."""
    table = np.concatenate(keys, axis=1)
    used = table >= 0
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(used.sum(axis=1))].astype(np.int32), pa.array(table[used].astype(np.int32)))


def fuzzy_keys(prints: str) -> Column:
    """Join keys of fingerprints: for every two within three bits, a left key of one is a right key of the other."""

    @arrow_udf("struct<left: array<int>, right: array<int>>")
    def compute(values: pa.Array) -> pa.Array:
        bits = values.to_numpy(zero_copy_only=False).astype(np.int64)
        near = [codeword_indices(bits >> start & ((1 << size) - 1)) for start, size in SEGMENTS]
        left, right = [], []
        for number, (a, b) in enumerate(combinations(range(len(SEGMENTS)), 2)):
            left.append(np.where(near[b] < 0, -1, number << 24 | near[a][:, :1] << 12 | near[b]))
            right.append(np.where(near[a] < 0, -1, number << 24 | near[a] << 12 | near[b][:, :1]))
        return pa.StructArray.from_arrays([_lists(left), _lists(right)], ["left", "right"])

    return compute(prints)


def links(prints: DataFrame, column: str = "print") -> DataFrame:
    """Pairs (a < b) of distinct fingerprints that differ in at most three bits."""
    keyed = prints.select(F.col(column).alias("print")).withColumn("keys", fuzzy_keys("print"))
    left = keyed.select(F.col("print").alias("a"), F.explode("keys.left").alias("key"))
    right = keyed.select(F.col("print").alias("b"), F.explode("keys.right").alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
    return left.join(right, "key").where(close).select("a", "b")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most three bits; copies share a fingerprint
    and are grouped before any join. A text without words (null, empty) has
    fingerprint zero and links like any other. Rows without an id take their
    group's component id, null if no member has an id; repeated rows stay.
    """
    prints = stage(documents.select(F.col(doc_id), fingerprint(text, shingle).alias("fingerprint")))
    groups = stage(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    roots = smallest_reachable(links(groups, "fingerprint")).withColumnRenamed("node", "fingerprint")
    rooted = groups.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = stage(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(component, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The documents without their near copies: the smallest id of each group stays, columns as they were.

    A document without an id is told apart by its text; of repeated rows one stays.
    """
    key, rank = (unused(documents.columns, name) for name in ("key", "rank"))
    keyed = documents.withColumn(key, F.coalesce(F.col(doc_id).cast("bigint"), F.xxhash64(F.lit("no id"), text)))
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", "text", shingle)
    kept = stage(groups.where("id = component_id").select(F.col("id").alias(key)).distinct())
    first = Window.partitionBy(key).orderBy(F.col(text).asc_nulls_last())
    return keyed.join(kept, key, "left_semi").withColumn(rank, F.row_number().over(first)).where(F.col(rank) == 1).select(*documents.columns)

