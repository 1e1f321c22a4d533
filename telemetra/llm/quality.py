"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are grown on histograms of binned statistics and kept as flat
arrays, so scoring walks all rows down a tree with a few NumPy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from telemetra.llm.text import NON_SPACE, Words, buffers, chunks
from telemetra.sources.tables import stage

STATISTICS = (
    "upper_share", "digit_share", "symbol_share", "bang_share", "stop_share", "comma_share", "line_share", "non_ascii_share",
    "word_length", "long_word_share", "distinct_share", "repeat_share", "top_word_share", "symbol_word_share", "stop_end_share", "caps_word_share",
)


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars.encode(), np.uint8)] = True
    return table


_UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _byte_class("0123456789")
_SYMBOL = _byte_class("#$%&*+/<=>@[\\]^_{|}~")
_STOP = _byte_class(".?;:")
_HIGH = np.arange(256) >= 128


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words gives zeros."""
    data, bounds = buffers(texts)
    words = Words(texts, NON_SPACE)
    first, count = words.first, np.diff(words.first)
    owner = np.repeat(np.arange(len(count)), count)
    size, length = np.maximum(np.diff(bounds), 1), words.end - words.start

    def share_of_bytes(table: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(table[data], dtype=np.int64)]
        return np.diff(total[bounds]) / size

    def share_of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, len(count)) / np.maximum(count, 1)

    hashes = words.hashes()
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    runs = np.diff(np.r_[np.flatnonzero(new), len(order)])
    top = np.zeros(len(count))
    np.maximum.at(top, owner[order[new]], runs)
    last, opening = data[words.end - 1], data[words.start]
    second = data[np.minimum(words.start + 1, words.end - 1)]
    columns = [
        share_of_bytes(_UPPER), share_of_bytes(_DIGIT), share_of_bytes(_SYMBOL), share_of_bytes(_byte_class("!")), share_of_bytes(_STOP),
        share_of_bytes(_byte_class(",")), share_of_bytes(_byte_class("\n")), share_of_bytes(_HIGH),
        share_of_words(length), share_of_words(length > 14), np.bincount(owner[order[new]], minlength=len(count)) / np.maximum(count, 1),
        share_of_words(repeated), top / np.maximum(count, 1), share_of_words(_SYMBOL[last]), share_of_words(_STOP[last]), share_of_words(_UPPER[opening] & _UPPER[second]),
    ]
    table = np.stack(columns, axis=1).astype(np.float32)
    table[np.diff(first) == 0] = 0
    return table


def statistics(text: str | Column) -> Column:
    """Column of the text's statistics, an array of floats in the order of ``STATISTICS``."""

    @arrow_udf("array<float>")
    def compute(column: pa.Array) -> pa.Array:
        tables = [text_statistics(texts) for texts in chunks(column)]
        values = np.concatenate(tables).ravel() if tables else np.zeros(0, np.float32)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * len(STATISTICS), pa.array(values))

    return compute(text)


@dataclass
class Trees:
    """A forest in flat arrays, one row per tree; node ``i`` has children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(table), self.base), np.arange(len(table))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(table), np.int64)
            while node.max(initial=0) < len(feature):
                node = 2 * node + 1 + (table[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(table: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Boost full binary trees of ``depth`` for the logistic loss on binned features.

    One class only (or no rows) gives a constant score.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner, width = 2**depth - 1, table.shape[1]
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(table, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], table[:, f], "left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    total = np.full(len(table), base)
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node, rows = np.zeros(len(table), np.int64), np.arange(len(table))
        for level in range(depth):
            nodes, offset = 2**level, 2**level - 1
            place = ((node - offset)[:, None] * width * bins + cell).ravel()
            shape = (nodes, width, bins)
            up, down = (np.bincount(place, np.repeat(w, width), nodes * width * bins).reshape(shape).cumsum(axis=2) for w in (slope, curve))
            all_up, all_down = up[:, :, -1:], down[:, :, -1:]
            gain = up**2 / (down + smooth) + (all_up - up) ** 2 / (all_down - down + smooth) - all_up**2 / (all_down + smooth)
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, at = best // (bins - 1), best % (bins - 1)
            model.feature[tree, offset : offset + nodes] = feature
            model.threshold[tree, offset : offset + nodes] = edges[at, feature]
            mine = node - offset
            node = 2 * node + 1 + (binned[rows, feature[mine]] > at[mine])
        leaf = node - inner
        up, down = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.value[tree] = rate * up / (down + smooth)
        total += model.value[tree][leaf]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", sample: int = 20_000) -> Trees:
    """Fit on at most ``sample`` labelled rows of ``documents`` (``doc_id``, ``statistics``).

    The sample holds the rows with the smallest hash of their id, so reruns
    agree. Labels that are null, or whose document is missing, are not used.
    """
    marked = labels.where(F.col(label).isNotNull()).select(doc_id, F.col(label).cast("double").alias("label"))
    labelled = stage(documents.join(marked, doc_id).select(F.xxhash64(doc_id).alias("hash"), F.col(doc_id).alias("id"), "statistics", "label"))
    ids = labelled.agg(F.approx_count_distinct("hash", 0.01)).first()[0]
    if ids > 2 * sample:
        # A quarter more ids than needed pass, so that tasks together send little more than the sample.
        labelled = labelled.where(F.col("hash") < int(-(2**63) + 2**64 * 1.25 * sample / ids))
    rows = labelled.orderBy("hash", "id", "label").select("statistics", "label").limit(sample).collect()
    table = np.array([r[0] for r in rows], np.float32).reshape(len(rows), len(STATISTICS))
    return fit(table, np.array([r[1] for r in rows]))


def quality_score(model: Trees, statistics: str | Column) -> Column:
    """Probability, from 0 to 1, that the text with these statistics is of good quality."""

    @arrow_udf("double")
    def compute(column: pa.Array) -> pa.Array:
        return pa.array(model.score(column.flatten().to_numpy().reshape(len(column), len(STATISTICS))))

    return compute(statistics)
