"""Find benchmark passages inside training documents.

A passage is a window of consecutive words of a benchmark item. Finding every
occurrence is a containment join of word shingles: a window can only occur
where its rarest shingle occurs, so that shingle alone is joined (the prefix
that a containment of 1 needs), the shingle's place in the window bounds
where the occurrence starts and ends, and the words there are compared.

The benchmark is taken in blocks of bounded size, each broadcast to the
executors; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from telemetra.llm.text import ALNUM, Words, chunks, shingles
from telemetra.sources.tables import stage

FOUND = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


class Lookup:
    """Membership of many hashes in a small sorted set, a bit table first."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << 20, bool)
        self.table[self.keys & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are keys, and the index of their key."""
        at = np.flatnonzero(self.table[hashes & np.uint64((1 << 20) - 1)])
        slot = np.minimum(np.searchsorted(self.keys, hashes[at]), max(0, len(self.keys) - 1))
        same = self.keys[slot] == hashes[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], slot[same]


class Passages:
    """Distinct windows of some benchmark items and the shingles of each."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int, shingle: int) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        parts: dict[bytes, np.ndarray] = {}
        for item, text in items:
            words = Words(pa.array([text], pa.large_string()), ALNUM)
            count, raw, hashes = len(words.start), words.data.tobytes(), words.hashes()
            length = min(window, count)
            for at in range(count - length + 1 if count else 0):
                phrase = words.phrase(at, length, raw)
                owners[phrase].add(item)
                if phrase not in parts:
                    parts[phrase] = shingles(hashes[at : at + length], min(shingle, length))
        self.phrases = list(parts)
        self.items = [sorted(owners[p]) for p in self.phrases]
        self.words = [p.count(b" ") + 1 for p in self.phrases]
        self.shingles = [parts[p] for p in self.phrases]
        self.lengths = sorted({min(shingle, n) for n in self.words})

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each shingle of the windows occurs in a partition of texts."""
        lookup = Lookup(np.concatenate(self.shingles))
        seen = np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                hashes = Words(texts, ALNUM).hashes()
                for length in self.lengths:
                    seen += np.bincount(lookup.find(shingles(hashes, length))[1], minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lookup.keys[some].view(np.int64)), pa.array(seen[some])], ["shingle", "seen"])

    def keep_rarest(self, seen: dict[int, int]) -> None:
        """Keep one shingle per window: the rarest in the documents, ties by value."""
        self.keyed: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, own in enumerate(self.shingles):
            place = min(range(len(own)), key=lambda i: (seen.get(int(own[i].view(np.int64)), 0), int(own[i])))
            self.keyed[int(own[place])].append((place, number))
        self.shingles = []

    def mark(self, texts: pa.Array, lookup: Lookup, keyed: list[list[tuple[int, int]]]) -> tuple[np.ndarray, dict, dict]:
        """Words of each text, and by text the spans and items of the windows found in it."""
        words = Words(texts, ALNUM)
        hashes, raw, first = words.hashes(), words.data.tobytes(), words.first
        spans, items = defaultdict(list), defaultdict(set)
        for length in self.lengths:
            places, keys = lookup.find(shingles(hashes, length))
            owners = np.searchsorted(first, places, "right") - 1
            for place, key, text in zip(places.tolist(), keys.tolist(), owners.tolist()):
                for offset, number in keyed[key]:
                    start, end = place - offset, place - offset + self.words[number]
                    inside = start >= first[text] and end <= first[text + 1]
                    if inside and words.phrase(start, end - start, raw) == self.phrases[number]:
                        spans[text].append((start - int(first[text]), end - int(first[text])))
                        items[text].update(self.items[number])
        return np.diff(first), spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans as disjoint ones in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _finder(passages):
    """Column function that adds the occurrences of one broadcast block to those found before."""

    @arrow_udf(FOUND)
    def find(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        block = passages.value
        lookup = Lookup(np.fromiter(block.keyed, np.uint64, len(block.keyed)))
        keyed = [block.keyed[int(k)] for k in lookup.keys]
        for column, old_spans, old_items in parts:
            counts, spans, items, done = [], [], [], 0
            for texts in chunks(column):
                n_words, new_spans, new_items = block.mark(texts, lookup, keyed)
                counts.append(n_words)
                for i in range(len(texts)):
                    before = [(s["start"], s["end"]) for s in old_spans[done + i].as_py()]
                    spans.append([{"start": a, "end": b} for a, b in merged(before + new_spans.get(i, []))])
                    items.append(sorted({*old_items[done + i].as_py(), *new_items.get(i, ())}))
                done += len(texts)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "spans", "items"],
            )

    return find


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    output: str = "passages",
    window: int = 10,
    shingle: int = 5,
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """``documents`` with a column ``output``: every place where a benchmark window occurs.

    ``output`` is a struct: ``n_words``, ``spans`` (disjoint word ranges,
    end exclusive, covered by at least one occurrence) and ``items`` (ids, as
    text, of the items with an occurring window). Words are runs of ASCII
    letters, digits and non-ASCII characters, ASCII letters lower-cased. An
    item shorter than ``window`` is one window; an item or a document without
    words (null, empty) matches nothing. Repeated rows are each marked, all
    other columns pass through, and a column already named ``output`` is
    replaced. A null item id is reported as the text ``null``.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("null")).alias("item"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    block_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    nothing = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    found = documents.withColumn(output, nothing)
    for number in range(blocks):
        passages = Passages([tuple(r) for r in items.where(block_of == number).collect()], window, shingle)
        if passages.phrases:
            seen = documents.select(text).mapInArrow(passages.count, "shingle bigint, seen bigint").groupBy("shingle").agg(F.sum("seen"))
            passages.keep_rarest(dict(tuple(r) for r in seen.collect()))
        else:
            passages.keep_rarest({})
        find = _finder(spark.sparkContext.broadcast(passages))
        found = (stage(found) if number else found).withColumn(output, find(text, F.col(output).spans, F.col(output).items))
    return found
