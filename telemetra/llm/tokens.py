"""Write documents as token ids, and read them back.

The ids are stored as a Parquet dataset of groups: consecutive documents in
ascending id order, their lengths, and their ids in coded blocks with the
frequencies they share (see :mod:`telemetra.llm.range_coder`). Parquet is the container because Spark
commits it safely on any store and after lost executors; the payload is
already compressed.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm.range_coder import Coded, decode, encode
from telemetra.llm.text import NON_SPACE, Words, chunks

GROUP_IDS = 2_000_000
CACHED_WORDS = 500_000
TEXT_BYTES = 2 << 20

GROUPS = (
    "part int, number int, doc_ids array<bigint>, lengths array<bigint>, "
    "block_ids array<bigint>, block_words array<bigint>, block_checks array<bigint>, payload binary, shares binary"
)

#: Lower-case Latin letters that normalisation leaves as they are, and a run of marks after them: tokenized apart.
STEM, MARKS = "[a-zß-öø-ÿ]+", r"[!-&(-/:-@\[-`{-~]*"
STEM_AND_MARKS = f"^(?P<stem>{STEM})(?P<marks>{MARKS})$"


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space.

    Such a tokenizer never joins anything across white space, so the ids of a
    text are those of its words; each distinct word is tokenized once and
    remembered (up to ``CACHED_WORDS``, then the memory starts afresh).
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.stem = re.compile(STEM).fullmatch
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts = array("i"), array("q", [0])

    def _tokenize(self, word: str) -> list[int]:
        if not self.stem(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet))]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the words are among those remembered; new ones are tokenized first."""
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = words.take(pa.array(missing)).dictionary_encode()
            places[missing] = new.indices.to_numpy() + len(self.words)
            for word in new.dictionary.to_pylist():
                self.ids.extend(self._tokenize(word))
                self.starts.append(len(self.ids))
            self.words = pa.concat_arrays([self.words, new.dictionary])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        split = Words(texts, NON_SPACE)
        words = split.strings().dictionary_encode()
        cut = pc.extract_regex(words.dictionary, STEM_AND_MARKS)
        stems = pc.coalesce(pc.struct_field(cut, "stem"), words.dictionary)
        marks = pc.fill_null(pc.struct_field(cut, "marks"), "")
        places = self._places(pa.concat_arrays([stems, marks])).reshape(2, -1)
        starts, known = np.array(self.starts), np.array(self.ids)
        at = places.T[words.indices.to_numpy()].ravel()
        first = starts[at]
        sizes = starts[at + 1] - first
        ends = np.r_[0, np.cumsum(sizes)]
        ids = known[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[2 * split.first])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of this process for a file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def _group(number: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    coded = encode(np.concatenate(ids))
    row = {
        "part": TaskContext.get().partitionId(), "number": number, "doc_ids": doc_ids, "lengths": np.concatenate(lengths),
        "block_ids": coded.counts, "block_words": coded.words, "block_checks": coded.checks, "payload": coded.payload, "shares": coded.shares,
    }
    kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 5, pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], list(row))


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every text's token ids, each followed by ``end_id``, to ``path`` in ascending id order.

    ``tokenizer`` is the file of a tokenizer that drops white space; executors
    read it there. A null or empty text is its end id alone. Documents without
    an id come first; repeated rows are written as often as they occur. Ids
    must be below 65,536.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer_at(tokenizer)
        number, held, doc_ids, lengths, parts = 0, 0, [], [], []
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1), TEXT_BYTES):
                ids, counts = tokens.encode(texts)
                parts.append(np.insert(ids, np.cumsum(counts), end_id))
                lengths.append(counts + 1)
                doc_ids += batch.column(0).slice(done, len(texts)).to_pylist()
                done, held = done + len(texts), held + len(parts[-1])
                if held >= GROUP_IDS:
                    yield _group(number, doc_ids, lengths, parts)
                    number, held, doc_ids, lengths, parts = number + 1, 0, [], [], []
        if parts:
            yield _group(number, doc_ids, lengths, parts)

    ordered = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, GROUPS).write.option("compression", "uncompressed").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document written to ``path``: doc_id, start, n_tokens, ids_crc32 and, if wanted, its ids.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers. A damaged
    block fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, doc_ids, lengths, *blocks, payload, shares = (column[row] for column in batch.columns)
                ids = decode(Coded(*(b.values.to_numpy() for b in blocks), payload.as_py(), shares.as_py()))
                ends = np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                columns = [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array([number.as_py()] * len(ends), pa.int32()), doc_ids.values, pa.array(begins), lengths.values, pa.array(checks, pa.int64())]
                names = ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    groups = spark.read.schema(GROUPS).parquet(path)
    sizes = groups.select("part", "number", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("size"))
    before = [Window.unboundedPreceding, -1]
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy("part").orderBy("number").rowsBetween(*before)), F.lit(0))
    starts = sizes.withColumn("inside", inside).join(parts, "part").select("part", "number", (F.col("earlier") + F.col("inside")).alias("offset"))
    schema = "part int, number int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    found = groups.mapInArrow(read, schema).join(starts, ["part", "number"])
    return found.withColumn("start", F.col("start") + F.col("offset")).drop("part", "number", "offset")
