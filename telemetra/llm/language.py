"""Language of a text, by how few phrases of each language's sample spell it out.

A text is parsed from left to right into the longest phrases that occur in a
sample of a language. The closer the text is to the sample, the longer and
fewer the phrases. A suffix automaton of the sample finds each phrase without
searching; as a table with one row per state it moves thousands of texts on by
one letter in a few NumPy steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from telemetra.llm.text import ALNUM, buffers, chunks

UNKNOWN = "und"

#: Texts are parsed in pieces of this many bytes, side by side.
PIECE_BYTES = 1024

#: Characters of a sampled passage.
PASSAGE_CHARS = 500

_LETTER = ALNUM.copy()
_LETTER[48:58] = False


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of lower-cased texts, all between two letters as one space, and where each text starts.

    Each text ends in a space; bytes above ASCII count as letters.
    """
    data, bounds = buffers(texts)
    letter = _LETTER[data]
    after = np.zeros(len(data), bool)
    after[1:] = letter[:-1]
    seams = bounds[bounds < len(data)]
    after[seams] = False
    # The first byte behind a word stands for the gap; a word at the end of its text gets one more.
    keep = letter | after
    ends = bounds[1:][np.diff(bounds) > 0]
    closing = np.zeros(len(data) + 1, bool)
    closing[ends[letter[ends - 1]]] = True
    size = keep.astype(np.int64) + closing[1:]
    offsets = np.r_[0, np.cumsum(size)]
    out = np.full(offsets[-1], 32, np.uint8)
    out[offsets[:-1][letter]] = data[letter]
    return out, offsets[bounds]


def automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that follows every phrase of ``sample`` from state 0."""
    step, link, length, last = [{}], [-1], [0], 0
    for byte in sample:
        state, at = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and byte not in step[at]:
            step[at][byte] = state
            at = link[at]
        if at >= 0:
            target = step[at][byte]
            if length[target] > length[at] + 1:
                # The target also ends longer phrases: a copy takes over the short ones.
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(byte) == target:
                    step[at][byte] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    return step


@dataclass
class Languages:
    """Names, bits a phrase costs, and one table of moves a language.

    ``moves[state + letter]`` is twice the next state, plus one where a phrase
    begins; states are multiples of the alphabet's size. ``letter`` numbers the
    bytes; 0 stands for those no sample holds.
    """

    names: list[str]
    bits: np.ndarray
    letter: np.ndarray
    moves: list[np.ndarray]

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases each text falls into, one column a language. Phrases end with their piece."""
        data, bounds = letters(texts)
        data = self.letter[data]
        count = -(-np.diff(bounds) // PIECE_BYTES)
        owner = np.repeat(np.arange(len(count)), count)
        start = bounds[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * PIECE_BYTES
        size = np.minimum(bounds[owner + 1] - start, PIECE_BYTES)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        alive = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        found = np.zeros((len(count), len(self.names)), np.int64)
        state, begun = (np.zeros((len(self.names), len(owner)), np.int64) for _ in range(2))
        for at, left in enumerate(alive):
            read = data[start[:left] + at]
            for moves, now, new in zip(self.moves, state, begun):
                move = moves[now[:left] + read]
                new[:left] += move & 1
                now[:left] = move >> 1
        for language, new in enumerate(begun):
            np.add.at(found[:, language], owner, new)
        return found


def build(samples: dict[str, bytes]) -> Languages:
    """Tables for the samples of all languages."""
    names = sorted(samples)
    letter = np.zeros(256, np.int64)
    seen = sorted(set(b"".join(samples.values())))
    letter[seen] = np.arange(1, len(seen) + 1)
    width, tables = len(seen) + 1, []
    for name in names:
        steps = automaton(samples[name])
        state = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        byte = np.array([b for s in steps for b in s], np.int64)
        following = np.zeros((len(steps), width), np.int32)
        following[state, letter[byte]] = [t for s in steps for t in s.values()]
        begins = following == 0
        begins[0] = True
        # Where no phrase goes on, the letter begins the next one.
        following = np.where(begins, following[0], following)
        tables.append((following * width * 2 + begins).astype(np.int32).ravel())
    return Languages(names, np.array([np.log2(len(samples[n]) + 2) for n in names]), letter, tables)


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang", order: str = "doc_id", sample: int = 98_304) -> Languages:
    """Learn every non-null value of ``language`` from at most ``sample`` bytes in all, shared out evenly.

    The sample is made of passages from all over the labelled texts, chosen by
    a hash of ``order`` and their place, so reruns agree. A language whose
    texts hold no letter is not learned.
    """
    known = documents.where(F.col(language).isNotNull() & (F.length(text) > 0))
    known = known.select(F.col(language).alias("name"), F.col(text).alias("content"), F.col(order).alias("place"))
    passages = F.ceil(F.length("content") / PASSAGE_CHARS)
    sizes = {r.name: r.passages for r in known.groupBy("name").agg(F.sum(passages).alias("passages")).collect()}
    if not sizes:
        return build({})
    share = sample // len(sizes)
    # Twice the passages a share needs, as some hold few letters.
    chance = F.create_map(*[F.lit(v) for name, n in sizes.items() for v in (name, min(1.0, (2 * share / PASSAGE_CHARS + 20) / n))])
    drawn = known.withColumn("at", F.explode(F.sequence(F.lit(0), passages.cast("int") - 1))).withColumn("draw", F.xxhash64("place", "at"))
    drawn = drawn.where(F.pmod("draw", F.lit(1 << 30)) < chance[F.col("name")] * (1 << 30))
    rows = drawn.select("name", "draw", F.lower(F.substring("content", F.col("at") * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS))).alias("passage"))
    samples: dict[str, bytes] = {}
    for name, _, passage in sorted(map(tuple, rows.collect())):
        samples[name] = samples.get(name, b"") + letters(pa.array([passage], pa.large_string()))[0].tobytes()
    return build({name: content[:share] for name, content in samples.items() if content.strip()})


def predicted_language(model: Languages, text: str | Column) -> Column:
    """``language`` and ``score``, the chance that it is right among those learned.

    A text's length in bits is its number of phrases times the bits that name
    one; the shortest wins, the first name on a tie. Null texts, texts without
    a letter, and all texts where nothing was learned give ``und`` and 0.
    """

    @arrow_udf("struct<language: string, score: double>")
    def compute(column: pa.Array) -> pa.Array:
        counts = [model.phrases(texts) for texts in chunks(column)]
        bits = np.concatenate(counts) * model.bits
        best = bits.argmin(axis=1)
        chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(np.array(model.names, object)[best], pa.string()), pa.array(chance)], ["language", "score"])

    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if not model.names:
        return nothing
    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False)), compute(F.lower(text))).otherwise(nothing)
