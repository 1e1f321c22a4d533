"""Remove lines that repeat an earlier line, exactly or nearly.

Two lines match if at least four fifths of their distinct words are common.
All matches are found by an exact set-similarity join: with every line's
words ordered by rarity, matching lines share one of their few rarest words,
so only those are joined; the lines' lengths, the word's place in both and a
64-bit sketch of all their words bound how many words can be common; and what
passes is compared by the full hashes of all words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.frames import fence
from telemetra.sources.tables import stage

# Lines match at 4/5 common words: 9 * common >= 4 * (words of one + words of the other).
SHARE = (4, 5)
BUCKETS = 1 << 16
# Up to so many candidate lines are broadcast to fetch their words; more are joined by a shuffle.
BROADCAST_LINES = 500_000

SPACES = " \t\x0b\x0c\r"


def all_words(text: Column, breaks: str = "") -> Column:
    """The words of a text in order, lower-cased; ``breaks`` end words like the spaces within a line."""
    return F.array_remove(F.split(F.lower(text), f"[{SPACES}{breaks}]"), "")


def numbered_lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows (doc_id, line, content): every line of every document, numbered from 0."""
    return documents.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("line", "content"))


def rarity(words: DataFrame) -> Column:
    """Position of each hash bucket of words by how often they occur, as a constant array of fixed size.

    Any order of words gives the same matches; putting frequent words last
    only keeps them out of the join.
    """
    counted = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).count()
    counts = dict(tuple(r) for r in counted.collect())
    order = {bucket: place for place, bucket in enumerate(sorted(range(BUCKETS), key=lambda b: (counts.get(b, 0), b)))}
    return F.from_json(F.lit(str([order[b] for b in range(BUCKETS)])), "array<int>")


def word_keys(line: Column, ranks: Column) -> Column:
    """A sorted number for each distinct word of a line: its rarity in the high bits, its hash below."""

    def key(code: Column) -> Column:
        return F.shiftleft(F.get(ranks, code.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")).cast("bigint"), 46).bitwiseOR(F.shiftrightunsigned(code, 18))

    return F.sort_array(F.array_distinct(F.transform(all_words(line), lambda word: key(F.xxhash64(word)))))


def short_keys(keys: Column) -> Column:
    """Half as long numbers for word keys, still in order; different words seldom share one, and are told apart later."""
    return F.transform(keys, lambda key: F.shiftrightunsigned(key, 31).cast("int"))


def sketch(keys: str) -> Column:
    """64 bits, each telling whether an odd number of the words falls on it.

    A word that only one of two lines has changes one bit, so the sketches
    differ in no more bits than the lines do in words.
    """
    return F.expr(f"aggregate({keys}, 0L, (bits, key) -> bits ^ shiftleft(1L, cast(key & 63 as int)))")


def candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of word sets that may match: all that do, and few others.

    Of two matching sets the longer shares one of its rarest fifth of words
    with the rarest ninth of the other.
    """

    # "left" is how many words a line has from this one on: all that can still be common.
    words = classes.select("same", "size", "sketch", F.posexplode("rare").alias("place", "key")).select(
        "key", "same", "size", "sketch", (F.col("size") - F.col("place")).alias("left")
    )
    # Both sides hold the same rows, so that Spark shuffles them once; "left" tells which of them the shorter line needs.
    a, b = (words.select("key", *(F.col(c).alias(f"{c}_{side}") for c in words.columns[1:])) for side in "ab")
    total = F.col("size_a") + F.col("size_b")
    ordered = F.struct("size_a", "same_a") < F.struct("size_b", "same_b")
    # Matching lines differ in at most a ninth of all their words.
    alike = 9 * F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b"))) <= total
    near = ordered & (9 * F.least("left_a", "left_b") >= 4 * total) & alike
    return a.join(b, "key").where(near).select("same_a", "same_b").distinct()


def later_lines(lines: DataFrame, classes: DataFrame, ranks: Column) -> DataFrame:
    """The word sets (``same``) whose first line matches an earlier line of other words."""
    pairs = stage(candidates(classes))
    either = pairs.select(F.explode(F.array("same_a", "same_b")).alias("same")).distinct()
    wanted = stage(classes.join(either, "same", "left_semi").select(F.col("first.doc_id").alias("id"), F.col("first.line").alias("number")))
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    chosen = lines.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("line") == F.col("number")), "left_semi")
    words = stage(
        fence(chosen.select("doc_id", "line", word_keys(F.col("content"), ranks).alias("words")))
        .groupBy(F.xxhash64("words").alias("same")).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.any_value("words").alias("words"))
    )
    a, b = (words.select(*(F.col(c).alias(f"{c}_{side}") for c in words.columns)) for side in "ab")
    common = F.size(F.array_intersect("words_a", "words_b"))
    found = pairs.join(a, "same_a").join(b, "same_b").where(9 * common >= 4 * (F.size("words_a") + F.size("words_b")))
    return found.select(F.when(F.col("first_a") < F.col("first_b"), F.col("same_b")).otherwise(F.col("same_a")).alias("same")).distinct()


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per id: ``n_lines`` and ``repeats``, the numbers (from 0) of lines that match an earlier one.

    Lines are taken in the order of their document's id, then their number. A
    line is a repeat if any earlier line matches it, itself a repeat or not.
    Lines without words are never repeats; a null or empty text is one such
    line. Rows with the same id (or none) count as one document, whose equal
    lines of equal number do not repeat each other.
    """
    lines = numbered_lines(documents, doc_id, text)
    ranks = rarity(documents.select(F.explode(all_words(F.col(text), "\n")).alias("word")))
    keyed = fence(lines.select("doc_id", "line", word_keys(F.col("content"), ranks).alias("keys")))
    size = F.size("keys")
    rare = short_keys(F.slice("keys", F.lit(1), size - F.ceil(size * SHARE[0] / SHARE[1]).cast("int") + 1))
    places = stage(keyed.select("doc_id", "line", F.when(size > 0, F.xxhash64("keys")).alias("same"), size.alias("size"), sketch("keys").alias("sketch"), rare.alias("rare")))
    classes = stage(
        places.where("same is not null").groupBy("same").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("size", "sketch", "rare"))
        )
    )
    later = later_lines(lines, classes, ranks).withColumn("later", F.lit(True))
    decided = stage(classes.select("same", "first", "n").join(later, "same", "left").where("later or n > 1").select("same", "first", "later"))
    marked = places.select("doc_id", "line", "same").join(decided, "same", "left")
    repeat = F.coalesce("later", ~F.struct("doc_id", "line").eqNullSafe(F.col("first")) & F.col("first").isNotNull())
    numbers = F.array_sort(F.collect_list(F.when(repeat, F.col("line"))))
    return marked.groupBy("doc_id").agg(F.count("*").alias("n_lines"), numbers.alias("repeats"))


def without_lines(text: str | Column, repeats: str | Column) -> Column:
    """The text without the lines of these numbers; null stays null."""
    numbers = F.col(repeats) if isinstance(repeats, str) else repeats
    return F.array_join(F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(numbers, number)), "\n")
