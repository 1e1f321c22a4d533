"""Corpus questions over a folder of tables: ``documents``, ``benchmark``, ``labels``, ``embeddings``.

Each function takes ``(spark, root)``, applies one operator to the whole
table and returns one row per document (or vector).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.frames import fence
from telemetra.llm.contamination import find_passages
from telemetra.llm.language import fit_languages, predicted_language
from telemetra.llm.licenses import find_licenses
from telemetra.llm.lines import repeated_lines
from telemetra.llm.middle import fill_in_middle, restored
from telemetra.llm.mixing import mix, word_count
from telemetra.llm.quality import fit_quality, quality_score, statistics
from telemetra.llm.secrets import find_secrets
from telemetra.llm.simhash import near_duplicate_groups
from telemetra.llm.tokens import read_tokens, write_tokens
from telemetra.llm.vector_codes import encode, fit_codebooks, whole_components
from telemetra.session import checkpoint_dir
from telemetra.sources.raw import table_path
from telemetra.sources.tables import stage


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items they come from."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    found = find_passages(documents, read(spark, root, "benchmark"))
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("bigint"), lambda total, s: total + s.end - s.start)
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"),
        F.col("passages.spans").alias("spans"),
    )


def held_out(doc_id: str) -> Column:
    """A third of the ids, kept from every fit to measure the result on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labels that are not held out."""
    described = stage(read(spark, root, "documents").select("doc_id", statistics("text").alias("statistics")))
    model = fit_quality(described, read(spark, root, "labels").where(~held_out("doc_id")))
    scored = described.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near copies."""
    groups = near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, weights 5, 2 and 1 by turns."""
    documents = stage(read(spark, root, "documents").select("doc_id", "source", word_count("text").alias("words")))
    mixed = mix(documents, turn_weights(documents), F.col("words"))
    taken = (F.size("mix.finish") * F.col("mix.size")).cast("bigint")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "source")


def turn_weights(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources in order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in a token dataset written from all documents."""
    return pack(read(spark, root, "documents"))


def pack(documents: DataFrame, end_id: int = 2) -> DataFrame:
    """Write the documents' token ids under the shared checkpoint folder and read the dataset back."""
    spark = documents.sparkSession
    path = f"{checkpoint_dir(spark)}/tokens/{uuid.uuid4().hex}"
    write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_tokens(spark, path, with_ids=False)


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    found = read(spark, root, "documents").select("doc_id", find_secrets("text").alias("secrets"))
    plain = F.filter("secrets", lambda s: s.kind != "literal")

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document; ``score`` is the surest notice's priority out of 100."""
    found = read(spark, root, "documents").select("doc_id", find_licenses("text").alias("found")).select("doc_id", "found.*")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    sure = F.coalesce(F.array_max("notices.priority"), F.lit(0)) / 100
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.greatest(sure, F.when(F.size("phrases") > 0, 0.3).otherwise(0.0)).alias("score"),
    )


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus, exactly or nearly."""
    found = repeated_lines(read(spark, root, "documents"))
    return found.select("doc_id", "n_lines", F.size("repeats").cast("bigint").alias("n_repeats"), "repeats")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of each usable vector, and what the codes lose by vector and by label."""
    vectors = read(spark, root, "embeddings").select("vec_id", "label", whole_components("embedding").alias("vector"))
    vectors = stage(fence(vectors).where("vector is not null"))
    books = fit_codebooks(vectors, "vector", "vec_id")
    coded = stage(vectors.select("vec_id", "label", encode(books, "vector").alias("coded")).select("vec_id", "label", "coded.*"))
    lost = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(lost, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle example of each document, and the text rebuilt from it, as digests."""
    made = fill_in_middle(read(spark, root, "documents").select("doc_id", "text"))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return made.select(
        "doc_id",
        "example.n",
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        digest(F.col("example.text")).alias("output_sha256"),
        digest(restored("example.text", "example.form")).alias("restored_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the labelled ones."""
    documents = read(spark, root, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(documents.where(~unseen))
    found = documents.select("doc_id", unseen.alias("held_out"), predicted_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
