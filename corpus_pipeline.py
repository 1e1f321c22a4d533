"""From raw documents to a token dataset for training.

``STAGES`` lists the steps in order. Each takes the documents its predecessor
kept and returns those it keeps, with their columns unchanged; the last
writes the token dataset and returns one row per document in it. ``run``
applies them to the ``documents`` table of a folder and stores every
intermediate table in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.columns import unused
from telemetra.llm.contamination import find_passages
from telemetra.llm.mixing import mix, word_count
from telemetra.llm.quality import fit_quality, quality_score, statistics
from telemetra.llm.queries import held_out, pack, read, turn_weights
from telemetra.llm.simhash import keep_one_per_group
from telemetra.sources.tables import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below one half."""
    described = stage(docs.select("doc_id", statistics("text").alias("statistics")))
    model = fit_quality(described, read(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return docs.where(quality_score(model, statistics("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = unused(docs.columns, "passages")
    marked = find_passages(docs, read(spark, sf_dir, "benchmark"), output=found)
    return marked.where(F.size(f"{found}.spans") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their weights: documents are left out, or repeated as rows."""
    mixed = unused(docs.columns, "mix")
    taken = mix(docs, turn_weights(docs), word_count("text"), output=mixed)
    return taken.withColumn(mixed, F.explode(f"{mixed}.finish")).select(*docs.columns)


def write_token_dataset(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids; returns each document's place, length and checksum as read back."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_token_dataset),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the rows of the last."""
    docs = read(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir))
    return docs
