"""Clean a table of documents for training: five stages, each stored before the next.

A stage gets all documents that the stage before it kept. The first four return the
columns of ``documents``; the last one adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import leaks, mixing, private_data, quality, similar
from commentlens.llm.storage import stored
from commentlens.sources import tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return similar.one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold a passage of the benchmark."""
    return leaks.without_leaks(docs, tables.read_table(spark, data_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    masked = private_data.masked(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of times it takes each (``copies``)."""
    return mixing.taken(docs, mixing.word_count(F.col("text")))


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_each),
    ("benchmark passages", keep_unleaked),
    ("private data", mask_private),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = tables.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
