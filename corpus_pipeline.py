"""From raw documents to training windows: filter, drop near copies, cut repeated passages, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the columns of the documents table; the last returns the packed
pieces.  Every stage sees exactly what the one before it kept.  ``run`` writes
each stage's result as Parquet before the next one reads it, so a lost executor
never costs more than a stage, and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcloak.llm import jobs, quality, simhash, substrings
from kcloak.plans.workspace import fresh_folder
from kcloak.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled good ones among them."""
    return quality.keep_good(docs, jobs.quality_weights(spark, docs, data_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked within three bits."""
    return simhash.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that a document with a smaller id has too."""
    return substrings.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training windows of 2,048 tokens that keep the mixture of sources; one row per piece."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
