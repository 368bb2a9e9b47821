"""Clean a document corpus and mix it for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with their columns.
``run`` writes every stage's result to the shared folder named by ``spark.checkpoint.dir`` and
reads it back, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.llm import decontamination, mixing, near_duplicates, quality_rules, repeated_passages
from sheaf.session import scratch_path
from sheaf.sources.tables import read_table

NEAR_DUPLICATE_SIMILARITY = 80  # percent


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs, similarity=NEAR_DUPLICATE_SIMILARITY)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat an earlier one byte for byte."""
    return repeated_passages.drop_repeated_passages(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages, and drop documents that consist mostly of them."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and subsample documents until their sources have the target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_dedup),
    ("repeated passages", passage_dedup),
    ("benchmark passages", benchmark_removal),
    ("source mix", source_mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
