"""The corpus operators applied to whole stored tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sheaf.llm import (
    decontamination,
    mixing,
    near_duplicates,
    page_text,
    quality_rules,
    repeated_passages,
    suffix_tree_scores,
    toxicity,
    url_filter,
)
from sheaf.llm import token_counts as counts
from sheaf.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document; the tokenizer folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return counts.token_report(read_table(spark, folder, "documents"), path)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a suffix tree learnt from nine tenths of them."""
    return suffix_tree_scores.score_report(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark items."""
    return decontamination.overlap_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by what blocked urls look like."""
    return url_filter.url_report(read_table(spark, folder, "pages"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document repeats of earlier ones, byte for byte."""
    return repeated_passages.repeated_passage_report(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from two thirds of the labels."""
    return toxicity.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much a mix with target weights takes from each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measurements behind them."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_report(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))
