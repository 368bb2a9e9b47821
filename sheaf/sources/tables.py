"""Read the stored Parquet tables by name from a folder, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheaf.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def experiments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "experiments")


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")
