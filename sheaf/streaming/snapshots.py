"""Publish per-batch results as versioned snapshots and read the latest one back.

Each micro-batch writes its complete result into ``<table>/version=<batch>/attempt=<uuid>``.
A batch that is replayed after a failure writes a second attempt with the same rows; readers
take one attempt of the highest version. A finished attempt is recorded in ``<table>-commits``;
readers ignore all others, as a stop can leave some of their files behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType


COMMITS = "version long, attempt string"


def publish(batch: DataFrame, table: str, version: int) -> None:
    """Write ``batch`` as one attempt of snapshot ``version``, then record that it is whole."""
    attempt = uuid.uuid4().hex
    batch.write.parquet(f"{table.rstrip('/')}/version={int(version)}/attempt={attempt}")
    record = batch.sparkSession.createDataFrame([(int(version), attempt)], COMMITS)
    record.coalesce(1).write.mode("append").parquet(_commits(table))


def _commits(table: str) -> str:
    return f"{table.rstrip('/')}-commits"


def append(batch: DataFrame, table: str, version: int) -> None:
    """Write ``batch`` as one attempt of increment ``version`` of an append-only table."""
    publish(batch, table, version)


def _finished(spark: SparkSession, table: str) -> DataFrame | None:
    """One finished attempt of every version, from the commit records alone; None if there are none yet."""
    try:
        done = spark.read.schema(COMMITS).parquet(_commits(table))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise
    return done.groupBy("version").agg(F.min("attempt").alias("attempt"))


def read_latest(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of one attempt of the highest published version (below ``before`` if given).

    No other version's files are listed or read.
    """
    done = _finished(spark, table)
    if done is not None and before is not None:
        done = done.where(F.col("version") < F.lit(int(before)))
    top = None if done is None else done.orderBy(F.col("version").desc()).first()
    if top is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/version={top['version']}/attempt={top['attempt']}")


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All increments of an append-only table, one attempt per version."""
    done = _finished(spark, table)
    if done is None:
        return spark.createDataFrame([], schema)
    full = StructType(schema.fields + [StructField("version", LongType()), StructField("attempt", StringType())])
    return spark.read.schema(full).parquet(table).join(done, ["version", "attempt"], "left_semi").select(*schema.fieldNames())
