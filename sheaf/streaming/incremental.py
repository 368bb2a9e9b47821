"""Incremental jobs: fold new batches of facts into stored per-key totals, each batch once."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sheaf.operators.gate import range_gate
from sheaf.operators.joins import join_bounded
from sheaf.plans import delivery, movies
from sheaf.schemas import SCATTER_BOUNDS
from sheaf.session import ensure_checkpoint_dir
from sheaf.sources.lines import files_named
from sheaf.streaming.merge import TotalsTable

GENRE_TOTALS = StructType(
    [StructField("genre", StringType()), StructField("rating_sum", DoubleType()), StructField("rating_count", LongType())]
)
SAMPLE_COUNTS = StructType([StructField("sample_id", StringType()), StructField("measurement_count", LongType())])


def genre_totals_table(spark: SparkSession, root: str) -> TotalsTable:
    return TotalsTable(spark, root, ["genre"], ["rating_sum", "rating_count"], GENRE_TOTALS)


def merge_ratings_batch(table: TotalsTable, batch_id: str, ratings_batch: DataFrame, movie_table: DataFrame) -> bool:
    """Fold one batch of ratings into the per-genre totals; False if the batch was already merged."""
    partial = movies.avg_rating_per_genre(movie_table, ratings_batch).select("genre", "rating_sum", "rating_count")
    return table.merge(batch_id, partial)


def genre_totals(table: TotalsTable) -> DataFrame:
    return table.totals().withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count"))


def sample_counts_table(spark: SparkSession, root: str) -> TotalsTable:
    return TotalsTable(spark, root, ["sample_id"], ["measurement_count"], SAMPLE_COUNTS)


FINISHED = "file_name string, attempt string"


def merge_measurement_files(table: TotalsTable, lines: DataFrame, header: str | None, quarantine: str) -> bool:
    """Fold all measurement files that are new into per-sample valid counts, in one step; False if none is.

    Bad lines go to ``quarantine`` before the merge commits, so a rerun after a failure finds the
    files unapplied and writes a fresh attempt, not a second copy.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    delivered = files_named(lines, prefix=delivery.MEASUREMENT_PREFIX)
    new = table.pending(delivered.select(F.col("file_name").alias("batch_id"))).checkpoint()
    if new.isEmpty():
        return False
    names = new.select(F.col("batch_id").alias("file_name"))
    c = delivery.classify_measurement_lines(join_bounded(delivered, names, "file_name"), header=header)
    bad = c.where(F.col("kind").isin("field_count", "bad_channel")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )
    attempt = uuid.uuid4().hex
    bad.write.parquet(f"{quarantine.rstrip('/')}/attempt={attempt}")
    names.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{quarantine.rstrip('/')}-commits")
    good = range_gate(c.where(F.col("kind") == "ok"), SCATTER_BOUNDS)
    table.merge_pending(new, good.groupBy("sample_id").agg(F.count(F.lit(1)).alias("measurement_count")))
    return True


QUARANTINE = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
     StructField("reason", StringType())]
)


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined lines of all merged files, one finished attempt per file."""
    full = StructType(QUARANTINE.fields + [StructField("attempt", StringType())])
    try:
        done = spark.read.schema(FINISHED).parquet(f"{quarantine.rstrip('/')}-commits")
        df = spark.read.schema(full).parquet(quarantine)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], QUARANTINE)
        raise
    chosen = done.groupBy("file_name").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["file_name", "attempt"], "inner").select(*QUARANTINE.fieldNames())
