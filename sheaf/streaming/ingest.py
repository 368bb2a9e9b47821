"""Restartable ingest of delivered measurement lines into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sheaf.plans import delivery
from sheaf.sources.lines import header_text
from sheaf.streaming import snapshots
from sheaf.streaming.rollups import run_available

TYPED = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("sample_id", StringType()),
     StructField("fsc_a", LongType()), StructField("ssc_a", LongType()), StructField("ly6c", DoubleType()),
     StructField("cd11b", DoubleType()), StructField("sca1", DoubleType())]
)
QUARANTINE = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType()),
     StructField("reason", StringType())]
)


HEADER = StructType([StructField("header", StringType())])


def ingest_measurement_lines(lines: DataFrame, header: str | None, typed_table: str, quarantine_table: str,
                             checkpoint: str, header_table: str | None = None) -> None:
    """Append each micro-batch's good rows and malformed lines to their tables.

    ``header`` is the delivery's header text (see ``delivery.measurement_header``). When it is
    None, the header is taken from the first batch that holds measurement lines (line 1 of its
    lowest file). Either is stored in ``header_table`` (default: beside the checkpoint) with the
    first batch, and a restarted query keeps using it, whatever header it is given.
    Each batch is written as one increment of each table; a replayed batch
    writes a duplicate attempt that readers ignore, so every line lands exactly once across
    stops and restarts.
    """
    header_table = header_table or f"{checkpoint.rstrip('/')}-header"

    def header_for(batch: DataFrame, i: int) -> str | None:
        stored = snapshots.read_latest(batch.sparkSession, header_table, HEADER).collect()
        if stored:
            return stored[0]["header"]
        found = header if header is not None else header_text(batch)
        if found is not None:
            snapshots.publish(batch.sparkSession.createDataFrame([(found,)], HEADER), header_table, i)
        return found

    def write(batch: DataFrame, i: int) -> None:
        c = delivery.classify_measurement_lines(batch, header=header_for(batch, i)).persist()
        try:
            snapshots.append(c.where(F.col("kind") == "ok").select(*TYPED.fieldNames()), typed_table, i)
            snapshots.append(
                c.where(F.col("kind").isin("field_count", "bad_channel")).select(
                    "file_name", "line_no", "line", F.col("kind").alias("reason")
                ),
                quarantine_table, i,
            )
        finally:
            c.unpersist()

    run_available(lines.where(F.col("file_name").startswith(delivery.MEASUREMENT_PREFIX)), checkpoint, write, mode="append")


def typed_rows(spark: SparkSession, typed_table: str) -> DataFrame:
    return snapshots.read_appended(spark, typed_table, TYPED)


def quarantined_lines(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return snapshots.read_appended(spark, quarantine_table, QUARANTINE)
