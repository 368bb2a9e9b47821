"""Streaming sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.schemas import TABLE_SCHEMAS


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files appended under folder ``path`` (optionally only those matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table kept as ``<folder>/<name>.parquet``, one file or a folder of part files.

    A stream can't start from a path that names a single file, but from a pattern that matches it.
    """
    return parquet_stream(spark, f"{folder.rstrip('/')}/{name}.parque[t]", TABLE_SCHEMAS[name],
                          max_files_per_trigger=max_files_per_trigger)


def text_lines_stream(spark: SparkSession, folder: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the text files landing in ``folder`` as delivered lines: file_name, line_no, line.

    Each new file is read whole and split at ``\\n`` into numbered lines (a trailing carriage
    return stays in its line; the empty piece after a final newline is not a line). Reading a
    file whole gives exact line numbers; it assumes each delivered file fits in one task's memory.
    """
    r = spark.readStream
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = r.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))
    pieces = files.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"),
                          F.size(F.split("value", "\n", -1)).alias("_n"))
    last_empty = (F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")
    return pieces.where(~last_empty).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
