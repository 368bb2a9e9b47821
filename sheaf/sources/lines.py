"""Delivered text lines: read them with file names and line numbers, and find the header.

Delivered CSV files arrive as plain lines ``(file_name, line_no, line)``, either as a stored
table or as files matched by a path pattern. Header lines are removed by value: the header is
the first line of the lowest file name, and every line equal to it is dropped, in any file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.text import drop_trailing_cr
from sheaf.operators.joins import join_bounded
from sheaf.schemas import CSV_LINES
from sheaf.session import scratch_path


def lines_from_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of delivered lines: file_name, line_no (1-based), line."""
    return spark.read.schema(CSV_LINES).parquet(path)


def lines_from_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the text files matching ``pattern``: file_name, line_no (1-based), line.

    ``file_name`` is the file's base name, as delivered files are named; lines are numbered
    per full path, so equal names in different folders are numbered separately.

    Lines end at ``\\n`` only, so a carriage return before it stays in the line. Line numbers
    are exact for files of any size: each file split is numbered from the split's start, and the
    splits of one file are then offset by the line counts of the splits before them (a small
    table, one row per split, broadcast after a size check).

    The text is read once, here, and stored as a table in the shared folder. Looking for the
    header, numbering and every later use read that table, and see the same lines whatever else is delivered.
    """
    text = spark.read.option("lineSep", "\n").text(pattern).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    path = scratch_path(spark, "delivered-lines")
    text.write.parquet(path)
    raw = spark.read.schema(text.schema).parquet(path)
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return join_bounded(raw, offsets, ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def files_named(lines: DataFrame, prefix: str | None = None, name: str | None = None) -> DataFrame:
    """Lines of the files whose name starts with ``prefix``, or is exactly ``name``."""
    if name is not None:
        return lines.where(F.col("file_name") == name)
    return lines.where(F.col("file_name").startswith(prefix))


def header_text(lines: DataFrame) -> str | None:
    """Line 1 of the lowest file name (by code point), without its trailing carriage return.

    One small aggregation over the first lines; returns None when there are no lines.
    """
    row = lines.where(F.col("line_no") == 1).agg(
        F.min_by(drop_trailing_cr("line"), F.col("file_name")).alias("h")
    ).first()
    return None if row is None else row["h"]


def is_header(text: Column, header: str | None) -> Column:
    """True for lines equal to the header text."""
    return F.lit(False) if header is None else (text == F.lit(header))


def without_headers(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Lines not equal to the header, the trailing carriage return removed: file_name, line_no, line."""
    if header is None:
        header = header_text(lines)
    text = drop_trailing_cr("line")
    return lines.select("file_name", "line_no", text.alias("line")).where(~is_header(F.col("line"), header))
