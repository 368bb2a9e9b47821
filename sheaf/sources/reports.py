"""Report files: one ordered tab-separated file, nested records, and typed tables.

Every writer keeps Spark's default ``errorifexists`` mode, so an existing output folder makes
the write fail instead of being overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.sources.lines import lines_from_files


def write_tsv_report(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Write ``df`` as exactly one tab-separated text file without a header, lines in ``order``.

    The rows are moved into one partition first and sorted inside it, so the order cannot be
    lost to a shuffle after the sort. Meant for reports, whose size is bounded by their keys.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")
    df.repartition(1).sortWithinPartitions(*order).select(line).write.text(path)


def read_tsv_report(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Read a report written by ``write_tsv_report``: line_no, then the columns, cast to their types.

    Fields are split on tabs; an empty field reads back as the empty string.
    """
    try:
        lines = lines_from_files(spark, f"{path.rstrip('/')}/part-*")
    except AnalysisException as e:
        # An empty report may be written without any part file.
        if "PATH_NOT_FOUND" not in str(e):
            raise
        schema = ", ".join(["line_no bigint", *[f"`{n}` {t}" for n, t in columns]])
        return spark.createDataFrame([], schema)
    fields = F.split(F.col("line"), "\t", -1)
    return lines.select(
        "line_no", *[F.get(fields, i).cast(t).alias(n) for i, (n, t) in enumerate(columns)]
    )


def write_records(df: DataFrame, path: str) -> None:
    """Write one JSON record per row (nested lists kept) into a new folder."""
    df.write.json(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a typed Parquet table into a new folder."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
