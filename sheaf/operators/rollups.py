"""Roll-ups: counts and rating totals per key, and totals carried through tag tables.

Each roll-up aggregates before it joins, so the joins see one row per key instead of one row
per fact; Spark adds partial (map-side) aggregation, so a hot key is combined on every executor
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.numeric import is_usable


def count_per_key(df: DataFrame, key: str | Sequence[str], name: str) -> DataFrame:
    """Rows per key, repeats counted."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_totals(df: DataFrame, key: str | Sequence[str], value: str, prefix: str) -> DataFrame:
    """Sum, count and mean of usable (finite, non-null) values per key.

    Columns: key, ``<prefix>_sum``, ``<prefix>_count``, ``avg_<prefix>``. Keys with no usable
    value produce no row.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return (
        df.where(is_usable(value))
        .groupBy(*keys)
        .agg(F.sum(value).alias(f"{prefix}_sum"), F.count(F.lit(1)).alias(f"{prefix}_count"))
        .withColumn(f"avg_{prefix}", F.col(f"{prefix}_sum") / F.col(f"{prefix}_count"))
    )


def totals_through_tags(
    tags: DataFrame, totals: DataFrame, key: str, by: Sequence[str], prefix: str
) -> DataFrame:
    """Carry per-key sums and counts through a many-to-many tag table and add them per ``by``.

    Sums and counts are added, and the mean is recomputed from them, never averaged.
    """
    s, n = f"{prefix}_sum", f"{prefix}_count"
    return (
        tags.join(totals.select(key, s, n), key, "inner")
        .groupBy(*by)
        .agg(F.sum(s).alias(s), F.sum(n).alias(n))
        .withColumn(f"avg_{prefix}", F.col(s) / F.col(n))
    )
