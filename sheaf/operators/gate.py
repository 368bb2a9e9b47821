"""Range gating: keep rows whose channels all lie inside inclusive bounds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_range(bounds: Mapping[str, tuple[float, float]]) -> Column:
    """True when every channel is non-null and within its ``[lo, hi]`` bounds."""
    cond = F.lit(True)
    for name, (lo, hi) in bounds.items():
        c = F.col(name)
        cond = cond & c.isNotNull() & (c >= F.lit(lo)) & (c <= F.lit(hi))
    return cond


def range_gate(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows inside the bounds. A plain filter, so Parquet scans receive it as pushed filters."""
    return df.where(in_range(bounds))


def gate_reason(bounds: Mapping[str, tuple[float, float]]) -> Column:
    """Why a row passes or fails the gate: ``valid``, ``null_channel``, ``low`` or ``high``.

    A null channel outranks a low value, which outranks a high one.
    """
    cols = [F.col(n) for n in bounds]
    any_null = F.lit(False)
    any_low = F.lit(False)
    any_high = F.lit(False)
    for c, (lo, hi) in zip(cols, bounds.values()):
        any_null = any_null | c.isNull()
        any_low = any_low | (c < F.lit(lo))
        any_high = any_high | (c > F.lit(hi))
    return (
        F.when(any_null, "null_channel")
        .when(any_low, "low")
        .when(any_high, "high")
        .otherwise("valid")
    )
