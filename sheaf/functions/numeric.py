"""Numeric predicates used to decide which values may enter sums, means and distances."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column | str) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_usable(c: Column | str) -> Column:
    """A rating or marker that may enter a sum: the same test as ``is_finite``."""
    return is_finite(c)


def all_finite(cols: Iterable[Column | str]) -> Column:
    """True when every listed column is finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond
