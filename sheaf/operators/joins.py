"""Joins whose broadcast side has a checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have before it is broadcast to every executor instead of shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is proven small.

    The row count of ``small`` is measured first (one cheap job over a catalogue-sized table).
    Within ``max_rows`` the join is a broadcast hash join, so the big side never shuffles and a
    hot key costs nothing extra. Beyond it the join is left to the planner: a sort-merge join
    with adaptive skew-join splitting. ``rows`` is an upper bound on the size of ``small`` that
    is already known (for example from an earlier count of the table it was derived from).
    """
    if (small.count() if rows is None else rows) <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
