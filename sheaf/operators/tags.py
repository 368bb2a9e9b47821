"""Expand a delimited multi-valued field into one row per token."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.text import split_tokens


def explode_tags(
    df: DataFrame, column: str, sep: str, name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per token of ``column`` split on ``sep``, the token stripped of white space.

    Tokens are otherwise kept as they are: empty tokens, repeats and case survive. The expansion
    is a ``Generate`` inside the scan stage, so it needs no shuffle.
    """
    return df.select(*keep, F.explode(split_tokens(column, sep)).alias(name))
