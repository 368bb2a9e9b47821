"""Read delimited text files into a typed table, binding fields by position to a declared schema.

Headers are removed by value (see ``sources.lines``). A line is malformed when its field count
differs from the schema's, or when a non-empty field does not parse as its column's type; such
lines are dropped, quarantined, or make the read fail before anything is returned. Quoting can
be honoured (double quotes, doubled quotes inside) or switched off, in which case every
separator splits, as a plain ``split`` does.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructType

from sheaf.functions.text import (
    drop_trailing_cr,
    parse_finite_double,
    parse_strict_long,
    split_csv_quoted,
    strip_ws,
    unquote_csv,
)
from sheaf.sources.lines import header_text, is_header, lines_from_files


class MalformedLinesError(ValueError):
    """Raised when ``on_malformed="fail"`` and some line cannot be bound to the schema."""


def _split(text: Column, sep: str, quote: str | None) -> Column:
    if quote is None:
        return F.split(text, re.escape(sep), -1)
    return split_csv_quoted(text, sep, quote)


def _typed(field: Column, dtype) -> tuple[Column, Column]:
    """(value, ok): the parsed value and whether the field was acceptable for its type."""
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        v = parse_strict_long(field)
        return v.cast(dtype), v.isNotNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        v = parse_finite_double(field)
        return v.cast(dtype), v.isNotNull() | (strip_ws(field) == "")
    return field.cast(dtype), F.lit(True)


def bind_lines(
    lines: DataFrame,
    schema: StructType,
    sep: str = ",",
    quote: str | None = '"',
    header: bool = True,
    strip_strings: bool = False,
) -> DataFrame:
    """Classify and bind delivered lines: file_name, line_no, line, kind, then the schema's columns.

    ``kind`` is ``header``, ``field_count``, ``bad_value`` or ``ok``. Integer columns must hold
    integers; floating columns must be finite numbers or empty (read as null).
    """
    head = header_text(lines) if header else None
    text = drop_trailing_cr("line")
    fields = _split(text, sep, quote)
    cols, oks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        if quote is not None:
            raw = unquote_csv(raw)
        if strip_strings and isinstance(f.dataType, StringType):
            raw = strip_ws(raw)
        v, ok = _typed(raw, f.dataType)
        cols.append(v.alias(f.name))
        oks.append(ok)
    all_ok = F.lit(True)
    for ok in oks:
        all_ok = all_ok & ok
    kind = (
        F.when(is_header(text, head), "header")
        .when(F.size(fields) != len(schema.fields), "field_count")
        .when(~all_ok, "bad_value")
        .otherwise("ok")
    )
    return lines.select("file_name", "line_no", "line", kind.alias("kind"), *cols)


def read_delimited(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    sep: str = ",",
    quote: str | None = '"',
    header: bool = True,
    on_malformed: str = "drop",
    strip_strings: bool = False,
) -> DataFrame:
    """Typed rows of the files matching ``pattern``; malformed lines dropped or failing the read.

    ``on_malformed="fail"`` checks every line first and raises ``MalformedLinesError`` if any is
    malformed, so nothing is returned (or written by the caller) for a bad delivery.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    bound = bind_lines(lines_from_files(spark, pattern), schema, sep, quote, header, strip_strings)
    if on_malformed == "fail":
        bad = bound.where(F.col("kind").isin("field_count", "bad_value")).limit(1).collect()
        if bad:
            raise MalformedLinesError(f"malformed line {bad[0]['file_name']}:{bad[0]['line_no']} ({bad[0]['kind']})")
    return bound.where(F.col("kind") == "ok").select(*schema.fieldNames())
