"""Text expressions: white-space stripping, token splitting and strict number parsing.

Everything here is a built-in Spark expression (regular expressions, ``split``, ``try_cast``),
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls tab to carriage return, NEXT LINE, and every space,
# line and paragraph separator (general category Z).
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# A whole field that is an optionally signed base-10 integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A whole field that is a plain decimal or exponent number (no nan, inf, hex or type suffix).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; case and inner characters are kept.

    ``trim`` only removes blanks, so tabs, carriage returns and wide spaces need this form.
    """
    return F.regexp_replace(
        _col(c), rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z", ""
    )


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove exactly one trailing carriage return, left by CRLF line endings."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_tokens(c: Column | str, sep: str) -> Column:
    """Split on every occurrence of ``sep`` and strip each token.

    Empty tokens are kept (``'a;'`` gives ``['a', '']``, ``''`` gives ``['']``), as are repeats.
    """
    return F.transform(F.split(_col(c), re.escape(sep), -1), strip_ws)


def parse_strict_long(c: Column | str) -> Column:
    """Parse a field as a 64-bit integer after stripping white space; null unless it is one.

    ``'12.5'``, ``'1e3'``, ``''`` and out-of-range values give null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_finite_double(c: Column | str) -> Column:
    """Parse a field as a finite double after stripping white space; null otherwise.

    Spark's own cast also accepts ``nan``, ``Infinity`` and suffixes such as ``1.5d``; those,
    and values that overflow to infinity, give null here.
    """
    t = strip_ws(c)
    v = t.try_cast("double")
    return F.when(
        t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v
    )


def split_csv_quoted(c: Column | str, sep: str = ",", quote: str = '"') -> Column:
    """Split a CSV line on separators outside quoted fields; fields keep their quotes.

    Only a field wholly enclosed in quotes (doubled ones inside) may hold separators. A quote
    anywhere else is an ordinary character.
    """
    s, q = re.escape(sep), re.escape(quote)
    field = rf"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={s}|\z)|[^{s}]*)"
    return F.regexp_extract_all(F.concat(F.lit(sep), _col(c)), F.lit(field), F.lit(1))


def unquote_csv(c: Column | str) -> Column:
    """Unwrap a field wholly enclosed in double quotes and turn each doubled quote into one."""
    x = _col(c)
    inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
    return F.when(x.rlike(r'\A"[^"]*+(?:""[^"]*+)*+"\z'), inner).otherwise(x)
