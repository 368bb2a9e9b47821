"""Column expressions shared by the operators: text cleaning, strict number parsing, finiteness."""

from sheaf.functions.numeric import all_finite, is_finite, is_usable
from sheaf.functions.text import (
    drop_trailing_cr,
    parse_finite_double,
    parse_strict_long,
    split_csv_quoted,
    split_tokens,
    strip_ws,
    unquote_csv,
)

__all__ = [
    "all_finite",
    "drop_trailing_cr",
    "is_finite",
    "is_usable",
    "parse_finite_double",
    "parse_strict_long",
    "split_csv_quoted",
    "split_tokens",
    "strip_ws",
    "unquote_csv",
]
