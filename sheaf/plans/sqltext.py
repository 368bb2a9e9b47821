"""Pieces of DuckDB SQL shared by the statements, kept beside the jobs, that state what each job returns."""

# Leading and trailing Unicode white space, the same class that sheaf.functions.text uses.
_STRIP = r"regexp_replace({x}, '^[\s\x0B\x{{85}}\p{{Z}}]+|[\s\x0B\x{{85}}\p{{Z}}]+$', '', 'g')"


def strip_sql(x: str) -> str:
    """DuckDB expression that strips white space from the SQL expression ``x``."""
    return _STRIP.format(x=x)
