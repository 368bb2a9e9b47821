"""Jobs that start from delivered CSV lines: load, quarantine, audit, and the end-to-end reports.

Measurement and rating files are split on every comma (quotes are not special) and bound by
position. The catalogue files (movies.csv, experiments.csv) honour double-quote quoting.
Header lines are removed by value, so headers repeated mid-file are removed too. Lines that
cannot be bound are set aside with a reason, never silently lost: loaded rows, quarantined
lines and removed headers together account for every line exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.functions.text import (
    drop_trailing_cr,
    parse_finite_double,
    parse_strict_long,
    split_csv_quoted,
    strip_ws,
    unquote_csv,
)
from sheaf.plans import clustering, cytometry, movies
from sheaf.plans.sqltext import strip_sql
from sheaf.schemas import EXPERIMENT_FIELDS, MEASUREMENT_FIELDS, MOVIE_FIELDS, RATING_FIELDS
from sheaf.sources.lines import files_named, header_text, is_header

MEASUREMENT_PREFIX = "measurements_"
RATING_PREFIX = "ratings_"
MOVIE_FILE = "movies.csv"
EXPERIMENT_FILE = "experiments.csv"


class MalformedInputError(ValueError):
    """Raised by the strict loader when any delivered line cannot be bound."""


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is shorter; never raises."""
    return F.get(fields, i)


# Measurement files


def measurement_header(lines: DataFrame) -> str | None:
    """The header text of the measurement files: line 1 of the lowest measurement file name."""
    return header_text(files_named(lines, prefix=MEASUREMENT_PREFIX))


def classify_measurement_lines(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Every measurement line with its fate and, for good lines, its typed fields.

    Columns: file_name, line_no, line (as delivered), kind (``header``, ``field_count``,
    ``bad_channel`` or ``ok``), sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1. Markers that are not
    finite numbers become null; they do not make a line malformed. ``header`` defaults to line 1
    of the lowest measurement file among ``lines``.
    """
    m = files_named(lines, prefix=MEASUREMENT_PREFIX)
    if header is None:
        header = measurement_header(lines)
    text = drop_trailing_cr("line")
    fields = F.split(text, ",", -1)
    fsc, ssc = parse_strict_long(_field(fields, 1)), parse_strict_long(_field(fields, 2))
    kind = (
        F.when(is_header(text, header), "header")
        .when(F.size(fields) != MEASUREMENT_FIELDS, "field_count")
        .when(fsc.isNull() | ssc.isNull(), "bad_channel")
        .otherwise("ok")
    )
    return m.select(
        "file_name", "line_no", "line", kind.alias("kind"),
        strip_ws(_field(fields, 0)).alias("sample_id"),
        fsc.alias("fsc_a"), ssc.alias("ssc_a"),
        parse_finite_double(_field(fields, 11)).alias("ly6c"),
        parse_finite_double(_field(fields, 7)).alias("cd11b"),
        parse_finite_double(_field(fields, 6)).alias("sca1"),
    )


MEASUREMENT_COLUMNS = ["file_name", "line_no", "sample_id", "fsc_a", "ssc_a", "ly6c", "cd11b", "sca1"]


def load_measurement_lines(lines: DataFrame) -> DataFrame:
    """Typed measurement rows from delivered lines; headers and malformed lines left out."""
    return classify_measurement_lines(lines).where(F.col("kind") == "ok").select(*MEASUREMENT_COLUMNS)


def quarantine_measurement_lines(lines: DataFrame) -> DataFrame:
    """Malformed measurement lines with the reason: ``field_count`` or ``bad_channel``."""
    c = classify_measurement_lines(lines)
    return c.where(F.col("kind").isin("field_count", "bad_channel")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def strict_measurement_load(lines: DataFrame) -> DataFrame:
    """Typed measurement rows, but only if no line is malformed; otherwise raise.

    Every line is checked before anything is returned, so a caller that writes the result
    writes nothing at all when the delivery is bad.
    """
    c = classify_measurement_lines(lines)
    bad = c.where(F.col("kind").isin("field_count", "bad_channel")).limit(1).collect()
    if bad:
        r = bad[0]
        raise MalformedInputError(
            f"malformed measurement line {r['file_name']}:{r['line_no']} ({r['kind']}); nothing loaded"
        )
    return c.where(F.col("kind") == "ok").select(*MEASUREMENT_COLUMNS)


def lines_without_headers(lines: DataFrame) -> DataFrame:
    """Measurement lines that are not equal to the header, trailing carriage return removed."""
    m = files_named(lines, prefix=MEASUREMENT_PREFIX)
    header = header_text(m)
    text = drop_trailing_cr("line")
    return m.select("file_name", "line_no", text.alias("line")).where(~is_header(F.col("line"), header))


# Rating files


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every rating line with its fate (``header``, ``field_count`` or ``ok``) and typed fields."""
    r = files_named(lines, prefix=RATING_PREFIX)
    header = header_text(r)
    text = drop_trailing_cr("line")
    fields = F.split(text, ",", -1)
    kind = (
        F.when(is_header(text, header), "header")
        .when(F.size(fields) != RATING_FIELDS, "field_count")
        .otherwise("ok")
    )
    return r.select(
        "file_name", "line_no", "line", kind.alias("kind"),
        strip_ws(_field(fields, 0)).alias("user_id"),
        strip_ws(_field(fields, 1)).alias("movie_id"),
        parse_finite_double(_field(fields, 2)).alias("rating"),
        strip_ws(_field(fields, 3)).alias("rated_epoch"),
    )


def load_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating rows: user and movie ids as trimmed text, rating as a finite number or null."""
    return classify_rating_lines(lines).where(F.col("kind") == "ok").select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "rated_epoch"
    )


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines that do not have four fields."""
    return classify_rating_lines(lines).where(F.col("kind") == "field_count").select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


# Catalogue files


def _catalogue(lines: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """Non-header lines of one catalogue file with their quoted-CSV fields."""
    f = files_named(lines, name=name)
    header = header_text(f)
    text = drop_trailing_cr("line")
    body = f.select("file_name", "line_no", "line", text.alias("_text")).where(~is_header(F.col("_text"), header))
    return body, split_csv_quoted("_text")


def load_movie_lines(lines: DataFrame) -> DataFrame:
    """Movie catalogue rows: line_no, movie_id (trimmed text), title and genres (unquoted)."""
    body, fields = _catalogue(lines, MOVIE_FILE)
    return body.where(F.size(fields) == MOVIE_FIELDS).select(
        "line_no",
        strip_ws(unquote_csv(_field(fields, 0))).alias("movie_id"),
        unquote_csv(_field(fields, 1)).alias("title"),
        unquote_csv(_field(fields, 2)).alias("genres"),
    )


def load_experiment_lines(lines: DataFrame) -> DataFrame:
    """Experiment rows: line_no, sample_id (trimmed), c02..c07 and researchers (unquoted)."""
    body, fields = _catalogue(lines, EXPERIMENT_FILE)
    return body.where(F.size(fields) == EXPERIMENT_FIELDS).select(
        "line_no",
        strip_ws(unquote_csv(_field(fields, 0))).alias("sample_id"),
        *[unquote_csv(_field(fields, i)).alias(f"c0{i + 1}") for i in range(1, 7)],
        unquote_csv(_field(fields, 7)).alias("researchers"),
    )


def quarantine_catalog_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines whose quoted-CSV field count is not 3 (movies) or 8 (experiments)."""
    out = []
    for name, want in ((MOVIE_FILE, MOVIE_FIELDS), (EXPERIMENT_FILE, EXPERIMENT_FIELDS)):
        body, fields = _catalogue(lines, name)
        out.append(
            body.where(F.size(fields) != want).select(
                "file_name", "line_no", "line", F.size(fields).cast("int").alias("field_count")
            )
        )
    return out[0].unionByName(out[1])


# Delivery audit


def file_line_audit(lines: DataFrame) -> DataFrame:
    """Per measurement or rating file: total, header, loaded and malformed lines."""
    m = classify_measurement_lines(lines).select("file_name", "line_no", "kind")
    r = classify_rating_lines(lines).select("file_name", "line_no", "kind")
    k = F.col("kind")
    return (
        m.unionByName(r)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count(F.when(k == "header", 1)).alias("header_lines"),
            F.count(F.when(k == "ok", 1)).alias("loaded_lines"),
            F.count(F.when(k.isin("field_count", "bad_channel"), 1)).alias("malformed_lines"),
            F.max((F.col("line_no") == 1) & (k == "header")).alias("first_line_is_header"),
        )
    )


# End-to-end reports from delivered lines


def _movies(lines: DataFrame) -> DataFrame:
    return load_movie_lines(lines).select("movie_id", "title", "genres")


def _ratings(lines: DataFrame) -> DataFrame:
    return load_rating_lines(lines).select("user_id", "movie_id", "rating")


def _experiments(lines: DataFrame) -> DataFrame:
    return load_experiment_lines(lines).drop("line_no")


def avg_rating_per_genre_from_files(lines: DataFrame) -> DataFrame:
    """Per-genre rating totals from the delivered movie and rating files (ids matched as text)."""
    return movies.avg_rating_per_genre(_movies(lines), _ratings(lines))


def rating_totals_per_title_genre_from_files(lines: DataFrame) -> DataFrame:
    """Rating totals by (title, genre) from the delivered files."""
    return movies.rating_totals_per_title_genre(_movies(lines), _ratings(lines))


def top_movies_per_genre_from_files(lines: DataFrame) -> DataFrame:
    """Five most-rated movies per genre from the delivered files; ties go to the lower id as text."""
    return movies.top_movies_per_genre(_movies(lines), _ratings(lines))


def researcher_report_from_files(lines: DataFrame) -> DataFrame:
    """Valid measurements per researcher from the delivered files, malformed lines quarantined."""
    return cytometry.measurements_per_researcher(_experiments(lines), load_measurement_lines(lines))


def kmeans_report_from_files(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The five-cluster, ten-round fit on the delivered measurement files."""
    return clustering.kmeans_clusters(spark, load_measurement_lines(lines))


def trimmed_kmeans_report_from_files(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Fit, per-cluster trim and refit on the delivered measurement files."""
    return clustering.trimmed_kmeans_clusters(spark, load_measurement_lines(lines))


# DuckDB SQL stating the same results for the comma-split files, over a csv_lines view.

_TRIM = strip_sql("{x}")
_INT = "regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL"
_NUM = (
    "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
)


def _t(x: str) -> str:
    return _TRIM.replace("{x}", x)


CLASSIFIED_MEASUREMENT_LINES_SQL = f"""
WITH m AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
           FROM csv_lines WHERE starts_with(file_name, '{MEASUREMENT_PREFIX}')),
f AS (SELECT *, string_split(text, ',') AS fs,
             text = (SELECT arg_min(text, file_name) FROM m WHERE line_no = 1) AS is_header FROM m)
SELECT file_name, line_no, line,
  CASE WHEN is_header THEN 'header'
       WHEN len(fs) <> {MEASUREMENT_FIELDS} THEN 'field_count'
       WHEN NOT ({_INT.format(t=_t('fs[2]'))}) OR NOT ({_INT.format(t=_t('fs[3]'))}) THEN 'bad_channel'
       ELSE 'ok' END AS kind,
  {_t('fs[1]')} AS sample_id,
  TRY_CAST({_t('fs[2]')} AS BIGINT) AS fsc_a, TRY_CAST({_t('fs[3]')} AS BIGINT) AS ssc_a,
  {_NUM.format(t=_t('fs[12]'))} AS ly6c, {_NUM.format(t=_t('fs[8]'))} AS cd11b,
  {_NUM.format(t=_t('fs[7]'))} AS sca1
FROM f
"""

LOAD_MEASUREMENT_LINES_SQL = f"""
SELECT file_name, line_no, sample_id, fsc_a, ssc_a, ly6c, cd11b, sca1
FROM ({CLASSIFIED_MEASUREMENT_LINES_SQL}) WHERE kind = 'ok'
"""

QUARANTINE_MEASUREMENT_LINES_SQL = f"""
SELECT file_name, line_no, line, kind AS reason
FROM ({CLASSIFIED_MEASUREMENT_LINES_SQL}) WHERE kind IN ('field_count', 'bad_channel')
"""

LINES_WITHOUT_HEADERS_SQL = f"""
WITH m AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
           FROM csv_lines WHERE starts_with(file_name, '{MEASUREMENT_PREFIX}'))
SELECT file_name, line_no, line FROM m
WHERE line <> (SELECT arg_min(line, file_name) FROM m WHERE line_no = 1)
"""

CLASSIFIED_RATING_LINES_SQL = f"""
WITH r AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text
           FROM csv_lines WHERE starts_with(file_name, '{RATING_PREFIX}')),
f AS (SELECT *, string_split(text, ',') AS fs,
             text = (SELECT arg_min(text, file_name) FROM r WHERE line_no = 1) AS is_header FROM r)
SELECT file_name, line_no, line,
  CASE WHEN is_header THEN 'header' WHEN len(fs) <> {RATING_FIELDS} THEN 'field_count' ELSE 'ok' END AS kind,
  {_t('fs[1]')} AS user_id, {_t('fs[2]')} AS movie_id, {_NUM.format(t=_t('fs[3]'))} AS rating,
  {_t('fs[4]')} AS rated_epoch
FROM f
"""

LOAD_RATING_LINES_SQL = f"""
SELECT file_name, line_no, user_id, movie_id, rating, rated_epoch
FROM ({CLASSIFIED_RATING_LINES_SQL}) WHERE kind = 'ok'
"""

QUARANTINE_RATING_LINES_SQL = f"""
SELECT file_name, line_no, line, kind AS reason FROM ({CLASSIFIED_RATING_LINES_SQL}) WHERE kind = 'field_count'
"""

FILE_LINE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS total_lines,
  count(*) FILTER (WHERE kind = 'header') AS header_lines,
  count(*) FILTER (WHERE kind = 'ok') AS loaded_lines,
  count(*) FILTER (WHERE kind IN ('field_count', 'bad_channel')) AS malformed_lines,
  bool_or(line_no = 1 AND kind = 'header') AS first_line_is_header
FROM (SELECT file_name, line_no, kind FROM ({CLASSIFIED_MEASUREMENT_LINES_SQL})
      UNION ALL SELECT file_name, line_no, kind FROM ({CLASSIFIED_RATING_LINES_SQL}))
GROUP BY file_name
"""

VALID_COUNTS_FROM_LINES_SQL = f"""
SELECT sample_id, count(*) AS measurement_count FROM ({LOAD_MEASUREMENT_LINES_SQL})
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
GROUP BY sample_id
"""
