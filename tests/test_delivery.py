"""Delivered CSV lines: loaders and quarantines against DuckDB and Python's csv module."""

from __future__ import annotations

import csv
import os

import duckdb
import pytest

from sheaf import jobs
from sheaf.plans import delivery
from tests.conftest import assert_matches_sql, assert_rows_equal, data_root

CASES = {
    "load_measurement_lines": delivery.LOAD_MEASUREMENT_LINES_SQL,
    "quarantine_measurement_lines": delivery.QUARANTINE_MEASUREMENT_LINES_SQL,
    "lines_without_headers": delivery.LINES_WITHOUT_HEADERS_SQL,
    "load_rating_lines": delivery.LOAD_RATING_LINES_SQL,
    "quarantine_rating_lines": delivery.QUARANTINE_RATING_LINES_SQL,
    "file_line_audit": delivery.FILE_LINE_AUDIT_SQL,
    "incremental_sample_counts_merge": delivery.VALID_COUNTS_FROM_LINES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_loader_matches_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, CASES[name])


def _python_csv(folder: str, name: str):
    rows = duckdb.sql(
        f"SELECT line_no, line FROM read_parquet('{folder}/csv_lines.parquet') WHERE file_name = '{name}' ORDER BY line_no"
    ).fetchall()
    strip = lambda s: s.strip(" \t\n\x0b\x0c\r\x85\xa0　                ")
    texts = [(n, line[:-1] if line.endswith("\r") else line) for n, line in rows]
    header = texts[0][1]
    out = []
    for n, text in texts:
        if text == header:
            continue
        fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=False)) if text else [""]
        out.append((n, text, fields))
    return out, strip


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_catalogue_loaders_match_csv_module(spark, scale):
    folder = os.path.join(data_root(), scale)
    parsed, strip = _python_csv(folder, "movies.csv")
    exp = [(n, strip(f[0]), f[1], f[2]) for n, _, f in parsed if len(f) == 3]
    assert_rows_equal([tuple(r) for r in jobs.load_movie_lines(spark, folder).collect()], exp)
    bad = [("movies.csv", n, len(f)) for n, _, f in parsed if len(f) != 3]
    parsed_e, _ = _python_csv(folder, "experiments.csv")
    exp_e = [(n, strip(f[0]), *f[1:8]) for n, _, f in parsed_e if len(f) == 8]
    assert_rows_equal([tuple(r) for r in jobs.load_experiment_lines(spark, folder).collect()], exp_e)
    bad += [("experiments.csv", n, len(f)) for n, _, f in parsed_e if len(f) != 8]
    got = [(r["file_name"], r["line_no"], r["field_count"]) for r in jobs.quarantine_catalog_lines(spark, folder).collect()]
    assert_rows_equal(got, bad)
    assert bad, "the delivery holds malformed catalogue lines"


def test_every_measurement_line_accounted_for(spark):
    folder = os.path.join(data_root(), "sf0.1")
    audit = jobs.file_line_audit(spark, folder).collect()
    for r in audit:
        assert r["total_lines"] == r["header_lines"] + r["loaded_lines"] + r["malformed_lines"]
    total = duckdb.sql(
        f"SELECT count(*) FROM read_parquet('{folder}/csv_lines.parquet') WHERE file_name LIKE 'measurements_%' OR file_name LIKE 'ratings_%'"
    ).fetchall()[0][0]
    assert sum(r["total_lines"] for r in audit) == total
    # A file that starts without a header keeps its first line.
    assert any(not r["first_line_is_header"] for r in audit)


def test_strict_load_refuses_malformed_delivery(spark):
    folder = os.path.join(data_root(), "sf0.01")
    with pytest.raises(delivery.MalformedInputError):
        jobs.strict_measurement_load(spark, folder)


def test_strict_load_passes_clean_delivery(spark):
    # Made-up delivery for the test: one file with a header and two good lines.
    rows = [
        ("measurements_a.csv", 1, "sample,FSC-A,SSC-A," + ",".join(f"c{i}" for i in range(14))),
        ("measurements_a.csv", 2, "s1 ,5,6," + ",".join(["0.5"] * 14) + "\r"),
        ("measurements_a.csv", 3, "s2,+7,8," + ",".join(["abc"] * 14)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = [tuple(r) for r in delivery.strict_measurement_load(lines).collect()]
    assert got == [
        ("measurements_a.csv", 2, "s1", 5, 6, 0.5, 0.5, 0.5),
        ("measurements_a.csv", 3, "s2", 7, 8, None, None, None),
    ]


def test_generic_header_removal_agrees_with_the_measurement_job(spark):
    from sheaf.sources import tables
    from sheaf.sources.lines import files_named, without_headers

    folder = os.path.join(data_root(), "sf0.1")
    lines = tables.csv_lines(spark, folder)
    generic = without_headers(files_named(lines, prefix="measurements_"))
    assert_rows_equal([tuple(r) for r in generic.collect()], [tuple(r) for r in jobs.lines_without_headers(spark, folder).collect()])


def test_quotes_count_only_around_whole_fields(spark):
    # Made-up lines: a stray quote, a quoted id, doubled quotes, an empty first field.
    lines = ["id,title,genres", '5,3" Disk (1990),Comedy', '"6","Six, ""The""",Drama', ',"",x', '7,a "b, c",d']
    df = spark.createDataFrame([("movies.csv", k + 1, x) for k, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = [tuple(r) for r in delivery.load_movie_lines(df).orderBy("line_no").collect()]
    assert got == [(2, "5", '3" Disk (1990)', "Comedy"), (3, "6", 'Six, "The"', "Drama"), (4, "", "", "x")]
    assert [r["line_no"] for r in delivery.quarantine_catalog_lines(df).collect()] == [5]
