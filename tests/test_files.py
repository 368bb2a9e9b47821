"""File round trips: numbered lines from real files, the ordered TSV report and nested records."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sheaf import jobs
from sheaf.plans import cytometry, movies
from sheaf.sources import tables as t
from sheaf.sources.lines import lines_from_files
from sheaf.schemas import MEASUREMENTS
from sheaf.sources.reports import write_records
from tests.conftest import assert_rows_equal, data_root


def _write_delivery(folder: str) -> str:
    """Write each delivered file of csv_lines as a real text file, lines joined by newlines."""
    out = tempfile.mkdtemp(prefix="sheaf-delivery-")
    rows = duckdb.sql(
        f"SELECT file_name, line FROM read_parquet('{folder}/csv_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    files: dict[str, list[str]] = {}
    for name, line in rows:
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return out


@pytest.mark.parametrize("max_bytes", [None, "4096"])
def test_lines_from_files_round_trip(spark, max_bytes):
    folder = os.path.join(data_root(), "sf0.1")
    out = _write_delivery(folder)
    if max_bytes:
        # Small splits force files to be numbered across several blocks.
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        got = lines_from_files(spark, f"{out}/*.csv").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    exp = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{folder}/csv_lines.parquet')").fetchall()
    assert_rows_equal([tuple(r) for r in got], exp)


def test_researcher_report_tsv(spark):
    folder = os.path.join(data_root(), "sf0.01")
    back = jobs.researcher_report_tsv(spark, folder).orderBy("line_no").collect()
    report = jobs.measurements_per_researcher(spark, folder).collect()
    assert [r["line_no"] for r in back] == list(range(1, len(report) + 1))
    assert [(r["researcher"], r["measurement_count"]) for r in back] == [tuple(r) for r in report]


def test_tsv_report_refuses_existing_folder(spark):
    folder = os.path.join(data_root(), "sf0.001")
    target = tempfile.mkdtemp(prefix="sheaf-exists-")
    with pytest.raises(Exception):
        cytometry.researcher_report_tsv(spark, t.experiments(spark, folder), t.measurements(spark, folder), target)


def test_tsv_report_keeps_empty_names(spark):
    # Made-up researcher lists for the test, with an empty token.
    exp = spark.createDataFrame([("s1", *[""] * 6, "Ada;"), ("s2", *[""] * 6, "Bo")],
                                "sample_id string, c02 string, c03 string, c04 string, c05 string, c06 string, c07 string, researchers string")
    mea = spark.createDataFrame(
        [("s1", 5, 5, *[0.0] * 14), ("s2", 5, 5, *[0.0] * 14), ("s2", 6, 6, *[0.0] * 14)], MEASUREMENTS
    )
    path = os.path.join(tempfile.mkdtemp(prefix="sheaf-tsv-"), "report")
    back = cytometry.researcher_report_tsv(spark, exp, mea, path).orderBy("line_no").collect()
    assert [(r["line_no"], r["researcher"], r["measurement_count"]) for r in back] == [(1, "Bo", 2), (2, "", 1), (3, "Ada", 1)]
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.read() == "Bo\t2\n\t1\nAda\t1\n"


def test_nested_lists_round_trip(spark):
    folder = os.path.join(data_root(), "sf0.01")
    nested = jobs.top_movies_nested_lists(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="sheaf-json-"), "lists")
    write_records(nested, path)
    back = spark.read.schema(nested.schema).json(path)
    flat = back.selectExpr("genre", "posexplode(top_movies) AS (pos, m)").selectExpr(
        "genre", "CAST(pos + 1 AS INT) AS rank", "m.movie_id", "m.title", "m.rating_count"
    )
    top = jobs.top_movies_per_genre(spark, folder)
    assert_rows_equal([tuple(r) for r in flat.collect()], [tuple(r) for r in top.collect()])
    assert all(0 < len(r["top_movies"]) <= movies.TOP_N for r in back.collect())


def test_empty_report_round_trip(spark):
    from sheaf.sources.reports import read_tsv_report, write_tsv_report
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], "researcher string, measurement_count bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="sheaf-empty-"), "r")
    write_tsv_report(empty, path, [F.col("measurement_count").desc()])
    back = read_tsv_report(spark, path, [("researcher", "string"), ("measurement_count", "bigint")])
    assert back.count() == 0 and back.columns == ["line_no", "researcher", "measurement_count"]
