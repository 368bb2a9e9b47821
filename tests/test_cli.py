"""Command-line jobs end to end: real delivered files in, report folders out."""

from __future__ import annotations

import os
import tempfile

import pytest

from sheaf import jobs
from sheaf.plans import cli, delivery
from sheaf.sources.reports import read_tsv_report
from tests.conftest import assert_rows_equal, data_root
from tests.test_files import _write_delivery


@pytest.fixture(scope="module")
def delivered():
    folder = os.path.join(data_root(), "sf0.01")
    return folder, _write_delivery(folder)


def test_researcher_report_from_files_cli(spark, delivered):
    folder, files = delivered
    out = os.path.join(tempfile.mkdtemp(), "report")
    cli.run(["researcher-report", "--files", f"{files}/measurements_*.csv", f"{files}/experiments.csv", "--output", out], spark)
    back = read_tsv_report(spark, out, [("researcher", "string"), ("measurement_count", "bigint")]).orderBy("line_no")
    exp = jobs.researcher_report_from_files(spark, folder).collect()
    bad = spark.read.parquet(f"{out}-quarantine").collect()
    assert sorted(map(tuple, bad)) == sorted(map(tuple, jobs.quarantine_measurement_lines(spark, folder).collect()))
    assert [(r["researcher"], r["measurement_count"]) for r in back.collect()] == [tuple(r) for r in exp]
    with pytest.raises(Exception):
        cli.run(["researcher-report", "--files", f"{files}/measurements_*.csv", f"{files}/experiments.csv", "--output", out], spark)


def test_strict_cli_writes_nothing_on_bad_delivery(spark, delivered):
    _, files = delivered
    out = os.path.join(tempfile.mkdtemp(), "typed")
    with pytest.raises(delivery.MalformedInputError):
        cli.run(["load-measurements", "--strict", "--files", f"{files}/measurements_*.csv", "--output", out], spark)
    assert not os.path.exists(out)


def test_kmeans_and_genre_cli(spark, delivered):
    folder, files = delivered
    out = os.path.join(tempfile.mkdtemp(), "k")
    cli.run(["kmeans-report", "--files", f"{files}/measurements_*.csv", "--output", out], spark)
    back = read_tsv_report(
        spark, out, [("cluster_id", "int"), ("measurement_count", "bigint"), ("ly6c", "double"), ("cd11b", "double"), ("sca1", "double")]
    ).drop("line_no")
    assert_rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in jobs.kmeans_report_from_files(spark, folder).collect()])
    out2 = os.path.join(tempfile.mkdtemp(), "g")
    cli.run(["avg-rating-per-genre", "--files", f"{files}/movies.csv", f"{files}/ratings_*.csv", "--output", out2], spark)
    assert_rows_equal(
        [tuple(r) for r in spark.read.parquet(out2).collect()],
        [tuple(r) for r in jobs.avg_rating_per_genre_from_files(spark, folder).collect()],
    )


def test_trimmed_report_and_table_mode(spark, delivered):
    folder, files = delivered
    cols = [("cluster_id", "int"), ("measurement_count", "bigint"), ("ly6c", "double"), ("cd11b", "double"), ("sca1", "double")]
    out = os.path.join(tempfile.mkdtemp(), "t")
    cli.run(["trimmed-kmeans-report", "--files", f"{files}/measurements_*.csv", "--output", out], spark)
    back = read_tsv_report(spark, out, cols).drop("line_no")
    assert_rows_equal([tuple(r) for r in back.collect()],
                      [tuple(r) for r in jobs.trimmed_kmeans_report_from_files(spark, folder).collect()])
    out2 = os.path.join(tempfile.mkdtemp(), "r")
    cli.run(["researcher-report", "--tables", folder, "--output", out2], spark)
    back2 = read_tsv_report(spark, out2, [("researcher", "string"), ("measurement_count", "bigint")]).orderBy("line_no")
    assert [(r["researcher"], r["measurement_count"]) for r in back2.collect()] == [
        tuple(r) for r in jobs.measurements_per_researcher(spark, folder).collect()
    ]


def test_load_catalogues_cli(spark, delivered):
    folder, files = delivered
    out = os.path.join(tempfile.mkdtemp(), "c")
    cli.run(["load-catalogues", "--files", f"{files}/movies.csv", f"{files}/experiments.csv", "--output", out], spark)
    assert spark.read.parquet(f"{out}/movies").count() == jobs.load_movie_lines(spark, folder).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == jobs.quarantine_catalog_lines(spark, folder).count()


def test_ingest_measurements_from_landing_folder(spark):
    import shutil

    folder = os.path.join(data_root(), "sf0.1")
    files = _write_delivery(folder)
    landing = tempfile.mkdtemp(prefix="sheaf-landing-")
    out = os.path.join(tempfile.mkdtemp(), "ingest")
    names = sorted(f for f in os.listdir(files) if f.startswith("measurements_"))
    assert len(names) > 1
    # Files land one run after another; the second run picks up only what is new.
    shutil.copy(os.path.join(files, names[0]), landing)
    cli.run(["ingest-measurements", "--landing", landing, "--output", out], spark)
    for n in names[1:]:
        shutil.copy(os.path.join(files, n), landing)
    cli.run(["ingest-measurements", "--landing", landing, "--output", out], spark)
    from sheaf.streaming import ingest

    got = ingest.typed_rows(spark, f"{out}/measurements")
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in jobs.load_measurement_lines(spark, folder).collect()])
    q = ingest.quarantined_lines(spark, f"{out}/quarantine")
    assert_rows_equal([tuple(r) for r in q.collect()], [tuple(r) for r in jobs.quarantine_measurement_lines(spark, folder).collect()])
