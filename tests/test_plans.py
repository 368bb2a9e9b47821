"""Plan checks and partitioning independence: the jobs stay JVM-side and do not depend on layout."""

from __future__ import annotations

import os

from sheaf import jobs
from sheaf.sources.lines import lines_from_files, without_headers
from tests.conftest import assert_rows_equal, data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_limits_each_group_before_the_shuffle(spark):
    df = jobs.top_movies_per_genre(spark, os.path.join(data_root(), "sf0.01"))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_gate_reaches_the_scan(spark):
    df = jobs.measurements_per_sample(spark, os.path.join(data_root(), "sf0.01"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(fsc_a), GreaterThanOrEqual(fsc_a,1), LessThanOrEqual(fsc_a,150000)" in plan
    assert "ReadSchema: struct<sample_id:string,fsc_a:bigint,ssc_a:bigint>" in plan


def test_relational_jobs_run_no_python(spark):
    folder = os.path.join(data_root(), "sf0.01")
    for name in ("avg_rating_per_genre", "measurements_per_researcher", "ratings_by_genre", "load_measurement_lines"):
        df = getattr(jobs, name)(spark, folder)
        df.collect()
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_results_do_not_depend_on_partitioning(spark):
    folder = os.path.join(data_root(), "odd")
    names = ("avg_rating_per_genre", "top_movies_per_genre", "measurements_per_researcher", "lowest_fraction_per_group")
    results = {}
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536" if parts == "13" else "134217728")
        try:
            results[parts] = {n: [tuple(r) for r in getattr(jobs, n)(spark, folder).collect()] for n in names}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for n in names:
        assert_rows_equal(results["1"][n], results["13"][n])


def test_trim_does_not_read_its_input_again(spark):
    """Once the cuts are known, rows are compared with them in one pass whose result is stored."""
    plan = jobs.cluster_inliers(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "FileScan" not in plan


def test_delivered_text_is_read_once(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("x,y\n1,2\n")
    lines = lines_from_files(spark, f"{tmp_path}/*.csv")
    (tmp_path / "a.csv").unlink()
    (tmp_path / "b.csv").unlink()
    assert [tuple(r) for r in without_headers(lines).orderBy("file_name").collect()] == [("a.csv", 2, "1,2"), ("b.csv", 2, "1,2")]
