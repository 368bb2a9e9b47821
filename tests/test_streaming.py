"""Streams split into several files, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sheaf.plans import cytometry, delivery, movies
from sheaf.plans import clustering as cl
from sheaf.schemas import CSV_LINES, MEASUREMENTS, RATINGS
from sheaf.sources import tables as t
from sheaf.streaming import incremental, ingest, rollups
from sheaf.streaming import kmeans as skm
from sheaf.streaming.sources import parquet_stream
from tests.conftest import assert_rows_equal, data_root


def _split(df, parts: int, first: str | None = None):
    """Split a table into ``parts`` slices by a hash of each row (a made-up arrival order).

    Rows with ``first`` true all land in the first slice.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    if first is not None:
        bucket = F.when(F.expr(first), F.lit(0)).otherwise(bucket)
    tagged = df.withColumn("_slice", bucket)
    return [tagged.where(F.col("_slice") == i).drop("_slice") for i in range(parts)]


def _land(slices, folder: str, start: int) -> None:
    for i, s in enumerate(slices):
        s.coalesce(1).write.parquet(os.path.join(folder, f"part{start + i:03d}"))


@pytest.fixture(scope="module")
def sf(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return folder


def _stream_dir(spark, schema, folder):
    return parquet_stream(spark, folder, schema, glob="*.parquet", max_files_per_trigger=1)


def test_genre_totals_survive_restart(spark, sf):
    ratings, movie_table = t.ratings(spark, sf), t.movies(spark, sf)
    src, root = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    slices = _split(ratings, 4)
    _land(slices[:2], src, 0)
    rollups.keep_genre_rating_totals(_stream_dir(spark, RATINGS, f"{src}/*"), movie_table, f"{root}/t", f"{root}/c")
    _land(slices[2:], src, 2)
    rollups.keep_genre_rating_totals(_stream_dir(spark, RATINGS, f"{src}/*"), movie_table, f"{root}/t", f"{root}/c")
    got = rollups.genre_rating_totals(spark, f"{root}/t")
    exp = movies.avg_rating_per_genre(movie_table, ratings)
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in exp.collect()])


def test_top_movies_and_researchers_survive_restart(spark, sf):
    ratings, movie_table = t.ratings(spark, sf), t.movies(spark, sf)
    meas, exps = t.measurements(spark, sf), t.experiments(spark, sf)
    rsrc, msrc, root = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    rs = _split(ratings, 3)
    ms = _split(meas, 3)
    for n in (1, 3):
        _land(rs[:n] if n == 1 else rs[1:], rsrc, 0 if n == 1 else 1)
        _land(ms[:n] if n == 1 else ms[1:], msrc, 0 if n == 1 else 1)
        rollups.keep_top_movies_per_genre(_stream_dir(spark, RATINGS, f"{rsrc}/*"), movie_table, f"{root}/top", f"{root}/ctop")
        rollups.keep_measurements_per_researcher(_stream_dir(spark, MEASUREMENTS, f"{msrc}/*"), exps, f"{root}/res", f"{root}/cres")
        rollups.keep_measurements_per_sample(_stream_dir(spark, MEASUREMENTS, f"{msrc}/*"), f"{root}/smp", f"{root}/csmp")
    assert_rows_equal(
        [tuple(r) for r in rollups.top_movies_per_genre(spark, f"{root}/top").collect()],
        [tuple(r) for r in movies.top_movies_per_genre(movie_table, ratings).collect()],
    )
    assert_rows_equal(
        [tuple(r) for r in rollups.measurements_per_researcher(spark, f"{root}/res").collect()],
        [tuple(r) for r in cytometry.measurements_per_researcher(exps, meas).collect()],
    )
    assert_rows_equal(
        [tuple(r) for r in rollups.measurements_per_sample(spark, f"{root}/smp").collect()],
        [tuple(r) for r in cytometry.measurements_per_sample(meas).collect()],
    )


def test_line_ingest_lands_each_line_once(spark, sf):
    lines = t.csv_lines(spark, sf)
    header = delivery.measurement_header(lines)
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    slices = _split(lines, 3)
    _land(slices[:1], src, 0)
    ingest.ingest_measurement_lines(_stream_dir(spark, CSV_LINES, f"{src}/*"), header, f"{root}/typed", f"{root}/q", f"{root}/c")
    _land(slices[1:], src, 1)
    ingest.ingest_measurement_lines(_stream_dir(spark, CSV_LINES, f"{src}/*"), header, f"{root}/typed", f"{root}/q", f"{root}/c")
    assert_rows_equal(
        [tuple(r) for r in ingest.typed_rows(spark, f"{root}/typed").collect()],
        [tuple(r) for r in delivery.load_measurement_lines(lines).collect()],
    )
    assert_rows_equal(
        [tuple(r) for r in ingest.quarantined_lines(spark, f"{root}/q").collect()],
        [tuple(r) for r in delivery.quarantine_measurement_lines(lines).collect()],
    )


def test_cluster_counts_and_streaming_kmeans(spark, sf):
    meas = t.measurements(spark, sf)
    model = cl.fit_points(cl.clustering_points(meas))
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(_split(meas, 2), src, 0)
    rollups.keep_cluster_counts(_stream_dir(spark, MEASUREMENTS, f"{src}/*"), model.centroids, f"{root}/cc", f"{root}/c1")
    got = {r["cluster_id"]: r["measurement_count"] for r in rollups.cluster_counts(spark, f"{root}/cc", model.centroids).collect()}
    lab = cl.cell_cluster_labels(meas, model.centroids).groupBy("cluster_id").count().collect()
    assert got == {r["cluster_id"]: r["count"] for r in lab}
    # With decay 1 the streamed model after one pass is the mean of each batch's assignment.
    pts = cl.clustering_points(_stream_dir(spark, MEASUREMENTS, f"{src}/*"))
    skm.keep_streaming_kmeans(pts, cl.MARKERS, cl.initial_centroids(), f"{root}/km", f"{root}/c2")
    rows = skm.current_model(spark, f"{root}/km", cl.MARKERS).collect()
    assert sum(r["weight"] for r in rows) == cl.clustering_points(meas).count()


def test_incremental_merges_are_idempotent(spark, sf):
    ratings, movie_table = t.ratings(spark, sf), t.movies(spark, sf)
    table = incremental.genre_totals_table(spark, tempfile.mkdtemp() + "/g")
    parts = _split(ratings, 3)
    assert [incremental.merge_ratings_batch(table, f"b{i}", p, movie_table) for i, p in enumerate(parts)] == [True] * 3
    assert incremental.merge_ratings_batch(table, "b1", parts[1], movie_table) is False
    assert_rows_equal(
        [tuple(r) for r in incremental.genre_totals(table).collect()],
        [tuple(r) for r in movies.avg_rating_per_genre(movie_table, ratings).collect()],
    )
    lines = t.csv_lines(spark, os.path.join(data_root(), "sf0.1"))
    header = delivery.measurement_header(lines)
    root = tempfile.mkdtemp()
    counts = incremental.sample_counts_table(spark, f"{root}/s")
    files = sorted(r[0] for r in lines.where(F.col("file_name").startswith("measurements_")).select("file_name").distinct().collect())
    first = lines.where(F.col("file_name") == files[1])
    assert [incremental.merge_measurement_files(counts, x, header, f"{root}/q") for x in (first, first, lines, lines)] == [True, False, True, False]
    loaded = delivery.load_measurement_lines(lines)
    exp = loaded.where(F.col("fsc_a").between(1, 150000) & F.col("ssc_a").between(1, 150000)).groupBy("sample_id").count()
    assert_rows_equal([tuple(r) for r in counts.totals().collect()], [tuple(r) for r in exp.collect()])
    assert incremental.quarantined(spark, f"{root}/q").count() == delivery.quarantine_measurement_lines(lines).count()


def test_daily_genre_ratings_match_batch_on_closed_days(spark, sf):
    ratings, movie_table = t.ratings(spark, sf), t.movies(spark, sf)
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    # One file, so no row can be late relative to an earlier batch.
    _land([ratings], src, 0)
    rollups.keep_daily_genre_ratings(_stream_dir(spark, RATINGS, f"{src}/*"), movie_table, f"{root}/t", f"{root}/c", "7 days")
    got = rollups.daily_genre_ratings(spark, f"{root}/t")
    latest = ratings.agg(F.max("rated_at")).first()[0]
    rbg = movies.ratings_by_genre(movie_table, ratings).where(F.col("rated_at").isNotNull())
    exp = (
        rbg.groupBy(F.date_format(F.window("rated_at", "1 day")["start"], "yyyy-MM-dd").alias("day"), "genre")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count"))
    )
    closed = F.to_timestamp("day") + F.expr("INTERVAL 1 DAY") <= F.lit(latest) - F.expr("INTERVAL 7 DAYS")
    exp_closed = exp.where(closed)
    assert exp_closed.count() > 0
    assert_rows_equal([tuple(r) for r in got.where(closed).collect()], [tuple(r) for r in exp_closed.collect()])


def test_line_ingest_finds_its_header_when_started_early(spark, sf):
    lines = t.csv_lines(spark, sf).where(F.col("file_name").startswith("measurements_"))
    src, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    # The stream starts with no header given; the lowest file lands first, as deliveries do.
    slices = _split(lines, 3, first="line_no = 1")
    _land(slices[:1], src, 0)
    ingest.ingest_measurement_lines(_stream_dir(spark, CSV_LINES, f"{src}/*"), None, f"{root}/typed", f"{root}/q", f"{root}/c")
    _land(slices[1:], src, 1)
    ingest.ingest_measurement_lines(_stream_dir(spark, CSV_LINES, f"{src}/*"), None, f"{root}/typed", f"{root}/q", f"{root}/c")
    assert_rows_equal(
        [tuple(r) for r in ingest.typed_rows(spark, f"{root}/typed").collect()],
        [tuple(r) for r in delivery.load_measurement_lines(lines).collect()],
    )


def test_ingest_keeps_its_first_header(spark, tmp_path):
    """Made-up lines: a file landing later, with a lower name, brings another header."""
    columns = "file_name string, line_no long, line string"
    fields = ",".join(["s1", "5", "6", *["0.5"] * 14])
    for name, header in [("measurements_b.csv", "first"), ("measurements_a.csv", "second")]:
        spark.createDataFrame([(name, 1, "first"), (name, 2, fields)], columns).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        lines = spark.readStream.schema(columns).parquet(f"{tmp_path}/in")
        ingest.ingest_measurement_lines(lines, header, f"{tmp_path}/typed", f"{tmp_path}/bad", f"{tmp_path}/checkpoint")
    assert ingest.typed_rows(spark, f"{tmp_path}/typed").count() == 2
    assert ingest.quarantined_lines(spark, f"{tmp_path}/bad").count() == 0
