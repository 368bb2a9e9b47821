"""Streams over tables stored as folders of part files, and results cut short by a stop."""

from sheaf import jobs
from sheaf.sources import tables
from sheaf.streaming import snapshots


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_read_every_part_file(spark, root, tmp_path):
    source = f"{root}/sf0.001"
    for name in ("measurements", "ratings", "movies"):
        tables.read_table(spark, source, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert _rows(jobs.streaming_measurements_per_sample(spark, str(tmp_path))) == _rows(jobs.measurements_per_sample(spark, source))
    got = {r["genre"]: r["rating_count"] for r in jobs.streaming_genre_rating_totals(spark, str(tmp_path)).collect()}
    assert got == {r["genre"]: r["rating_count"] for r in jobs.avg_rating_per_genre(spark, source).collect()}


def test_unfinished_attempts_are_ignored(spark, tmp_path):
    table = f"{tmp_path}/result"
    full = spark.range(1000)
    snapshots.publish(full, table, 1)
    full.limit(250).write.parquet(f"{table}/version=1/attempt=0")
    assert snapshots.read_latest(spark, table, full.schema).count() == 1000
    assert snapshots.read_appended(spark, table, full.schema).count() == 1000


def test_trim_keeps_exact_counts_of_ties_after_a_shuffle(spark):
    from pyspark.sql import functions as F

    from sheaf.operators.trim import keep_lowest_fraction

    rows = spark.range(60_000).select("id", (F.col("id") % 3).alias("g"), F.lit(1.0).alias("x")).repartition("id")
    kept = keep_lowest_fraction(rows, ["g"], ["x"], 0.9)
    assert {r["g"]: r["count"] for r in kept.groupBy("g").count().collect()} == {0: 18_000, 1: 18_000, 2: 18_000}
