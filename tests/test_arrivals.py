"""Overdue ratings from two streams against SQL, also when stopped, restarted and fed out of step."""

from __future__ import annotations

from sheaf import jobs
from sheaf.schemas import TABLE_SCHEMAS
from sheaf.streaming import arrivals
from sheaf.streaming.sources import parquet_stream
from tests.conftest import assert_matches_sql

OVERDUE_SQL = """
WITH g AS (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings WHERE rated_at IS NOT NULL),
a AS (SELECT user_id, movie_id, rated_at, min(arrived_at) AS first_arrived_at FROM rating_arrivals GROUP BY ALL)
SELECT * FROM g LEFT JOIN a USING (user_id, movie_id, rated_at)
WHERE (first_arrived_at IS NULL OR first_arrived_at > rated_at + INTERVAL 24 HOURS)
  AND rated_at + INTERVAL 24 HOURS < (SELECT max(arrived_at) FROM rating_arrivals)
"""


def test_overdue_ratings_match_sql(spark, root):
    assert_matches_sql(jobs.streaming_overdue_ratings(spark, f"{root}/odd"), f"{root}/odd", OVERDUE_SQL)


def test_streams_out_of_step_with_restarts(spark, root, tmp_path):
    folder = f"{root}/sf0.001"
    parts = {n: spark.read.parquet(f"{folder}/{n}.parquet").randomSplit([0.5, 0.5], seed=2) for n in ("ratings", "rating_arrivals")}
    for name in parts:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
    # All ratings come first, their arrivals in two runs after that.
    for name, part in [("ratings", 0), ("ratings", 1), ("rating_arrivals", 1), ("rating_arrivals", 0)]:
        parts[name][part].coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = {n: parquet_stream(spark, f"{tmp_path}/{n}", TABLE_SCHEMAS[n], max_files_per_trigger=1) for n in parts}
        arrivals.keep_arrivals(streams["ratings"], streams["rating_arrivals"], f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert_matches_sql(arrivals.overdue_ratings(spark, f"{tmp_path}/table"), folder, OVERDUE_SQL)
