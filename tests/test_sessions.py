"""Rating sessions in batch and stream against SQL and a stopped and restarted stream."""

from __future__ import annotations

import pytest

from sheaf import jobs
from sheaf.streaming import sessions
from sheaf.streaming.sources import parquet_stream
from sheaf.schemas import TABLE_SCHEMAS
from tests.conftest import assert_matches_sql, assert_rows_equal

SESSIONS_SQL = """
WITH r AS (SELECT *, rated_at - lag(rated_at) OVER w AS pause FROM ratings WHERE rated_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, count(*) FILTER (pause > INTERVAL 24 HOURS) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM r)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count
FROM s GROUP BY user_id, session
"""


@pytest.mark.parametrize("job", [jobs.rating_sessions, jobs.streaming_rating_sessions])
def test_sessions_match_sql(spark, root, job):
    assert_matches_sql(job(spark, f"{root}/odd"), f"{root}/odd", SESSIONS_SQL)


def test_late_rows_join_sessions_after_a_restart(spark, root, tmp_path):
    ratings = spark.read.parquet(f"{root}/sf0.001/ratings.parquet")
    whole = sessions.sessions(sessions.by_period(ratings)).collect()
    parts = ratings.randomSplit([0.3, 0.3, 0.4], seed=1)  # rows in no order of time
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(f"{tmp_path}/in")
        stream = parquet_stream(spark, f"{tmp_path}/in", TABLE_SCHEMAS["ratings"], max_files_per_trigger=1)
        sessions.keep_sessions(stream, f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert_rows_equal(sessions.current_sessions(spark, f"{tmp_path}/table").collect(), whole)


def test_a_pause_of_exactly_a_day_is_none(spark):
    times = ["2024-01-01 10:00:00", "2024-01-02 10:00:00", "2024-01-03 10:00:01", None]
    rows = spark.createDataFrame([(1, k, t) for k, t in enumerate(times)], "user_id long, movie_id long, t string")
    got = sessions.sessions(sessions.by_period(rows.selectExpr("user_id", "movie_id", "cast(t as timestamp) rated_at"))).collect()
    assert sorted(r["rating_count"] for r in got) == [1, 2]
