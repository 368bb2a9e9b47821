"""Relational jobs against DuckDB's answers to the SQL kept beside them."""

from __future__ import annotations

import os

import pytest

from sheaf import jobs
from sheaf.plans import cytometry, movies
from tests.conftest import assert_matches_sql, data_root

CASES = {
    "movie_genres": movies.MOVIE_GENRES_SQL,
    "avg_rating_per_genre": movies.AVG_RATING_PER_GENRE_SQL,
    "rating_totals_per_title_genre": movies.RATING_TOTALS_PER_TITLE_GENRE_SQL,
    "top_movies_per_genre": movies.TOP_MOVIES_PER_GENRE_SQL,
    "rating_count_per_movie": movies.RATING_COUNT_PER_MOVIE_SQL,
    "rating_stats_per_movie": movies.RATING_STATS_PER_MOVIE_SQL,
    "genre_movie_counts": movies.GENRE_MOVIE_COUNTS_SQL,
    "ratings_by_genre": movies.RATINGS_BY_GENRE_SQL,
    "genre_catalog": movies.GENRE_CATALOG_SQL,
    "title_collisions": movies.TITLE_COLLISIONS_SQL,
    "orphan_ratings": movies.ORPHAN_RATINGS_SQL,
    "movies_without_ratings": movies.MOVIES_WITHOUT_RATINGS_SQL,
    "valid_measurements": cytometry.VALID_MEASUREMENTS_SQL,
    "gate_rejects_per_sample": cytometry.GATE_REJECTS_PER_SAMPLE_SQL,
    "measurements_per_sample": cytometry.MEASUREMENTS_PER_SAMPLE_SQL,
    "sample_researchers": cytometry.SAMPLE_RESEARCHERS_SQL,
    "researcher_sample_totals": cytometry.RESEARCHER_SAMPLE_TOTALS_SQL,
    "measurements_per_researcher": cytometry.MEASUREMENTS_PER_RESEARCHER_SQL,
    "researcher_catalog": cytometry.RESEARCHER_CATALOG_SQL,
    "samples_without_experiment": cytometry.SAMPLES_WITHOUT_EXPERIMENT_SQL,
    "researchers_without_measurements": cytometry.RESEARCHERS_WITHOUT_MEASUREMENTS_SQL,
    "nonfinite_marker_rows": cytometry.NONFINITE_MARKER_ROWS_SQL,
    "ratings_per_user": movies.RATINGS_PER_USER_SQL,
    "rating_histogram_per_genre": movies.RATING_HISTOGRAM_PER_GENRE_SQL,
    "monthly_ratings": movies.MONTHLY_RATINGS_SQL,
    "duplicate_measurement_rows": cytometry.DUPLICATE_MEASUREMENT_ROWS_SQL,
    "sample_marker_summary": cytometry.SAMPLE_MARKER_SUMMARY_SQL,
}

ORDERED = {"measurements_per_researcher"}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    df = getattr(jobs, name)(spark, folder)
    assert_matches_sql(df, folder, CASES[name], ordered=name in ORDERED, rel=1e-9)


def test_monthly_ratings_ignore_session_time_zone(spark):
    folder = os.path.join(data_root(), "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(jobs.monthly_ratings(spark, folder), folder, movies.MONTHLY_RATINGS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
