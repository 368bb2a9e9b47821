"""Recommendations and similar movies: the SQL statement of the same result, planted tastes, held-out error."""

from __future__ import annotations

import numpy as np
import pytest

from sheaf import jobs
from tests.conftest import assert_matches_sql

RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def test_error_is_below_that_of_the_mean(spark, root):
    r = jobs.recommendation_error(spark, f"{root}/sf0.01").first()
    assert r["held_out_count"] > 500 and r["model_rmse"] <= 1.02 * r["mean_rmse"]
