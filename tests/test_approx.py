"""Approximate operators checked against their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from sheaf import jobs
from sheaf.plans import clustering as cl
from sheaf.plans import movies
from sheaf.sources import tables as t
from tests import brute
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_movies_within_error(spark, scale):
    folder = os.path.join(data_root(), scale)
    approx = jobs.approx_top_movies_per_genre(spark, folder).collect()
    gmc = jobs.genre_movie_counts(spark, folder).collect()
    true, total = {}, {}
    for r in gmc:
        true.setdefault(r["genre"], {})[r["movie_id"]] = r["rating_count"]
        total[r["genre"]] = total.get(r["genre"], 0) + r["rating_count"]
    by_genre = {}
    for r in approx:
        by_genre.setdefault(r["genre"], []).append(r)
    assert set(by_genre) == set(true)
    for g, rows in by_genre.items():
        rows.sort(key=lambda r: r["rank"])
        e = movies.APPROX_ERROR * total[g]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(5, len(true[g]))
        counts = [r["rating_count"] for r in rows]
        assert counts == sorted(counts, reverse=True)
        fifth = sorted(true[g].values(), reverse=True)[min(5, len(true[g])) - 1]
        returned = {r["movie_id"] for r in rows}
        for r in rows:
            assert abs(r["rating_count"] - true[g][r["movie_id"]]) <= e
            assert true[g][r["movie_id"]] >= fifth - 2 * e
        for m, c in true[g].items():
            if c > fifth + 2 * e:
                assert m in returned
        if len(true[g]) <= 5:
            assert {r["movie_id"]: r["rating_count"] for r in rows} == true[g]


def test_approx_cutoff_rank_error(spark):
    folder = os.path.join(data_root(), "sf0.01")
    m = t.measurements(spark, folder)
    x = brute.load_points(folder)
    import numpy as np

    fit = brute.lloyd(x, cl.INITIAL_CENTROIDS, 10)[-1][1]
    lab, d = brute.nearest(x, fit)
    own = {}
    for r in cl.cell_cluster_labels(m).select("cluster_id", "sq_distance").collect():
        own.setdefault(r["cluster_id"], set()).add(r["sq_distance"])
    for r in cl.approx_distance_cutoff_per_cluster(m).collect():
        ds = np.sort(d[lab == r["cluster_id"] - 1])
        n = len(ds)
        assert r["point_count"] == n
        lo = max(1, math.floor((0.9 - 0.01) * n))
        hi = min(n, math.ceil((0.9 + 0.01) * n))
        assert ds[lo - 1] * (1 - 1e-9) <= r["cutoff_sq_distance"] <= ds[hi - 1] * (1 + 1e-9)
        assert r["cutoff_sq_distance"] in own[r["cluster_id"]]


def test_approx_trimmed_kmeans_keeps_about_ninety_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    m = t.measurements(spark, folder)
    rows = cl.approx_trimmed_kmeans(spark, m).collect()
    n = cl.clustering_points(m).count()
    kept = sum(r["measurement_count"] for r in rows)
    assert abs(kept - 0.9 * n) <= 0.01 * n + 5
