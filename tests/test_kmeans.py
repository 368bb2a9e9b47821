"""k-means: small hand-made cases, laws, and a NumPy brute force on the stored tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from sheaf.operators import kmeans as km
from sheaf.plans import clustering as cl
from sheaf.sources import tables as t
from tests import brute
from tests.conftest import data_root

FEATURES = ("ly6c", "cd11b", "sca1")


def _points(spark, xs, partitions=3):
    return spark.createDataFrame([(float(x), 0.0, 0.0) for x in xs], "ly6c double, cd11b double, sca1 double").repartition(partitions)


def _fit1d(spark, xs, init, rounds):
    f = km.fit(_points(spark, xs), FEATURES, km.as_centroids([(c, 0.0, 0.0) for c in init]), rounds)
    return [(f.counts[i], f.centroids[i][0]) for i in sorted(f.centroids)]


def test_two_clusters_converge(spark):
    xs = list(range(9)) + [24] + list(range(100, 109)) + [134]
    assert _fit1d(spark, xs, [0, 100], 10) == [(10, 6.0), (10, 107.0)]


def test_tie_goes_to_highest_id(spark):
    assert _fit1d(spark, [1], [0, 2], 1) == [(0, 0.0), (1, 1.0)]


def test_empty_cluster_keeps_centroid(spark):
    assert _fit1d(spark, [0, 2], [1, 50], 10) == [(2, 1.0), (0, 50.0)]


def test_counts_precede_update(spark):
    assert _fit1d(spark, [0, 2, 3, 10], [0, 3], 1) == [(1, 0.0), (3, 5.0)]


def test_single_centroid(spark):
    assert _fit1d(spark, [1, 2, 3, 6], [0], 2) == [(4, 3.0)]


@pytest.mark.parametrize("inline", [False, True])
def test_nearest_forms_agree(spark, inline):
    rng = np.random.default_rng(3)
    x = rng.random((500, 3))
    # Points sitting exactly between two centroids, so the tie rule is exercised.
    x[:50] = [0.5, 0.5, 0.5]
    c = km.as_centroids([(0.25, 0.5, 0.5), (0.75, 0.5, 0.5), (0.1, 0.9, 0.2)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "ly6c double, cd11b double, sca1 double")
    n = km.nearest(FEATURES, c, inline=inline)
    got = df.select(n["cluster_id"], n["sq_distance"]).collect()
    lab, d = brute.nearest(x, np.array([c[i] for i in sorted(c)]))
    assert [r[0] for r in got] == list(lab + 1)
    assert [r[1] for r in got] == list(d)
    assert got[0][0] == 2


def test_a_task_sums_its_points_up_for_all_models_at_once():
    models = [km.as_centroids([(0.0,)]), km.as_centroids([(0.0,), (2.0,), (50.0,)])]
    batches = [pa.RecordBatch.from_pydict({"x": x}) for x in ([1.0, -1.0], [], [3.0])]
    (one, three) = km._batch_sums(["x"], models)(iter(batches))
    assert one.to_pylist() == [{"model": 0, "cluster_id": 1, "n": 3.0, "cost": 11.0, "x": 3.0}]
    # 1 lies between the first two centroids and goes to the higher id.
    assert [tuple(r.values()) for r in three.to_pylist()] == [(1, 1, 1.0, 1.0, -1.0), (1, 2, 2.0, 2.0, 4.0), (1, 3, 0.0, 0.0, 0.0)]


def test_large_fits_keep_empty_clusters_and_ties(spark, monkeypatch):
    monkeypatch.setattr(km, "INLINE_MIN_POINTS", 0)
    assert _fit1d(spark, [0, 2], [1, 50], 10) == [(2, 1.0), (0, 50.0)]
    assert _fit1d(spark, [1], [0, 2], 1) == [(0, 0.0), (1, 1.0)]


@pytest.fixture(scope="module")
def sf001(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return folder, t.measurements(spark, folder), brute.load_points(folder)


def test_kmeans_matches_brute_force(spark, sf001):
    folder, m, x = sf001
    ref = brute.lloyd(x, cl.INITIAL_CENTROIDS, 10)
    hist = cl.kmeans_history(spark, m).orderBy("iteration", "cluster_id").collect()
    assert len(hist) == 50
    for r in hist:
        counts, cents, _ = ref[r["iteration"] - 1]
        j = r["cluster_id"] - 1
        assert r["measurement_count"] == counts[j]
        np.testing.assert_allclose([r["ly6c"], r["cd11b"], r["sca1"]], cents[j], rtol=1e-9)
    final = cl.kmeans_clusters(spark, m).orderBy("cluster_id").collect()
    assert [tuple(r) for r in final] == [tuple(r)[1:] for r in hist[-5:]]
    assert sum(r["measurement_count"] for r in final) == x.shape[0]


def test_cost_history_never_rises(spark, sf001):
    folder, m, x = sf001
    costs = [r["cost"] for r in cl.kmeans_cost_history(spark, m).orderBy("iteration").collect()]
    ref = [c for _, _, c in brute.lloyd(x, cl.INITIAL_CENTROIDS, 10)]
    np.testing.assert_allclose(costs, ref, rtol=1e-9)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_centroid_update_is_first_round(spark, sf001):
    folder, m, x = sf001
    one = cl.centroid_update(spark, m).orderBy("cluster_id").collect()
    counts, cents, _ = brute.lloyd(x, cl.INITIAL_CENTROIDS, 1)[0]
    assert [r["measurement_count"] for r in one] == list(counts)
    np.testing.assert_allclose([[r["ly6c"], r["cd11b"], r["sca1"]] for r in one], cents, rtol=1e-9)


def test_k_sweep(spark, sf001):
    folder, m, x = sf001
    rows = {r["k"]: r for r in cl.kmeans_k_sweep(spark, m).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    for k in rows:
        ref = brute.lloyd(x, cl.INITIAL_CENTROIDS[:k], 10)
        _, d = brute.nearest(x, ref[-1][1])
        assert rows[k]["cost"] == pytest.approx(d.sum(), rel=1e-9)
        assert rows[k]["empty_clusters"] == int((ref[-1][0] == 0).sum())


def test_warm_start_equals_twenty_rounds(spark, sf001):
    folder, m, x = sf001
    got = cl.kmeans_warm_start_refit(spark, m).orderBy("cluster_id").collect()
    counts, cents, _ = brute.lloyd(x, cl.INITIAL_CENTROIDS, 20)[-1]
    assert [r["measurement_count"] for r in got] == list(counts)
    np.testing.assert_allclose([[r["ly6c"], r["cd11b"], r["sca1"]] for r in got], cents, rtol=1e-9)


def test_seeded_random_init_is_reproducible(spark, sf001):
    folder, m, x = sf001
    a = cl.kmeans_seeded_random_init(spark, m, seed=7).collect()
    b = cl.kmeans_seeded_random_init(spark, m, seed=7).collect()
    assert a == b
    init = cl.seeded_random_centroids(5, 3, 7)
    assert all(0.0 <= v < 1.0 for c in init.values() for v in c)
    assert sum(r["measurement_count"] for r in a) == x.shape[0]


def test_literal_and_array_forms_fit_alike(spark, sf001, monkeypatch):
    folder, m, x = sf001
    pts = cl.clustering_points(m).select(*FEATURES)
    inits = [cl.initial_centroids(k) for k in (2, 5)]
    array_fits = km.fit_many(pts, FEATURES, inits, 4)
    monkeypatch.setattr(km, "INLINE_MIN_POINTS", 0)
    literal_fits = km.fit_many(pts, FEATURES, inits, 4)
    for a, b in zip(array_fits, literal_fits):
        assert [r.counts for r in a.rounds] == [r.counts for r in b.rounds]
        for ra, rb in zip(a.rounds, b.rounds):
            for i in ra.centroids:
                np.testing.assert_allclose(ra.centroids[i], rb.centroids[i], rtol=1e-12)
