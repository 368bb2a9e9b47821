"""Laws that tie the jobs together, checked on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from sheaf.plans import clustering as cl
from sheaf.plans import cytometry, movies
from sheaf.sources import tables as t
from tests.conftest import assert_rows_equal, data_root


@pytest.fixture(scope="module")
def odd(spark):
    folder = os.path.join(data_root(), "odd")
    return t.movies(spark, folder), t.ratings(spark, folder), t.experiments(spark, folder), t.measurements(spark, folder)


def test_credit_table_sums_to_report(spark, odd):
    _, _, exps, meas = odd
    totals = cytometry.researcher_sample_totals(exps, meas).groupBy("researcher").agg(
        F.sum("credited_count").alias("measurement_count")
    )
    assert_rows_equal([tuple(r) for r in totals.collect()],
                      [tuple(r) for r in cytometry.measurements_per_researcher(exps, meas).collect()])
    silent = {r["researcher"] for r in cytometry.researchers_without_measurements(exps, meas).collect()}
    credited = {r["researcher"] for r in cytometry.measurements_per_researcher(exps, meas).collect()}
    every = {r["researcher"] for r in cytometry.sample_researchers(exps).collect()}
    assert not silent & credited and silent | credited == every


def test_title_genre_totals_roll_up_to_genres(spark, odd):
    mv, rt, _, _ = odd
    by_pair = movies.rating_totals_per_title_genre(mv, rt).groupBy("genre").agg(
        F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count")
    )
    by_genre = movies.avg_rating_per_genre(mv, rt).select("genre", "rating_sum", "rating_count")
    assert_rows_equal([tuple(r) for r in by_pair.collect()], [tuple(r) for r in by_genre.collect()])


def test_nonfinite_rows_reconcile_with_points(spark, odd):
    _, _, _, meas = odd
    valid = cytometry.measurements_per_sample(meas).agg(F.sum("measurement_count")).first()[0]
    skipped = cytometry.nonfinite_marker_rows(meas).agg(F.sum("skipped_rows")).first()[0] or 0
    assert valid - skipped == cl.clustering_points(meas).count()
    gate = cytometry.gate_rejects_per_sample(meas).collect()
    assert all(r["total_rows"] == r["valid_rows"] + r["null_channel_rows"] + r["low_rows"] + r["high_rows"] for r in gate)
    assert sum(r["total_rows"] for r in gate) == meas.count()


def test_cluster_frequencies_and_trim_laws(spark, odd):
    _, _, exps, meas = odd
    fit = cl.fit_points(cl.clustering_points(meas))
    labels = cl.cell_cluster_labels(meas, fit.centroids)
    freq = cl.cluster_frequencies_per_sample(meas).groupBy("sample_id").agg(F.sum("fraction").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-12) for r in freq)
    per_res = {(r["researcher"], r["cluster_id"]): r["measurement_count"]
               for r in cl.cluster_frequencies_per_researcher(exps, meas).collect()}
    counts = labels.groupBy("sample_id", "cluster_id").count().collect()
    tokens = [tuple(r) for r in cytometry.sample_researchers(exps).collect()]
    brute = {}
    for s, researcher in tokens:
        for c in counts:
            if c["sample_id"] == s:
                key = (researcher, c["cluster_id"])
                brute[key] = brute.get(key, 0) + c["count"]
    assert per_res == brute
    inl, outl = cl.cluster_inliers(meas), cl.cluster_outliers(meas)
    sizes = {r["cluster_id"]: r["count"] for r in labels.groupBy("cluster_id").count().collect()}
    got_in = {r["cluster_id"]: r["count"] for r in inl.groupBy("cluster_id").count().collect()}
    got_out = {r["cluster_id"]: r["count"] for r in outl.groupBy("cluster_id").count().collect()}
    for c, n in sizes.items():
        assert got_in.get(c, 0) == math.floor(n * 0.9)
        assert got_in.get(c, 0) + got_out.get(c, 0) == n
    cols = [*cl.MARKERS, "cluster_id", "sq_distance"]
    assert_rows_equal([tuple(r) for r in inl.unionByName(outl).collect()], [tuple(r) for r in labels.select(*cols).collect()])
    share = cl.outlier_share_per_sample(meas).agg(F.sum("dropped_count")).first()[0]
    assert share == outl.count()
    worst_in = {r["cluster_id"]: r["m"] for r in inl.groupBy("cluster_id").agg(F.max("sq_distance").alias("m")).collect()}
    best_out = {r["cluster_id"]: r["m"] for r in outl.groupBy("cluster_id").agg(F.min("sq_distance").alias("m")).collect()}
    assert all(worst_in[c] <= best_out[c] for c in best_out if c in worst_in)
