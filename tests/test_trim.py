"""The exact per-group fractional trim: hand-made groups, tied copies, narrowing, and brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import kmeans as km
from sheaf.operators.trim import keep_lowest_fraction, lowest_fraction_cuts, split_lowest_fraction
from sheaf.plans import clustering as cl
from sheaf.sources import tables as t
from tests import brute
from tests.conftest import data_root


def _groups(spark, sizes, partitions=4):
    rows = [(f"g{n}", float((i * 7919) % n)) for n in sizes for i in range(n)]
    return spark.createDataFrame(rows, "g string, v double").repartition(partitions)


def test_keep_counts_round_down(spark):
    sizes = [1, 2, 9, 10, 11, 20]
    kept = keep_lowest_fraction(_groups(spark, sizes), ["g"], ["v"], 0.9)
    got = {r["g"]: r["count"] for r in kept.groupBy("g").count().collect()}
    assert {f"g{n}": got.get(f"g{n}", 0) for n in sizes} == {"g1": 0, "g2": 1, "g9": 8, "g10": 9, "g11": 9, "g20": 18}


def test_kept_values_are_the_lowest(spark):
    df = _groups(spark, [37, 100])
    split = split_lowest_fraction(df, ["g"], ["v"], 0.9).collect()
    for g in ("g37", "g100"):
        kept = [r["v"] for r in split if r["g"] == g and r["kept"]]
        dropped = [r["v"] for r in split if r["g"] == g and not r["kept"]]
        assert max(kept) <= min(dropped)


def test_identical_copies_keep_exact_count(spark):
    # Ten identical points keep nine; a large block of copies spread over partitions keeps
    # exactly floor(0.9 n) of them.
    ten = spark.createDataFrame([("a", 1.0)] * 10, "g string, v double").repartition(3)
    assert keep_lowest_fraction(ten, ["g"], ["v"], 0.9).count() == 9
    rows = [("b", 5.0)] * 3000 + [("b", float(i)) for i in range(100)] + [("b", 9.0)] * 7
    big = spark.createDataFrame(rows, "g string, v double").repartition(8)
    assert keep_lowest_fraction(big, ["g"], ["v"], 0.9).count() == math.floor(len(rows) * 0.9)


def test_narrowing_rounds_give_the_same_cut(spark):
    rng = np.random.default_rng(5)
    rows = [("h", float(v)) for v in rng.standard_normal(20000)] + [("s", float(v)) for v in rng.random(50)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    wide = lowest_fraction_cuts(df, ["g"], ["v"], 0.9).orderBy("g").collect()
    narrow = lowest_fraction_cuts(df, ["g"], ["v"], 0.9, max_band_rows=10, band=0.01).orderBy("g").collect()
    assert wide == narrow
    vals = np.sort(np.array([v for g, v in rows if g == "h"]))
    assert wide[0]["cut"]["v"] == vals[math.floor(20000 * 0.9) - 1]


def test_failed_bracket_falls_back_to_whole_group(spark):
    # With a tiny accuracy the approximate bracket can miss the cut; the result stays exact.
    rows = [("z", float(i % 97)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    kept = keep_lowest_fraction(df, ["g"], ["v"], 0.9, accuracy=2, band=0.0)
    assert kept.count() == 4500
    assert kept.agg(F.max("v")).first()[0] == sorted(v for _, v in rows)[4499]


def test_trimmed_kmeans_small_case(spark):
    xs = list(range(9)) + [24] + list(range(100, 109)) + [134]
    pts = spark.createDataFrame([(float(x), 0.0, 0.0) for x in xs], "ly6c double, cd11b double, sca1 double")
    init = km.as_centroids([(0.0, 0.0, 0.0), (100.0, 0.0, 0.0)])
    first = km.fit(pts, cl.MARKERS, init, 10)
    lab = km.assign_nearest(pts, cl.MARKERS, first.centroids)
    kept = keep_lowest_fraction(lab, ["cluster_id"], cl.TRIM_ORDER, 0.9)
    assert sorted(r["ly6c"] for r in kept.collect()) == [float(x) for x in list(range(9)) + list(range(100, 109))]
    refit = km.fit(kept.select(*cl.MARKERS), cl.MARKERS, first.centroids, 10)
    assert [(refit.counts[i], refit.centroids[i][0]) for i in (1, 2)] == [(9, 4.0), (9, 104.0)]


@pytest.fixture(scope="module")
def sf001(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return folder, t.measurements(spark, folder), brute.load_points(folder)


def test_cluster_trim_matches_brute_force(spark, sf001):
    folder, m, x = sf001
    fit = brute.lloyd(x, cl.INITIAL_CENTROIDS, 10)[-1][1]
    lab, d, mask = brute.trim_mask(x, fit, 0.9)
    inl = cl.cluster_inliers(m).collect()
    got = sorted((r["cluster_id"], r["ly6c"], r["cd11b"], r["sca1"]) for r in inl)
    exp = sorted((int(lab[i]) + 1, *map(float, x[i])) for i in np.where(mask)[0])
    assert got == exp
    sizes = {r["cluster_id"]: r for r in cl.trimmed_cluster_sizes(spark, m).collect()}
    for j in range(5):
        n = int((lab == j).sum())
        assert sizes[j + 1]["assigned_count"] == n
        assert sizes[j + 1]["kept_count"] == math.floor(n * 0.9)
        assert sizes[j + 1]["cutoff_sq_distance"] == pytest.approx(d[(lab == j) & mask].max(), rel=1e-12)
    refit = brute.lloyd(x[mask], fit, 10)[-1]
    rows = cl.trimmed_kmeans_clusters(spark, m).orderBy("cluster_id").collect()
    assert [r["measurement_count"] for r in rows] == list(refit[0])
    np.testing.assert_allclose([[r["ly6c"], r["cd11b"], r["sca1"]] for r in rows], refit[1], rtol=1e-9)


def test_lowest_fraction_per_sample_matches_brute_force(spark, sf001):
    folder, m, _ = sf001
    x, samples = brute.load_points(folder, with_sample=True)
    got = cl.lowest_fraction_per_group(m).groupBy("sample_id").agg(F.count("*").alias("n"), F.max("ly6c").alias("mx")).collect()
    got = {r["sample_id"]: (r["n"], r["mx"]) for r in got}
    # The brute force reads rows whose ly6c alone is finite, so reload without the other filters.
    import duckdb

    strip = r"regexp_replace(sample_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')"
    rows = duckdb.sql(
        f"""SELECT {strip}, ly6c FROM read_parquet('{folder}/measurements.parquet')
            WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000 AND isfinite(ly6c)"""
    ).fetchall()
    by = {}
    for s, v in rows:
        by.setdefault(s, []).append(v)
    exp = {}
    for s, vs in by.items():
        k = math.floor(len(vs) * 0.9)
        if k:
            exp[s] = (k, sorted(vs)[k - 1])
    assert got == exp


def test_single_value_band_ranks_on_tie_breaks(spark):
    # 2,500 rows share one value at the cut but differ in the tie-break column; with a small band
    # limit the cut is found by ranking those rows on the tie-break instead.
    rng = np.random.default_rng(11)
    tb = rng.permutation(2500).astype(float)
    rows = [("g", 1.0, float(t)) for t in tb] + [("g", float(v), 0.0) for v in rng.random(500) * 0.9]
    rows += [("h", float(v), 0.0) for v in rng.random(40)]
    df = spark.createDataFrame(rows, "g string, v double, t double").repartition(5)
    cuts = {r["g"]: r for r in lowest_fraction_cuts(df, ["g"], ["v", "t"], 0.9, max_band_rows=50, band=0.01).collect()}
    ordered = sorted((v, t) for g, v, t in rows if g == "g")
    k = math.floor(len(ordered) * 0.9)
    assert (cuts["g"]["cut"]["v"], cuts["g"]["cut"]["t"]) == ordered[k - 1]
    assert cuts["g"]["take"] == 1
    kept = keep_lowest_fraction(df, ["g"], ["v", "t"], 0.9, max_band_rows=50, band=0.01)
    got = sorted((r["v"], r["t"]) for r in kept.where(F.col("g") == "g").collect())
    assert got == ordered[:k]
    assert kept.where(F.col("g") == "h").count() == 36


def _plain_window_keep(df, by, order, fraction):
    """The simple form: rank each whole group in one window and keep floor(n * fraction)."""
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_n", n)
        .where(F.col("_rn") <= F.floor(F.col("_n").cast("double") * F.lit(fraction)))
        .drop("_rn", "_n")
    )


def test_scalable_and_plain_window_forms_agree(spark):
    folder = os.path.join(data_root(), "odd")
    m = t.measurements(spark, folder)
    rows = cl.clustering_points(m).select("sample_id", *cl.MARKERS)
    order = list(cl.MARKERS)
    fast = keep_lowest_fraction(rows, ["sample_id"], order, 0.9)
    plain = _plain_window_keep(rows, ["sample_id"], order, 0.9)
    key = lambda r: tuple(r)
    assert sorted(map(key, fast.collect())) == sorted(map(key, plain.collect()))
    # A hot group holding a third of all rows, with many repeated values.
    hot = rows.withColumn("sample_id", F.when(F.col("ly6c") < F.lit(0.3), F.lit("hot")).otherwise(F.col("sample_id")))
    fast = keep_lowest_fraction(hot, ["sample_id"], ["ly6c"], 0.9, max_band_rows=100)
    plain = _plain_window_keep(hot, ["sample_id"], ["ly6c"], 0.9)
    counts = lambda df: sorted(tuple(r) for r in df.groupBy("sample_id").agg(F.count("*"), F.max("ly6c")).collect())
    assert counts(fast) == counts(plain)


def test_headline_fits_match_brute_force_at_larger_scale(spark):
    folder = os.path.join(data_root(), "sf0.1")
    m = t.measurements(spark, folder)
    x = brute.load_points(folder)
    counts, cents, _ = brute.lloyd(x, cl.INITIAL_CENTROIDS, 10)[-1]
    rows = cl.kmeans_clusters(spark, m).orderBy("cluster_id").collect()
    assert [r["measurement_count"] for r in rows] == list(counts)
    np.testing.assert_allclose([[r["ly6c"], r["cd11b"], r["sca1"]] for r in rows], cents, rtol=1e-9)
    _, _, mask = brute.trim_mask(x, cents, 0.9)
    counts2, cents2, _ = brute.lloyd(x[mask], cents, 10)[-1]
    rows2 = cl.trimmed_kmeans_clusters(spark, m).orderBy("cluster_id").collect()
    assert [r["measurement_count"] for r in rows2] == list(counts2)
    np.testing.assert_allclose([[r["ly6c"], r["cd11b"], r["sca1"]] for r in rows2], cents2, rtol=1e-9)
