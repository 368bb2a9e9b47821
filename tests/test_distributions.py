"""Running totals, marker distributions and soft cluster shares against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from sheaf import jobs
from sheaf.operators import mixture
from sheaf.operators.running import Total, running_totals
from sheaf.plans import clustering, movies
from sheaf.schemas import MARKERS
from tests.conftest import assert_matches_sql


def test_running_totals_of_groups_that_span_parts(spark):
    rows = [(k % 3 if k % 2 else 0, "ab"[k % 2], (k * 37) % 50, k) for k in range(600)]
    df = spark.createDataFrame(rows, "g int, kind string, at int, n int")
    got = running_totals(df, ["g"], "at", {"upto": Total("n"), "before": Total("n", ties=False), "own": Total("n", ["kind"])}).collect()
    assert len(got) == len(rows)
    for r in got:
        group = [x for x in rows if x[0] == r["g"]]
        assert r["upto"] == sum(n for _, _, at, n in group if at <= r["at"])
        assert r["before"] == sum(n for _, _, at, n in group if at < r["at"])
        assert r["own"] == sum(n for _, kind, at, n in group if at <= r["at"] and kind == r["kind"])


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_marker_shift_equals_brute_force(spark, root, table):
    folder = f"{root}/{table}"
    pairs = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/experiments.parquet").collect():
        pairs[r["sample_id"].strip(" \t")].add((r["c04"].strip(" \t"), r["c05"].strip(" \t")))
    cells = defaultdict(list)
    for r in clustering.clustering_points(spark.read.parquet(f"{folder}/measurements.parquet")).collect():
        for tissue, strain in pairs.get(r["sample_id"], ()):
            for m in MARKERS:
                cells[tissue, strain, m].append(r[m])
    got = {(r["tissue"], r["strain"], r["marker"]): r for r in jobs.marker_shift_by_strain(spark, folder).collect()}
    assert got.keys() == cells.keys() and got
    for (tissue, strain, m), values in cells.items():
        r, wild = got[tissue, strain, m], cells.get((tissue, "WT", m))
        assert r["cell_count"] == len(values)
        if not wild:
            assert r["raised"] is r["lowered"] is r["distance"] is None
            continue
        at = np.union1d(values, wild)
        gap = np.searchsorted(np.sort(wild), at, "right") / len(wild) - np.searchsorted(np.sort(values), at, "right") / len(values)
        assert np.allclose([r["raised"], r["lowered"], r["distance"]], [max(gap.max(), 0), max(-gap.min(), 0), abs(gap).max()], atol=1e-12)


def test_average_shown_matches_sql(spark, root):
    assert_matches_sql(jobs.average_shown_to_rater(spark, f"{root}/odd"), f"{root}/odd", movies.AVERAGE_SHOWN_TO_RATER_SQL)


def test_mixture_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 0.3, (150, 2)), rng.normal(1, 0.2, (90, 2)), [[40.0, -40.0]]])
    label = np.where(x[:, 0] < 0.6, 1, 2)
    # Cluster 3 starts empty and stays so.
    share = np.column_stack([label == 1, label == 2, np.zeros(len(x))]).astype(float)
    for _ in range(4):
        weight = share.mean(axis=0)
        density = np.zeros_like(share)
        for j in range(2):
            mean = share[:, j] @ x / share[:, j].sum()
            cov = (share[:, j, None] * (x - mean)).T @ (x - mean) / share[:, j].sum() + 1e-6 * np.eye(2)
            off = x - mean
            density[:, j] = np.log(weight[j]) - np.log(np.linalg.det(cov)) / 2 - np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off) / 2
        density[:, 2] = -np.inf
        share = np.exp(density - density.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
    points = spark.createDataFrame([(i, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(x, label))], "i int, a double, b double, c int")
    model = mixture.fit(points, ["a", "b"], "c", 3, 4)
    got = {r["i"]: r["memberships"] for r in mixture.with_memberships(points, ["a", "b"], model).collect()}
    assert np.allclose([got[i] for i in range(len(x))], share, atol=1e-9)


def test_soft_shares_sum_to_one(spark, root):
    rows = jobs.soft_population_shares(spark, f"{root}/sf0.001").collect()
    sums = defaultdict(float)
    for r in rows:
        sums[r["sample_id"]] += r["share"]
    points = clustering.clustering_points(spark.read.parquet(f"{root}/sf0.001/measurements.parquet"))
    assert len(rows) == 5 * len(sums) and sums.keys() == {r[0] for r in points.select("sample_id").distinct().collect()}
    assert np.allclose(list(sums.values()), 1)
