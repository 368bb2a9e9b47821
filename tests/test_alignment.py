"""Markers aligned between instruments, and exact medians of groups."""

from __future__ import annotations

import math
from collections import defaultdict

from sheaf import jobs
from sheaf.operators.trim import medians
from sheaf.schemas import MARKERS
from sheaf.plans.clustering import clustering_points


def middle(values):
    return sorted(values)[math.ceil(len(values) / 2) - 1]


def test_medians_equal_sorting(spark):
    rows = [(k % 5, float((k * k) % 97)) for k in range(401)] + [(9, 1.0), (8, 2.0), (8, 1.0)]
    want = {g: middle([v for h, v in rows if h == g]) for g, _ in rows}
    got = medians(spark.createDataFrame(rows, "g long, v double"), ["g"], "v").collect()
    assert {r["g"]: r["median"] for r in got} == want


def test_instruments_have_one_median(spark, root):
    folder = f"{root}/sf0.01"
    rows = jobs.instrument_aligned_markers(spark, folder).collect()
    stored = clustering_points(spark.read.parquet(f"{folder}/measurements.parquet")).collect()
    assert len(rows) == len(stored)
    groups = defaultdict(list)
    for r in rows:
        groups[r["instrument"]].append(r)
    assert "" in groups and len(groups) > 2
    for m in MARKERS:
        overall = middle([r[m] for r in stored])
        for name, own in groups.items():
            if name:
                assert math.isclose(middle([r[m] for r in own]), overall, abs_tol=1e-12)
    unknown = {r["sample_id"] for r in groups[""]}
    assert sorted(tuple(r[m] for m in MARKERS) for r in groups[""]) == sorted(tuple(r[m] for m in MARKERS) for r in stored if r["sample_id"] in unknown)
