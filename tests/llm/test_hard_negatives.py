"""Hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string"  # with a column whose name the operator uses itself


def brute(rows, anchors):
    use = [
        (k, label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
        for k, v, label, *_ in rows
        if k is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)
    ]
    found = set()
    for a, label, v in use:
        if not anchors(a):
            continue
        scored = [(-sum(x * y for x, y in zip(v, w)), k, other) for k, other, w in use if k != a]
        for minus, positive, _ in sorted(x for x in scored if x[2] == label)[: hn.POSITIVES]:
            fits = sorted(x for x in scored if x[2] != label and 30 * -minus <= 100 * -x[0] <= 90 * -minus)
            found |= {(a, positive, rank, k, -minus, -s) for rank, (s, k, _) in enumerate(fits[: hn.NEGATIVES], 1)}
    return found


@pytest.mark.parametrize("longest", [1.0, 3e5])
def test_equals_brute_force(spark, longest, monkeypatch):
    monkeypatch.setattr(hn, "SLICE_ROWS", 30)
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in rng.normal(size=6).round(1) * longest], int(rng.integers(3)), "x") for k in range(300)]
    rows += [(300 + k, rows[k % 4][1], k % 2, "x") for k in range(60)]  # ties
    rows += [(400, None, 1, "x"), (500, [1.0] * 6, None, "x"), (600, [1.0, None], 1, "x"), (700, [float("nan")], 1, "x"), (800, [], 1, "x"), (801, [1.0], 2, "x")]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r) for r in got} == brute(rows, lambda k: k % 20 == 0)


def test_products_are_exact_up_to_the_limit():
    rng = np.random.default_rng(2)
    for bits in (3, 12, 24, 28):
        a, b = (rng.integers(-(2**bits), 2**bits, (7, 20)).astype(float) for _ in range(2))
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert hn.exact_products(a, b).tolist() == want
    wide = np.ones((1, 1000)) * 300
    assert hn.exact_products(wide, wide)[0, 0] == 90_000_000


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
