"""Dense regions of marker space against a plain flood fill."""

import math

from sheaf import jobs
from sheaf.operators.density import connected, label_dense_regions, with_surroundings
from sheaf.plans import clustering
from sheaf.schemas import MARKERS


def brute(points, per_unit, one_in):
    """A population for each point, by comparing all cubes with each other."""
    cube_of = {p: tuple(math.floor(x * per_unit) for x in p) for p in set(points)}
    n = {}
    for p in points:
        n[cube_of[p]] = n.get(cube_of[p], 0) + 1
    dense = sorted(c for c in n if n[c] * one_in >= len(points))
    faces = [(a, b) for a in dense for b in dense if sum(abs(x - y) for x, y in zip(a, b)) == 1]
    group = {c: c for c in dense}
    for _ in dense:
        for a, b in faces:
            group[a] = group[b] = min(group[a], group[b])
    number = {c: 1 + sorted(set(group.values())).index(group[c]) for c in dense}

    def label(c):
        near = [d for d in dense if max(abs(x - y) for x, y in zip(c, d)) <= 1]
        return number.get(c) or min(((-n[d], number[d]) for d in near), default=(0, 0))[1]

    of_cube = {c: label(c) for c in n}
    return [of_cube[cube_of[p]] for p in points]


def test_stored_cells(spark, root):
    measurements = jobs.t.measurements(spark, f"{root}/sf0.001")
    got = [tuple(r) for r in clustering.dense_cell_populations(measurements).select(*MARKERS, "population").collect()]
    want = brute([r[:3] for r in got], 16, 1000)
    assert [r[3] for r in got] == want and len(set(want)) > 2
    twice = clustering.dense_cell_populations(measurements.unionAll(measurements)).select(*MARKERS, "population").collect()
    assert sorted(map(tuple, twice)) == sorted(got + got)


def test_faces_join_and_corners_do_not():
    assert connected({(0, 0): 9, (0, 1): 9, (1, 2): 9, (-3, 0): 9}) == {(-3, 0): 1, (0, 0): 2, (0, 1): 2, (1, 2): 3}


def test_a_cube_between_regions_goes_with_the_fullest_then_the_first():
    assert with_surroundings({(0,): 5, (2,): 7})[1,] == 2
    assert with_surroundings({(0,): 7, (2,): 7})[1,] == 1


def test_extreme_values_and_no_points(spark):
    rows = spark.createDataFrame([(1e300,), (1e300,), (-1e300,), (-0.0,), (0.0624,), (0.0625,)], "x double")
    got = {r["x"]: r["region"] for r in label_dense_regions(rows, ["x"], 16, 3, "region").collect()}
    assert got == {1e300: 2, -1e300: 0, -0.0: 1, 0.0624: 1, 0.0625: 1}
    assert label_dense_regions(rows.where("x > 1e301"), ["x"], 16, 3, "region").count() == 0
