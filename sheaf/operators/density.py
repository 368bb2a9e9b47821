"""Density clustering on a grid: clusters of any shape and number, with stray points set apart.

Space is cut into cubes. A cube with a given share of all points is dense, so there are at most as
many dense cubes as that share allows, whatever the number of points. Dense cubes that share a face,
directly or through others, form one cluster. Points near a cluster join it; all others are stray.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from sheaf.operators.caching import persisted

Cube = tuple[int, ...]

_RANGE = 2**63  # cubes are numbered by longs


def connected(dense: dict[Cube, int]) -> dict[Cube, int]:
    """A cluster for each dense cube, numbered from 1 in the order of the clusters' lowest cubes."""
    cluster: dict[Cube, int] = {}
    for lowest in sorted(dense):
        if lowest in cluster:
            continue
        number = max(cluster.values(), default=0) + 1
        cluster[lowest], ahead = number, [lowest]
        while ahead:
            cube = ahead.pop()
            for axis, step in product(range(len(cube)), (-1, 1)):
                near = (*cube[:axis], cube[axis] + step, *cube[axis + 1 :])
                if near in dense and near not in cluster:
                    cluster[near] = number
                    ahead.append(near)
    return cluster


def with_surroundings(dense: dict[Cube, int]) -> dict[Cube, int]:
    """Clusters of the dense cubes and of all that touch one, at a face, edge or corner.

    A cube beside several dense ones goes with the fullest, then with the lowest cluster.
    """
    cluster = connected(dense)
    found = dict(cluster)
    for cube in sorted(dense, key=lambda c: (-dense[c], cluster[c])):
        for step in product((-1, 0, 1), repeat=len(cube)):
            near = tuple(a + b for a, b in zip(cube, step, strict=True))
            if all(-_RANGE <= x < _RANGE for x in near):
                found.setdefault(near, cluster[cube])
    return found


def label_dense_regions(points: DataFrame, features: Sequence[str], per_unit: int, one_in: int, label: str) -> DataFrame:
    """``points`` with the number of their dense region as ``label``, 0 for stray ones.

    Cubes have a side of 1 / ``per_unit`` and hold their lower faces. One with at least one in ``one_in``
    of all points is dense, so at most ``one_in`` cubes reach the driver. Features must be finite.
    """
    axes = [f"_cube_{k}" for k in range(len(features))]
    cubes = [F.floor(F.col(c) * per_unit).alias(a) for c, a in zip(features, axes, strict=True)]
    with persisted(points.select(*cubes).groupBy(*axes).agg(F.count("*").alias("n"))) as counts:
        total = counts.agg(F.sum("n")).first()[0] or 0
        dense = {tuple(r[a] for a in axes): r["n"] for r in counts.where(F.col("n") * one_in >= total).collect()}
    schema = StructType([*(StructField(a, LongType()) for a in axes), StructField(label, IntegerType())])
    near = points.sparkSession.createDataFrame([(*cube, number) for cube, number in with_surroundings(dense).items()], schema)
    located = points.select("*", *cubes)
    return located.join(F.broadcast(near), axes, "left").select(*points.columns, F.coalesce(label, F.lit(0)).alias(label))
