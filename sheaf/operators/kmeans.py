"""k-means on DataFrames: nearest-centroid labelling, cluster means and Lloyd's rounds.

The model is small (``k`` centroids), so it travels in the plan as literals. The points are
persisted once and every round is one scan that labels each point and adds up count, coordinates
and squared distances per cluster within each task: only ``k`` rows per model reach the driver per
round, and the plan never grows across rounds.
Several models (for example one per ``k``) can be fitted together, sharing each scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from sheaf.operators.caching import persisted, spread

Centroids = Mapping[int, Sequence[float]]


def as_centroids(rows: Sequence[Sequence[float]], first_id: int = 1) -> dict[int, tuple[float, ...]]:
    """Number a list of centroid coordinates ``first_id, first_id + 1, ...``."""
    return {first_id + i: tuple(float(x) for x in r) for i, r in enumerate(rows)}


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    """Sum of squared differences, added left to right in feature order."""
    total = None
    for f, c in zip(features, centre):
        d = F.col(f) - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return total


# Point count above which a round adds its points up in numpy, inside the scan. That takes a small part
# of the time per point, whatever the number of models; below this size the start of Python workers
# dominates, so the points are labelled and grouped by column expressions.
INLINE_MIN_POINTS = 50_000


def nearest(features: Sequence[str], centroids: Centroids, inline: bool = False) -> Column:
    """Struct ``(sq_distance, cluster_id)`` of the nearest centroid; the highest id wins ties.

    Candidates are ``(distance, -id)`` structs and the least one wins: the least distance and,
    among equal distances, the largest id. Both forms compute the same doubles in the same order:
    ``inline`` writes the centroids into the generated code, which is compiled again whenever they
    change; otherwise they travel as one array constant.
    """
    ids = sorted(int(i) for i in centroids)
    if inline:
        cands = [
            F.struct(squared_distance(features, centroids[i]).alias("d"), F.lit(-i).alias("neg_id"))
            for i in ids
        ]
        best = cands[0] if len(cands) == 1 else F.least(*cands)
    else:
        dims = len(features)
        flat = F.lit([float(x) for i in ids for x in centroids[i]])
        neg_ids = F.lit([-i for i in ids])

        def candidate(j: Column) -> Column:
            total = None
            for fi, f in enumerate(features):
                d = F.col(f) - F.element_at(flat, j * dims + fi + 1)
                total = d * d if total is None else total + d * d
            return F.struct(total.alias("d"), F.element_at(neg_ids, j + 1).alias("neg_id"))

        best = F.array_min(F.transform(F.lit(list(range(len(ids)))), candidate))
    return F.struct(
        best["d"].alias("sq_distance"), (-best["neg_id"]).cast("int").alias("cluster_id")
    )


def assign_nearest(
    df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    id_col: str = "cluster_id",
    dist_col: str = "sq_distance",
    inline: bool = True,
) -> DataFrame:
    """Add the nearest centroid's id and the squared distance to it; a projection, no shuffle.

    A labelling uses one fixed model, so its centroids are written into the generated code
    (compiled once) unless ``inline`` is False.
    """
    n = nearest(features, centroids, inline)
    return df.withColumn("_nearest", n).select(
        *[c for c in df.columns],
        F.col("_nearest.cluster_id").alias(id_col),
        F.col("_nearest.sq_distance").alias(dist_col),
    )


def cluster_means(labelled: DataFrame, features: Sequence[str], id_col: str = "cluster_id") -> DataFrame:
    """Size and component-wise mean of each labelled cluster (non-empty clusters only)."""
    return labelled.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("measurement_count"), *[F.avg(f).alias(f) for f in features]
    )


@dataclass
class Round:
    """One Lloyd round: sizes under the round's labelling, and the centroids after its update."""

    iteration: int
    counts: dict[int, int]
    centroids: dict[int, tuple[float, ...]]
    cost: float

    @property
    def empty_clusters(self) -> int:
        return sum(1 for n in self.counts.values() if n == 0)


@dataclass
class KMeansFit:
    """A fitted model and its per-round history."""

    features: tuple[str, ...]
    initial: dict[int, tuple[float, ...]]
    rounds: list[Round] = field(default_factory=list)

    @property
    def centroids(self) -> dict[int, tuple[float, ...]]:
        return self.rounds[-1].centroids if self.rounds else dict(self.initial)

    @property
    def counts(self) -> dict[int, int]:
        """Sizes under the last round's labelling, made before that round's update."""
        return self.rounds[-1].counts if self.rounds else {i: 0 for i in self.initial}

    def clusters_df(self, spark: SparkSession) -> DataFrame:
        """One row per cluster: cluster_id, measurement_count, then the final coordinates."""
        rows = [(i, self.counts[i], *self.centroids[i]) for i in sorted(self.initial)]
        return spark.createDataFrame(rows, _cluster_schema(self.features))

    def history_df(self, spark: SparkSession) -> DataFrame:
        """One row per (iteration, cluster): the round's sizes and its updated centroids."""
        rows = [
            (r.iteration, i, r.counts[i], *r.centroids[i])
            for r in self.rounds
            for i in sorted(self.initial)
        ]
        schema = StructType([StructField("iteration", IntegerType(), False)] + _cluster_schema(self.features).fields)
        return spark.createDataFrame(rows, schema)

    def cost_df(self, spark: SparkSession) -> DataFrame:
        """One row per round: the within-cluster squared error before its update, and empty clusters."""
        schema = StructType(
            [
                StructField("iteration", IntegerType(), False),
                StructField("cost", DoubleType(), False),
                StructField("empty_clusters", IntegerType(), False),
            ]
        )
        return spark.createDataFrame([(r.iteration, r.cost, r.empty_clusters) for r in self.rounds], schema)


def _cluster_schema(features: Sequence[str]) -> StructType:
    return StructType(
        [StructField("cluster_id", IntegerType(), False), StructField("measurement_count", LongType(), False)]
        + [StructField(f, DoubleType(), False) for f in features]
    )


def _batch_sums(features: Sequence[str], models: Sequence[Centroids]):
    """A ``mapInArrow`` function: per model and cluster, a task's points, their squared distances and coordinates summed up."""
    ids = [sorted(m) for m in models]
    centres = [[m[i] for i in own] for m, own in zip(models, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2 + len(features), len(own))) for own in ids]
        for batch in batches:
            x = [batch.column(f).to_numpy(zero_copy_only=False) for f in features]
            for total, own in zip(totals, centres):
                least, label = np.full(len(batch), np.inf), np.zeros(len(batch), np.int64)
                for j, centre in enumerate(own):
                    d = sum((v - c) ** 2 for v, c in zip(x, centre))
                    label[d <= least] = j  # ids ascend, so the highest one wins ties
                    least = np.minimum(d, least)
                total += [np.bincount(label, w, len(own)) for w in (np.ones(len(batch)), least, *x)]
        for m, (total, own) in enumerate(zip(totals, ids)):
            names = ["model", "cluster_id", "n", "cost", *features]
            yield pa.RecordBatch.from_arrays([pa.array([m] * len(own), pa.int32()), pa.array(own, pa.int32()), *map(pa.array, total)], names)

    return run


def _round_stats(points: DataFrame, features: Sequence[str], models: Sequence[Centroids],
                 inline: bool = False) -> list[dict]:
    """For each model: per cluster count, squared-distance total and coordinate means, one scan."""
    if inline:
        schema = ", ".join(["model int, cluster_id int, n double, cost double", *[f"`{f}` double" for f in features]])
        sums = points.select(*[F.col(f).cast("double") for f in features]).mapInArrow(_batch_sums(features, models), schema)
        grouped = sums.where("n > 0").groupBy("model", "cluster_id").agg(
            F.sum("n").cast("long").alias("n"), F.sum("cost").alias("cost"), *[(F.sum(f) / F.sum("n")).alias(f) for f in features]
        )
    else:
        labels = F.array(
            *[
                F.struct(F.lit(m).alias("model"), nearest(features, c).alias("n"))
                for m, c in enumerate(models)
            ]
        )
        labelled = points.select(F.explode(labels).alias("l"), *features).select(
            F.col("l.model").alias("model"),
            F.col("l.n.cluster_id").alias("cluster_id"),
            F.col("l.n.sq_distance").alias("d"),
            *features,
        )
        grouped = labelled.groupBy("model", "cluster_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("d").alias("cost"), *[F.avg(f).alias(f) for f in features]
        )
    out: list[dict] = [dict() for _ in models]
    for r in grouped.collect():
        out[r["model"]][r["cluster_id"]] = (r["n"], r["cost"], tuple(r[f] for f in features))
    return out


def fit_many(
    points: DataFrame,
    features: Sequence[str],
    inits: Sequence[Centroids],
    iterations: int,
) -> list[KMeansFit]:
    """Fit one model per initial centroid set with Lloyd's algorithm, exactly ``iterations`` rounds.

    Each round labels every point with its nearest centroid (highest id on ties), then moves
    each centroid to the mean of its points; an empty cluster keeps its centroid. There is no
    convergence test. All models share each round's scan of the persisted points; points that the
    caller has cached are not cached again.
    """
    features = tuple(features)
    fits = [KMeansFit(features, {int(i): tuple(map(float, c)) for i, c in init.items()}) for init in inits]
    with persisted(points if points.is_cached else spread(points.select(*features))) as pts:
        inline = pts.count() > INLINE_MIN_POINTS  # this also fills the cache
        for it in range(1, iterations + 1):
            stats = _round_stats(pts, features, [f.centroids for f in fits], inline)
            for fit, s in zip(fits, stats):
                old = fit.centroids
                counts = {i: (s[i][0] if i in s else 0) for i in old}
                new = {i: (s[i][2] if i in s else old[i]) for i in old}
                cost = float(sum(v[1] for v in s.values()))
                fit.rounds.append(Round(it, counts, new, cost))
    return fits


def fit(points: DataFrame, features: Sequence[str], init: Centroids, iterations: int = 10) -> KMeansFit:
    """Fit a single model; see ``fit_many``."""
    return fit_many(points, features, [init], iterations)[0]


def costs(points: DataFrame, features: Sequence[str], models: Sequence[Centroids]) -> list[float]:
    """Sum of squared distances from every point to its nearest centroid, per model, one scan."""
    stats = _round_stats(points.select(*features), features, models, points.count() > INLINE_MIN_POINTS)
    return [float(sum(v[1] for v in s.values())) for s in stats]
