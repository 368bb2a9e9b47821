"""Gaussian mixtures: points belong to several clusters at once, each in part.

Every round reads the points once and reduces each partition to a few sums per cluster.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 1e-6  # added to each variance, so that a cluster never gets flat
LEAST_POINTS = 1e-9  # a cluster with less than this is given up


@dataclass
class Mixture:
    weights: np.ndarray  # one per cluster; 0 for one that is given up
    means: np.ndarray  # clusters x features
    covariances: np.ndarray  # clusters x features x features

    def memberships(self, x: np.ndarray) -> np.ndarray:
        """Points x clusters: how far each point belongs to each cluster; a point's memberships sum to 1."""
        logs = np.full((len(x), len(self.weights)), -np.inf)
        for j in np.flatnonzero(self.weights):
            root = np.linalg.cholesky(self.covariances[j])
            off = np.linalg.solve(root, (x - self.means[j]).T)
            logs[:, j] = np.log(self.weights[j]) - np.log(np.diag(root)).sum() - (off * off).sum(axis=0) / 2
        # Relative to the likeliest cluster, as the densities of far points are all 0 in floating point.
        parts = np.exp(logs - logs.max(axis=1, keepdims=True))
        return parts / parts.sum(axis=1, keepdims=True)


def _points(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in features])


def _sums(points: DataFrame, features: Sequence[str], label: str, model: Mixture | None, k: int) -> np.ndarray:
    """Per cluster: the memberships' sum, then the weighted sums of 1, x and x x' around the cluster's last mean."""
    d = len(features)
    centres = np.zeros((k, d)) if model is None else model.means

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, 1 + d + d * d))
        for batch in batches:
            x = _points(batch, features)
            if not len(x):
                continue
            if model is None:
                share = (batch.column(label).to_numpy(zero_copy_only=False)[:, None] == np.arange(1, k + 1)).astype(float)
            else:
                share = model.memberships(x)
            for j in range(k):
                off = x - centres[j]
                weighted = off * share[:, j : j + 1]
                total[j] += np.concatenate([[share[:, j].sum()], weighted.sum(axis=0), (weighted.T @ off).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    per_part = points.select(*features, label).mapInArrow(reduce, "sums array<double>")
    rows = per_part.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    found = np.zeros(k * (1 + d + d * d))
    for r in rows:
        found[r["at"]] = r["x"]
    return found.reshape(k, -1)


def fit(points: DataFrame, features: Sequence[str], label: str, k: int, rounds: int) -> Mixture:
    """Expectation maximisation from a first labelling, ``label`` holding clusters 1 to ``k``."""
    d = len(features)
    model = None
    alive = np.ones(k, bool)
    for _ in range(rounds):
        sums = _sums(points, features, label, model, k)
        size = sums[:, 0]
        alive &= size >= LEAST_POINTS
        divisor = np.where(alive, size, 1.0)
        off = sums[:, 1 : 1 + d] / divisor[:, None]
        squares = sums[:, 1 + d :].reshape(k, d, d) / divisor[:, None, None]
        model = Mixture(
            np.where(alive, size, 0.0) / max(size.sum(), 1.0),
            off + (0.0 if model is None else model.means),
            squares - off[:, :, None] * off[:, None, :] + SPREAD * np.eye(d),
        )
    return model


def with_memberships(points: DataFrame, features: Sequence[str], model: Mixture) -> DataFrame:
    """``points`` with ``memberships``, an array with one share per cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = model.memberships(_points(batch, features)) if batch.num_rows else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shares.tolist(), pa.list_(pa.float64()))], [*batch.schema.names, "memberships"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return points.mapInArrow(add, f"{fields}, memberships array<double>")
