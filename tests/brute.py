"""Brute-force NumPy versions of the clustering steps, used as independent checks."""

from __future__ import annotations

import duckdb
import numpy as np


def load_points(folder: str, with_sample: bool = False):
    """Clustering points read with DuckDB (not Spark): valid rows with finite markers."""
    strip = r"regexp_replace(sample_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')"
    rows = duckdb.sql(
        f"""SELECT {strip} AS s, ly6c, cd11b, sca1 FROM read_parquet('{folder}/measurements.parquet')
            WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
              AND isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1)"""
    ).fetchall()
    x = np.array([r[1:] for r in rows], dtype=float).reshape(-1, 3)
    return (x, [r[0] for r in rows]) if with_sample else x


def nearest(x: np.ndarray, c: np.ndarray):
    """Labels 0..k-1 (highest index on ties) and squared distances, summed left to right."""
    d = np.zeros((x.shape[0], c.shape[0]))
    for j in range(c.shape[0]):
        acc = np.zeros(x.shape[0])
        for f in range(x.shape[1]):
            diff = x[:, f] - c[j, f]
            acc = acc + diff * diff
        d[:, j] = acc
    k = c.shape[0]
    lab = k - 1 - np.argmin(d[:, ::-1], axis=1)
    return lab, d[np.arange(x.shape[0]), lab]


def lloyd(x: np.ndarray, c0, iterations: int):
    """Per round: (counts before the update, centroids after it, cost before it)."""
    c = np.array(c0, dtype=float)
    out = []
    for _ in range(iterations):
        lab, d = nearest(x, c)
        counts = np.bincount(lab, minlength=c.shape[0])
        new = c.copy()
        for j in range(c.shape[0]):
            if counts[j]:
                new[j] = x[lab == j].mean(axis=0)
        out.append((counts, new, float(d.sum())))
        c = new
    return out


def trim_mask(x: np.ndarray, c: np.ndarray, keep: float):
    """Kept-point mask of the per-cluster trim: lowest floor(n * keep) by (d, ly6c, cd11b, sca1)."""
    lab, d = nearest(x, c)
    mask = np.zeros(x.shape[0], dtype=bool)
    for j in range(c.shape[0]):
        idx = np.where(lab == j)[0]
        m = int(np.floor(len(idx) * keep))
        order = np.lexsort((x[idx, 2], x[idx, 1], x[idx, 0], d[idx]))
        mask[idx[order[:m]]] = True
    return lab, d, mask
