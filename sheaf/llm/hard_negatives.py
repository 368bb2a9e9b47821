"""Mine hard negatives: rows of another label that resemble an anchor, though less than its positives do.

Vectors are scaled to integers, so scores are exact inner products and ties are real. They are
multiplied in a residue number system: modulo several small primes, a product of two blocks fits into
float32 without rounding, and the Chinese remainder theorem restores the signed score. Each pair of
blocks uses as many primes as its longest vectors need.

Every anchor meets every row. Rows are dealt into slices of bounded size; a task holds one slice while
all anchors pass by, and returns only each anchor's best rows in it. That happens twice: once for
the positives, once for the negatives in each positive's window of scores.

Higher scores come first, ties by smaller id. Rows with a null id, label or vector, with a null or
non-finite component, or with a scaled squared length of 2^62 or more take no part. A shorter vector counts
as padded with zeros. Rows that share an id are rows of their own, but as an anchor the one with the least
label and vector stands for them, and none of them is its positive. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.llm.packing import meetings
from sheaf.session import ensure_checkpoint_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10  # an anchor's positives, and the negatives for each of them
LEAST_SHARE, MOST_SHARE = 30, 90  # percent of the positive's score that a negative's may have
SLICES = 8  # at least so many tasks
SLICE_ROWS = 200_000
CELLS = 2_000_000  # scores worked out at once
WIDTH = 256  # components multiplied at once
# The largest primes p for which WIDTH products of residues, each at most p / 2, add up to less than 2^24.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)

_NONE = np.iinfo(np.int64).min


def residues(x: np.ndarray, p: int) -> np.ndarray:
    """The number nearest to 0 that is congruent to each (integer) x modulo p."""
    return x - p * np.rint(x / p)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two float64 matrices of integers, as int64; all must be below 2^62."""
    longest = math.sqrt((a * a).sum(axis=1).max(initial=0)) * math.sqrt((b * b).sum(axis=1).max(initial=0))
    found, size = np.zeros((len(a), len(b)), np.int64), 1
    for p in PRIMES:
        total = np.zeros(found.shape)
        for k in range(0, a.shape[1], WIDTH):
            total += residues(a[:, k : k + WIDTH], p).astype(np.float32) @ residues(b[:, k : k + WIDTH], p).astype(np.float32).T
        # What is still missing, in units of the primes used so far, is the next digit.
        digit = residues(total, p)
        if size > 1:
            digit = residues((digit - (found % p)) * pow(size, -1, p), p)
        found += digit.astype(np.int64) * np.int64(size)
        size *= p
        if size > 2.1 * longest + 2:
            return found
    return found


class _Rows:
    """Ids, labels and scaled vectors of a batch, without vectors that are too long."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy()
        scaled = np.zeros((len(sizes), int(sizes.max(initial=0))))
        with np.errstate(over="ignore"):
            scaled[np.arange(scaled.shape[1]) < sizes[:, None]] = np.floor(batch.column("vector").flatten().to_numpy().astype(float) * SCALE)
            short = (scaled * scaled).sum(axis=1) < 2.0**62
        self.vectors = scaled[short]
        self.ids, self.labels = (batch.column(c).to_numpy()[short] for c in ("id", "label"))
        self.limits = batch.column("limits").filter(pa.array(short))


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest scores of each row, ties by smaller id; ``_NONE`` is no score."""
    if scores.shape[1] > most:
        least = np.partition(scores, -most, axis=1)[:, -most, None]
        row, column = np.nonzero((scores >= least) & (scores > _NONE))
    else:
        row, column = np.nonzero(scores > _NONE)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    near = np.arange(len(row)) - first[row] < most
    return row[near], column[near]


def _windows(limits: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor's negatives may have for its k-th positive."""
    score = np.array([x[k] if len(x) > k else _NONE for x in limits.to_pylist()], np.int64)
    whole, rest = np.divmod(score, 100)  # so that nothing overflows
    low, high = LEAST_SHARE * whole - (-LEAST_SHARE * rest) // 100, MOST_SHARE * whole + MOST_SHARE * rest // 100
    return np.where(score > _NONE, low, 1), np.where(score > _NONE, high, 0)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Rows, slice, _Rows, np.ndarray]]:
    """Blocks of anchors with blocks of rows, and their scores."""
    for _, home, anchors in meetings(batches, _Rows):
        for rows in home:
            width = min(anchors.vectors.shape[1], rows.vectors.shape[1])
            step = max(1, CELLS // max(1, len(rows.ids)))
            for at in range(0, len(anchors.ids) if len(rows.ids) else 0, step):
                part = slice(at, at + step)
                yield anchors, part, rows, exact_products(anchors.vectors[part, :width], rows.vectors[:, :width])


def _positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for anchors, part, rows, scores in _met(batches):
        ids = anchors.ids[part]
        other = (anchors.labels[part, None] != rows.labels) | (ids[:, None] == rows.ids)
        i, j = best(np.where(other, _NONE, scores), rows.ids, POSITIVES)
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[i], "id": rows.ids[j], "score": scores[i, j]})


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for anchors, part, rows, scores in _met(batches):
        ids, same = anchors.ids[part], anchors.labels[part, None] == rows.labels
        scores[same] = _NONE
        for k in range(POSITIVES):
            low, high = _windows(anchors.limits[part], k)
            i, j = best(np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, _NONE), rows.ids, NEGATIVES)
            yield pa.RecordBatch.from_pydict(
                {"anchor_id": ids[i], "place": np.full(len(i), k + 1, np.int32), "id": rows.ids[j], "score": scores[i, j]}
            )


def _ranked(found: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _dealt(rows: DataFrame, anchors: DataFrame, slices: int) -> DataFrame:
    """All rows in slices, each followed by all anchors."""
    own = rows.select(F.pmod(F.xxhash64("id"), F.lit(slices)).alias("key"), F.lit(0).alias("kind"), "*")
    visits = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("key"), F.lit(1).alias("kind"), "*")
    both = own.withColumn("limits", F.lit(None).cast("array<long>")).unionByName(visits)
    return both.repartition("key").sortWithinPartitions("key", "kind")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``is_anchor`` holds.

    An anchor has up to ``POSITIVES`` positives, the best others of its label, and for each up to
    ``NEGATIVES`` negatives whose score is between ``LEAST_SHARE`` and ``MOST_SHARE`` percent of the positive's.
    """
    ensure_checkpoint_dir(rows.sparkSession)

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    named = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    fit = named.where("id is not null and label is not null and vector is not null").where(~F.exists("vector", broken))
    whole = fit.select("id", "label", "vector")
    slices = max(SLICES, math.ceil(whole.count() / SLICE_ROWS))
    anchors = (
        fit.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.label", "own.vector").checkpoint()
    )
    found = _dealt(whole, anchors.withColumn("limits", F.lit(None).cast("array<long>")), slices)
    positives = _ranked(found.mapInArrow(_positives, "anchor_id long, id long, score long"), ["anchor_id"], POSITIVES).checkpoint()
    limits = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("limits"))
    limited = anchors.join(limits.select("id", F.col("limits.score").alias("limits")), "id")
    mined = _dealt(whole, limited, slices).mapInArrow(_negatives, "anchor_id long, place int, id long, score long")
    return (
        _ranked(mined, ["anchor_id", "place"], NEGATIVES)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score", "rank": "place_of_negative"})
        .join(positives.withColumnsRenamed({"id": "positive_id", "score": "positive_score", "rank": "place"}), ["anchor_id", "place"])
        .select("anchor_id", "positive_id", F.col("place_of_negative").alias("rank"), "negative_id", "positive_score", "negative_score")
    )
