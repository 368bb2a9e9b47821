"""Toxicity scores from subword embeddings and a linear softmax, trained jointly in numpy.

A word is the average of the vectors of its character n-grams, which live in a table of hashed
buckets, and a text is the average of its words. A softmax over that average gives the score.
Vectors and softmax are trained together, so a misspelt insult that no label has shown shares most
of its n-grams, and so its vectors, with known ones.

Training uses at most ``SAMPLE`` labelled documents of each class, the first in hash order, as the
model has a fixed size and gains little from more. Scoring covers every document whole. For two
classes a text's score depends only on one number for each word, so a task looks up each distinct
word once. Texts without words get the score of an average of nothing, that is the bias alone.
Without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.packing import LOWER, chunks, mix, word_hashes, words
from sheaf.operators.joins import join_bounded

SAMPLE = 1_500
BUCKETS = 1 << 16
DIMENSIONS = 4
GRAMS = (3, 4, 5)
EPOCHS = 60
RATE = 0.2
SCALE = 100.0  # lets a few words among hundreds move the softmax
THRESHOLD = 0.7


@dataclass
class Model:
    """For each bucket its part in a word's log-odds, and the bias."""

    weights: np.ndarray
    bias: float


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of ``<word>``, and for each gram its word's number, in word order."""
    sizes = ends - starts + 2
    edges = np.cumsum(sizes) - sizes
    padded = np.empty(int(sizes.sum()), np.uint8)
    place = np.arange(len(padded)) - np.repeat(edges, sizes)
    inner = (place > 0) & (place < np.repeat(sizes, sizes) - 1)
    padded[place == 0], padded[~inner & (place > 0)] = 60, 62
    padded[inner] = data[(np.repeat(starts, sizes) + place - 1)[inner]]
    owner, left = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes) - place
    grams, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        h = np.full(len(at), n, np.uint64)
        for k in range(n):
            h = h * np.uint64(257) + padded[at + k]
        grams.append((mix(h) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(owner[at])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return np.concatenate(grams)[order], np.concatenate(owners)[order]


def _distinct(data: np.ndarray, offsets: np.ndarray):
    """Grams and owners of the distinct words, each word's number among them, and rows' first words."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    _, pick, number = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
    grams, owners = word_grams(data, starts[pick], ends[pick])
    return grams, owners, len(pick), number, first


def train(texts: list[str | None], labels: np.ndarray, seed: int = 7) -> Model:
    """Full-batch Adam on the cross-entropy of the softmax, over vectors, softmax and bias at once."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(BUCKETS), -np.inf)
    raw = [(t or "").encode() for t in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    grams, owners, n_words, number, first = _distinct(np.frombuffer(b"".join(raw), np.uint8), offsets)
    # Each pair of a text and a word once, with the word's share of the text.
    pairs, times = np.unique(np.repeat(np.arange(len(labels)), np.diff(first)) * n_words + number, return_counts=True)
    row, word = pairs // n_words, pairs % n_words
    share = SCALE * times / np.diff(first)[row]
    per_word = np.bincount(owners, minlength=n_words)
    gram_share = 1 / per_word[owners]

    def average(at: np.ndarray, to: np.ndarray, weight: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(to, v[at] * weight, size) for v in values])

    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.05, (DIMENSIONS, BUCKETS)), rng.normal(0, 0.5, (2, DIMENSIONS)), np.zeros((2, 1))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    wanted = np.stack([labels == 0, labels == 1]).astype(float)
    for step in range(1, EPOCHS + 1):
        vectors, softmax, bias = params
        texts_at = average(word, row, share, average(grams, owners, gram_share, vectors, n_words), len(labels))
        z = softmax @ texts_at + bias
        p = np.exp(z - z.max(0))
        error = (p / p.sum(0) - wanted) / len(labels)
        back = average(row, word, share, softmax.T @ error, n_words)
        gradients = [average(owners, grams, gram_share, back, BUCKETS), error @ texts_at.T, error.sum(1, keepdims=True)]
        for value, (m, v), g in zip(params, moments, gradients, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    vectors, softmax, bias = params
    odds = softmax[1] - softmax[0]
    return Model(SCALE * odds @ vectors, float(bias[1, 0] - bias[0, 0]))


def _scorer(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            grams, owners, n_words, number, first = _distinct(data, offsets)
            sums = np.bincount(owners, model.weights[grams], n_words) / np.maximum(1, np.bincount(owners, minlength=n_words))
            running = np.concatenate([[0.0], np.cumsum(sums[number])])
            mean = (running[first[1:]] - running[first[:-1]]) / np.maximum(1, np.diff(first))
            odds = np.clip(mean + model.bias, -500, 500)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-odds)))], ["id", "score"])

    return score


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on ``labels`` (``doc_id, toxic``), at most ``sample`` documents of each class."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    picked = usable.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(sample).unionByName(
        usable.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(sample)
    )
    rows = join_bounded(docs.select("doc_id", "text"), picked, "doc_id", rows=2 * sample).orderBy("doc_id").select("text", "toxic").collect()
    model = train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))
    # The sample has more toxic documents than the labels; the bias takes the true share.
    n = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(n) == 2:
        model.bias += float(np.log(n[1] / n[0]) - np.log(min(n[1], sample) / min(n[0], sample)))
    return model


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: a score between 0 and 1. A third of the ids, by hash, is held out of training."""

    def third(col: str):
        return F.pmod(F.crc32(F.col(col).cast("string")), F.lit(3))

    model = fit(docs, labels.where(third("doc_id") != 1))
    scored = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(_scorer(model), "id long, score double")
    return scored.select(
        F.col("id").alias("doc_id"),
        (third("id") == 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
