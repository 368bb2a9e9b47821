"""Group spelling variants: words one edit apart, each led to its commonest neighbour.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Words become
vectors of letter counts; one edit changes a count by one, or two counts if it replaces a letter, so near
words have a squared distance of at most two. Products of such vectors (Gram matrices) give all distances
of two blocks at once, and the few pairs within reach are then compared letter by letter.

Only adjacent blocks are multiplied. A block holds words with the same number of letters of each of
``KINDS`` kinds, and so of one length; one edit leads from a block to one of at most 43. A block with more than
``BLOCK`` words is split. Each pair of adjacent blocks meets once: the words of one stay in a task and
those of the other pass by as a stream, so memory is bounded whatever the number of words. Tasks return
each word's number of near words and the best of them, never the pairs.

Null and empty texts have no words. A word repeated in one text counts as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.packing import meetings
from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

RUN = "[A-Za-zÀ-ÿ]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
MIN_LETTERS, MIN_COUNT = 6, 5
RATIO = 5  # a form is at least so many times as frequent as its variant
KINDS = 6
BLOCK = 4_096  # words that stay in a task at once, about
PRODUCTS = 4_000_000  # distances worked out at once
STEPS = 5  # doublings that follow a chain of forms to its end: counts grow by RATIO in each link, so 27 links are the most

_PLACE = np.zeros(256, np.int64)
_PLACE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))

HOME, SAME, OTHER = 0, 1, 2  # a word that stays, one that visits its own block, one that visits another


def lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, A-Z lower-cased; short and rare ones are left out."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"({RUN})"))
    long = F.filter(runs, lambda w: F.char_length(w) >= min_letters)
    words = docs.select(F.explode(F.transform(long, lowered)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class _Words:
    """Letter counts and letters of a batch of words, which is in order of preference."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.words, self.n = batch.column("word"), batch.column("n").to_numpy()
        letters = np.frombuffer("".join(self.words.to_pylist()).encode("latin-1"), np.uint8)
        self.sizes = pc.utf8_length(self.words).to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(self.n)), self.sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        width = int(self.sizes.max()) + 1  # a column of zeros ends every comparison
        self.ahead, self.back = np.zeros((2, len(self.n), width), np.uint8)
        self.ahead[row, place] = self.back[row, self.sizes[row] - 1 - place] = letters
        cells = np.bincount(row * len(LETTERS) + _PLACE[letters], minlength=len(self.n) * len(LETTERS))
        self.counts = cells.reshape(len(self.n), -1).astype(np.float32)
        self.square = (self.counts**2).sum(axis=1)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two rows have in common before the first difference."""
    width = min(a.shape[1], b.shape[1])
    differ = a[:, :width] != b[:, :width]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), width)


def near_pairs(a: _Words, b: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` that are one edit apart."""
    found = []
    step = max(1, PRODUCTS // len(b.n))
    for at in range(0, len(a.n), step):
        distance = a.counts[at : at + step] @ (-2 * b.counts.T)
        distance += a.square[at : at + step, None]
        distance += b.square
        i, j = np.divmod(np.flatnonzero((distance <= 2) & (distance > 0)), len(b.n))
        i += at
        for k in range(0, len(i), PRODUCTS // 32):
            x, y = i[k : k + PRODUCTS // 32], j[k : k + PRODUCTS // 32]
            longer = np.maximum(a.sizes[x], b.sizes[y])
            same = _shared(a.ahead[x], b.ahead[y]) + _shared(a.back[x], b.back[y]) >= longer - 1
            found.append((x[same], y[same]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def _best(own: _Words, near: _Words, rows: np.ndarray, partners: np.ndarray) -> pa.RecordBatch:
    """Each word's number of near words, and the first of them."""
    count = np.bincount(rows, minlength=len(own.n))
    first = np.full(len(own.n), len(near.n))
    np.minimum.at(first, rows, partners)
    has = np.flatnonzero(count)
    return pa.RecordBatch.from_pydict(
        {
            "word": own.words.take(pa.array(has)),
            "n_near": count[has].astype(np.int64),
            "form_n": near.n[first[has]],
            "form": near.words.take(pa.array(first[has])),
        }
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kind, home, visitors in meetings(batches, _Words):
        for held in home:
            i, j = near_pairs(held, visitors)
            yield _best(visitors, held, j, i)
            if kind == OTHER:
                yield _best(held, visitors, i, j)


def near_words(counted: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for words that have near ones: how many, and the commonest with its count.

    Of equally common ones the first in code-point order is taken.
    """
    kinds = ["".join(c for c in LETTERS if ord(c) % KINDS == k) for k in range(KINDS)]
    size = [F.char_length("word") - F.char_length(F.translate("word", k, "")) for k in kinds]
    mixed = counted.select("word", "n", F.array(*size).alias("mix")).checkpoint()
    blocks = mixed.groupBy("mix").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).checkpoint()
    own = join_bounded(mixed, blocks, "mix").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))

    def moved(i: int, j: int | None = None) -> Column:
        """The word's mix without a letter of kind ``i``, and with one of kind ``j`` instead."""
        return F.array(*[F.get("mix", F.lit(k)) - int(k == i) + int(k == j) for k in range(KINDS)])

    others = F.array(*[moved(i) for i in range(KINDS)], *[moved(i, j) for i in range(KINDS) for j in range(i)])
    away = join_bounded(mixed.select("word", "n", F.explode(others).alias("mix")), blocks, "mix")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    visits = (
        own.select("word", "n", "mix", "part", F.lit(HOME).alias("kind"))
        .unionByName(own.select("word", "n", "mix", "part", F.lit(SAME).alias("kind")))
        .unionByName(
            own.where("part > 0").select("word", "n", "mix", F.explode(F.sequence(F.lit(0).cast("long"), F.col("part") - 1)).alias("part"), F.lit(OTHER).alias("kind"))
        )
        .unionByName(away.select("word", "n", "mix", every, F.lit(OTHER).alias("kind")))
    )
    met = (
        visits.select(F.xxhash64("mix", "part").alias("key"), "kind", "word", "n")
        .repartition("key")
        .sortWithinPartitions("key", "kind", F.desc("n"), "word")
        .mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    )
    best = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    return best.select("word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the texts.

    ``form`` is the commonest near word if it is ``RATIO`` times as frequent, else null; ``root`` is
    where forms of forms end.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = word_counts(docs, text_col).checkpoint()
    near = counted.join(near_words(counted), "word", "left")
    leads = F.col("form_n") >= RATIO * F.col("n")
    words = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(STEPS):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
