"""Score texts with a probabilistic suffix tree over their bytes.

A text is spelt as its words, A-Z lower-cased and each closed by a space, and one end. The tree
predicts every byte, those of unseen words included, from the longest suffix of what precedes it
that is a state; suffixes cross word borders, so word order counts. States are contexts of up to
``DEPTH`` bytes that occur at least ``LEAST_COUNT`` times in training and whose next-byte distribution
diverges from that of the longest shorter state. Each distribution is smoothed with the one of that
state, down to a uniform one, so every text has a probability. The more different bytes have followed a
context, the likelier is a new one, and the more the shorter state weighs.

A window is a byte with the ``DEPTH`` before it. Each distinct window's probability is worked out
once. All contexts that end in the same ``SHORT`` + 1 bytes are in one partition, so the tree is
never held as a whole and grows with the corpus. The most frequent windows and words are looked
up where the texts are read; only the others are shuffled and joined.

Beside it stands a base score from plain word counts, in which all words that training never saw are
one symbol. Words are matched by 63-bit hashes. Null texts have only their end. Rows that share an id
are scored as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.packing import LOWER, WORD, chunks, mix, word_hashes, words
from sheaf.session import ensure_checkpoint_dir

DEPTH = 6
SHORT = 2  # contexts up to this length are few enough to be known everywhere
LEAST_COUNT = 2
DIVERGENCE = 1.0  # nats that a context must save over its shorter one, all occurrences together
PRIOR = 4.0  # weight of the shorter context in a smoothed distribution, for each different byte that follows the longer one
FREQUENT_WINDOWS, FREQUENT_WORDS = 3_000_000, 200_000  # at most so many are sent everywhere
SCORED_BYTES = 1_000_000  # bytes of text scored at once, which take about 180 times their size
GROUP = 200_000  # windows whose contexts are worked out together, about
ALPHA = 0.1  # added to counts in the base score

_IS_WORD = np.uint64(1 << 63)  # words are negative as signed numbers, windows are not
_END_WORD = _IS_WORD | np.uint64(1)
_NEXT = 0xFF << 8 * DEPTH  # where a window holds the byte to predict; its context is below, last byte lowest
_SPACE, _BREAK = 32, 10  # neither occurs within a word


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all rows in order, and how many each row has.

    A row's first context is a break; what lies before it is 0.
    """
    n_words = np.diff(first)
    after = np.append(0, np.cumsum(ends - starts + 1))
    spaces = after[1:] + np.repeat(np.arange(len(n_words)), n_words)
    breaks = np.append(0, after[first[1:]] + np.arange(1, len(n_words) + 1))
    letters = np.ones(breaks[-1] + 1, bool)
    letters[spaces] = letters[breaks] = False
    spelt = np.full(len(letters), _SPACE, np.uint64)
    spelt[breaks] = _BREAK
    spelt[letters] = data[WORD[data]]
    found = spelt[1:] << np.uint64(8 * DEPTH)
    for k in range(DEPTH):
        found[k:] |= spelt[: len(found) - k] << np.uint64(8 * k)
    for k in range(1, DEPTH):
        early = breaks[:-1] + k - 1
        early = early[early < breaks[1:]]
        found[early] &= np.uint64(_NEXT | (1 << 8 * k) - 1)
    return found, np.diff(breaks)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Words, ends included, and windows, each with the rows they are in."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    rows = np.arange(len(offsets) - 1)
    own = np.append(word_hashes(data, starts, ends) | _IS_WORD, np.full(len(rows), _END_WORD))
    found, sizes = windows(data, starts, ends, first)
    return (own, np.append(np.repeat(rows, np.diff(first)), rows)), (found, np.repeat(rows, sizes))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and windows of each chunk with how often they occur in training texts and in all."""
    for part, data, offsets in chunks(batches):
        train = part.column("train").to_numpy(zero_copy_only=False).astype(bool)
        for own, row in _symbols(data, offsets):
            keys, total = np.unique(own, return_counts=True)
            learnt, times = np.unique(own[train[row]], return_counts=True)
            trained = np.zeros(len(keys), np.int64)
            trained[np.searchsorted(keys, learnt)] = times
            yield pa.RecordBatch.from_pydict({"hash": keys.view(np.int64), "trained": trained, "total": total.astype(np.int64)})


def refine(p: np.ndarray, found: np.ndarray, n: np.ndarray, lengths: range) -> np.ndarray:
    """Probabilities of distinct windows by their contexts of the given lengths, from those by shorter ones.

    ``n`` counts the windows in training. All windows with a context in common must be there.
    """
    for length in lengths:
        _, state = np.unique(found & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        _, first, branch = np.unique(found & np.uint64(_NEXT | (1 << 8 * length) - 1), return_index=True, return_inverse=True)
        total, follows = np.bincount(state, n)[state], np.bincount(branch, n)
        weight = PRIOR * np.maximum(1, np.bincount(state[first], follows > 0))[state]
        longer = (follows[branch] + weight * p) / (total + weight)
        saved = np.bincount(state, n * np.log(longer / p))[state]
        p = np.where((total >= LEAST_COUNT) & (saved >= DIVERGENCE), longer, p)
    return p


def window_scores(counted: DataFrame) -> DataFrame:
    """``hash, total, log``: the log-probability (base 10) of each window of ``hash, trained, total``."""
    head = F.col("hash").bitwiseAND(F.lit(_NEXT | (1 << 8 * SHORT) - 1))
    short = counted.groupBy(head.alias("hash")).agg(F.sum("trained").alias("n"), F.count("*").alias("windows")).orderBy("hash").toArrow()
    heads = short["hash"].to_numpy().view(np.uint64)
    by_head = refine(np.full(len(heads), 1 / 256), heads, short["n"].to_numpy().astype(float), range(SHORT + 1))

    def score(group: pa.Table) -> pa.Table:
        found = group.column("hash").to_numpy().view(np.uint64)
        p = by_head[np.searchsorted(heads, found & np.uint64(_NEXT | (1 << 8 * SHORT) - 1))]
        p = refine(p, found, group.column("trained").to_numpy().astype(float), range(SHORT + 1, DEPTH + 1))
        return pa.table({"hash": group.column("hash"), "total": group.column("total"), "log": np.log10(p)})

    tail = F.col("hash").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    groups = max(64, int(short["windows"].to_numpy().sum()) // GROUP)
    return counted.groupBy(F.pmod(F.xxhash64(tail), F.lit(groups))).applyInArrow(score, "hash long, total long, log double")


def _frequent(scored: DataFrame, most: int, *columns: str) -> tuple[object, list[np.ndarray]]:
    """A condition that at most ``most`` rows of ``scored`` meet, by their ``level``, and those rows' columns in order of hash."""
    least, held = None, 0
    for r in scored.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += r["count"]
        if held > most:
            break
        least = r["level"]
    often = F.col("level") >= least if least is not None else F.lit(False)
    rows = scored.where(often).select("hash", *columns).orderBy("hash").toArrow()
    return often, [rows["hash"].to_numpy().view(np.uint64), *(rows[c].to_numpy() for c in columns)]


def _text_scorer(by_word: list[np.ndarray], by_window: list[np.ndarray]):
    """Sums over frequent symbols for each text, and one row for each of its other distinct symbols."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, size=SCORED_BYTES):
            n, sums, rare = len(part), [], []
            both = _symbols(data, offsets)
            for (own, row), (hashes, *values) in zip(both, (by_word, by_window), strict=True):
                keys, number = np.unique(own, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, keys), max(len(hashes) - 1, 0))
                seen = hashes[at] == keys if len(hashes) else np.zeros(len(keys), bool)
                for v in values:
                    known = np.zeros(len(keys))
                    known[seen] = v[at[seen]]
                    sums.append(np.bincount(row, known[number], n))
                other = ~seen[number]
                pairs, times = np.unique((row[other] << 32) | number[other], return_counts=True)
                rare.append((pairs >> 32, keys[pairs & 0xFFFFFFFF], times))
            rows, symbols, times = (np.concatenate(x) for x in zip(*rare, strict=True))
            # Sums take a random key, which spreads them over the join's partitions.
            key = np.append(mix(offsets[:-1].astype(np.uint64) + np.uint64(len(data))), symbols)
            own = pa.StructArray.from_arrays(
                [pa.array(x) for x in (np.bincount(both[0][1], minlength=n), sums[0].astype(np.int64), sums[1], sums[2])],
                ["n_tokens", "n_known", "base", "log"],
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "id": pa.concat_arrays([part.column("id"), part.column("id").take(pa.array(rows))]),
                    "hash": key.view(np.int64),
                    "times": np.append(np.zeros(n, np.int64), times).astype(np.int32),
                    "sums": pa.concat_arrays([own, pa.nulls(len(rows), own.type)]),
                }
            )

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``id, text, train``; learn from the rows where ``train`` is true."""
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.mapInArrow(_counts, "hash long, trained long, total long")
    table = counted.groupBy("hash").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")).checkpoint()
    own = table.where("hash < 0")
    n, v = own.agg(F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    n = n or 0
    base = F.log10((F.col("trained") + ALPHA) / F.lit(n + ALPHA * (v + 1)))
    level = F.floor(8 * F.log2("total")).alias("level")
    by_word = own.select("hash", level, (F.col("trained") > 0).cast("int").alias("known"), base.alias("word_base")).checkpoint()
    by_window = window_scores(table.where("hash >= 0")).select("hash", level, F.col("log").cast("float").alias("word_log")).checkpoint()
    often, words_here = _frequent(by_word, FREQUENT_WORDS, "known", "word_base")
    common, windows_here = _frequent(by_window, FREQUENT_WINDOWS, "word_log")
    sums = "struct<n_tokens: long, n_known: long, base: double, log: double>"
    parts = docs.mapInArrow(_text_scorer(words_here, windows_here), f"id long, hash long, times int, sums {sums}")
    rare = by_word.where(~often).select("hash", "known", "word_base", F.lit(0.0).cast("float").alias("word_log")).unionByName(
        by_window.where(~common).select("hash", F.lit(0).alias("known"), F.lit(0.0).alias("word_base"), "word_log")
    )
    joined = parts.join(rare, "hash", "left")

    def both(own: str, symbol: str) -> object:
        return F.sum(F.coalesce(F.col(f"sums.{own}"), F.col("times") * F.col(symbol)))

    return joined.groupBy("id").agg(
        F.sum("sums.n_tokens").alias("n_tokens"),
        both("n_known", "known").alias("n_known"),
        both("base", "word_base").alias("base_score"),
        both("log", "word_log").alias("score"),
    ).withColumn("train_tokens", F.lit(n).cast("long"))


def score_report(docs: DataFrame) -> DataFrame:
    """Per document its log10 probability beside that of plain word counts; a tenth is held out."""
    tenth = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10))
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text", F.coalesce(tenth != 0, F.lit(True)).alias("train")))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", F.coalesce(tenth == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
