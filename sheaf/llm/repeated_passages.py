"""Remove passages that repeat an earlier one byte for byte, by sorting suffixes in buckets.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier, in a document with
a smaller id or earlier in the same one. Sorting every suffix of a corpus would take many times its
size, so suffixes are compared through a cover: a sample of positions such that two equal strings
of ``LENGTH`` bytes have a sampled position at the same offset. The sample takes the position with
the least hash in each stretch, about 3% of all. Suffixes then fall into buckets by what stands at
their sampled position:

1. A bucket is sorted by the ranks (hashes) of the stretches around its positions. Whole stretches
   that occur earlier are settled there; this resolves long ties without comparing their bytes.
2. Only where a bucket holds different stretches are they cut into pieces of up to ``PIECE`` suffixes, at
   the same distances from the sampled position. Pieces fall into buckets by the bytes that all their
   suffixes share, so one whose bytes occur nowhere else is done with.
3. Only where such a bucket holds different pieces are their suffixes ranked one by one.

Buckets are sorted by Spark, on disk if need be, and read as a stream with a few rows of state, so
memory does not depend on how often a passage repeats. Texts are UTF-8 bytes; null counts as empty.
Rows without an id are neither compared nor changed. Rows that share an id count as one document.
Extra columns pass through, except that ``_spans`` is reserved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.packing import chunks, mix
from sheaf.session import ensure_checkpoint_dir

LENGTH = 100
SAMPLE = 32  # bytes looked at to choose and name a sampled position
PIECE = 8
CHUNK = 1_000_000  # bytes hashed at once; arrays of about 60 times this size are held

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


# A run of suffixes is one number, ordered by its start: the start, how far from there its sampled position
# is, and how many suffixes it has. The last two are at most LENGTH.
def _packed(start: np.ndarray, ahead: np.ndarray, n: np.ndarray) -> np.ndarray:
    return start << 16 | ahead << 8 | n


def _unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return run >> 16, run >> 8 & 0xFF, run & 0xFF


class _Hashes:
    """Hashes of any stretch of the data, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        def powers(base: int) -> np.ndarray:
            p = np.full(len(data) + 1, base, np.uint64)
            p[0] = 1
            return np.cumprod(p)

        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(_BASE)[:-1], out=self.sums[1:])
        self.back = powers(_INVERSE)

    def all(self, length: int) -> np.ndarray:
        d = self.sums[length:] - self.sums[:-length]
        d *= self.back[: len(d)]
        return mix(d)

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes that share a sampled position: its name, the run's rank, and where it starts."""
    for part, data, offsets in chunks(batches, size=CHUNK):
        if len(data) < LENGTH:
            continue
        hashes = _Hashes(data)
        names = hashes.all(SAMPLE)
        place = np.uint64((1 << len(data).bit_length()) - 1)
        least = (names & ~place) | np.arange(len(names), dtype=np.uint64)
        width, span = LENGTH - SAMPLE + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
        whole = np.arange(len(least)) + LENGTH <= offsets[row + 1]
        sampled = (least & place).astype(np.int64)
        new = whole.copy()
        new[1:] &= ~whole[:-1] | (sampled[1:] != sampled[:-1]) | (row[1:] != row[:-1])
        starts = np.flatnonzero(new)
        if not len(starts):
            continue
        counts = np.add.reduceat(whole.astype(np.int64), starts)
        inside = row[starts]
        yield pa.RecordBatch.from_pydict(
            {
                "bucket": names[sampled[starts]].view(np.int64),
                "rank": hashes.at(starts, starts + counts + LENGTH - 1).view(np.int64),
                "id": part.column("id").take(pa.array(inside)),
                "run": _packed(starts - offsets[inside], sampled[starts] - starts, counts),
            }
        )


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket, rank and position: later equals, and firsts among different ranks.

    ``open`` is false for suffixes that occur earlier, true for those still to be ranked in smaller pieces.
    """
    names = ["bucket", "rank", "id", "run"]
    last = None  # the row before
    waiting = None  # the first row of a bucket that has had one rank so far
    for batch in batches:
        rows = np.stack([batch.column(n).to_numpy() for n in names])
        before = np.full(rows.shape, -1)
        before[:, 1:] = rows[:, :-1]
        same_bucket = rows[0] == before[0]
        if last is not None:
            before[:, 0] = last
            same_bucket[0] = rows[0, 0] == last[0]
        elif rows.shape[1]:
            same_bucket[0] = False
        same_rank = same_bucket & (rows[1] == before[1])
        repeated = same_rank & (rows[2] == before[2]) & (rows[3] == before[3])
        if rows.shape[1]:
            last = rows[:, -1]
        firsts, opens = rows[:, ~same_rank], (same_bucket & ~same_rank)[~same_rank]
        if waiting is not None:
            firsts, opens = np.column_stack([waiting, firsts]), np.concatenate([[False], opens])
        # The first rank of a bucket is open as well once another follows.
        opens[:-1] |= opens[1:]
        # Once a bucket is known to have several ranks, what follows in it is open by itself.
        waiting = None if not len(opens) or opens[-1] else firsts[:, -1]
        later = rows[:, same_rank & ~repeated]
        out = np.column_stack([later[2:], firsts[2:, opens]])
        yield pa.RecordBatch.from_pydict({"id": out[0], "run": out[1], "open": np.arange(out.shape[1]) >= later.shape[1]})


def _pieces(size: int):
    """A function that cuts open runs into pieces of up to ``size`` suffixes, with their buckets and ranks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, size=CHUNK):
            hashes = _Hashes(data)
            open_runs = part.column("runs")
            row = np.repeat(np.arange(len(part)), open_runs.value_lengths().to_numpy())
            start, ahead, n = _unpacked(open_runs.flatten().to_numpy())
            # Suffixes at the same distance from the sampled position are in pieces of the same number.
            last = (ahead - n + 1) // size
            count = ahead // size - last + 1
            of = np.repeat(np.arange(len(n)), count)
            number = last[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            sampled = (start + ahead)[of]
            first = np.maximum(start[of], sampled - number * size - size + 1)
            end = np.minimum((start + n)[of], sampled - number * size + 1)
            shared = sampled - number * size + offsets[row[of]]
            at = first + offsets[row[of]]
            upto = at + (end - first) + LENGTH - 1
            # Single suffixes are told apart by two hashes, as nothing else does.
            rank = hashes.at(at, upto) if size > 1 else hashes.at(at, at + LENGTH // 2)
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": hashes.at(shared, shared + LENGTH - size + 1).view(np.int64),
                    "rank": rank.view(np.int64),
                    "id": part.column("id").take(pa.array(row[of])),
                    "run": _packed(first, sampled - first, end - first),
                }
            )

    return run


def _ranked(rows: DataFrame) -> DataFrame:
    ordered = rows.repartition("bucket").sortWithinPartitions("bucket", "rank", "id", "run")
    return ordered.mapInArrow(_sorted_buckets, "id long, run long, open boolean")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id, _spans`` for documents ``id, text``: runs of suffixes that occur earlier."""
    ensure_checkpoint_dir(docs.sparkSession)
    columns = "bucket long, rank long, id long, run long"
    ranked = _ranked(docs.mapInArrow(_stretches, columns)).checkpoint()
    found = ranked.where("not open")
    for size in (PIECE, 1):
        runs = ranked.where("open").groupBy("id").agg(F.collect_set("run").alias("runs"))
        ranked = _ranked(docs.join(runs, "id").select("id", "text", "runs").mapInArrow(_pieces(size), columns))
        found = found.unionByName(ranked.where("not open"))
    return found.groupBy("id").agg(F.collect_list("run").alias("_spans"))


def _kept(data: np.ndarray, spans: pa.ListScalar) -> np.ndarray:
    """True for the bytes that stay."""
    if not spans.is_valid:
        return np.ones(len(data), bool)
    start, _, n = _unpacked(spans.values.to_numpy())
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, np.minimum(start, len(data)), 1)
    np.add.at(edges, np.minimum(start + n + LENGTH - 1, len(data)), -1)
    return np.cumsum(edges[:-1]) == 0


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in chunks(batches):
        rows = []
        for k, spans in enumerate(part.column("_spans")):
            own = data[offsets[k] : offsets[k + 1]]
            stays = _kept(own, spans)
            runs = np.count_nonzero(~stays[1:] & stays[:-1]) + (len(own) > 0 and not stays[0])
            rows.append((len(own), len(own) - int(stays.sum()), int(runs), hashlib.sha256(own[stays].tobytes()).hexdigest()))
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *map(pa.array, columns)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the spans. A character that loses some of its bytes goes whole."""
    for part, data, offsets in chunks(batches):
        texts = [
            data[a:b][_kept(data[a:b], spans)].tobytes().decode("utf-8", "ignore")
            for a, b, spans in zip(offsets[:-1], offsets[1:], part.column("_spans"), strict=True)
        ]
        at = part.schema.get_field_index("text")
        yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).drop_columns(["_spans"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated passages; those of which nothing is left are dropped."""
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    spans = repeated_spans(plain)
    touched = docs.join(spans.withColumnRenamed("id", id_col), id_col, "left").select(*docs.columns, "_spans")
    whole = touched.withColumnRenamed(text_col, "text") if text_col != "text" else touched
    cut = whole.mapInArrow(_cut, whole.drop("_spans").schema).where("trim(text) != ''")
    return cut.withColumnRenamed("text", text_col) if text_col != "text" else cut


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many go, in how many runs, and a digest of what stays."""
    read = docs.select(F.col("doc_id").alias("id"), "text")
    # Texts are joined by id twice, here and for single suffixes; with equal filters they are shuffled once.
    known = read.where("id is not null")
    found = known.join(repeated_spans(known), "id", "left").select("id", "text", "_spans")
    found = found.unionByName(read.where("id is null"), allowMissingColumns=True)
    return found.mapInArrow(_report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
