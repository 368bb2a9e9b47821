"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds its distinct five-word shingles, lower-cased; a shorter text is one shingle
as a whole, a text without words has none. Each set is sketched in rounds: every element is thrown
into one of as many bins as the sketch has coordinates, by a hash of the round, and a bin keeps its least value, earlier
rounds first. After as many rounds as there are bins, each further round fills one given bin, so
every coordinate gets a value however small the set is, and two sets agree in a coordinate with a
probability equal to their Jaccard similarity, concentrated as well as in independent sampling.

Documents that agree in a whole band of coordinates are candidates. There are so many bands that two
sets just similar enough miss each other in all of them with a probability below ``MISSED``. Candidates are compared on their
full sets, and links are joined into components.

Every pair of different texts in a bucket is settled, without writing pairs out. First all members are
compared with one leader, the most central document: it shares most bands with others, as copies with
different edits resemble their common origin more than each other. That joins most of a group into one
component. What is left in buckets with several components is compared in blocks of bounded size: a task
takes two blocks, counts all their common shingles as a matrix product and returns a spanning forest of
the links, at most one row per document. Two blocks of one component are never compared. Equal sets are
linked without comparison, and only one of them takes part.

Null texts have no words. Rows without an id are linked with nothing and kept. Rows that share an
id count as one document. Extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.packing import LOWER, chunks, mix, word_hashes, words
from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

SHINGLE = 5
ROWS = 5  # coordinates in a band
MISSED = 5e-7
SIMILARITY = 85  # percent, unless the caller names another limit
GROUP = 200  # documents compared with one leader in a task's stretch; more are split over tasks
BLOCK = 1_000_000  # shingles in a block of documents that are compared with each other
LEAST_WEIGHT = 2_000  # shingles that a shorter document counts as, which bounds a block's documents
COLUMNS = 4_096  # shingles multiplied at once

_EMPTY = np.uint64(2**64 - 1)


def band_count(similarity: int) -> int:
    """Bands needed to find sets with a similarity of so many percent."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(similarity / 100, 0.99) ** ROWS))


def round_seeds(coordinates: int) -> np.ndarray:
    """Seeds of the rounds that fill a sketch: two for each coordinate."""
    return mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each row, the sorted hashes of its distinct shingles."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    n = len(hashes) - SHINGLE + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE):
        rolled = mix(rolled + hashes[k : k + len(rolled)])
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE:
            yield np.unique(rolled[a : b - SHINGLE + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole + hashes[k : k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def sketch(items: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A non-empty set's value in each coordinate; there are half as many as seeds."""
    coordinates = len(seeds) // 2
    found = np.full(coordinates, _EMPTY)
    at, step = 0, max(1, 1500 // len(items))
    while at < 2 * coordinates and (found == _EMPTY).any():
        rounds = np.arange(at, min(at + step, 2 * coordinates))
        h = mix(items[None, :] ^ seeds[rounds][:, None])
        fixed = (rounds >= coordinates)[:, None]
        bins = np.where(fixed, (rounds - coordinates)[:, None], (h % np.uint64(coordinates)).astype(np.int64)).ravel()
        values = ((rounds.astype(np.uint64)[:, None] << np.uint64(52)) | (h >> np.uint64(12))).ravel()
        order = np.argsort(values)[::-1]
        new = np.full(coordinates, _EMPTY)
        new[bins[order]] = values[order]  # the least value is written last
        found = np.minimum(found, new)
        at += step
    return found


def _signatures(similarity: int):
    """Set sizes, digests and bands of texts, for links of at least this similarity."""
    bands_each = band_count(similarity)
    labels, seeds = np.arange(bands_each, dtype=np.uint64), round_seeds(bands_each * ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            sizes, digests, bands = [], [], []
            for items in shingle_sets(data, offsets):
                sizes.append(len(items))
                digests.append([int(mix(items).sum()), int(mix(items ^ seeds[0]).sum())] if len(items) else [0, 0])
                if len(items):
                    band = labels
                    for column in sketch(items, seeds).reshape(bands_each, ROWS).T:
                        band = mix(band + mix(column))
                    bands.append(band.view(np.int64))
                else:
                    bands.append(None)
            pair = np.array(digests, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part.column("id"),
                    "n": pa.array(sizes, pa.int64()),
                    "d1": pa.array(pair[:, 0]),
                    "d2": pa.array(pair[:, 1]),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    return run


def _verified(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among rows sorted by leader: each leader's own text comes before the others'."""
        leader, own = None, np.zeros(0, np.uint64)
        for part, data, offsets in chunks(batches):
            links = []
            rows = zip(part.column("leader").to_pylist(), part.column("id").to_pylist(), shingle_sets(data, offsets), strict=True)
            for a, b, items in rows:
                if a == b:
                    leader, own = a, items
                elif a == leader:
                    common = len(np.intersect1d(own, items, assume_unique=True))
                    if 100 * common >= similarity * (len(own) + len(items) - common):
                        links.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"]
            )

    return run


def verify(pairs: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs ``leader, id`` whose full sets are similar enough, as ``a, b``.

    Members travel to their leader's text, in groups of ``GROUP`` that can go to different tasks.
    """
    group = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / GROUP))
    sizes = pairs.groupBy("leader").agg(F.count("*").alias("members"))
    members = pairs.join(sizes, "leader").select("leader", "id", group.alias("group"), F.lit(1).alias("place")).checkpoint()
    leaders = members.select("leader", F.col("leader").alias("id"), "group", F.lit(0).alias("place")).distinct()
    needed = members.unionByName(leaders).checkpoint()
    return (
        join_bounded(docs.select("id", "text"), needed, "id")
        .repartition("leader", "group")
        .sortWithinPartitions("leader", "group", "place")
        .select("leader", "id", "text")
        .mapInArrow(_verified(similarity), "a long, b long")
    )


def similar_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """Whether each set is similar enough to each other one, as a square matrix."""
    sizes = np.array([len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    place = np.full(len(times), -1)
    place[shared] = np.arange(len(shared))
    column, row = place[column], np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, len(shared), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, len(shared) - at)), np.float32)
        has[row[a:b], column[a:b] - at] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    return 100 * common >= similarity * (sizes[:, None] + sizes - common)


def _block_links(cell: pa.Table, similarity: int) -> pa.Table:
    """Links that connect all similar documents of the cell, each document with its group's first."""
    sets = [x for _, data, offsets in chunks(iter(cell.to_batches())) for x in shingle_sets(data, offsets)]
    ids, linked = cell.column("id").to_numpy(), similar_sets(sets, similarity)
    group, free = np.arange(len(ids)), np.ones(len(ids), bool)
    for k in range(len(ids)):
        reached = np.array([k]) if free[k] else np.zeros(0, int)
        while len(reached):
            group[reached], free[reached] = k, False
            reached = np.flatnonzero(linked[reached].any(axis=0) & free)
    other = group != np.arange(len(ids))
    return pa.table({"a": ids[group[other]], "b": ids[other]})


def compare_blocks(members: DataFrame, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links ``a, b`` among ``bucket, id, n, component`` that connect all similar members of a bucket.

    A component that fills a block has blocks of its own; smaller ones share theirs.
    """
    weight = F.sum(F.greatest("n", F.lit(LEAST_WEIGHT)))
    sizes = members.groupBy("bucket", "component").agg(weight.alias("weight"))
    owner = F.when(F.col("weight") > BLOCK, F.col("component"))  # null: shared blocks
    owned = sizes.withColumn("owner", F.coalesce(owner.cast("string"), F.lit("shared"))).checkpoint()
    parts = owned.groupBy("bucket", "owner").agg(F.ceil(F.sum("weight") / BLOCK).alias("parts"))
    placed = members.join(owned, ["bucket", "component"]).join(parts, ["bucket", "owner"]).select(
        "bucket", "id", F.struct("owner", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("block")
    )
    blocks = parts.select("bucket", "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    blocks = blocks.select("bucket", F.struct("owner", "part").alias("block")).checkpoint()
    others = blocks.withColumnRenamed("block", "other")
    cells = blocks.join(others, "bucket").where(
        (F.col("block") <= F.col("other")) & ((F.col("block.owner") != F.col("other.owner")) | (F.col("block.owner") == "shared"))
    )
    # Cells whose hashes collide are compared together, which changes no result.
    cells = cells.select(
        "bucket", F.xxhash64("bucket", "block", "other").alias("cell"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")
    )
    needed = placed.join(cells, ["bucket", "block"]).select("cell", "id").distinct().checkpoint()
    texts = join_bounded(docs.select("id", "text"), needed, "id")
    return texts.select("cell", "id", "text").groupBy("cell").applyInArrow(lambda cell: _block_links(cell, similarity), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every linked id: the least id that can be reached.

    Every id takes the least label among its neighbours, then its label's label, until none changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("low"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "low").alias("new"))
        up = labels.select(F.col("id").alias("new"), F.col("component").alias("top"))
        jumped = lower.join(up, "new").select("id", F.least("new", "top").alias("new"), "component").checkpoint()
        changed = jumped.where("new < component").limit(1).count()
        labels = jumped.select("id", F.col("new").alias("component"))
        if not changed:
            return labels


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """``id, n, component``: each document's set size and the least id that it is linked with.

    Sets are linked from a similarity of so many percent.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = read.mapInArrow(_signatures(similarity), "id long, n long, d1 long, d2 long, bands array<long>").checkpoint()

    # Only sets that several documents have are looked up, so a large group of copies is no hot key while they are few.
    sizes = F.count("*").alias("times")
    equal = signed.where("n > 0").groupBy("d1", "d2", "n").agg(F.min("id").alias("first"), sizes).where("times > 1")
    first = join_bounded(signed.select("id", "n", "d1", "d2"), equal.drop("times").checkpoint(), ["d1", "d2", "n"], "left").select(
        "id", "n", F.coalesce("first", "id").alias("first")
    ).checkpoint()
    distinct = signed.join(first.where("id = first and n > 0").select("id").distinct(), "id")
    entries = distinct.select("id", "n", F.explode("bands").alias("bucket")).distinct().checkpoint()
    crowds = entries.groupBy("bucket").count().where("count > 1")
    shared = entries.join(crowds, "bucket").checkpoint()
    if shared.isEmpty():
        return first.select("id", "n", F.col("first").alias("component"))
    central = shared.groupBy("id").agg(F.sum("count").alias("score"))
    ranked = shared.join(central, "id").select("bucket", "id", "n", F.struct(-F.col("score"), "id", "n").alias("rank")).checkpoint()
    lead = ranked.groupBy("bucket").agg(F.min("rank").alias("lead"))
    led = ranked.join(lead, "bucket").where("id != lead.id").select("bucket", "id", "n", "lead").checkpoint()
    alike = 100 * F.least("n", "lead.n") >= similarity * F.greatest("n", "lead.n")
    links = verify(led.where(alike).select(F.col("lead.id").alias("leader"), "id").distinct().checkpoint(), read, similarity)
    labels = components(links)

    # Leaders are settled. The others of a bucket are, once they are in one component.
    labelled = led.join(labels, "id", "left").select("bucket", "id", "n", F.coalesce("component", "id").alias("component"))
    several = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = labelled.join(several.select("bucket"), "bucket").checkpoint()
    if not unsettled.isEmpty():
        known = labels.where("id != component").select(F.col("component").alias("a"), F.col("id").alias("b"))
        labels = components(compare_blocks(unsettled, read, similarity).unionByName(known))
    return first.join(labels.withColumnRenamed("id", "first"), "first", "left").select(
        "id", "n", F.coalesce("component", "first").alias("component")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """One document of each group, the one with the least id, with its own columns."""
    later = near_duplicate_groups(docs, id_col, text_col, similarity).where("id != component").select(F.col("id").alias(id_col))
    return docs.join(later.distinct(), id_col, "left_anti").select(*docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of shingles, its component and whether it is the one to keep."""
    groups = near_duplicate_groups(docs)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
