"""Numpy views of text columns inside Arrow batches: their bytes, words and word hashes.

Texts are handled as UTF-8 bytes in chunks of bounded size, so memory does not depend on how many
rows a batch has. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.ones(256, dtype=bool)  # every byte but ASCII white space
WORD[[9, 10, 11, 12, 13, 32]] = False


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the column's bytes and row offsets, about ``size`` bytes each.

    A longer text is a slice of its own.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row where its words begin in them."""
    inside = WORD[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    start[first], end[last] = inside[first], inside[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(firsts, sizes)
    powers = np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    values = (data[place + np.repeat(starts, sizes)].astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[place]
    return mix(np.add.reduceat(values, firsts) + sizes.astype(np.uint64))



def meetings(batches: Iterator[pa.RecordBatch], prepare: Callable[[pa.RecordBatch], object]) -> Iterator[tuple[int, list, object]]:
    """The visitors of each key, batch by batch, with their kind and all rows that stay at that key.

    Rows are sorted by ``key`` and ``kind``; those of kind 0 stay, all others are visitors. Both are
    handed on as ``prepare`` makes them of their batches. Only the rows that stay are held.
    """
    home, at = [], None
    for batch in batches:
        keys, kinds = batch.column("key").to_numpy(), batch.column("kind").to_numpy()
        edges = np.flatnonzero((keys[1:] != keys[:-1]) | (kinds[1:] != kinds[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(keys)], strict=True):
            if a == b:
                continue
            if keys[a] != at:
                home, at = [], keys[a]
            if kinds[a] == 0:
                home.append(prepare(batch.slice(a, b - a)))
            elif home:
                yield int(kinds[a]), home, prepare(batch.slice(a, b - a))
