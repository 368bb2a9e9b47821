"""Find and remove benchmark passages in training text with a generalised suffix automaton.

Benchmark items are normalised to lower-cased words and put into one automaton whose states stand
for all word sequences that occur in some item. Training words are streamed through it; the state
reached and the length matched so far tell at each word how long a stretch just read also stands
in an item. Words inside a match of at least ``WINDOW`` words, or of a whole shorter item, are hit.

The items are split into blocks of about ``BLOCK_WORDS`` words, one automaton each, and the
documents are read once per block, so neither side's size is limited by memory. Benchmarks of up
to that size, the usual case, take a single pass.

Null texts have no words. Items without words never match; items without an id match but aren't
listed. Repeated documents and items are handled row by row. Extra columns pass through, except
that names starting with an underscore are reserved for working columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import ensure_checkpoint_dir

WINDOW = 10
BLOCK_WORDS = 500_000
MAX_COVERAGE = 0.5  # documents with a larger share of hit words are dropped whole

# Digits, letters and everything beyond ASCII; matched on UTF-8 bytes.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower()


class Automaton:
    """Suffix automaton of several word sequences, none running into the next."""

    def __init__(self, items: list[tuple[object, list[bytes]]]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.vocabulary = {w for _, words in items for w in words}
        self.shortest = min((min(len(w), WINDOW) for _, w in items if w), default=WINDOW)
        # Items whose windows end in a state, by the window's length (WINDOW, or less for short items).
        self.windows: list[dict[int, set] | None] = [None] * len(self.next)
        for item, words in items:
            state = matched = 0
            for k, w in enumerate(words):
                state, matched = self.step(state, matched, w)
                size = min(len(words), WINDOW)
                if k + 1 >= size:
                    at = self._holding(state, size)
                    if self.windows[at] is None:
                        self.windows[at] = {}
                    self.windows[at].setdefault(size, set()).add(item)
        # The nearest state with windows, going from each to ever shorter suffixes.
        self.near = [-1] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[s] = s if self.windows[s] else self.near[self.link[s]]

    def _add(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the shorter sequences that arrive from ``state``."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        self.link[target] = copy
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words read."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def step(self, state: int, matched: int, word: bytes) -> tuple[int, int]:
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        to = self.next[state].get(word)
        return (0, 0) if to is None else (to, matched + 1)

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged ranges of hit words, and the items whose windows occur."""
        ranges: list[tuple[int, int]] = []
        items: set = set()
        known = [w in self.vocabulary for w in words]
        at = 0
        while at < len(words):
            # Only runs of item words that are long enough can hold a window.
            try:
                at = known.index(True, at)
            except ValueError:
                break
            try:
                end = known.index(False, at)
            except ValueError:
                end = len(words)
            if end - at >= self.shortest:
                state = matched = 0
                for k in range(at, end):
                    state, matched = self.step(state, matched, words[k])
                    near = self.near[state]
                    while near > 0:
                        for size, found in self.windows[near].items():
                            if size <= matched:
                                items |= found
                                start = k + 1 - size
                                while ranges and ranges[-1][1] >= start:
                                    start = min(start, ranges.pop()[0])
                                ranges.append((start, k + 1))
                        near = self.near[self.link[near]]
            at = end
        return ranges, items


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words."""
    raw = text.encode("utf-8", "replace")
    places = [m.span() for m in WORDS.finditer(raw.lower())]
    kept, at = [], 0
    for a, b in spans:
        kept.append(raw[at : places[a][0]])
        at = places[b - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _scan(automaton: Automaton, text_col: str, cut: bool):
    """Add the automaton's matches to those found before; with ``cut``, take all of them out of the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, found, texts = [], [], [], []
            for value, old, before in zip(*(batch.column(c) for c in (text_col, "_spans", "_items")), strict=True):
                text = value.as_py()
                words = WORDS.findall(normalised(text))
                ranges, items = automaton.hits(words)
                counts.append(len(words))
                spans.append(_merged([(s["a"], s["b"]) for s in old.as_py()] + ranges))
                found.append(sorted({*before.as_py(), *(str(i) for i in items if i is not None)}))
                if cut:
                    texts.append(_without(text, spans[-1]) if spans[-1] else text)
            new = {
                "_n_words": pa.array(counts, pa.int64()),
                "_spans": pa.array([[{"a": a, "b": b} for a, b in s] for s in spans], batch.schema.field("_spans").type),
                "_items": pa.array(found, batch.schema.field("_items").type),
            }
            if cut:
                new[text_col] = pa.array(texts, batch.schema.field(text_col).type)
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], schema=batch.schema)

    return scan


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    block_words: int = BLOCK_WORDS,
    cut: bool = False,
) -> DataFrame:
    """The documents with ``_n_words``, ``_spans`` (ranges of hit words) and ``_items`` (matching ids).

    With ``cut``, hit words and what stands between them are taken out of the texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumns(
        {
            "_n_words": F.lit(0).cast("long"),
            "_spans": F.expr("cast(array() as array<struct<a: long, b: long>>)"),
            "_items": F.expr("cast(array() as array<string>)"),
        }
    )
    sized = items.select(F.col(item_col).alias("item"), F.col("text"))
    # A word and its separator take two bytes at least.
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (2 * block_words)))
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        automaton = Automaton([(r["item"], WORDS.findall(normalised(r["text"]))) for r in rows])
        marked = marked.mapInArrow(_scan(automaton, text_col, cut and block == blocks - 1), marked.schema)
        if blocks > 1:
            marked = marked.checkpoint()
    return marked


def decontaminate(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE, text_col: str = "text") -> DataFrame:
    """Documents without their benchmark passages; those mostly made of such passages are dropped."""
    found = find_overlaps(docs, items, text_col, cut=True)
    hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.where(hit <= max_coverage * F.col("_n_words")).select(*docs.columns)


def overlap_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many are hit, and which items' windows occur in it."""
    found = find_overlaps(docs.select("doc_id", "text"), items)
    hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select("doc_id", F.col("_n_words").alias("n_words"), hit.alias("n_hit"), "_items").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
