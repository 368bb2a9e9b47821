"""Source mixes against targets worked out by plain arithmetic."""

import re
from collections import Counter, defaultdict

import pytest

from sheaf.llm.mixing import mix_report, mix_sources

SCHEMA = "doc_id long, text string, source string, copy string"


def targets(sizes):
    """Shares by weight 3, 1, 2, ..., where no source gets more than twice its size and the others take the excess."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    left, open_, found = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            return found | share
        found |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(found[s] for s in full)
        open_ -= full
    return found


def test_targets_and_copies(spark):
    size_of = {"a": 900, "b": 40, "c": 300, "Z": 120, "é": 60, None: 200}
    rows = [(k, "w " * (1 + k % 9), s, "x") for k, s in enumerate(s for s, n in size_of.items() for _ in range(n))]
    rows += [(-1, None, "a", "x"), (-2, "", "only empty", "x"), (-3, " \t\n", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want, source_of = targets(sizes), {r[0]: r[2] for r in rows}
    got = mix_report(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r["doc_id"]]
        rate = want[source] / sizes[source] if sizes[source] else 0
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(want[source])
        assert r["taken"] in {r["size"] * int(rate + 1e-9), r["size"] * int(rate + 1 - 1e-9)}
        taken[source] += r["taken"]
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=9)
    # The written mix holds each document as often as the report says.
    copies = Counter(r["doc_id"] for r in mix_sources(docs).collect())
    assert all(copies[r["doc_id"]] * r["size"] == r["taken"] for r in got)
