"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

from sheaf.llm import spelling_variants as sv


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute(texts):
    low = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall(sv.RUN, t or "")]
    n = {w: c for w, c in Counter(low).items() if len(w) >= 6 and c >= 5}
    found = {}
    for w in n:
        close = sorted((-n[x], x) for x in n if near(w, x))
        form = close[0][1] if close and -close[0][0] >= 5 * n[w] else None
        found[w] = (form, n[w], len(close), n[form] if form else None)

    def root(w):
        return root(found[w][0]) if found[w][0] else w

    return {(w, f, root(w), c, k, fn) for w, (f, c, k, fn) in found.items()}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sv, "BLOCK", 20)
    rng = random.Random(3)
    stems = ["garden", "gardens", "Straße", "éclairs", "mountain", "listen", "silent", "aaaaaa"]
    words = []
    for k in range(400):  # made-up misspellings
        w = rng.choice(stems)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(w))
            w = w[:at] + rng.choice(["", "e", "ñ", w[at] * 2]) + w[at + 1 :]
        words += [w] * rng.choice([1, 5, 5, 6, 30, 200])
    words += ["x" * 30_000] * 5 + ["garden"] * 3_000
    rng.shuffle(words)
    texts = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)] + [None, "", "1,2 short"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = [tuple(r) for r in sv.spelling_variants(docs).collect()]
    want = brute(texts)
    assert len(got) == len(want) > 50 and set(got) == want
    assert any(form and form != root for _, form, root, *_ in got)


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
