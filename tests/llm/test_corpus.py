"""The corpus operators against brute force, on the odd tables and on small made-up rows."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheaf.llm import decontamination, mixing, near_duplicates, page_text, quality_rules, repeated_passages, url_filter
from sheaf.llm import suffix_tree_scores as scores
from sheaf.llm import token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/odd/documents.parquet").limit(400).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_repeated_bytes(docs, texts):
    seen, want = set(), {}
    for k, text in sorted(texts.items()):
        raw, gone, end = text.encode(), set(), 0
        for p in range(len(raw) - 99):
            piece = raw[p : p + 100]
            if piece in seen:
                gone.update(range(max(p, end), p + 100))
                end = p + 100
            seen.add(piece)
        want[k] = (len(gone), hashlib.sha256(bytes(c for i, c in enumerate(raw) if i not in gone)).hexdigest())
    got = repeated_passages.repeated_passage_report(docs).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in got} == want


def test_near_duplicates(docs, texts):
    sets = {}
    for k, text in texts.items():
        w = WORD.findall(lowered(text))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_report(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), group[k]) for k in ids}


def test_repeated_words(docs, texts):
    got = {r["doc_id"]: (r["n_words"], r["n_repeat_words"]) for r in quality_rules.quality_report(docs).collect()}
    for k, text in texts.items():
        w = WORD.findall(text)
        times = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        hit = {j for i in range(len(w) - 4) if times[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert got[k] == (len(w), len(hit))


def test_benchmark_words(spark):
    items = spark.createDataFrame([(1, "b c"), (2, "a b c d e f g h i j k"), (3, None)], "item_id long, text string")
    rows = spark.createDataFrame([(1, "x B, c y"), (2, "b c d e f g h i j k"), (3, None), (4, "b x c")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in decontamination.overlap_report(rows, items).collect()}
    assert got == {1: (4, 2, 1), 2: (10, 10, 2), 3: (0, 0, 0), 4: (3, 0, 0)}


def test_mix_meets_targets_and_repeats(docs):
    rows = mixing.mix_report(docs).collect()
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.03)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())


def test_text_scores(docs, texts):
    got = scores.score_report(docs).cache()
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == {k: len(WORD.findall(t)) + 1 for k, t in texts.items()}
    held = got.where("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert held["s"] > held["b"]


def test_text_scores_follow_spelling_and_word_order(spark):
    # Made-up sentences, and letters in no order that stand for gibberish.
    nouns = ["garden", "river", "window", "market", "teacher", "letter", "mountain", "kitchen"]
    rows = [(k, f"the {nouns[k % 8]} is near the {nouns[k // 8 % 8]} of the {nouns[k // 64 % 8]}", True) for k in range(512)]
    new = ["the gardener is near the river", "river the near is gardener the", "xqz gvkwpjrq zx qvbj fgh wqxzk", None]
    both = rows + [(1000 + k, text, False) for k, text in enumerate(new)]
    got = {r["id"]: r for r in scores.score_texts(spark.createDataFrame(both, "id long, text string, train boolean")).collect()}
    fluent, shuffled, gibberish, empty = (got[1000 + k]["score"] for k in range(4))
    assert 0 > empty and fluent > shuffled + 1 and shuffled > gibberish + 1


def test_rare_contexts_count_in_a_large_corpus():
    # Twenty times "qz" among ten million other pairs.
    pairs = np.array([ord(b) << 48 | ord(a) for a, b in ("aa", "ab", "qz")], np.uint64)
    p = scores.refine(np.full(3, 1 / 256), pairs, np.array([5e6, 5e6, 20.0]), range(2))
    assert p[2] > 0.8


def test_token_counts_use_the_cache(docs, texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {k: len(tokenizer.encode(t, add_special_tokens=False)) for k, t in texts.items()}
    for _ in range(2):
        got = token_counts.token_report(docs, path, cache_path=f"{tmp_path}/cache").collect()
        assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert docs.sparkSession.read.parquet(f"{tmp_path}/cache").count() == len(set(texts.values()))


def test_toxicity_shares_subwords(spark):
    # Made-up sentences; "grobnik" stands for an insult.
    rows = [(k, f"word{k % 7} grobnik here" if k % 2 else f"word{k % 7} garden here", k % 2) for k in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(100, "word1 grobniks here"), (101, "word1 gardens here"), (102, None)], "doc_id long, text string")
    both = labelled.select("doc_id", "text").unionByName(new)
    got = {r["doc_id"]: r["score"] for r in toxicity.toxicity_report(both, labelled.select("doc_id", "toxic")).collect()}
    assert got[100] > 0.7 > 0.3 > got[101] and 0 <= got[102] <= 1


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/x", "http://b.net/q?x=1", "https://c.org/fr/1", "ftp", None, "http://example.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["rule"]) for r in url_filter.url_report(pages).collect()}
    assert got == {
        0: ("a.example.net", "example.net/en/"), 1: ("b.net", "net/"), 2: ("c.org", "org/fr/"),
        3: ("", None), 4: ("", None), 5: ("example.com", "example.com/de/"),
    }


def test_page_text(spark):
    page = (
        "<html><body><nav>Menu</nav><article><h1>T&amp;t</h1><p>One\n two<p>Three <b>four</b><script>var t='</p>'</script>"
        "<div class='comments'>Me too</div></article><footer>f</footer></body></html>"
    )
    rows = [(k, f"http://h.org/{k}", page.replace("One", f"One{k}")) for k in range(4)] + [(9, None, None)]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"T&t\n\nOne{k} two\n\nThree four" for k in range(4)} | {9: ""}


@pytest.mark.parametrize("report", [
    quality_rules.quality_report, near_duplicates.near_duplicate_report, repeated_passages.repeated_passage_report,
    mixing.mix_report, scores.score_report,
])
def test_empty_tables(docs, report):
    assert report(docs.limit(0)).count() == 0


def test_near_duplicate_stage_drops_looser_copies(spark):
    """Made-up pairs of texts with a similarity of 0.82: one of each goes, though they are no pairs at the usual limit."""
    rows = []
    for k in range(40):
        words = [f"w{k}x{j}" for j in range(104)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:50], "new", *words[51:99], *"abcde"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == set(range(0, 80, 2))
    assert near_duplicates.drop_near_duplicates(docs).count() == 80


def test_near_duplicates_in_a_crowded_bucket(spark, monkeypatch):
    """Made-up texts with a common core: every link counts, also between texts far from the most central one."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 30_000)  # several blocks for each bucket
    core = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(120):
        own = list(core)
        for j in range(7):  # pairs of neighbours share these edits
            own[(k // 2 * 37 + j * 29) % 200] = f"e{k // 2}x{j}"
        own[k] += "y"
        rows.append((k, " ".join(own)))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 120
    got = near_duplicates.near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
