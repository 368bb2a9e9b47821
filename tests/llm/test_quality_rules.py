"""Quality rules: counts against brute force, and texts that don't look like their language."""

import re

import pytest
from pyspark.sql import functions as F

from sheaf.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_equal_brute_force(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet")
    got = {r["doc_id"]: r for r in quality_rules.quality_report(docs).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 10 or 100 * r["n_repeat_words"] > 20 * len(words))


@pytest.fixture(scope="module")
def good(spark, root):
    """Labelled as good, without repetition and long enough to be compared with their language."""
    folder = f"{root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id", "left_semi")
    report = quality_rules.quality_report(docs).where("not base_failed and n_words >= 30")
    return docs.join(report.select("doc_id"), "doc_id", "left_semi").cache()


def test_texts_under_a_wrong_language_are_rejected(good):
    """A few documents get another language than their own; they go, all others stay."""
    moved = F.col("doc_id").isin([r[0] for r in good.where("lang = 'en'").orderBy("doc_id").limit(8).collect()])
    mixed = good.withColumn("lang", F.when(moved, "fr").otherwise(F.col("lang")))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_report(mixed).collect()}
    wrong = {r[0] for r in mixed.where(moved).select("doc_id").collect()}
    assert len(wrong) == 8 and sum(kept[k] for k in wrong) <= 1
    assert sum(kept[k] for k in kept if k not in wrong) >= 0.99 * (len(kept) - 8)


def test_a_language_with_few_texts(good):
    """Good texts of a rare language stay; symbols go there as well."""
    common = good.where("lang = 'en'")
    rare = good.where("lang = 'es'").orderBy("doc_id").limit(4)
    # Made-up rows of a table: numbers between bars.
    junk = " ".join(f"|%{k * k}#|" for k in range(60))
    table = good.sparkSession.createDataFrame([(-1, junk, "es")], "doc_id long, text string, lang string")
    docs = common.unionByName(rare).select("doc_id", "text", "lang").unionByName(table)
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_report(docs).collect()}
    assert all(kept[r["doc_id"]] for r in rare.collect()) and not kept[-1]
