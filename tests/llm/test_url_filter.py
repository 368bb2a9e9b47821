"""Verdicts of the trees on urls that no rule fits."""

from pyspark.sql import functions as F

from sheaf.llm import url_filter


def test_trees_judge_unruled_urls_like_ruled_ones(spark):
    """Made-up urls: those of blocked hosts are long and full of parameters, here and where no rule applies."""

    def url(host, bad, k):
        return f"http://{host}/{'win-now' * 3}/{k * 7919}.php?a={k}&b=1&c=2&d=3" if bad else f"http://{host}/news/item/{'abcdefgh'[k % 8]}"

    rules = (("bad.net", "/", "block"), ("good.org", "/", "allow"))
    rows = [(url("bad.net" if k % 2 else "good.org", k % 2, k), None) for k in range(400)]
    rows += [(url("other.com", k % 2, k + 1000), "block" if k % 2 else "allow") for k in range(200)]
    for sample in (url_filter.SAMPLE, 100):
        judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, want string"), rules, sample=sample)
        found = judged.where("want is not null").agg(F.avg((F.col("_verdict") == F.col("want")).cast("int"))).first()[0]
        assert found > 0.95
