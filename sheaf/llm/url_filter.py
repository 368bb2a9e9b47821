"""Allow or block urls: by rules where one fits, by boosted trees on lexical features elsewhere.

A rule names a host, with all its subdomains, and the start of a path; the longest fitting rule
wins. The urls that rules decide are also the labelled examples from which the trees learn what
blocked urls look like: length, depth, digits, character entropy, parameters, and how often urls
with the same kind of ending are blocked, counted over all examples. The trees are fitted on at most
``SAMPLE`` of them, the first in hash order; every url is judged.

A null url or one without ``://`` has an empty host and path. Without examples of both verdicts,
urls that no rule fits are allowed. Extra columns pass through, except that names starting with an
underscore are reserved for working columns.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

# (host, path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
SAMPLE = 20_000
TREES, DEPTH = 10, 3
FEATURES = ["_length", "_depth", "_digits", "_entropy", "_params", "_hyphens", "_labels", "_ending_rate"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_rule(urls: DataFrame, rules=RULES, url_col: str = "url") -> DataFrame:
    """Add ``_host``, ``_path``, ``_rule`` and ``_ruled`` (null where no rule fits)."""
    host, path = url_parts(F.col(url_col))
    split = urls.withColumns({"_host": host, "_path": path})
    rule = verdict = F.lit(None).cast("string")
    for h, p, v in sorted(rules, key=lambda r: len(r[0] + r[1])):  # longer rules override shorter ones
        fits = ((F.col("_host") == h) | F.col("_host").endswith("." + h)) & F.col("_path").startswith(p)
        rule, verdict = F.when(fits, h + p).otherwise(rule), F.when(fits, v).otherwise(verdict)
    return split.withColumns({"_rule": rule, "_ruled": verdict})


def with_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the lexical features and ``_ending``, the path's file type or trailing slash."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    chars = F.split(url, "")
    share = F.transform(
        F.array_distinct("_chars"), lambda c: (F.size("_chars") - F.size(F.array_remove("_chars", c))) / F.size("_chars")
    )
    return urls.withColumn("_chars", chars).withColumns(
        {
            "_length": F.char_length(url).cast("double"),
            "_depth": F.regexp_count("_path", F.lit("/")).cast("double"),
            "_digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.lit(1), F.char_length(url)),
            "_entropy": F.aggregate(share, F.lit(0.0), lambda a, p: a - p * F.log2(p)),
            "_params": F.when(query != "", F.regexp_count(query, F.lit("&")) + 1).otherwise(0).cast("double"),
            "_hyphens": F.regexp_count("_host", F.lit("-")).cast("double"),
            "_labels": F.regexp_count("_host", F.lit("[.]")).cast("double"),
            "_ending": F.coalesce(F.regexp_extract("_path", r"(/|[.][A-Za-z0-9]{1,5})$", 1), F.lit("")),
        }
    ).drop("_chars")


def judge_urls(urls: DataFrame, rules=RULES, url_col: str = "url", sample: int = SAMPLE) -> DataFrame:
    """Every row with ``_host``, ``_path``, ``_rule`` and ``_verdict``."""
    ensure_checkpoint_dir(urls.sparkSession)
    ruled = with_rule(urls, rules, url_col)
    labelled = with_features(ruled.where("_ruled is not null").select(url_col, "_host", "_path", "_ruled").distinct(), url_col).withColumn(
        "_label", (F.col("_ruled") == "block").cast("double")
    )
    by_ending = labelled.groupBy("_ending").agg(F.sum("_label").alias("blocked"), F.count("*").alias("n")).checkpoint()
    examples = labelled.orderBy(F.xxhash64(url_col)).limit(sample).checkpoint()
    if examples.select("_label").distinct().count() < 2:
        return ruled.withColumn("_verdict", F.coalesce("_ruled", F.lit("allow")))
    blocked, n = by_ending.agg(F.sum("blocked"), F.sum("n")).first()
    base = blocked / n
    # The blocked share by ending, drawn towards the overall share where examples are few.
    endings = by_ending.select("_ending", ((F.col("blocked") + 10 * base) / (F.col("n") + 10)).alias("_ending_rate"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=TREES, maxDepth=DEPTH, seed=7)
    model = trees.fit(assembler.transform(examples.join(endings, "_ending")))

    plain = join_bounded(with_features(ruled, url_col), endings, "_ending", "left").fillna(base, ["_ending_rate"])
    scored = model.setProbabilityCol("_p").setRawPredictionCol("_raw").setPredictionCol("_guess").transform(assembler.transform(plain))
    blocked = F.get(vector_to_array("_p"), F.lit(1)) >= 0.5
    verdict = F.coalesce("_ruled", F.when(blocked, "block").otherwise("allow"))
    return scored.withColumn("_verdict", verdict).select(*ruled.columns, "_verdict")


def url_report(pages: DataFrame) -> DataFrame:
    """Per page: its host and path, the rule that fits, and the verdict."""
    judged = judge_urls(pages.select("page_id", "url"))
    return judged.select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"),
    )
