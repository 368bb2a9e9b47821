"""Every stage of the corpus pipeline on nulls, repeated rows, no rows at all and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, root):
    return f"{root}/odd"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(60)
    docs = docs.unionByName(docs.limit(3)).unionByName(docs.limit(1).withColumns({c: F.lit(None).cast(t) for c, t in docs.dtypes}))
    docs = docs.withColumns({c: F.lit(c) for c in ("digest", "spans", "copy", "id", "word", "rank")})
    kept = stage(spark, docs, folder)
    assert set(docs.columns) == set(kept.columns)
    rows = kept.collect()
    assert rows and {r["spans"] for r in rows} == {"spans"} and {r["digest"] for r in rows} == {"digest"}
    assert stage(spark, docs.limit(0), folder).count() == 0
