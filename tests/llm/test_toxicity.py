"""Toxicity scores on labelled documents held out of training."""

import numpy as np

from sheaf.llm.toxicity import toxicity_report


def test_held_out_documents(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity_report(docs, labels).where("held_out").join(labels.where("toxic in (0, 1)"), "doc_id").toPandas()
    toxic, clean = (np.sort(scored["score"][scored["toxic"] == k].to_numpy()) for k in (1, 0))
    assert len(toxic) > 50 and len(clean) > 500
    # The chance that a toxic document scores above a clean one, ties counting half.
    above = (np.searchsorted(clean, toxic, "left") + np.searchsorted(clean, toxic, "right")) / 2
    assert above.mean() / len(clean) > 0.9
    assert scored["predicted"][scored["toxic"] == 1].mean() > 0.5
    assert scored["predicted"][scored["toxic"] == 0].mean() < 0.05
