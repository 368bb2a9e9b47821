"""Streaming k-means: every micro-batch moves the centroids toward its points.

The model after batch ``b`` is ``c' = (c * w * decay + s) / (w * decay + m)`` per cluster, where
``s`` and ``m`` are the sum and number of the batch's points nearest to ``c`` and ``w`` is the
cluster's accumulated weight. ``decay = 1`` gives the running mean of all points seen; smaller
values forget old batches. Each batch is one scan with partial aggregation; only ``k`` rows
reach the driver. Models are published as versioned snapshots, and a batch always starts from
the model published before it, so a replayed batch cannot apply twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from sheaf.operators import kmeans as km
from sheaf.streaming import snapshots
from sheaf.streaming.rollups import run_available


def model_schema(features: Sequence[str]) -> StructType:
    return StructType(
        [StructField("cluster_id", IntegerType()), StructField("weight", DoubleType())]
        + [StructField(f, DoubleType()) for f in features]
    )


def keep_streaming_kmeans(points: DataFrame, features: Sequence[str], init: km.Centroids, table: str,
                          checkpoint: str, decay: float = 1.0) -> None:
    """Update the model with every micro-batch of ``points`` (rows with finite ``features``)."""
    features = list(features)
    schema = model_schema(features)

    def update(batch: DataFrame, i: int) -> None:
        spark = batch.sparkSession
        prev = {r["cluster_id"]: r for r in snapshots.read_latest(spark, table, schema, before=i).collect()}
        cents = {c: tuple(prev[c][f] for f in features) if c in prev else tuple(init[c]) for c in init}
        weights = {c: float(prev[c]["weight"]) if c in prev else 0.0 for c in init}
        n = km.nearest(features, cents)
        stats = {
            r["cluster_id"]: r
            for r in batch.select(n["cluster_id"].alias("cluster_id"), *features)
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("m"), *[F.sum(f).alias(f) for f in features])
            .collect()
        }
        rows = []
        for c in sorted(init):
            w = weights[c] * decay
            if c in stats:
                m = stats[c]["m"]
                rows.append((c, w + m, *[(cents[c][j] * w + stats[c][f]) / (w + m) for j, f in enumerate(features)]))
            else:
                rows.append((c, w, *cents[c]))
        snapshots.publish(spark.createDataFrame(rows, schema), table, i)

    run_available(points.select(*features), checkpoint, update, mode="append")


def current_model(spark: SparkSession, table: str, features: Sequence[str]) -> DataFrame:
    return snapshots.read_latest(spark, table, model_schema(list(features)))
