"""Failure paths: replayed micro-batches and merges interrupted before their commit."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sheaf.streaming import snapshots
from sheaf.streaming.merge import TotalsTable

SCHEMA = StructType([StructField("k", StringType()), StructField("n", LongType())])


def test_replayed_batches_are_read_once(spark):
    table = tempfile.mkdtemp() + "/t"
    a = spark.createDataFrame([("x", 1), ("y", 2)], SCHEMA)
    b = spark.createDataFrame([("x", 5)], SCHEMA)
    snapshots.append(a, table, 0)
    snapshots.append(a, table, 0)  # the same batch written again after a restart
    snapshots.append(b, table, 1)
    assert sorted(tuple(r) for r in snapshots.read_appended(spark, table, SCHEMA).collect()) == [("x", 1), ("x", 5), ("y", 2)]
    assert sorted(tuple(r) for r in snapshots.read_latest(spark, table, SCHEMA).collect()) == [("x", 5)]
    assert sorted(tuple(r) for r in snapshots.read_latest(spark, table, SCHEMA, before=1).collect()) == [("x", 1), ("y", 2)]
    assert snapshots.read_latest(spark, tempfile.mkdtemp() + "/none", SCHEMA).count() == 0


def test_merge_interrupted_before_commit_applies_once(spark, monkeypatch):
    table = TotalsTable(spark, tempfile.mkdtemp() + "/m", ["k"], ["n"], SCHEMA)
    assert table.merge("b1", spark.createDataFrame([("x", 1)], SCHEMA))

    real_write = type(spark.createDataFrame([(1,)], "committed long").write).parquet
    calls = {"n": 0}

    def failing_parquet(self, path, *args, **kwargs):
        if "/commits/" in path and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("lost before commit")
        return real_write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.createDataFrame([(1,)], "committed long").write), "parquet", failing_parquet)
    with pytest.raises(RuntimeError):
        table.merge("b2", spark.createDataFrame([("x", 10), ("y", 3)], SCHEMA))
    # The interrupted merge left data but no commit: the batch is still unapplied.
    assert [r["batch_id"] for r in table.applied().collect()] == ["b1"]
    assert table.merge("b2", spark.createDataFrame([("x", 10), ("y", 3)], SCHEMA))
    assert not table.merge("b2", spark.createDataFrame([("x", 10), ("y", 3)], SCHEMA))
    assert sorted(tuple(r) for r in table.totals().collect()) == [("x", 11), ("y", 3)]
