"""Caching helpers for inputs that a job reads several times."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Give a cached input at least one partition per core, so every round uses all of them.

    A large input already has far more file splits than cores and is left as it is (no
    shuffle); only a small one is redistributed, once, before it is cached.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the block and release it afterwards (unless it was cached already).

    A lost cached block is rebuilt from the lineage, which is a scan and a filter.
    """
    already = df.is_cached
    if not already:
        df.persist(level)
    try:
        yield df
    finally:
        if not already:
            df.unpersist()
