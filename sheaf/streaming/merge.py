"""A stored totals table that absorbs batches by upsert, each batch applied at most once.

Layout under the table's root folder:

* ``data/version=N/attempt=A``: the totals after N merges,
* ``applied/version=N/attempt=A``: the ids of all batches merged into that version,
* ``commits/version=N/attempt=A``: written last; a version counts only once committed.

A merge reads the latest committed version, adds the batch's partial totals key by key
(new keys are inserted), and writes version N + 1 with the batch id added to its applied set.
A batch whose id is already applied changes nothing, so replays and reruns are harmless. Many
batches can be merged at once: ``pending`` tells which are new. One writer merges at a time. The
totals are keyed by a catalogue-sized key (genre, sample), so each version is small.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMIT = StructType([StructField("version", LongType()), StructField("attempt", StringType())])
_APPLIED = StructType([StructField("batch_id", StringType())])


class TotalsTable:
    """Per-key additive totals stored under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], measures: Sequence[str], schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.measures = list(measures)
        self.schema = schema

    def _read(self, part: str, schema: StructType) -> DataFrame | None:
        full = StructType(schema.fields + _COMMIT.fields)
        try:
            return self.spark.read.schema(full).parquet(f"{self.root}/{part}")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    def _head(self) -> tuple[int, str] | None:
        commits = self._read("commits", StructType([StructField("committed", LongType())]))
        if commits is None:
            return None
        top = commits.groupBy("version").agg(F.min("attempt").alias("attempt")).orderBy(F.col("version").desc()).first()
        return None if top is None else (int(top["version"]), top["attempt"])

    def _at(self, part: str, schema: StructType, head: tuple[int, str]) -> DataFrame:
        df = self._read(part, schema)
        return df.where((F.col("version") == head[0]) & (F.col("attempt") == head[1])).select(*schema.fieldNames())

    def totals(self, head: tuple[int, str] | None = None) -> DataFrame:
        """The latest committed totals (empty before the first merge)."""
        head = head or self._head()
        if head is None:
            return self.spark.createDataFrame([], self.schema)
        return self._at("data", self.schema, head)

    def applied(self) -> DataFrame:
        """``batch_id`` of the batches merged into the latest committed version."""
        head = self._head()
        return self.spark.createDataFrame([], _APPLIED) if head is None else self._at("applied", _APPLIED, head)

    def pending(self, batch_ids: DataFrame) -> DataFrame:
        """The distinct ``batch_id`` that are not merged yet."""
        return batch_ids.select("batch_id").distinct().join(self.applied(), "batch_id", "left_anti")

    def merge(self, batch_id: str, partial: DataFrame) -> bool:
        """Upsert one batch's partial totals; returns False when the batch was already applied."""
        batch = self.spark.createDataFrame([(str(batch_id),)], _APPLIED)
        if self.pending(batch).isEmpty():
            return False
        self.merge_pending(batch, partial)
        return True

    def merge_pending(self, batch_ids: DataFrame, partial: DataFrame) -> None:
        """Upsert the partial totals of several pending batches in one step."""
        head = self._head()
        merged = (
            self.totals(head).unionByName(partial.select(*self.schema.fieldNames()))
            .groupBy(*self.keys)
            .agg(*[F.sum(m).alias(m) for m in self.measures])
            .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        )
        version = 1 if head is None else head[0] + 1
        suffix = f"version={version}/attempt={uuid.uuid4().hex}"
        merged.write.parquet(f"{self.root}/data/{suffix}")
        self.applied().unionByName(batch_ids.select("batch_id")).write.parquet(f"{self.root}/applied/{suffix}")
        self.spark.createDataFrame([(version,)], "committed long").write.parquet(f"{self.root}/commits/{suffix}")
