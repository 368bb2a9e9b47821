"""Running totals of large groups, in order, without gathering a group in one task.

A window over a whole group would sort it in a single task. Here rows are split by ranges of group and
order, so a large group lies in several neighbouring parts. Each part counts its own rows, and what a
group holds in earlier parts is added from a table that has rows only for groups that span parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Total:
    """The sum of ``value`` over rows that are equal in ``within`` also and come no later.

    With ``ties`` false, rows of the same order don't count, the row itself included.
    """

    value: str
    within: Sequence[str] = ()
    ties: bool = True


def running_totals(df: DataFrame, by: Sequence[str], order: str, totals: Mapping[str, Total]) -> DataFrame:
    """``df`` with a column for each of ``totals``, running over the groups ``by`` as ``order`` rises.

    Group and order columns must not be null. Rows that are equal in all of them stay together in one part.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Stored, as a range partitioning that is worked out twice may differ.
    result = placed = df.repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    for name, total in totals.items():
        keys = [*by, *total.within]
        so_far = F.sum(total.value).over(Window.partitionBy("_part", *keys).orderBy(order))
        if not total.ties:
            so_far -= F.sum(total.value).over(Window.partitionBy("_part", *keys, order))
        result = result.withColumn(name, so_far)
    for name, total in totals.items():
        keys = [*by, *total.within]
        earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        before = (
            placed.groupBy("_part", *keys).agg(F.sum(total.value).alias("_sum"))
            .select("_part", *keys, F.sum("_sum").over(earlier).alias("_before"))
            .where("_before is not null")
            .checkpoint()
        )
        result = join_bounded(result, before, ["_part", *keys], "left")
        result = result.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_before")
    return result.select(*df.columns, *totals)
