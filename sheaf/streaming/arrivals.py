"""Ratings that reach the store late or never, found while ratings and their arrivals both stream in.

Either stream can run ahead of the other by any time, so no row is ever too late to be matched. Each
micro-batch sums up what it holds of every rating, given or arrived, and appends that to a table; both
sides meet when the table is read. A restart goes on where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

from sheaf.streaming import snapshots
from sheaf.streaming.rollups import run_available

HOURS = 24  # a rating is overdue if it isn't in the store this long after it was given

RATING = ("user_id", "movie_id", "rated_at")
SEEN = StructType(
    [StructField("user_id", LongType()), StructField("movie_id", LongType()), StructField("rated_at", TimestampType()),
     StructField("given", BooleanType()), StructField("first_arrived_at", TimestampType()),
     StructField("last_arrived_at", TimestampType())]
)


def both(ratings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One table or stream of given ratings and arrivals; ``arrived_at`` is null for the former."""
    given = ratings.where("rated_at is not null").select(*RATING, F.lit(None).cast("timestamp").alias("arrived_at"))
    return given.unionByName(arrivals.select(*RATING, "arrived_at"))


def summed_up(rows: DataFrame) -> DataFrame:
    """Per rating: whether it was given, and when it first and last arrived."""
    return rows.groupBy(*RATING).agg(
        F.max(F.col("arrived_at").isNull()).alias("given"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def keep_arrivals(ratings: DataFrame, arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Append everything that both streams hold by now."""
    run_available(both(ratings, arrivals), checkpoint, lambda batch, i: snapshots.append(summed_up(batch), table, i), mode="append")


def overdue(seen: DataFrame) -> DataFrame:
    """Given ratings without an arrival in time, once the latest arrival of all is later than their limit."""
    now = seen.agg(F.max(F.unix_micros("last_arrived_at"))).first()[0]
    limit = F.col("rated_at") + F.expr(f"INTERVAL {HOURS} HOURS")
    found = seen.groupBy(*RATING).agg(F.max("given").alias("given"), F.min("first_arrived_at").alias("first_arrived_at"))
    late = F.col("first_arrived_at").isNull() | (F.col("first_arrived_at") > limit)
    return found.where(F.col("given") & late & (F.unix_micros(limit) < F.lit(now))).select(*RATING, "first_arrived_at")


def overdue_ratings(spark: SparkSession, table: str) -> DataFrame:
    return overdue(snapshots.read_appended(spark, table, SEEN))
