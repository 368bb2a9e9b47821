"""Raters' sessions: ratings of one user with pauses of at most ``IDLE_HOURS`` between them.

Ratings can arrive in any order, so a late one may extend a session or join two. Nothing is kept open
for that. Ratings are summed up by user and period, a period being as long as the allowed pause: whatever
falls into one belongs to one session. Each micro-batch appends its periods to a table, and sessions
are put together from there when they are read. A user has few periods, however many ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, TimestampType

from sheaf.streaming import snapshots
from sheaf.streaming.rollups import run_available

IDLE_HOURS = 24

PERIODS = StructType(
    [StructField("user_id", LongType()), StructField("period", LongType()), StructField("session_start", TimestampType()),
     StructField("session_end", TimestampType()), StructField("rating_count", LongType()), StructField("movies", ArrayType(LongType()))]
)


def by_period(ratings: DataFrame) -> DataFrame:
    """Ratings with a time, summed up by user and period."""
    period = F.floor(F.unix_micros("rated_at") / (IDLE_HOURS * 3_600_000_000)).cast("long")
    return ratings.where("rated_at is not null").groupBy("user_id", period.alias("period")).agg(
        F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"),
        F.count(F.lit(1)).alias("rating_count"), F.collect_set("movie_id").alias("movies"),
    )


def _joined(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("rating_count").alias("rating_count"), F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies"),
    )


def sessions(periods: DataFrame) -> DataFrame:
    """One row per session, from periods that may be spread over several rows."""
    in_order = Window.partitionBy("user_id").orderBy("period")
    paused = F.col("session_start") > F.lag("session_end").over(in_order) + F.expr(f"INTERVAL {IDLE_HOURS} HOURS")
    numbered = _joined(periods, "user_id", "period").withColumn("_new", F.coalesce(paused.cast("int"), F.lit(0)))
    numbered = numbered.withColumn("_session", F.sum("_new").over(in_order))
    return _joined(numbered, "user_id", "_session").select(
        "user_id", "session_start", "session_end", "rating_count", F.size("movies").cast("long").alias("movie_count")
    )


def keep_sessions(ratings: DataFrame, table: str, checkpoint: str) -> None:
    """Append the periods of everything that has arrived; a restart goes on where the last run stopped."""
    run_available(ratings, checkpoint, lambda batch, i: snapshots.append(by_period(batch), table, i), mode="append")


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    return sessions(snapshots.read_appended(spark, table, PERIODS))
