"""Running roll-ups over append-only fact streams, published as snapshots after every batch.

Each job keeps a small state in the query checkpoint, keyed by a catalogue-sized key (genre,
movie, sample or cluster), and publishes its current result table after every micro-batch.
Stopping and restarting with the same checkpoint resumes without losing or recounting rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sheaf.functions.numeric import is_usable
from sheaf.operators import kmeans as km
from sheaf.functions.text import strip_ws
from sheaf.operators.gate import range_gate
from sheaf.operators.joins import join_bounded
from sheaf.operators.rollups import totals_through_tags
from sheaf.operators.topn import top_n_per_group
from sheaf.plans import clustering, cytometry, movies
from sheaf.schemas import MARKERS, SCATTER_BOUNDS
from sheaf.streaming import snapshots


def run_available(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    mode: str = "complete",
) -> None:
    """Run ``stream`` over everything available now, calling ``on_batch`` per micro-batch, then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# Per-genre rating totals

GENRE_TOTALS = StructType(
    [StructField("genre", StringType()), StructField("rating_sum", DoubleType()), StructField("rating_count", LongType())]
)


def keep_genre_rating_totals(ratings: DataFrame, movie_table: DataFrame, table: str, checkpoint: str) -> None:
    """Keep the sum and count of usable ratings per movie in state; after each batch add them up by genre.

    A rating is aggregated before it meets its movie's genres, so the stream is never multiplied by them.
    """
    genres = movies.movie_genres(movie_table).select("movie_id", "genre")
    per_movie = ratings.where(is_usable("rating")).groupBy("movie_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")
    )

    def publish(batch: DataFrame, i: int) -> None:
        totals = totals_through_tags(genres, batch, "movie_id", ["genre"], "rating")
        snapshots.publish(totals.drop("avg_rating"), table, i)

    run_available(per_movie, checkpoint, publish)


def genre_rating_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current per-genre totals with their mean."""
    return snapshots.read_latest(spark, table, GENRE_TOTALS).withColumn(
        "avg_rating", F.col("rating_sum") / F.col("rating_count")
    )


# Top movies per genre

MOVIE_COUNTS = StructType([StructField("movie_id", LongType()), StructField("rating_count", LongType())])
TOP_MOVIES = StructType(
    [StructField("genre", StringType()), StructField("rank", IntegerType()), StructField("movie_id", LongType()),
     StructField("title", StringType()), StructField("rating_count", LongType())]
)


def keep_top_movies_per_genre(ratings: DataFrame, movie_table: DataFrame, table: str, checkpoint: str,
                              n: int = movies.TOP_N) -> None:
    """Keep ratings rows per movie in state and publish the per-genre top ``n`` after each batch."""
    pairs = movies.movie_genres(movie_table).select("genre", "movie_id", "title").distinct()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))

    def publish(batch: DataFrame, i: int) -> None:
        ranked = top_n_per_group(
            pairs.join(batch, "movie_id", "inner"), ["genre"],
            [F.col("rating_count").desc(), F.col("movie_id").asc()], n,
        ).select("genre", "rank", "movie_id", "title", "rating_count")
        snapshots.publish(ranked, table, i)

    run_available(counts, checkpoint, publish)


def top_movies_per_genre(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_latest(spark, table, TOP_MOVIES)


# Valid measurements per sample and per researcher

SAMPLE_COUNTS = StructType([StructField("sample_id", StringType()), StructField("measurement_count", LongType())])
RESEARCHER_COUNTS = StructType([StructField("researcher", StringType()), StructField("measurement_count", LongType())])


def sample_counts_stream(measurements: DataFrame) -> DataFrame:
    """Streaming count of valid measurements per raw sample id (state: one row per raw id).

    White space is stripped from the keys when a batch is published, once per distinct id.
    """
    return range_gate(measurements, SCATTER_BOUNDS).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("measurement_count")
    )


def _trimmed(per_raw: DataFrame) -> DataFrame:
    return (
        per_raw.select(strip_ws("sample_id").alias("sample_id"), "measurement_count")
        .groupBy("sample_id")
        .agg(F.sum("measurement_count").alias("measurement_count"))
    )


def keep_measurements_per_sample(measurements: DataFrame, table: str, checkpoint: str) -> None:
    run_available(sample_counts_stream(measurements), checkpoint, lambda b, i: snapshots.publish(_trimmed(b), table, i))


def measurements_per_sample(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_latest(spark, table, SAMPLE_COUNTS)


def keep_measurements_per_researcher(measurements: DataFrame, experiments: DataFrame, table: str, checkpoint: str) -> None:
    """Count valid measurements per sample in state; after each batch credit researchers and publish."""
    credits = cytometry.sample_researchers(experiments).groupBy("researcher", "sample_id").agg(
        F.count(F.lit(1)).alias("credits")
    )

    def publish(batch: DataFrame, i: int) -> None:
        per = (
            credits.join(_trimmed(batch), "sample_id", "inner")
            .groupBy("researcher")
            .agg(F.sum(F.col("credits") * F.col("measurement_count")).alias("measurement_count"))
            .where(F.col("measurement_count") > 0)
        )
        snapshots.publish(per, table, i)

    run_available(sample_counts_stream(measurements), checkpoint, publish)


def measurements_per_researcher(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_latest(spark, table, RESEARCHER_COUNTS)


# Cluster counts under a fixed model

CLUSTER_COUNTS = StructType([StructField("cluster_id", IntegerType()), StructField("measurement_count", LongType())])


def keep_cluster_counts(measurements: DataFrame, centroids: km.Centroids, table: str, checkpoint: str) -> None:
    """Label streamed points with a fixed model and keep per-cluster counts."""
    pts = clustering.clustering_points(measurements)
    n = km.nearest(MARKERS, centroids, inline=True)
    counts = pts.select(n["cluster_id"].alias("cluster_id")).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("measurement_count")
    )
    run_available(counts, checkpoint, lambda b, i: snapshots.publish(b, table, i))


def cluster_counts(spark: SparkSession, table: str, cluster_ids) -> DataFrame:
    """Current counts for every cluster id, 0 for clusters without a point."""
    ids = spark.createDataFrame([(int(i),) for i in sorted(cluster_ids)], "cluster_id int")
    got = snapshots.read_latest(spark, table, CLUSTER_COUNTS)
    return ids.join(got, "cluster_id", "left").select(
        "cluster_id", F.coalesce("measurement_count", F.lit(0)).cast("long").alias("measurement_count")
    )


# Daily per-genre ratings with an event-time watermark

DAILY_GENRE = StructType(
    [StructField("day", StringType()), StructField("genre", StringType()), StructField("rating_count", LongType()),
     StructField("rating_sum", DoubleType()), StructField("avg_rating", DoubleType())]
)


def daily_genre_ratings_stream(ratings: DataFrame, movie_table: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Per UTC day and genre: rating count, sum and mean; rows later than ``lateness`` are dropped.

    A day's row is emitted once the watermark passes the end of the day, and its state is then
    released, so state stays bounded however long the stream runs.
    """
    genres = movies.movie_genres(movie_table).select("movie_id", "genre")
    usable = ratings.where(is_usable("rating") & F.col("rated_at").isNotNull()).select("movie_id", "rating", "rated_at")
    return (
        join_bounded(usable.withWatermark("rated_at", lateness), genres, "movie_id")
        .groupBy(F.window("rated_at", "1 day").alias("w"), "genre")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .select(
            F.date_format(F.to_utc_timestamp("w.start", F.current_timezone()), "yyyy-MM-dd").alias("day"), "genre", "rating_count", "rating_sum",
            (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        )
    )


def keep_daily_genre_ratings(ratings: DataFrame, movie_table: DataFrame, table: str, checkpoint: str,
                             lateness: str = "7 days") -> None:
    run_available(
        daily_genre_ratings_stream(ratings, movie_table, lateness), checkpoint,
        lambda b, i: snapshots.append(b, table, i), mode="append",
    )


def daily_genre_ratings(spark: SparkSession, table: str) -> DataFrame:
    return snapshots.read_appended(spark, table, DAILY_GENRE)
