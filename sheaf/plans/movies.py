"""Movie catalogue and rating jobs: genre roll-ups, per-genre rankings and catalogue audits.

Ratings are the growing fact table; movies is a catalogue of bounded size. Every job aggregates
ratings per movie first (partial aggregation absorbs the hot movie), and only then meets the
catalogue, so no join ever sees one row per rating unless the job returns such rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.numeric import is_usable
from sheaf.operators.joins import join_bounded
from sheaf.operators.running import Total, running_totals
from sheaf.operators.rollups import count_per_key, totals_through_tags, value_totals
from sheaf.operators.tags import explode_tags
from sheaf.operators.topn import collect_ranked, top_n_per_group
from sheaf.plans.sqltext import strip_sql as _strip_sql

TOP_N = 5

MOVIE_GENRES_SQL = f"""
SELECT movie_id, title, unnest(list_transform(string_split(genres, '|'), lambda g: {_strip_sql('g')})) AS genre
FROM (SELECT DISTINCT movie_id, title, genres FROM movies)
"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre token of each distinct movie: movie_id, title, genre.

    Identical repeated catalogue rows count once; tokens keep case, inner spaces and repeats,
    and an empty token is the genre ``''``.
    """
    return explode_tags(
        movies.select("movie_id", "title", "genres").distinct(),
        "genres", "|", "genre", keep=("movie_id", "title"),
    )


RATING_COUNT_PER_MOVIE_SQL = """
SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id
"""


def rating_count_per_movie(ratings: DataFrame) -> DataFrame:
    """Ratings rows per movie id, whatever the rating value; unknown ids included."""
    return count_per_key(ratings, "movie_id", "rating_count")


RATING_STATS_PER_MOVIE_SQL = """
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count,
       sum(rating) / count(*) AS avg_rating
FROM ratings WHERE isfinite(rating) GROUP BY movie_id
"""


def rating_stats_per_movie(ratings: DataFrame) -> DataFrame:
    """Sum, count and mean of usable ratings per movie id: the partial every genre roll-up uses."""
    return value_totals(ratings, "movie_id", "rating", "rating")


AVG_RATING_PER_GENRE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT g.genre, sum(r.rating) AS rating_sum, count(*) AS rating_count,
       sum(r.rating) / count(*) AS avg_rating
FROM g JOIN ratings r ON r.movie_id = g.movie_id
WHERE isfinite(r.rating)
GROUP BY g.genre
"""


def avg_rating_per_genre(movies: DataFrame, ratings: DataFrame, by: tuple[str, ...] = ("genre",)) -> DataFrame:
    """Total, count and mean of usable ratings per genre.

    A rating counts in every genre token of its movie. ``by=("title", "genre")`` gives the
    grouping by title and genre, in which movies sharing a title merge.
    """
    tags = movie_genres(movies).select("movie_id", *by)
    return totals_through_tags(tags, rating_stats_per_movie(ratings), "movie_id", list(by), "rating").select(
        *by, "rating_sum", "rating_count", "avg_rating"
    )


RATING_TOTALS_PER_TITLE_GENRE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT g.title, g.genre, sum(r.rating) AS rating_sum, count(*) AS rating_count,
       sum(r.rating) / count(*) AS avg_rating
FROM g JOIN ratings r ON r.movie_id = g.movie_id
WHERE isfinite(r.rating)
GROUP BY g.title, g.genre
"""


def rating_totals_per_title_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating totals grouped by (title, genre): different ids with one title merge."""
    return avg_rating_per_genre(movies, ratings, by=("title", "genre"))


GENRE_MOVIE_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT genre, movie_id, title FROM ({MOVIE_GENRES_SQL})),
     c AS ({RATING_COUNT_PER_MOVIE_SQL})
SELECT g.genre, g.movie_id, g.title, c.rating_count
FROM g JOIN c ON c.movie_id = g.movie_id
"""


def genre_movie_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every (genre, movie) pair with the movie's ratings-row count; unmatched ids on either side vanish."""
    pairs = movie_genres(movies).select("genre", "movie_id", "title").distinct()
    return pairs.join(rating_count_per_movie(ratings), "movie_id", "inner").select(
        "genre", "movie_id", "title", "rating_count"
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH gc AS ({GENRE_MOVIE_COUNTS_SQL})
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_count DESC, movie_id ASC) AS rank
  FROM gc)
WHERE rank <= {TOP_N}
"""


def top_movies_per_genre(movies: DataFrame, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` movies with the most ratings rows in each genre, ranked 1..n.

    Order is rating_count descending, then movie_id ascending; ties never add rows.
    """
    ranked = top_n_per_group(
        genre_movie_counts(movies, ratings), ["genre"],
        [F.col("rating_count").desc(), F.col("movie_id").asc()], n,
    )
    return ranked.select("genre", "rank", "movie_id", "title", "rating_count")


def top_movies_nested_lists(movies: DataFrame, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """One row per genre with its ranked list of (movie_id, title, rating_count), rank 1 first."""
    return collect_ranked(
        top_movies_per_genre(movies, ratings, n), ["genre"], "rank",
        ["movie_id", "title", "rating_count"], "top_movies",
    )


RATINGS_BY_GENRE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT g.genre, r.movie_id, r.user_id, r.rating, r.rated_at
FROM ratings r JOIN g ON g.movie_id = r.movie_id
WHERE isfinite(r.rating)
"""


def ratings_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each usable rating joined to each genre token of its movie (the many-to-many fact table).

    The genre side is a catalogue; it is broadcast after its size is checked, so the rating
    side streams through without a shuffle and the hot movie causes no skewed task.
    """
    genres = movie_genres(movies).select("movie_id", "genre")
    usable = ratings.where(is_usable("rating")).select("movie_id", "user_id", "rating", "rated_at")
    return join_bounded(usable, genres, "movie_id").select(
        "genre", "movie_id", "user_id", "rating", "rated_at"
    )


GENRE_CATALOG_SQL = f"""
SELECT genre, count(DISTINCT movie_id) AS movie_count FROM ({MOVIE_GENRES_SQL}) GROUP BY genre
"""


def genre_catalog(movies: DataFrame) -> DataFrame:
    """Each genre token with the number of distinct movies carrying it, rated or not."""
    return (
        movie_genres(movies).select("genre", "movie_id").distinct()
        .groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
    )


TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT movie_id) AS movie_count, min(movie_id) AS min_movie_id,
       max(movie_id) AS max_movie_id
FROM movies GROUP BY title HAVING count(DISTINCT movie_id) >= 2
"""


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct movie ids, which merge in the (title, genre) roll-up."""
    return (
        movies.select("title", "movie_id").distinct()
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.min("movie_id").alias("min_movie_id"),
            F.max("movie_id").alias("max_movie_id"),
        )
        .where(F.col("movie_count") >= 2)
    )


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS rating_rows,
       count(*) FILTER (WHERE isfinite(rating)) AS usable_rows
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their rating rows and usable rows."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count(F.when(is_usable("rating"), 1)).alias("usable_rows"),
    )
    known = movies.select("movie_id").distinct()
    return per_movie.join(known, "movie_id", "left_anti")


MOVIES_WITHOUT_RATINGS_SQL = """
SELECT DISTINCT movie_id, title, genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue movies with no ratings row at all."""
    rated = ratings.select("movie_id").distinct()
    return movies.select("movie_id", "title", "genres").distinct().join(rated, "movie_id", "left_anti")


# Relative count error of the approximate ranking: e = 0.001 x the genre's ratings rows.
APPROX_ERROR = 0.001


def approx_top_movies_per_genre(movies: DataFrame, ratings: DataFrame, n: int = TOP_N,
                                error: float = APPROX_ERROR) -> DataFrame:
    """Approximate ``n`` most-rated movies per genre from bounded-memory frequency summaries.

    Each ratings row is paired with every distinct genre of its movie (catalogue broadcast after
    a size check), and Spark's frequent-items sketch estimates the counts. A sketch that tracks ``m``
    items errs by at most 2.625 / m of the genre's ratings rows, which sets ``m`` from ``error``.
    Ranking is by estimate, then movie_id.
    """
    pairs = movie_genres(movies).select("genre", "movie_id", "title").distinct()
    rows = join_bounded(ratings.select("movie_id"), pairs.select("movie_id", "genre"), "movie_id")
    tracked = ceil(2.625 / error)
    est = rows.groupBy("genre").agg(F.expr(f"approx_top_k(movie_id, {tracked}, {tracked})").alias("top")).select(
        "genre", F.inline("top").alias("movie_id", "estimate")
    )
    ranked = top_n_per_group(
        est.join(pairs, ["genre", "movie_id"], "inner"), ["genre"],
        [F.col("estimate").desc(), F.col("movie_id").asc()], n,
    )
    return ranked.select("genre", "rank", "movie_id", "title", F.col("estimate").alias("rating_count"))


RATINGS_PER_USER_SQL = """
SELECT user_id, count(*) AS rating_rows, count(*) FILTER (WHERE isfinite(rating)) AS usable_rows,
       sum(rating) FILTER (WHERE isfinite(rating)) AS rating_sum,
       sum(rating) FILTER (WHERE isfinite(rating)) / count(*) FILTER (WHERE isfinite(rating)) AS avg_rating
FROM ratings GROUP BY user_id
"""


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per rater: ratings rows, usable ratings, their sum and mean (null when none is usable).

    A few raters give a large share of all ratings; this table shows who weighs on the genre
    roll-ups.
    """
    usable = is_usable("rating")
    s = F.sum(F.when(usable, F.col("rating")))
    n = F.count(F.when(usable, 1))
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_rows"), n.alias("usable_rows"), s.alias("rating_sum"),
        (s / F.when(n > 0, n)).alias("avg_rating"),
    )


RATING_HISTOGRAM_PER_GENRE_SQL = f"""
WITH g AS ({MOVIE_GENRES_SQL})
SELECT g.genre, r.rating, count(*) AS rating_count
FROM g JOIN ratings r ON r.movie_id = g.movie_id
WHERE isfinite(r.rating)
GROUP BY g.genre, r.rating
"""


def rating_histogram_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and rating value: how many usable ratings carry it, under the genre roll-up's rules.

    The distribution behind each genre's mean. Ratings are counted per movie and value first,
    so the join with the genre tokens sees one row per (movie, value).
    """
    per_movie = ratings.where(is_usable("rating")).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("n")
    )
    tags = movie_genres(movies).select("movie_id", "genre")
    return (
        tags.join(per_movie, "movie_id", "inner")
        .groupBy("genre", "rating")
        .agg(F.sum("n").alias("rating_count"))
    )


MONTHLY_RATINGS_SQL = """
SELECT strftime(rated_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS rating_rows,
       count(*) FILTER (WHERE isfinite(rating)) AS usable_rows,
       sum(rating) FILTER (WHERE isfinite(rating)) AS rating_sum,
       sum(rating) FILTER (WHERE isfinite(rating)) / count(*) FILTER (WHERE isfinite(rating)) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL
GROUP BY month
"""


def _utc_wall_clock(df: DataFrame, column: str) -> Column:
    session_zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(session_zone), F.lit("UTC"), F.col(column).cast("timestamp_ntz"))


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of rated_at: ratings rows, usable ratings, their sum and mean.

    Undated rows are left out. Shows how the rating stream grows and drifts over time, which
    sets the windows and watermarks of the streaming jobs.
    """
    usable = is_usable("rating")
    s = F.sum(F.when(usable, F.col("rating")))
    n = F.count(F.when(usable, 1))
    month = F.date_format(_utc_wall_clock(ratings, "rated_at"), "yyyy-MM")
    return (
        ratings.where(F.col("rated_at").isNotNull())
        .groupBy(month.alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_rows"), n.alias("usable_rows"), s.alias("rating_sum"),
             (s / F.when(n > 0, n)).alias("avg_rating"))
    )


LATE_RATING_SHARE_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(epoch_us(rated_at))) AS DATE) AS month,
       count(*) AS rating_count,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(rated_at) > 86400000000) AS late_count,
       count(*) FILTER (epoch_us(arrived_at) - epoch_us(rated_at) > 86400000000) / count(*) AS late_share
FROM rating_arrivals WHERE rated_at IS NOT NULL AND arrived_at IS NOT NULL GROUP BY 1
"""


def late_rating_share(arrivals: DataFrame) -> DataFrame:
    """Per UTC month of rated_at, how many ratings arrived more than 24 hours later, and their share.

    Tells how long a stream's watermark must wait. Rows without either time are left out.
    """
    late = F.unix_micros("arrived_at") - F.unix_micros("rated_at") > 24 * 3600 * 1_000_000
    return (
        arrivals.where(F.col("rated_at").isNotNull() & F.col("arrived_at").isNotNull())
        .groupBy(F.trunc(_utc_wall_clock(arrivals, "rated_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.count_if(late).alias("late_count"))
        .withColumn("late_share", F.col("late_count") / F.col("rating_count"))
    )


AVERAGE_SHOWN_TO_RATER_SQL = """
WITH r AS (SELECT * FROM rating_arrivals WHERE isfinite(rating)),
times AS (SELECT DISTINCT movie_id, rated_at FROM r WHERE rated_at IS NOT NULL),
shown AS (SELECT t.movie_id, t.rated_at, count(*) AS shown_count, avg(r.rating) AS shown_average
          FROM times t JOIN r ON r.movie_id = t.movie_id AND r.arrived_at < t.rated_at GROUP BY ALL)
SELECT user_id, movie_id, rated_at, rating, coalesce(shown_count, 0) AS shown_count, shown_average
FROM r LEFT JOIN shown USING (movie_id, rated_at) WHERE rated_at IS NOT NULL
"""


def average_shown_to_rater(arrivals: DataFrame) -> DataFrame:
    """Every usable rating with the count and mean of its movie's ratings that had arrived before it was given."""
    usable = arrivals.where(is_usable("rating"))
    given = usable.where("rated_at is not null").select(
        "movie_id", F.col("rated_at").alias("at"), "user_id", "rating", F.lit(0).alias("n"), F.lit(0.0).alias("stars")
    )
    arrived = usable.groupBy("movie_id", F.col("arrived_at").alias("at")).agg(
        F.count("*").cast("int").alias("n"), F.sum("rating").alias("stars")
    )
    counted = running_totals(
        given.withColumn("given", F.lit(True)).unionByName(arrived.withColumn("given", F.lit(False)), allowMissingColumns=True),
        ["movie_id"], "at", {"shown_count": Total("n", ties=False), "shown_stars": Total("stars", ties=False)},
    )
    return counted.where("given").select(
        "user_id", "movie_id", F.col("at").alias("rated_at"), "rating", "shown_count",
        F.when(F.col("shown_count") > 0, F.col("shown_stars") / F.col("shown_count")).alias("shown_average"),
    )
