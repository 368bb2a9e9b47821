"""Ready-made jobs over the stored tables in a folder.

Each function takes a session and the folder holding ``movies.parquet``, ``ratings.parquet``,
``experiments.parquet``, ``measurements.parquet`` and ``csv_lines.parquet``, and returns the
job's result as a DataFrame. Nothing is collected except the few centroid rows per k-means
round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.plans import clustering, cytometry, delivery, movies, recommendations
from sheaf.session import scratch_path
from sheaf.sources import tables as t
from sheaf.sources.reports import write_table
from sheaf.streaming import arrivals, incremental, ingest, rollups, sessions
from sheaf.streaming import kmeans as stream_kmeans
from sheaf.streaming.sources import table_stream


# Movie catalogue and ratings


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre token of each distinct movie: movie_id, title, genre."""
    return movies.movie_genres(t.movies(spark, folder))


def avg_rating_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Total, count and mean of usable ratings per genre."""
    return movies.avg_rating_per_genre(t.movies(spark, folder), t.ratings(spark, folder))


def rating_totals_per_title_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rating totals grouped by (title, genre): different ids with one title merge."""
    return movies.rating_totals_per_title_genre(t.movies(spark, folder), t.ratings(spark, folder))


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` movies with the most ratings rows in each genre, ranked 1..n."""
    return movies.top_movies_per_genre(t.movies(spark, folder), t.ratings(spark, folder))


def top_movies_nested_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre with its ranked list of (movie_id, title, rating_count), rank 1 first."""
    return movies.top_movies_nested_lists(t.movies(spark, folder), t.ratings(spark, folder))


def rating_count_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per movie id, whatever the rating value; unknown ids included."""
    return movies.rating_count_per_movie(t.ratings(spark, folder))


def rating_stats_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Sum, count and mean of usable ratings per movie id: the partial every genre roll-up uses."""
    return movies.rating_stats_per_movie(t.ratings(spark, folder))


def genre_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every (genre, movie) pair with the movie's ratings-row count; unmatched ids on either side vanish."""
    return movies.genre_movie_counts(t.movies(spark, folder), t.ratings(spark, folder))


def ratings_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable rating joined to each genre token of its movie (the many-to-many fact table)."""
    return movies.ratings_by_genre(t.movies(spark, folder), t.ratings(spark, folder))


def genre_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre token with the number of distinct movies carrying it, rated or not."""
    return movies.genre_catalog(t.movies(spark, folder))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by two or more distinct movie ids, which merge in the (title, genre) roll-up."""
    return movies.title_collisions(t.movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their rating rows and usable rows."""
    return movies.orphan_ratings(t.movies(spark, folder), t.ratings(spark, folder))


def movies_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalogue movies with no ratings row at all."""
    return movies.movies_without_ratings(t.movies(spark, folder), t.ratings(spark, folder))


# Cytometry: gate, per-sample counts and researcher credit


def valid_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing the scatter gate (both channels non-null and in [1, 150000])."""
    return cytometry.valid_measurements(t.measurements(spark, folder))


def gate_rejects_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per trimmed sample: all rows, valid rows and rejected rows by reason."""
    return cytometry.gate_rejects_per_sample(t.measurements(spark, folder))


def measurements_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements per trimmed sample id; samples need not be registered."""
    return cytometry.measurements_per_sample(t.measurements(spark, folder))


def sample_researchers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per researcher token of each distinct experiments row: sample_id, researcher."""
    return cytometry.sample_researchers(t.experiments(spark, folder))


def researcher_sample_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Credit per (researcher, sample): token occurrences times the sample's valid count."""
    return cytometry.researcher_sample_totals(t.experiments(spark, folder), t.measurements(spark, folder))


def measurements_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """The researcher report: count descending, then researcher ascending by code point."""
    return cytometry.measurements_per_researcher(t.experiments(spark, folder), t.measurements(spark, folder))


def researcher_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Each researcher token with the number of distinct registered samples listing it."""
    return cytometry.researcher_catalog(t.experiments(spark, folder))


def samples_without_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Measured samples with no experiments row, with their total and valid row counts."""
    return cytometry.samples_without_experiment(t.experiments(spark, folder), t.measurements(spark, folder))


def researchers_without_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Listed researchers none of whose samples has a valid measurement."""
    return cytometry.researchers_without_measurements(t.experiments(spark, folder), t.measurements(spark, folder))


def nonfinite_marker_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, valid rows that clustering skips because a marker is null, NaN or infinite."""
    return cytometry.nonfinite_marker_rows(t.measurements(spark, folder))


# Clustering


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Each point labelled with its nearest initial centroid and the squared distance to it."""
    return clustering.nearest_centroid(t.measurements(spark, folder))


def centroid_update(spark: SparkSession, folder: str) -> DataFrame:
    """One update from the initial centroids: each cluster's size and mean (empty keeps its centroid)."""
    return clustering.centroid_update(spark, t.measurements(spark, folder))


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-round five-cluster fit: sizes from round 10's labelling, centroids after its update."""
    return clustering.kmeans_clusters(spark, t.measurements(spark, folder))


def kmeans_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round sizes and centroids of the ten-round fit."""
    return clustering.kmeans_history(spark, t.measurements(spark, folder))


def kmeans_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round within-cluster squared error (before each update) and empty clusters."""
    return clustering.kmeans_cost_history(spark, t.measurements(spark, folder))


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k = 1..5 from the first k initial centroids, all in one scan per round, and report costs."""
    return clustering.kmeans_k_sweep(spark, t.measurements(spark, folder))


def kmeans_warm_start_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Continue the ten-round fit for ``iterations`` more rounds from its final centroids."""
    return clustering.kmeans_warm_start_refit(spark, t.measurements(spark, folder))


def kmeans_seeded_random_init(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-round fit started from seeded uniform [0, 1) centroids."""
    return clustering.kmeans_seeded_random_init(spark, t.measurements(spark, folder))


def kmeans_on_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The ten-round fit on a seeded Bernoulli sample of the points, for quick centroids."""
    return clustering.kmeans_on_sample(spark, t.measurements(spark, folder))


def cell_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every point labelled with its nearest final centroid, keeping sample and scatter columns."""
    return clustering.cell_cluster_labels(t.measurements(spark, folder))


def cluster_frequencies_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sample's points in each fitted cluster."""
    return clustering.cluster_frequencies_per_sample(t.measurements(spark, folder))


def cluster_frequencies_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """Points credited to each researcher per fitted cluster, by the researcher credit rule."""
    return clustering.cluster_frequencies_per_researcher(t.experiments(spark, folder), t.measurements(spark, folder))


def lowest_fraction_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the lowest floor(0.9 n) valid measurements of each sample by Ly6C."""
    return clustering.lowest_fraction_per_group(t.measurements(spark, folder))


def cluster_inliers(spark: SparkSession, folder: str) -> DataFrame:
    """Points kept by the per-cluster trim, with cluster and squared distance."""
    return clustering.cluster_inliers(t.measurements(spark, folder))


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Points dropped by the trim: the farthest n - floor(0.9 n) of each cluster."""
    return clustering.cluster_outliers(t.measurements(spark, folder))


def trimmed_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster 1-5: points assigned afresh, points kept, and the largest kept distance."""
    return clustering.trimmed_cluster_sizes(spark, t.measurements(spark, folder))


def outlier_share_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample: its points, how many the trim drops, and the dropped share."""
    return clustering.outlier_share_per_sample(t.measurements(spark, folder))


def trimmed_kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, trim the farthest tenth of each cluster once, refit ten rounds from the first fit."""
    return clustering.trimmed_kmeans_clusters(spark, t.measurements(spark, folder))


def trimmed_kmeans_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-round sizes and centroids of the refit on the trimmed points."""
    return clustering.trimmed_kmeans_history(spark, t.measurements(spark, folder))


def approx_distance_cutoff_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate keep-quantile of squared distance per fitted cluster, one aggregation."""
    return clustering.approx_distance_cutoff_per_cluster(t.measurements(spark, folder))


def approx_trimmed_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed k-means that cuts each cluster at its approximate keep-quantile distance."""
    return clustering.approx_trimmed_kmeans(spark, t.measurements(spark, folder))


# Delivered CSV lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return t.csv_lines(spark, folder)


def lines_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement lines that are not equal to the header, trailing carriage return removed."""
    return delivery.lines_without_headers(_lines(spark, folder))


def load_measurement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed measurement rows from delivered lines; headers and malformed lines left out."""
    return delivery.load_measurement_lines(_lines(spark, folder))


def quarantine_measurement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed measurement lines with the reason: ``field_count`` or ``bad_channel``."""
    return delivery.quarantine_measurement_lines(_lines(spark, folder))


def strict_measurement_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed measurement rows, but only if no line is malformed; otherwise raise."""
    return delivery.strict_measurement_load(_lines(spark, folder))


def load_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows: user and movie ids as trimmed text, rating as a finite number or null."""
    return delivery.load_rating_lines(_lines(spark, folder))


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rating lines that do not have four fields."""
    return delivery.quarantine_rating_lines(_lines(spark, folder))


def load_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Movie catalogue rows: line_no, movie_id (trimmed text), title and genres (unquoted)."""
    return delivery.load_movie_lines(_lines(spark, folder))


def load_experiment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment rows: line_no, sample_id (trimmed), c02..c07 and researchers (unquoted)."""
    return delivery.load_experiment_lines(_lines(spark, folder))


def quarantine_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines whose quoted-CSV field count is not 3 (movies) or 8 (experiments)."""
    return delivery.quarantine_catalog_lines(_lines(spark, folder))


def file_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per measurement or rating file: total, header, loaded and malformed lines."""
    return delivery.file_line_audit(_lines(spark, folder))


def avg_rating_per_genre_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre rating totals from the delivered movie and rating files (ids matched as text)."""
    return delivery.avg_rating_per_genre_from_files(_lines(spark, folder))


def rating_totals_per_title_genre_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rating totals by (title, genre) from the delivered files."""
    return delivery.rating_totals_per_title_genre_from_files(_lines(spark, folder))


def top_movies_per_genre_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Five most-rated movies per genre from the delivered files; ties go to the lower id as text."""
    return delivery.top_movies_per_genre_from_files(_lines(spark, folder))


def researcher_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements per researcher from the delivered files, malformed lines quarantined."""
    return delivery.researcher_report_from_files(_lines(spark, folder))


def kmeans_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The five-cluster, ten-round fit on the delivered measurement files."""
    return delivery.kmeans_report_from_files(spark, _lines(spark, folder))


def trimmed_kmeans_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, per-cluster trim and refit on the delivered measurement files."""
    return delivery.trimmed_kmeans_report_from_files(spark, _lines(spark, folder))


# Report files written to a new folder under the shared checkpoint folder and read back


def researcher_report_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """The researcher report written as one ordered TSV file without a header, and read back with line numbers."""
    return cytometry.researcher_report_tsv(
        spark, t.experiments(spark, folder), t.measurements(spark, folder), scratch_path(spark, "researcher-report")
    )


# Streaming and incremental jobs. Each run keeps its result table and checkpoint in a new
# folder under the shared checkpoint folder, streams the whole table, and returns the result.


def streaming_genre_rating_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre rating totals kept current over a ratings stream (state: one row per genre)."""
    root = scratch_path(spark, "stream-genre-totals")
    rollups.keep_genre_rating_totals(
        table_stream(spark, folder, "ratings"), t.movies(spark, folder), f"{root}/table", f"{root}/checkpoint"
    )
    return rollups.genre_rating_totals(spark, f"{root}/table")


def streaming_top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The per-genre top five kept current over a ratings stream (state: one count per movie)."""
    root = scratch_path(spark, "stream-top-movies")
    rollups.keep_top_movies_per_genre(
        table_stream(spark, folder, "ratings"), t.movies(spark, folder), f"{root}/table", f"{root}/checkpoint"
    )
    return rollups.top_movies_per_genre(spark, f"{root}/table")


def streaming_measurements_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements per researcher kept current over a measurement stream."""
    root = scratch_path(spark, "stream-researchers")
    rollups.keep_measurements_per_researcher(
        table_stream(spark, folder, "measurements"), t.experiments(spark, folder), f"{root}/table", f"{root}/checkpoint"
    )
    return rollups.measurements_per_researcher(spark, f"{root}/table")


def streaming_measurements_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of valid measurements per sample over a measurement stream."""
    root = scratch_path(spark, "stream-samples")
    rollups.keep_measurements_per_sample(table_stream(spark, folder, "measurements"), f"{root}/table", f"{root}/checkpoint")
    return rollups.measurements_per_sample(spark, f"{root}/table")


def streaming_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    """A measurement stream labelled with the batch-fitted model; per-cluster counts kept current."""
    model = clustering.fit_points(clustering.clustering_points(t.measurements(spark, folder)))
    root = scratch_path(spark, "stream-clusters")
    rollups.keep_cluster_counts(
        table_stream(spark, folder, "measurements"), model.centroids, f"{root}/table", f"{root}/checkpoint"
    )
    return rollups.cluster_counts(spark, f"{root}/table", model.centroids)


def streaming_daily_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day, per-genre rating count, sum and mean with a 7-day event-time watermark."""
    root = scratch_path(spark, "stream-daily-genres")
    rollups.keep_daily_genre_ratings(
        table_stream(spark, folder, "ratings"), t.movies(spark, folder), f"{root}/table", f"{root}/checkpoint"
    )
    return rollups.daily_genre_ratings(spark, f"{root}/table")


def streaming_measurement_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines ingested as they land into a typed table and a quarantine table, each line once."""
    root = scratch_path(spark, "stream-ingest")
    header = delivery.measurement_header(_lines(spark, folder))
    ingest.ingest_measurement_lines(
        table_stream(spark, folder, "csv_lines"), header, f"{root}/typed", f"{root}/quarantine", f"{root}/checkpoint"
    )
    return ingest.typed_rows(spark, f"{root}/typed")


def streaming_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids moved by every micro-batch of points (running mean per cluster)."""
    root = scratch_path(spark, "stream-kmeans")
    points = clustering.clustering_points(table_stream(spark, folder, "measurements"))
    stream_kmeans.keep_streaming_kmeans(
        points, clustering.MARKERS, clustering.initial_centroids(), f"{root}/model", f"{root}/checkpoint"
    )
    return stream_kmeans.current_model(spark, f"{root}/model", clustering.MARKERS)


def _rated_in(year: str) -> Column:
    """Ratings of a year, or undated ones, as a filter that reaches the Parquet scan."""
    if year == "undated":
        return F.col("rated_at").isNull()
    start, end = (F.lit(f"{int(year) + k:04d}-01-01").cast("timestamp") for k in (0, 1))
    return (F.col("rated_at") >= start) & (F.col("rated_at") < end)


def incremental_genre_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ratings year by year (undated rows as one more batch), then replay the first batch."""
    ratings = t.ratings(spark, folder)
    movie_table = t.movies(spark, folder)
    table = incremental.genre_totals_table(spark, scratch_path(spark, "genre-totals-merge"))
    year = F.coalesce(F.year("rated_at").cast("string"), F.lit("undated"))
    batches = sorted(r[0] for r in ratings.select(year.alias("y")).distinct().collect())
    for b in batches:
        incremental.merge_ratings_batch(table, f"year={b}", ratings.where(_rated_in(b)), movie_table)
    if batches:
        incremental.merge_ratings_batch(table, f"year={batches[0]}", ratings.where(_rated_in(batches[0])), movie_table)
    return incremental.genre_totals(table)


def incremental_sample_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered measurement files that are new, then run again, which finds none."""
    lines = _lines(spark, folder)
    header = delivery.measurement_header(lines)
    root = scratch_path(spark, "sample-counts-merge")
    table = incremental.sample_counts_table(spark, f"{root}/totals")
    while incremental.merge_measurement_files(table, lines, header, f"{root}/quarantine"):
        pass
    return table.totals()


def approx_top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``n`` most-rated movies per genre from bounded-memory frequency summaries."""
    return movies.approx_top_movies_per_genre(t.movies(spark, folder), t.ratings(spark, folder))


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: ratings rows, usable ratings, their sum and mean (null when none is usable)."""
    return movies.ratings_per_user(t.ratings(spark, folder))


def duplicate_measurement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per trimmed sample: distinct measurement rows that occur more than once, and the extra copies."""
    return cytometry.duplicate_measurement_rows(t.measurements(spark, folder))


def sample_marker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per trimmed sample and marker: finite valid values, their mean, spread, least and greatest."""
    return cytometry.sample_marker_summary(t.measurements(spark, folder))


def rating_histogram_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre and rating value: how many usable ratings carry it, under the genre roll-up's rules."""
    return movies.rating_histogram_per_genre(t.movies(spark, folder), t.ratings(spark, folder))


def monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC calendar month of rated_at: ratings rows, usable ratings, their sum and mean."""
    return movies.monthly_ratings(t.ratings(spark, folder))


def late_rating_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of rated_at, the share of ratings that arrived more than 24 hours later."""
    return movies.late_rating_share(t.read_table(spark, folder, "rating_arrivals"))


def cluster_marker_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per fitted cluster: its points, each marker's standard deviation, the mean distance to the centroid."""
    return clustering.cluster_marker_spread(t.measurements(spark, folder))


def researcher_cluster_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per researcher and cluster, the credited points and their share of all the researcher's."""
    return clustering.researcher_cluster_shares(t.experiments(spark, folder), t.measurements(spark, folder))


def population_shift_by_strain(spark: SparkSession, folder: str) -> DataFrame:
    """Per tissue, strain and cluster: the mean share over samples, and its shift from the wild type's."""
    return clustering.population_shift_by_strain(t.experiments(spark, folder), t.measurements(spark, folder))


def recommend_movies_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """For every rater, the ten unrated movies with the highest predicted ratings."""
    return recommendations.recommend_movies_per_user(t.movies(spark, folder), t.ratings(spark, folder))


def recommendation_error(spark: SparkSession, folder: str) -> DataFrame:
    """The held-out error of predicted ratings beside that of predicting the mean."""
    return recommendations.recommendation_error(spark, t.movies(spark, folder), t.ratings(spark, folder))


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """For each movie, the ten others that the same users judge most alike."""
    return recommendations.similar_movies(t.movies(spark, folder), t.ratings(spark, folder))


def instrument_aligned_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Every point's markers without its instrument's offset, written as a table and read back."""
    path = scratch_path(spark, "aligned-markers")
    write_table(clustering.instrument_aligned_markers(t.experiments(spark, folder), t.measurements(spark, folder)), path)
    return spark.read.parquet(path)


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each rater's spells of rating without a pause of more than 24 hours."""
    return sessions.sessions(sessions.by_period(t.ratings(spark, folder)))


def streaming_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The same sessions kept current over a ratings stream, whatever the order of its rows."""
    root = scratch_path(spark, "stream-sessions")
    sessions.keep_sessions(table_stream(spark, folder, "ratings"), f"{root}/table", f"{root}/checkpoint")
    return sessions.current_sessions(spark, f"{root}/table")


def marker_shift_by_strain(spark: SparkSession, folder: str) -> DataFrame:
    """Per tissue, strain and marker: how far the distribution over all cells lies from the wild type's."""
    return clustering.marker_shift_by_strain(t.experiments(spark, folder), t.measurements(spark, folder))


def soft_population_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, each population's share, cells between populations counting partly for each."""
    return clustering.soft_population_shares(t.measurements(spark, folder))


def dense_cell_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Every point with its dense region of marker space, written as a table and read back."""
    path = scratch_path(spark, "dense-populations")
    write_table(clustering.dense_cell_populations(t.measurements(spark, folder)), path)
    return spark.read.parquet(path)


def average_shown_to_rater(spark: SparkSession, folder: str) -> DataFrame:
    """For every rating, the average of its movie that the store could show when it was given."""
    return movies.average_shown_to_rater(t.read_table(spark, folder, "rating_arrivals"))


def streaming_overdue_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that are not in the store a day after they were given, from streams of both."""
    root = scratch_path(spark, "stream-arrivals")
    ratings, arrived = (table_stream(spark, folder, name) for name in ("ratings", "rating_arrivals"))
    arrivals.keep_arrivals(ratings, arrived, f"{root}/table", f"{root}/checkpoint")
    return arrivals.overdue_ratings(spark, f"{root}/table")


def fair_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's score as if the same raters had judged all of them."""
    return recommendations.fair_movie_scores(t.movies(spark, folder), t.ratings(spark, folder))
