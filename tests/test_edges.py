"""Empty and degenerate inputs: every operator returns an empty or neutral result, never fails."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheaf.operators import kmeans as km
from sheaf.operators.trim import keep_lowest_fraction, lowest_fraction_cuts
from sheaf.plans import clustering as cl
from sheaf.plans import cytometry, delivery, movies
from sheaf.schemas import CSV_LINES, EXPERIMENTS, MEASUREMENTS, MOVIES, RATINGS


def test_empty_trim(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert lowest_fraction_cuts(df, ["g"], ["v"], 0.9).count() == 0
    assert keep_lowest_fraction(df, ["g"], ["v"], 0.9).count() == 0


def test_kmeans_without_points_keeps_initial_centroids(spark):
    empty = spark.createDataFrame([], MEASUREMENTS)
    rows = cl.kmeans_clusters(spark, empty).orderBy("cluster_id").collect()
    assert [(r["measurement_count"], (r["ly6c"], r["cd11b"], r["sca1"])) for r in rows] == [
        (0, c) for c in cl.INITIAL_CENTROIDS
    ]
    costs = cl.kmeans_cost_history(spark, empty).collect()
    assert all(r["cost"] == 0.0 and r["empty_clusters"] == 5 for r in costs)
    assert cl.trimmed_kmeans_clusters(spark, empty).where(F.col("measurement_count") > 0).count() == 0


def test_empty_relational_jobs(spark):
    mv, rt = spark.createDataFrame([], MOVIES), spark.createDataFrame([], RATINGS)
    ex, me = spark.createDataFrame([], EXPERIMENTS), spark.createDataFrame([], MEASUREMENTS)
    assert movies.avg_rating_per_genre(mv, rt).count() == 0
    assert movies.top_movies_per_genre(mv, rt).count() == 0
    assert movies.approx_top_movies_per_genre(mv, rt).count() == 0
    assert cytometry.measurements_per_researcher(ex, me).count() == 0


def test_delivery_without_measurement_files(spark):
    # Made-up delivery holding only a rating file.
    lines = spark.createDataFrame(
        [("ratings_a.csv", 1, "userId,movieId,rating,timestamp"), ("ratings_a.csv", 2, "1, 2,nan,3")], CSV_LINES
    )
    assert delivery.load_measurement_lines(lines).count() == 0
    assert delivery.strict_measurement_load(lines).count() == 0
    rows = delivery.load_rating_lines(lines).collect()
    assert [(r["user_id"], r["movie_id"], r["rating"], r["rated_epoch"]) for r in rows] == [("1", "2", None, "3")]


def test_all_points_identical(spark):
    pts = spark.createDataFrame([(0.5, 0.5, 0.5)] * 40, "ly6c double, cd11b double, sca1 double").repartition(4)
    f = km.fit(pts, cl.MARKERS, cl.initial_centroids(), 3)
    assert sum(f.counts.values()) == 40
    lab = km.assign_nearest(pts, cl.MARKERS, f.centroids)
    kept = keep_lowest_fraction(lab, ["cluster_id"], cl.TRIM_ORDER, 0.9)
    assert kept.count() == 36
