"""Clustering jobs on the three markers: k-means fits, the per-cluster outlier trim and refits.

Points are valid measurements whose Ly6C, CD11b and SCA1 are all finite, one point per row
(repeated rows count each time), in feature order (ly6c, cd11b, sca1). Fits start from the five
fixed initial centroids unless told otherwise and run exactly ten Lloyd rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from sheaf.functions.numeric import all_finite
from sheaf.functions.text import strip_ws
from sheaf.operators import kmeans as km
from sheaf.operators import mixture
from sheaf.operators.caching import persisted, spread
from sheaf.operators.density import label_dense_regions
from sheaf.operators.joins import join_bounded
from sheaf.operators.running import Total, running_totals
from sheaf.operators.trim import lowest_fraction_cuts, medians, split_lowest_fraction
from sheaf.plans.cytometry import sample_researchers, valid_measurements
from sheaf.schemas import MARKERS
from sheaf.session import ensure_checkpoint_dir

# Initial centroids (ly6c, cd11b, sca1) of clusters 1 to 5.
INITIAL_CENTROIDS = [
    (0.125, 0.125, 0.125),
    (0.5, 0.125, 0.75),
    (0.25, 0.625, 0.25),
    (0.5, 0.625, 0.875),
    (0.125, 0.375, 0.625),
]
ITERATIONS = 10
WILD_TYPE = "WT"  # strain that others are compared with
NO_GAP = 1e-9  # smaller differences of shares are rounding errors
KEEP_FRACTION = 0.9
CUBES_PER_UNIT = 16  # of marker intensity, when looking for dense regions
DENSE_ONE_IN = 1_000  # a cube with this part of all points is dense
TRIM_ORDER = ("sq_distance", *MARKERS)


def initial_centroids(k: int = len(INITIAL_CENTROIDS)) -> dict[int, tuple[float, ...]]:
    """The first ``k`` fixed initial centroids, ids 1..k."""
    return km.as_centroids(INITIAL_CENTROIDS[:k])


def seeded_random_centroids(k: int, dims: int, seed: int) -> dict[int, tuple[float, ...]]:
    """``k`` centroids drawn uniformly from [0, 1) per coordinate, reproducible from ``seed``."""
    return km.as_centroids(np.random.default_rng(seed).random((k, dims)).tolist())


def clustering_points(measurements: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid measurements with all three markers finite: sample_id, markers, plus ``extra``."""
    return valid_measurements(measurements, tuple(extra)).where(all_finite(MARKERS))


def fit_points(points: DataFrame, init=None, iterations: int = ITERATIONS) -> km.KMeansFit:
    return km.fit(points, MARKERS, init or initial_centroids(), iterations)


# Fits and their reports


def nearest_centroid(measurements: DataFrame) -> DataFrame:
    """Each point labelled with its nearest initial centroid and the squared distance to it."""
    return km.assign_nearest(clustering_points(measurements), MARKERS, initial_centroids())


def centroid_update(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """One update from the initial centroids: each cluster's size and mean (empty keeps its centroid)."""
    return fit_points(clustering_points(measurements), iterations=1).clusters_df(spark)


def kmeans_clusters(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """The ten-round five-cluster fit: sizes from round 10's labelling, centroids after its update."""
    return fit_points(clustering_points(measurements)).clusters_df(spark)


def kmeans_history(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Per-round sizes and centroids of the ten-round fit."""
    return fit_points(clustering_points(measurements)).history_df(spark)


def kmeans_cost_history(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Per-round within-cluster squared error (before each update) and empty clusters."""
    return fit_points(clustering_points(measurements)).cost_df(spark)


def kmeans_warm_start_refit(spark: SparkSession, measurements: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Continue the ten-round fit for ``iterations`` more rounds from its final centroids."""
    points = clustering_points(measurements)
    with persisted(spread(points.select(*MARKERS))) as pts:
        first = fit_points(pts)
        return fit_points(pts, init=first.centroids, iterations=iterations).clusters_df(spark)


def kmeans_seeded_random_init(spark: SparkSession, measurements: DataFrame, seed: int = 0, k: int = 5) -> DataFrame:
    """The ten-round fit started from seeded uniform [0, 1) centroids."""
    init = seeded_random_centroids(k, len(MARKERS), seed)
    return fit_points(clustering_points(measurements), init=init).clusters_df(spark)


def kmeans_on_sample(spark: SparkSession, measurements: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """The ten-round fit on a seeded Bernoulli sample of the points, for quick centroids.

    Sizes are those of the sample; the centroids serve as a warm start on the full data.
    """
    return fit_points(clustering_points(measurements).sample(fraction=fraction, seed=seed)).clusters_df(spark)


def kmeans_k_sweep(spark: SparkSession, measurements: DataFrame, ks: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Fit k = 1..5 from the first k initial centroids, all in one scan per round, and report costs.

    cost is the squared distance of every point to its nearest final centroid; empty_clusters
    counts clusters without a point in the last round.
    """
    points = clustering_points(measurements).select(*MARKERS)
    with persisted(spread(points)) as pts:
        fits = km.fit_many(pts, MARKERS, [initial_centroids(k) for k in ks], ITERATIONS)
        final = km.costs(pts, MARKERS, [f.centroids for f in fits])
    schema = StructType(
        [StructField("k", IntegerType(), False), StructField("cost", DoubleType(), False),
         StructField("empty_clusters", IntegerType(), False)]
    )
    return spark.createDataFrame(
        [(int(k), c, f.rounds[-1].empty_clusters) for k, f, c in zip(ks, fits, final)], schema
    )


def cell_cluster_labels(measurements: DataFrame, centroids=None) -> DataFrame:
    """Every point labelled with its nearest final centroid, keeping sample and scatter columns.

    ``centroids`` defaults to the ten-round fit on these measurements.
    """
    if centroids is None:
        centroids = fit_points(clustering_points(measurements)).centroids
    pts = clustering_points(measurements, extra=("fsc_a", "ssc_a")).select(
        "sample_id", "fsc_a", "ssc_a", *MARKERS
    )
    return km.assign_nearest(pts, MARKERS, centroids)


def cluster_frequencies_per_sample(measurements: DataFrame) -> DataFrame:
    """Share of each sample's points in each fitted cluster."""
    counts = cell_cluster_labels(measurements).groupBy("sample_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("measurement_count")
    )
    per_sample = Window.partitionBy("sample_id")
    return counts.withColumn(
        "fraction", F.col("measurement_count") / F.sum("measurement_count").over(per_sample)
    )


def cluster_frequencies_per_researcher(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Points credited to each researcher per fitted cluster, by the researcher credit rule."""
    counts = cell_cluster_labels(measurements).groupBy("sample_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    credits = sample_researchers(experiments).groupBy("researcher", "sample_id").agg(
        F.count(F.lit(1)).alias("credits")
    )
    return (
        credits.join(counts, "sample_id", "inner")
        .groupBy("researcher", "cluster_id")
        .agg(F.sum(F.col("credits") * F.col("n")).alias("measurement_count"))
        .where(F.col("measurement_count") > 0)
    )


def cluster_marker_spread(measurements: DataFrame) -> DataFrame:
    """Per fitted cluster: its points, each marker's standard deviation, the mean distance to the centroid."""
    labelled = cell_cluster_labels(measurements)
    stats = labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("point_count"),
        *[F.stddev_samp(m).alias(f"{m}_sd") for m in MARKERS],
        F.avg(F.sqrt("sq_distance")).alias("mean_distance"),
    )
    clusters = measurements.sparkSession.range(1, len(INITIAL_CENTROIDS) + 1).select(F.col("id").cast("int").alias("cluster_id"))
    return clusters.join(stats, "cluster_id", "left").fillna(0, ["point_count"])


def _per_cluster(value: str) -> Column:
    """In a group's rows by cluster, a struct for each cluster with its sum of ``value``, 0 if it has none."""
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("cluster_id"), F.coalesce(F.sum(F.when(F.col("cluster_id") == k, F.col(value))), F.lit(0)).alias(value)
            )
            for k in initial_centroids()
        ]
    )


def researcher_cluster_shares(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per researcher and cluster, the credited points and their share of all the researcher's."""
    counts = cluster_frequencies_per_researcher(experiments, measurements)
    totals = counts.groupBy("researcher").agg(
        F.sum("measurement_count").alias("total"), _per_cluster("measurement_count").alias("clusters")
    )
    return totals.select("researcher", "total", F.inline("clusters")).select(
        "researcher", "cluster_id", "measurement_count", (F.col("measurement_count") / F.col("total")).alias("share")
    )


def _strains(experiments: DataFrame) -> DataFrame:
    """Every tissue and strain that a sample is registered under."""
    return experiments.select(
        strip_ws("sample_id").alias("sample_id"), strip_ws("c04").alias("tissue"), strip_ws("c05").alias("strain")
    ).distinct()


def population_shift_by_strain(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per tissue, strain and cluster: the mean share over samples, and its shift from the wild type's.

    Every sample weighs the same, however many points it has. A sample registered under several
    strains or tissues counts once in each.
    """
    shares = cluster_frequencies_per_sample(measurements).groupBy("sample_id").agg(_per_cluster("fraction").alias("clusters"))
    means = (
        _strains(experiments).join(shares, "sample_id")
        .select("tissue", "strain", F.inline("clusters"))
        .groupBy("tissue", "strain", "cluster_id")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.avg("fraction").alias("mean_share"),
            F.stddev_samp("fraction").alias("sd_share"),
        )
    )
    wild = F.max(F.when(F.col("strain") == WILD_TYPE, F.col("mean_share"))).over(Window.partitionBy("tissue", "cluster_id"))
    return means.withColumn("shift", F.col("mean_share") - wild)


def marker_shift_by_strain(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Per tissue, strain and marker: how far the distribution over all cells lies from the wild type's.

    ``raised`` is the greatest excess of the wild type's share of cells up to some value over the strain's,
    ``lowered`` the greatest the other way round, and ``distance`` (Kolmogorov-Smirnov) the greater of both.
    They are null in a tissue without wild type. A sample registered under several strains or tissues gives
    its cells to each.
    """
    points = join_bounded(clustering_points(measurements), _strains(experiments), "sample_id")
    values = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(m).alias("value")) for m in MARKERS])
    cells = points.select("tissue", "strain", F.inline(values)).groupBy("tissue", "marker", "strain", "value").agg(F.count("*").alias("cells"))
    cells = cells.withColumn("wild", F.when(F.col("strain") == WILD_TYPE, F.col("cells")).otherwise(0))
    counted = running_totals(cells, ["tissue", "marker"], "value", {
        "wild_upto": Total("wild"), "wild_below": Total("wild", ties=False), "own_upto": Total("cells", ["strain"]),
    })
    sizes = counted.groupBy("tissue", "marker", "strain").agg(F.sum("cells").alias("cell_count"))
    wild_count = F.max(F.when(F.col("strain") == WILD_TYPE, F.col("cell_count"))).over(Window.partitionBy("tissue", "marker"))
    sizes = sizes.withColumn("wild_count", wild_count)
    # Between two of the strain's values only the wild type's share grows, so both gaps are greatest at one of them.
    own, own_before = (x / F.col("cell_count") for x in (F.col("own_upto"), F.col("own_upto") - F.col("cells")))
    gaps = join_bounded(counted, sizes, ["tissue", "marker", "strain"]).groupBy("tissue", "strain", "marker", "cell_count").agg(
        F.max(F.col("wild_below") / F.col("wild_count") - own_before).alias("raised"),
        F.max(own - F.col("wild_upto") / F.col("wild_count")).alias("lowered"),
    )
    raised, lowered = (F.when(F.col(c) < NO_GAP, 0.0).otherwise(F.col(c)).alias(c) for c in ("raised", "lowered"))
    return gaps.select("tissue", "strain", "marker", "cell_count", raised, lowered).withColumn("distance", F.greatest("raised", "lowered"))


def soft_population_shares(measurements: DataFrame) -> DataFrame:
    """Per sample and cluster: the mean share of its points, those between clusters counting partly for each.

    A Gaussian mixture is fitted in ten rounds, starting from the labels of the five-cluster k-means.
    """
    k = len(INITIAL_CENTROIDS)
    first = fit_points(clustering_points(measurements))
    labelled = km.assign_nearest(clustering_points(measurements), MARKERS, first.centroids)
    with persisted(spread(labelled.select(*MARKERS, "cluster_id"))) as points:
        model = mixture.fit(points, MARKERS, "cluster_id", k, ITERATIONS)
    means = [F.avg(F.get("memberships", F.lit(j))) for j in range(k)]
    shares = mixture.with_memberships(clustering_points(measurements), MARKERS, model).groupBy("sample_id").agg(
        F.count("*").alias("point_count"), F.array(*means).alias("shares")
    )
    share = F.when(F.col("share") < mixture.LEAST_POINTS, 0.0).otherwise(F.col("share"))
    return shares.select("sample_id", "point_count", F.posexplode("shares").alias("at", "share")).select(
        "sample_id", (F.col("at") + 1).alias("cluster_id"), "point_count", share.alias("share")
    )


# The per-cluster outlier trim and the refit


@dataclass
class Trim:
    """The first fit, the fresh labelling of all points and the per-cluster cut."""

    fit: km.KMeansFit
    labelled: DataFrame
    cuts: DataFrame
    split: DataFrame


def trim(measurements: DataFrame, keep: float = KEEP_FRACTION, extra: Sequence[str] = ()) -> Trim:
    """Fit, label every point afresh with the final centroids, and mark the kept points.

    In each cluster of n points the floor(n * keep) of least squared distance are kept, ties
    broken by ly6c, cd11b, sca1 ascending. ``split`` holds all points with a ``kept`` flag.
    """
    first = fit_points(clustering_points(measurements))
    pts = clustering_points(measurements, extra=tuple(extra)).select(*extra, "sample_id", *MARKERS)
    labelled = km.assign_nearest(pts, MARKERS, first.centroids)
    cuts = lowest_fraction_cuts(labelled, ["cluster_id"], TRIM_ORDER, keep)
    split = split_lowest_fraction(labelled, ["cluster_id"], TRIM_ORDER, keep, cuts=cuts)
    return Trim(first, labelled, cuts, split)


def _trim_columns(df: DataFrame) -> DataFrame:
    return df.select(*MARKERS, "cluster_id", "sq_distance")


def cluster_inliers(measurements: DataFrame) -> DataFrame:
    """Points kept by the per-cluster trim, with cluster and squared distance."""
    return _trim_columns(trim(measurements).split.where("kept"))


def cluster_outliers(measurements: DataFrame) -> DataFrame:
    """Points dropped by the trim: the farthest n - floor(0.9 n) of each cluster."""
    return _trim_columns(trim(measurements).split.where(~F.col("kept")))


def trimmed_cluster_sizes(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Per cluster 1-5: points assigned afresh, points kept, and the largest kept distance."""
    t = trim(measurements)
    ids = spark.createDataFrame([(i,) for i in sorted(t.fit.initial)], "cluster_id int")
    return (
        ids.join(t.cuts, "cluster_id", "left")
        .select(
            "cluster_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("assigned_count"),
            F.coalesce("keep", F.lit(0)).cast("long").alias("kept_count"),
            F.col("cut.sq_distance").alias("cutoff_sq_distance"),
        )
    )


def outlier_share_per_sample(measurements: DataFrame) -> DataFrame:
    """Per sample: its points, how many the trim drops, and the dropped share."""
    return (
        trim(measurements).split.groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("point_count"), F.count(F.when(~F.col("kept"), 1)).alias("dropped_count"))
        .withColumn("dropped_share", F.col("dropped_count") / F.col("point_count"))
    )


def _refit(t: Trim, iterations: int) -> km.KMeansFit:
    """Refit on the kept points from the first fit's final centroids.

    The kept points are checkpointed to the shared checkpoint folder: the refit then reads a
    plain file instead of re-running the trim if an executor is lost.
    """
    ensure_checkpoint_dir(t.split.sparkSession)
    kept = t.split.where("kept").select(*MARKERS).checkpoint(eager=True)
    return km.fit(kept, MARKERS, t.fit.centroids, iterations)


def trimmed_kmeans_clusters(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Fit, trim the farthest tenth of each cluster once, refit ten rounds from the first fit."""
    return _refit(trim(measurements), ITERATIONS).clusters_df(spark)


def trimmed_kmeans_history(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Per-round sizes and centroids of the refit on the trimmed points."""
    return _refit(trim(measurements), ITERATIONS).history_df(spark)


def approx_distance_cutoff_per_cluster(measurements: DataFrame, keep: float = KEEP_FRACTION,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate keep-quantile of squared distance per fitted cluster, one aggregation.

    ``percentile_approx`` with the given accuracy has a rank error of at most n / accuracy.
    """
    first = fit_points(clustering_points(measurements))
    labelled = km.assign_nearest(clustering_points(measurements), MARKERS, first.centroids)
    return labelled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("point_count"),
        F.percentile_approx("sq_distance", float(keep), accuracy).alias("cutoff_sq_distance"),
    )


def approx_trimmed_kmeans(spark: SparkSession, measurements: DataFrame, keep: float = KEEP_FRACTION,
                          accuracy: int = 10_000) -> DataFrame:
    """Trimmed k-means that cuts each cluster at its approximate keep-quantile distance.

    Cheaper than the exact trim (one aggregation instead of a ranking); the number kept per
    cluster is within the quantile's rank error of floor(n * keep), up to ties.
    """
    first = fit_points(clustering_points(measurements))
    labelled = km.assign_nearest(clustering_points(measurements), MARKERS, first.centroids)
    cut = labelled.groupBy("cluster_id").agg(
        F.percentile_approx("sq_distance", float(keep), accuracy).alias("cutoff")
    )
    ensure_checkpoint_dir(spark)
    kept = (
        join_bounded(labelled, cut, "cluster_id")
        .where(F.col("sq_distance") <= F.col("cutoff"))
        .select(*MARKERS)
        .checkpoint(eager=True)
    )
    return km.fit(kept, MARKERS, first.centroids, ITERATIONS).clusters_df(spark)


def lowest_fraction_per_group(measurements: DataFrame, fraction: float = KEEP_FRACTION) -> DataFrame:
    """Exactly the lowest floor(0.9 n) valid measurements of each sample by Ly6C."""
    rows = valid_measurements(measurements).where(all_finite(["ly6c"])).select("sample_id", "ly6c")
    return split_lowest_fraction(rows, ["sample_id"], ["ly6c"], fraction).where("kept").select("sample_id", "ly6c")


# Populations of any shape


def dense_cell_populations(measurements: DataFrame) -> DataFrame:
    """Every point with the dense region of marker space that it belongs to, 0 for stray cells."""
    return label_dense_regions(clustering_points(measurements), MARKERS, CUBES_PER_UNIT, DENSE_ONE_IN, "population").select(
        "sample_id", *MARKERS, "population"
    )


# Markers measured on several instruments


def instrument_aligned_markers(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Every point with its sample's instrument, and its markers without that instrument's offset.

    An offset is the difference between the median of the instrument's points and that of all points. Points
    whose sample has no known instrument have ``''`` and keep their values; a sample registered
    with several has the first by code point.
    """
    registered = experiments.groupBy(strip_ws("sample_id").alias("sample_id")).agg(F.min(strip_ws("c07")).alias("instrument"))
    points = join_bounded(clustering_points(measurements), registered, "sample_id", "left").select(
        "sample_id", F.coalesce("instrument", F.lit("")).alias("instrument"), *MARKERS
    )
    # Each value counts for its instrument, marked by '=', and for all.
    groups = F.when(F.col("instrument") == "", F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.concat(F.lit("="), "instrument")))
    values = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(m).alias("value")) for m in MARKERS])
    long = points.select(F.explode(groups).alias("part"), *MARKERS).select("part", F.inline(values))
    found = medians(long, ["part", "marker"], "value")
    overall = found.where("part = 'all'").select("marker", F.col("median").alias("overall"))
    offsets = (
        found.where("part != 'all'").join(overall, "marker")
        .groupBy(F.expr("substring(part, 2)").alias("instrument"))
        .agg(*[F.max(F.when(F.col("marker") == m, F.col("median") - F.col("overall"))).alias(f"{m}_offset") for m in MARKERS])
    )
    aligned = [(F.col(m) - F.coalesce(f"{m}_offset", F.lit(0.0))).alias(m) for m in MARKERS]
    return join_bounded(points, offsets, "instrument", "left").select("sample_id", "instrument", *aligned)
