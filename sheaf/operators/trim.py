"""Keep exactly the lowest fraction of each group, without sorting a whole group in one task.

For a group of ``n`` rows the lowest ``keep = floor(n * fraction)`` rows under a composite
order (a value, then tie-break columns) are kept. A window partitioned by group would sort
each group in a single task; here the work stays spread out:

1. One aggregation gives each group's size and an approximate bracket ``[lo, hi]`` of the
   value around the cut (``percentile_approx``).
2. A second aggregation counts rows below ``lo`` and up to ``hi``; a bracket that does not
   contain the cut falls back to the whole group, so the result never depends on the
   approximation. While a bracket still holds many rows it is narrowed the same way.
3. Only rows inside the bracket are ranked. Identical keys are collapsed first, so copies of a
   row count as one weighted entry and cannot pile up in one task. The running weight finds the
   cut key and how many of its copies are kept. A bracket that shrinks to a single value while
   still holding many rows is resolved on the next order column, recursively.
4. Every row is then compared with its group's cut key in a projection: below is kept, above is
   dropped. Rows equal to the cut key share the remaining quota by partition, using per-partition
   counts, so even a huge block of tied copies is split across tasks.

The per-group cut table is checkpointed to the shared checkpoint folder, which cuts its lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.joins import join_bounded
from sheaf.operators.caching import persisted
from sheaf.session import ensure_checkpoint_dir

INF = float("inf")


def _keep_count(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in double arithmetic, as a long."""
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("long")


def _narrow(df: DataFrame, groups: DataFrame, by: Sequence[str], value: str, band: float, accuracy: int,
            n_groups: int) -> DataFrame:
    """A tighter approximate bracket around the wanted rank, from the rows inside the current one."""
    # Narrowing: the wanted rank relative to the rows already inside the current bracket.
    inside = join_bounded(df, groups, list(by), rows=n_groups).where(
        (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    )
    lo_p = F.greatest(F.lit(0.0), F.col("rel") - F.lit(band))
    hi_p = F.least(F.lit(1.0), F.col("rel") + F.lit(band))
    # percentile_approx needs literal percentages, so compute a fine quantile grid per group
    # and pick the grid points around the wanted rank.
    grid = [i / 1000.0 for i in range(1001)]
    qs = inside.groupBy(*by).agg(F.percentile_approx(value, grid, accuracy).alias("grid"))
    idx_lo = F.floor(lo_p * 1000).cast("int")
    idx_hi = F.ceil(hi_p * 1000).cast("int")
    return (
        join_bounded(qs, groups.select(*by, "rel"), list(by), rows=n_groups)
        .select(*by, F.array(F.col("grid")[idx_lo], F.col("grid")[idx_hi]).alias("q"))
    )


def lowest_fraction_cuts(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fraction: float,
    *,
    accuracy: int = 10_000,
    band: float = 0.002,
    max_band_rows: int = 2_000_000,
    max_rounds: int = 4,
    keep: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per group: ``n``, ``keep`` and, when ``keep > 0``, the cut key and how many of its copies stay.

    ``keep`` gives the number of rows to keep of ``n``, about ``n * fraction``; by default it is rounded down.

    Columns: ``by...``, ``n``, ``keep``, ``cut`` (struct of the ``order`` columns of the row at
    position ``keep``), ``take`` (rows equal to ``cut`` that are kept). ``order`` columns must
    be non-null and not NaN.
    """
    by, order = list(by), list(order)
    ensure_checkpoint_dir(df.sparkSession)
    # The cut is found in three passes over the same few columns; they are cached for those
    # passes only. The cut table is checkpointed, so the cache is released before returning.
    with persisted(df.select(*by, *order)) as slim:
        return _cuts(slim, by, order, fraction, keep or (lambda n: _keep_count(n, fraction)), accuracy, band, max_band_rows, max_rounds)


def medians(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``by...``, ``median``: of each group's n values the one at rank ceil(n / 2), without sorting a group in one task."""
    cuts = lowest_fraction_cuts(df, by, [value], 0.5, keep=lambda n: F.floor((n + 1) / 2).cast("long"))
    return cuts.select(*by, F.col("cut")[value].alias("median"))


def _cuts(slim: DataFrame, by: list[str], order: list[str], fraction: float, keep: Callable[[Column], Column],
          accuracy: int, band: float, max_band_rows: int, max_rounds: int) -> DataFrame:
    value = order[0]
    lo_p, hi_p = max(0.0, fraction - band), min(1.0, fraction + band)
    sizes = (
        slim.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, [lo_p, hi_p], accuracy).alias("q"))
        .withColumn("keep", keep(F.col("n")))
        .checkpoint(eager=True)
    )
    # Every per-group table below has at most one row per group, so one count bounds them all.
    n_groups = sizes.count()
    groups = (
        sizes.where(F.col("keep") > 0)
        .select(*by, "keep", F.lit(0).cast("long").alias("base"), F.col("n").alias("rows"),
                F.lit(-INF).alias("lo"), F.lit(INF).alias("hi"), F.col("q")[0].alias("qlo"), F.col("q")[1].alias("qhi"))
    )
    cut = _cut_at_rank(slim, by, order, groups, n_groups, accuracy, band, max_band_rows, max_rounds)
    return (
        sizes.select(*by, "n", "keep").join(cut, by, "left")
        .select(*by, "n", "keep", "cut", F.coalesce("take", F.lit(0)).alias("take"))
        .checkpoint(eager=True)
    )


def _cut_at_rank(slim: DataFrame, by: list[str], order: list[str], groups: DataFrame, n_groups: int,
                 accuracy: int, band: float, max_band_rows: int, max_rounds: int) -> DataFrame:
    """The row at rank ``keep`` (1-based, under ``order``) of each group, and copies of it to keep.

    ``groups`` holds ``by``, ``keep``, ``base`` (rows known to lie below ``lo``), ``rows``
    (rows inside ``[lo, hi]``), ``lo``, ``hi`` and a proposed bracket ``qlo``, ``qhi``.
    Returns ``by``, ``cut`` (struct of the order columns) and ``take``.
    """
    value = order[0]
    for round_no in range(max_rounds):
        groups = _settle(slim, groups, by, value, n_groups).checkpoint(eager=True)
        # Only brackets that are still wide and can still shrink are narrowed again.
        wide = groups.where((F.col("rows") > max_band_rows) & (F.col("lo") < F.col("hi")))
        if round_no == max_rounds - 1 or wide.limit(1).count() == 0:
            break
        wide = wide.withColumn("rel", (F.col("keep") - F.col("base")).cast("double") / F.col("rows"))
        q = _narrow(slim, wide, by, value, band, accuracy, n_groups)
        groups = (
            groups.join(q, by, "left")
            .withColumn("qlo", F.coalesce(F.col("q")[0], F.col("lo")))
            .withColumn("qhi", F.coalesce(F.col("q")[1], F.col("hi")))
            .drop("q")
        )

    parts = []
    if len(order) > 1:
        # A large band that is one single value cannot shrink on that value: rank its rows on the
        # next order columns instead, at the rank that remains after the rows below it.
        stuck = groups.where((F.col("rows") > max_band_rows) & (F.col("lo") == F.col("hi")))
        if stuck.limit(1).count() > 0:
            sub_slim = join_bounded(slim, stuck.select(*by, F.col("lo").alias("_v0")), by, rows=n_groups).where(
                F.col(value) == F.col("_v0")
            ).select(*by, *order[1:])
            sub_groups = stuck.select(
                *by, (F.col("keep") - F.col("base")).alias("keep"), F.lit(0).cast("long").alias("base"), "rows",
                F.lit(-INF).alias("lo"), F.lit(INF).alias("hi"),
                ((F.col("keep") - F.col("base")).cast("double") / F.col("rows")).alias("rel"),
            )
            q = _narrow(sub_slim, sub_groups, by, order[1], band, accuracy, n_groups)
            sub_groups = sub_groups.drop("rel").join(q, by, "left").select(
                *by, "keep", "base", "rows", "lo", "hi", F.col("q")[0].alias("qlo"), F.col("q")[1].alias("qhi")
            )
            sub = _cut_at_rank(sub_slim, by, order[1:], sub_groups, n_groups, accuracy, band, max_band_rows, max_rounds)
            v0 = stuck.select(*by, F.col("lo").alias("_v0"))
            parts.append(
                sub.join(v0, by, "inner").select(
                    *by,
                    F.struct(F.col("_v0").alias(value), *[F.col("cut")[c].alias(c) for c in order[1:]]).alias("cut"),
                    "take",
                )
            )
            groups = groups.join(stuck.select(*by), by, "left_anti")

    inside = join_bounded(slim, groups.select(*by, "base", "keep", "lo", "hi"), by, rows=n_groups).where(
        (F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi"))
    )
    copies = inside.groupBy(*by, "base", "keep", *order).agg(F.count(F.lit(1)).alias("w"))
    running = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = copies.withColumn("cum", F.col("base") + F.sum("w").over(running))
    cut = ranked.where((F.col("cum") - F.col("w") < F.col("keep")) & (F.col("keep") <= F.col("cum"))).select(
        *by,
        F.struct(*[F.col(c) for c in order]).alias("cut"),
        (F.col("keep") - (F.col("cum") - F.col("w"))).alias("take"),
    )
    for p in parts:
        cut = cut.unionByName(p)
    return cut


def _settle(slim: DataFrame, groups: DataFrame, by: list[str], value: str, n_groups: int) -> DataFrame:
    """Check each proposed bracket ``[qlo, qhi]`` with exact counts; keep it only if it holds the cut."""
    probe = join_bounded(slim.select(*by, value), groups.select(*by, "qlo", "qhi", "lo", "hi"), by, rows=n_groups)
    v = F.col(value)
    counts = probe.groupBy(*by).agg(
        F.count(F.when((v >= F.col("lo")) & (v < F.col("qlo")), 1)).alias("below_q"),
        F.count(F.when((v >= F.col("lo")) & (v <= F.col("qhi")), 1)).alias("upto_q"),
    )
    g = groups.join(counts, by, "left").fillna(0, ["below_q", "upto_q"])
    new_base = F.col("base") + F.col("below_q")
    holds = (
        F.col("qlo").isNotNull() & F.col("qhi").isNotNull()
        & (new_base < F.col("keep")) & (F.col("keep") <= F.col("base") + F.col("upto_q"))
    )
    return g.select(
        *by, "keep",
        F.when(holds, new_base).otherwise(F.col("base")).alias("base"),
        F.when(holds, F.col("upto_q") - F.col("below_q")).otherwise(F.col("rows")).alias("rows"),
        F.when(holds, F.col("qlo")).otherwise(F.col("lo")).alias("lo"),
        F.when(holds, F.col("qhi")).otherwise(F.col("hi")).alias("hi"),
        F.lit(None).cast("double").alias("qlo"),
        F.lit(None).cast("double").alias("qhi"),
    )


def split_lowest_fraction(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fraction: float,
    flag: str = "kept",
    cuts: DataFrame | None = None,
    **options,
) -> DataFrame:
    """All rows of ``df`` with a boolean ``flag``: true for the lowest ``floor(n * fraction)`` of each group.

    Rows tied with the cut key on every ``order`` column are interchangeable; exactly the
    right number of them is kept, chosen by partition.
    """
    by, order = list(by), list(order)
    ensure_checkpoint_dir(df.sparkSession)
    if cuts is None:
        cuts = lowest_fraction_cuts(df, by, order, fraction, **options)
    cols = df.columns
    j = join_bounded(df, cuts.where(F.col("cut").isNotNull()).select(*by, "cut", "take"), by, how="left",
                     rows=cuts.count())
    key = F.struct(*[F.col(c) for c in order])
    cut = F.col("cut")
    # Every row is compared with its cut once and stored: what follows doesn't read the input again, and all
    # uses of tied rows see the same partitions. ``_below`` is null for those.
    compared = j.select(
        *cols, "take", F.when(cut.isNull(), False).when(key != cut, key < cut).alias("_below"),
        F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint()
    clear = compared.where("_below is not null").select(*cols, F.col("_below").alias(flag))
    tied = compared.where("_below is null")
    per_part = tied.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    quota = per_part.select(*by, "_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_pid").orderBy("_pos")
    tied_flagged = (
        tied.join(quota, [*by, "_pid"], "inner")
        .withColumn("_rn", F.row_number().over(within))
        .select(*cols, (F.col("_before") + F.col("_rn") <= F.col("take")).alias(flag))
    )
    return clear.unionByName(tied_flagged)


def keep_lowest_fraction(df: DataFrame, by: Sequence[str], order: Sequence[str], fraction: float, **options) -> DataFrame:
    """The kept rows of ``split_lowest_fraction``, with the original columns."""
    return split_lowest_fraction(df, by, order, fraction, flag="_kept", **options).where("_kept").drop("_kept")
