"""Mix sources to target weights by repeating and subsampling their documents.

Sizes are aggregated per source, each source gets a target and from it a repetition rate, and a
document is emitted ``floor(rate)`` times plus once more with probability equal to the rate's
fraction. That last copy is decided by a seeded hash of the document, so a rerun makes the same
mix. Everything runs as built-in column functions; the only table that is joined has one row per
source.

Null texts have size 0. A null source is a source of its own and comes last. Rows that are equal
in id and text are drawn alike. A source without words has rate 0. Extra columns pass through,
except that names starting with an underscore are reserved for working columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheaf.operators.joins import join_bounded
from sheaf.session import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)  # repeated over the sources in code-point order
TOTAL_SHARE = 1.5  # the mix's size as a share of all words
MAX_REPEATS = 2.0  # no source is stretched beyond this many times its size
SEEDS = 24  # draws compared for each source; the one nearest to its target is taken

WHITE_SPACE = r"[ \t-\r]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(
        F.size(F.array_remove(F.split(text, WHITE_SPACE), "")).cast("long"), F.lit(0).cast("long")
    )


def _source_key(source: Column) -> Column:
    """A never-null text that sorts like the source, null last."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("t"))


def _draw(seed: Column) -> Column:
    """A uniform number in [0, 1) fixed by the document and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.col("_digest"), seed), 11) / F.lit(float(1 << 53))


def _ranked(sources: DataFrame) -> DataFrame:
    """Add ``_rank``, the 0-based position in key order, without gathering all rows in one task."""
    parts = sources.orderBy("_key").withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per partition, so this list is bounded by the number of partitions.
    before, offsets = 0, []
    for r in parts.groupBy("_part").count().orderBy("_part").collect():
        offsets.append((r["_part"], before))
        before += r["count"]
    if not offsets:
        return parts.withColumn("_rank", F.lit(0).cast("long")).drop("_part")
    starts = parts.sparkSession.createDataFrame(offsets, "_part int, _start long")
    return (
        parts.withColumn("_in", F.row_number().over(Window.partitionBy("_part").orderBy("_key")))
        .join(F.broadcast(starts), "_part")
        .withColumn("_rank", F.col("_start") + F.col("_in") - 1)
        .drop("_part", "_start", "_in")
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=TOTAL_SHARE, cap=MAX_REPEATS) -> DataFrame:
    """``_key, source_size`` -> the same with ``target``.

    Each source gets ``min(cap * size, level * weight)``. The level starts at an even sharing by
    weight and rises as the excess of capped sources is shared out among the rest, until no
    source is above its cap.
    """
    ranked = _ranked(sizes).withColumn(
        "_w", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights)).cast("int") + 1)
    ).withColumn("_cap", F.col("source_size") * F.lit(cap)).checkpoint()
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    level, seen = 0.0, -1
    while True:
        capped = F.col("_cap") <= F.lit(level) * F.col("_w")
        n, used, free = ranked.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("_cap"))), F.sum(F.when(~capped, F.col("_w")))
        ).first()
        if n == seen or not free:
            break
        level, seen = (total - (used or 0.0)) / free, n
    return ranked.withColumn("target", F.least("_cap", F.lit(level) * F.col("_w"))).drop("_w", "_cap", "_rank")


def with_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=WEIGHTS,
    share: float = TOTAL_SHARE,
    cap: float = MAX_REPEATS,
) -> DataFrame:
    """Every document with ``_size``, ``_source_size``, ``_target`` and ``_copies``.

    ``_copies`` is how often the mix takes it. Of ``SEEDS`` hash seeds, each source uses the one
    whose draw comes nearest to its target, which keeps small sources and sources with a few very
    long documents close to it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = _measured(docs, id_col, text_col, source_col)
    return _taken(marked, marked.select("_key", "_size", "_digest").checkpoint(), weights, share, cap)


def _measured(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.withColumns(
        {
            "_size": word_count(F.col(text_col)),
            "_key": _source_key(F.col(source_col)),
            "_digest": F.xxhash64(F.col(id_col), F.col(text_col)),
        }
    )


def _taken(marked: DataFrame, slim: DataFrame, weights, share: float, cap: float) -> DataFrame:
    """Copies for each row of ``marked``, planned on ``slim``, its stored key, size and digest."""
    sizes = slim.groupBy("_key").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, cap).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).checkpoint()
    n_sources = targets.count()

    part = F.col("_rate") - F.floor("_rate")
    drawn = join_bounded(slim, targets.select("_key", "_rate"), "_key", rows=n_sources).groupBy("_key").agg(
        *[F.sum(F.when(_draw(F.lit(s)) < part, F.col("_size")).otherwise(0)).alias(f"_{s}") for s in range(SEEDS)]
    )
    wanted = F.col("target") - F.floor("_rate") * F.col("source_size")
    best = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"_{s}") - wanted).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)])
    )
    plan = targets.join(drawn, "_key").select(
        "_key",
        F.col("source_size").alias("_source_size"),
        F.col("target").alias("_target"),
        "_rate",
        best["seed"].alias("_seed"),
    ).checkpoint()
    return (
        join_bounded(marked, plan, "_key", rows=n_sources)
        .withColumn("_copies", (F.floor("_rate") + F.when(_draw(F.col("_seed")) < part, 1).otherwise(0)).cast("int"))
        .drop("_key", "_digest", "_rate", "_seed")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with ``copy`` 1, 2, ... in place of any such column."""
    taken = with_copies(docs, **options).where("_copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop(
        "_size", "_source_size", "_target", "_copies"
    )


def mix_report(docs: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, cap: float = MAX_REPEATS) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it.

    Texts are read once, as no copies of them are written.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    slim = _measured(docs, "doc_id", "text", "source").select("doc_id", "_key", "_size", "_digest").checkpoint()
    return _taken(slim, slim, weights, share, cap).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )
