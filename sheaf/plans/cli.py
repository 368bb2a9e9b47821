"""Command-line entry points: each job reads its input paths and writes to a new output folder.

Run with ``python -m sheaf.plans.cli <job> ...`` or, on a cluster,
``spark-submit --py-files sheaf.zip sheaf/plans/cli.py <job> ...``. Delivered files are read
by path pattern (globs allowed); stored tables are read from a folder of Parquet tables.
Output folders must not exist yet: nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators.topn import collect_ranked
from sheaf.plans import clustering, cytometry, delivery, movies
from sheaf.session import build_session
from sheaf.sources import tables
from sheaf.sources.lines import lines_from_files, lines_from_table
from sheaf.sources.reports import write_records, write_table, write_tsv_report
from sheaf.streaming import ingest
from sheaf.streaming.sources import text_lines_stream


def _lines(spark: SparkSession, args) -> DataFrame:
    """Delivered lines from file patterns (``--files``) or a stored lines table (``--lines-table``)."""
    if args.lines_table:
        return lines_from_table(spark, args.lines_table)
    frames = [lines_from_files(spark, p) for p in args.files]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _cluster_report(df: DataFrame, path: str) -> None:
    write_tsv_report(df.select("cluster_id", "measurement_count", *clustering.MARKERS), path, [F.col("cluster_id")])


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    p = argparse.ArgumentParser(prog="sheaf", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--files", nargs="*", default=[], help="delivered CSV file patterns")
    p.add_argument("--lines-table", help="stored table of delivered lines (file_name, line_no, line)")
    p.add_argument("--tables", help="folder of stored Parquet tables")
    p.add_argument("--landing", help="folder where delivered files land (streaming ingest)")
    p.add_argument("--output", required=True, help="new output folder (for ingest: the folder kept across runs)")
    p.add_argument("--strict", action="store_true", help="fail on any malformed measurement line")
    args = p.parse_args(argv)
    spark = spark or build_session(f"sheaf-{args.job}")
    JOBS[args.job](spark, args)


def _genre_totals(spark, args):
    if args.tables:
        df = movies.avg_rating_per_genre(tables.movies(spark, args.tables), tables.ratings(spark, args.tables))
    else:
        df = delivery.avg_rating_per_genre_from_files(_lines(spark, args))
    write_table(df, args.output)


def _title_genre_totals(spark, args):
    if args.tables:
        df = movies.rating_totals_per_title_genre(tables.movies(spark, args.tables), tables.ratings(spark, args.tables))
    else:
        df = delivery.rating_totals_per_title_genre_from_files(_lines(spark, args))
    write_records(df, args.output)


def _top_movies(spark, args):
    if args.tables:
        ranked = movies.top_movies_per_genre(tables.movies(spark, args.tables), tables.ratings(spark, args.tables))
    else:
        ranked = delivery.top_movies_per_genre_from_files(_lines(spark, args))
    write_records(collect_ranked(ranked, ["genre"], "rank", ["movie_id", "title", "rating_count"], "top_movies"), args.output)


def _typed_measurements(lines: DataFrame, args) -> DataFrame:
    """Typed rows for a report. Unless ``--strict`` stops at them, malformed lines go to ``<output>-quarantine``."""
    if args.strict:
        return delivery.strict_measurement_load(lines)
    write_table(delivery.quarantine_measurement_lines(lines), f"{args.output.rstrip('/')}-quarantine")
    return delivery.load_measurement_lines(lines)


def _researcher_report(spark, args):
    if args.tables:
        df = cytometry.measurements_per_researcher_unordered(
            tables.experiments(spark, args.tables), tables.measurements(spark, args.tables)
        )
    else:
        lines = _lines(spark, args)
        meas = _typed_measurements(lines, args)
        df = cytometry.measurements_per_researcher_unordered(
            delivery.load_experiment_lines(lines).drop("line_no"), meas
        )
    write_tsv_report(df, args.output, [F.col("measurement_count").desc(), F.col("researcher").asc()])


def _measurements(spark, args) -> DataFrame:
    if args.tables:
        return tables.measurements(spark, args.tables)
    return _typed_measurements(_lines(spark, args), args)


def _kmeans(spark, args):
    _cluster_report(clustering.kmeans_clusters(spark, _measurements(spark, args)), args.output)


def _trimmed_kmeans(spark, args):
    _cluster_report(clustering.trimmed_kmeans_clusters(spark, _measurements(spark, args)), args.output)


def _cell_labels(spark, args):
    write_table(clustering.cell_cluster_labels(_measurements(spark, args)), args.output)


def _load_measurements(spark, args):
    """Typed rows, quarantined lines and the per-file audit, as three tables in the output folder."""
    lines = _lines(spark, args)
    typed = delivery.strict_measurement_load(lines) if args.strict else delivery.load_measurement_lines(lines)
    write_table(typed, f"{args.output}/measurements")
    write_table(delivery.quarantine_measurement_lines(lines), f"{args.output}/quarantine")
    write_table(delivery.file_line_audit(lines), f"{args.output}/audit")


def _load_ratings(spark, args):
    lines = _lines(spark, args)
    write_table(delivery.load_rating_lines(lines), f"{args.output}/ratings")
    write_table(delivery.quarantine_rating_lines(lines), f"{args.output}/quarantine")
    write_table(delivery.file_line_audit(lines), f"{args.output}/audit")


def _load_catalogues(spark, args):
    lines = _lines(spark, args)
    write_table(delivery.load_movie_lines(lines), f"{args.output}/movies")
    write_table(delivery.load_experiment_lines(lines), f"{args.output}/experiments")
    write_table(delivery.quarantine_catalog_lines(lines), f"{args.output}/quarantine")


def _ingest_measurements(spark, args):
    """Ingest measurement files as they land in ``--landing``; rerun to pick up new files."""
    out = args.output.rstrip("/")
    stream = text_lines_stream(spark, args.landing, glob="measurements_*")
    ingest.ingest_measurement_lines(stream, None, f"{out}/measurements", f"{out}/quarantine", f"{out}/_checkpoint",
                                    header_table=f"{out}/_header")


JOBS = {
    "avg-rating-per-genre": _genre_totals,
    "rating-totals-per-title-genre": _title_genre_totals,
    "top-movies-per-genre": _top_movies,
    "researcher-report": _researcher_report,
    "kmeans-report": _kmeans,
    "trimmed-kmeans-report": _trimmed_kmeans,
    "cell-cluster-labels": _cell_labels,
    "load-measurements": _load_measurements,
    "load-ratings": _load_ratings,
    "load-catalogues": _load_catalogues,
    "ingest-measurements": _ingest_measurements,
}


if __name__ == "__main__":
    run(sys.argv[1:])
