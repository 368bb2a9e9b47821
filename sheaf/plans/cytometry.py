"""Flow-cytometry jobs: the scatter gate, per-sample counts and researcher credit.

Measurements are the growing fact table (one sample may hold a tenth of the rows); experiments
is a catalogue. Valid measurements are counted per sample first, with partial aggregation, so
the researcher join and roll-up see one row per sample, never one per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.numeric import all_finite
from sheaf.functions.text import strip_ws
from sheaf.operators.gate import gate_reason, range_gate
from sheaf.operators.joins import join_bounded
from sheaf.operators.rollups import count_per_key
from sheaf.operators.tags import explode_tags
from sheaf.plans.sqltext import strip_sql as _strip_sql
from sheaf.schemas import MARKERS, MEASUREMENT_COLUMNS, SCATTER_BOUNDS
from sheaf.session import ensure_checkpoint_dir
from sheaf.sources.reports import read_tsv_report, write_tsv_report

VALID_MEASUREMENTS_SQL = f"""
SELECT {_strip_sql('sample_id')} AS sample_id, ly6c, cd11b, sca1 FROM measurements
WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000
"""


def valid_measurements(measurements: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows passing the scatter gate (both channels non-null and in [1, 150000]).

    Returns the trimmed sample key and the three markers as stored, plus any ``extra`` columns.
    The gate is a plain filter, so it reaches the Parquet scan as pushed filters.
    """
    return range_gate(measurements, SCATTER_BOUNDS).select(
        strip_ws("sample_id").alias("sample_id"), *MARKERS, *extra
    )


GATE_REJECTS_PER_SAMPLE_SQL = f"""
SELECT sample_id, count(*) AS total_rows,
  count(*) FILTER (WHERE reason = 'valid') AS valid_rows,
  count(*) FILTER (WHERE reason = 'null_channel') AS null_channel_rows,
  count(*) FILTER (WHERE reason = 'low') AS low_rows,
  count(*) FILTER (WHERE reason = 'high') AS high_rows
FROM (SELECT {_strip_sql('sample_id')} AS sample_id,
        CASE WHEN fsc_a IS NULL OR ssc_a IS NULL THEN 'null_channel'
             WHEN fsc_a < 1 OR ssc_a < 1 THEN 'low'
             WHEN fsc_a > 150000 OR ssc_a > 150000 THEN 'high' ELSE 'valid' END AS reason
      FROM measurements)
GROUP BY sample_id
"""


def gate_rejects_per_sample(measurements: DataFrame) -> DataFrame:
    """Per trimmed sample: all rows, valid rows and rejected rows by reason."""
    tagged = measurements.select("sample_id", gate_reason(SCATTER_BOUNDS).alias("reason"))
    r = F.col("reason")
    per_raw = tagged.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(r == "valid", 1)).alias("valid_rows"),
        F.count(F.when(r == "null_channel", 1)).alias("null_channel_rows"),
        F.count(F.when(r == "low", 1)).alias("low_rows"),
        F.count(F.when(r == "high", 1)).alias("high_rows"),
    )
    return _per_raw_then_trimmed(
        per_raw, ["total_rows", "valid_rows", "null_channel_rows", "low_rows", "high_rows"]
    )


MEASUREMENTS_PER_SAMPLE_SQL = f"""
SELECT sample_id, count(*) AS measurement_count FROM ({VALID_MEASUREMENTS_SQL}) GROUP BY sample_id
"""


def _per_raw_then_trimmed(per_raw: DataFrame, measures: list[str]) -> DataFrame:
    """Re-key per-raw-id totals by the trimmed sample id and add them up.

    Counting by the raw id first keeps the white-space stripping off the per-row path: it runs
    once per distinct raw id (a catalogue-sized set) instead of once per measurement.
    """
    return (
        per_raw.select(strip_ws("sample_id").alias("sample_id"), *measures)
        .groupBy("sample_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def measurements_per_sample(measurements: DataFrame) -> DataFrame:
    """Valid measurements per trimmed sample id; samples need not be registered."""
    per_raw = count_per_key(range_gate(measurements, SCATTER_BOUNDS), "sample_id", "measurement_count")
    return _per_raw_then_trimmed(per_raw, ["measurement_count"])


SAMPLE_RESEARCHERS_SQL = f"""
SELECT {_strip_sql('sample_id')} AS sample_id,
       unnest(list_transform(string_split(researchers, ';'), lambda t: {_strip_sql('t')})) AS researcher
FROM (SELECT DISTINCT * FROM experiments)
"""


def sample_researchers(experiments: DataFrame) -> DataFrame:
    """One row per researcher token of each distinct experiments row: sample_id, researcher.

    Identical repeated rows count once; rows of one sample with different lists each count.
    Tokens keep case and repeats; an empty token is the researcher ``''``.
    """
    distinct_rows = experiments.distinct()
    return explode_tags(
        distinct_rows.select(strip_ws("sample_id").alias("sample_id"), "researchers"),
        "researchers", ";", "researcher", keep=("sample_id",),
    )


RESEARCHER_SAMPLE_TOTALS_SQL = f"""
WITH c AS (SELECT researcher, sample_id, count(*) AS credits FROM ({SAMPLE_RESEARCHERS_SQL})
           GROUP BY researcher, sample_id),
     m AS ({MEASUREMENTS_PER_SAMPLE_SQL})
SELECT c.researcher, c.sample_id, c.credits, m.measurement_count,
       c.credits * m.measurement_count AS credited_count
FROM c JOIN m ON m.sample_id = c.sample_id
"""


def researcher_sample_totals(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Credit per (researcher, sample): token occurrences times the sample's valid count."""
    credits = count_per_key(sample_researchers(experiments), ["researcher", "sample_id"], "credits")
    return (
        credits.join(measurements_per_sample(measurements), "sample_id", "inner")
        .withColumn("credited_count", F.col("credits") * F.col("measurement_count"))
        .select("researcher", "sample_id", "credits", "measurement_count", "credited_count")
    )


MEASUREMENTS_PER_RESEARCHER_SQL = f"""
SELECT researcher, CAST(sum(credited_count) AS BIGINT) AS measurement_count
FROM ({RESEARCHER_SAMPLE_TOTALS_SQL})
GROUP BY researcher HAVING sum(credited_count) > 0
ORDER BY measurement_count DESC, researcher ASC
"""


def measurements_per_researcher_unordered(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Valid measurements credited to each researcher; every listed token gets the full count."""
    return (
        researcher_sample_totals(experiments, measurements)
        .groupBy("researcher")
        .agg(F.sum("credited_count").alias("measurement_count"))
        .where(F.col("measurement_count") > 0)
    )


def measurements_per_researcher(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """The researcher report: count descending, then researcher ascending by code point."""
    return measurements_per_researcher_unordered(experiments, measurements).orderBy(
        F.col("measurement_count").desc(), F.col("researcher").asc()
    )


RESEARCHER_CATALOG_SQL = f"""
SELECT researcher, count(DISTINCT sample_id) AS sample_count
FROM ({SAMPLE_RESEARCHERS_SQL}) GROUP BY researcher
"""


def researcher_catalog(experiments: DataFrame) -> DataFrame:
    """Each researcher token with the number of distinct registered samples listing it."""
    return (
        sample_researchers(experiments).distinct()
        .groupBy("researcher").agg(F.count(F.lit(1)).alias("sample_count"))
    )


SAMPLES_WITHOUT_EXPERIMENT_SQL = f"""
SELECT sample_id, count(*) AS total_rows,
       count(*) FILTER (WHERE fsc_a BETWEEN 1 AND 150000 AND ssc_a BETWEEN 1 AND 150000) AS valid_rows
FROM (SELECT {_strip_sql('sample_id')} AS sample_id, fsc_a, ssc_a FROM measurements)
WHERE sample_id NOT IN (SELECT {_strip_sql('sample_id')} FROM experiments)
GROUP BY sample_id
"""


def samples_without_experiment(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Measured samples with no experiments row, with their total and valid row counts."""
    valid = F.col("fsc_a").between(1, 150000) & F.col("ssc_a").between(1, 150000)
    per_raw = (
        measurements.select("sample_id", valid.alias("valid"))
        .groupBy("sample_id")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count(F.when(F.col("valid"), 1)).alias("valid_rows"))
    )
    per_sample = _per_raw_then_trimmed(per_raw, ["total_rows", "valid_rows"])
    registered = experiments.select(strip_ws("sample_id").alias("sample_id")).distinct()
    return per_sample.join(registered, "sample_id", "left_anti")


RESEARCHERS_WITHOUT_MEASUREMENTS_SQL = f"""
WITH sr AS ({SAMPLE_RESEARCHERS_SQL}), m AS ({MEASUREMENTS_PER_SAMPLE_SQL})
SELECT researcher, count(DISTINCT sample_id) AS sample_count FROM sr
GROUP BY researcher
HAVING count(*) FILTER (WHERE sample_id IN (SELECT sample_id FROM m)) = 0
"""


def researchers_without_measurements(experiments: DataFrame, measurements: DataFrame) -> DataFrame:
    """Listed researchers none of whose samples has a valid measurement."""
    pairs = sample_researchers(experiments).distinct()
    measured = measurements_per_sample(measurements).select("sample_id", F.lit(True).alias("measured"))
    return (
        pairs.join(measured, "sample_id", "left")
        .groupBy("researcher")
        .agg(
            F.count(F.lit(1)).alias("sample_count"),
            F.max(F.coalesce(F.col("measured"), F.lit(False))).alias("any_measured"),
        )
        .where(~F.col("any_measured"))
        .select("researcher", "sample_count")
    )


NONFINITE_MARKER_ROWS_SQL = f"""
SELECT sample_id, count(*) FILTER (WHERE NOT coalesce(isfinite(ly6c) AND isfinite(cd11b) AND isfinite(sca1), false)) AS skipped_rows,
       count(*) AS valid_rows
FROM ({VALID_MEASUREMENTS_SQL}) GROUP BY sample_id HAVING skipped_rows > 0
"""


def nonfinite_marker_rows(measurements: DataFrame) -> DataFrame:
    """Per sample, valid rows that clustering skips because a marker is null, NaN or infinite."""
    per_raw = (
        range_gate(measurements, SCATTER_BOUNDS)
        .select("sample_id", all_finite(MARKERS).alias("finite"))
        .groupBy("sample_id")
        .agg(F.count(F.when(~F.col("finite"), 1)).alias("skipped_rows"), F.count(F.lit(1)).alias("valid_rows"))
    )
    return _per_raw_then_trimmed(per_raw, ["skipped_rows", "valid_rows"]).where(F.col("skipped_rows") > 0)


REPORT_COLUMNS = [("researcher", "string"), ("measurement_count", "bigint")]


def researcher_report_tsv(spark, experiments: DataFrame, measurements: DataFrame, path: str) -> DataFrame:
    """Write the researcher report as one ordered TSV file without a header and read it back.

    Fails if ``path`` exists. Returns line_no, researcher, measurement_count from the file.
    """
    report = measurements_per_researcher_unordered(experiments, measurements)
    write_tsv_report(report, path, [F.col("measurement_count").desc(), F.col("researcher").asc()])
    return read_tsv_report(spark, path, REPORT_COLUMNS)


DUPLICATE_MEASUREMENT_ROWS_SQL = f"""
SELECT sample_id, count(*) AS copy_groups, sum(n - 1) AS extra_copies
FROM (SELECT {_strip_sql('sample_id')} AS sample_id, n FROM (
        SELECT sample_id, count(*) AS n FROM measurements
        GROUP BY {', '.join(MEASUREMENT_COLUMNS)}) WHERE n > 1)
GROUP BY sample_id
"""


def duplicate_measurement_rows(measurements: DataFrame) -> DataFrame:
    """Per trimmed sample: distinct measurement rows that occur more than once, and the extra copies.

    Copies of a row count as separate cells in every job, so they weigh twice in k-means and in
    the researcher credit. Rows are counted by hash first, so that only those whose hash repeats are
    shuffled whole.
    """
    cols = measurements.columns
    ensure_checkpoint_dir(measurements.sparkSession)
    digest = F.xxhash64(*cols).alias("_digest")
    repeated = measurements.groupBy(digest).count().where("count > 1").select("_digest").checkpoint()
    repeats = (
        join_bounded(measurements.select("*", digest), repeated, "_digest", "left_semi")
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(strip_ws("sample_id").alias("sample_id"), "n")
    )
    return repeats.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("copy_groups"), F.sum(F.col("n") - 1).alias("extra_copies")
    )


SAMPLE_MARKER_SUMMARY_SQL = f"""
SELECT sample_id, marker, count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM (UNPIVOT ({VALID_MEASUREMENTS_SQL}) ON ly6c, cd11b, sca1 INTO NAME marker VALUE value)
WHERE isfinite(value)
GROUP BY sample_id, marker
"""


def sample_marker_summary(measurements: DataFrame) -> DataFrame:
    """Per trimmed sample and marker: finite valid values, their mean, spread, least and greatest.

    A quality check before clustering: samples whose markers sit far from the others, or carry
    few finite values, stand out. One row per (sample_id, marker) with at least one finite value.
    """
    long = valid_measurements(measurements).unpivot(
        "sample_id", list(MARKERS), "marker", "value"
    ).where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    return long.groupBy("sample_id", "marker").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
