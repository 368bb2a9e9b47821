"""Declared schemas of the stored tables and of the delivered CSV files.

Schemas are bound by name for Parquet tables and by position for delimited text; nothing is
ever inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MOVIES = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("rated_at", TimestampType()),
    ]
)

RATING_ARRIVALS = StructType([*RATINGS.fields, StructField("arrived_at", TimestampType())])

EXPERIMENTS = StructType(
    [StructField("sample_id", StringType())]
    + [StructField(f"c0{i}", StringType()) for i in range(2, 8)]
    + [StructField("researchers", StringType())]
)

# Measurement columns in file order; the jobs use sample_id, the two scatter channels and the
# markers SCA1 (7th field), CD11b (8th) and Ly6C (12th).
MEASUREMENT_COLUMNS = [
    "sample_id", "fsc_a", "ssc_a", "c04", "c05", "c06", "sca1", "cd11b",
    "c09", "c10", "c11", "ly6c", "c13", "c14", "c15", "c16", "c17",
]

MEASUREMENTS = StructType(
    [
        StructField(
            name,
            StringType() if name == "sample_id" else LongType() if name in ("fsc_a", "ssc_a") else DoubleType(),
        )
        for name in MEASUREMENT_COLUMNS
    ]
)

CSV_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Clustering features in model order: Ly6C, CD11b, SCA1.
MARKERS = ("ly6c", "cd11b", "sca1")

# Scatter channels and their inclusive valid range.
SCATTER_BOUNDS = {"fsc_a": (1, 150000), "ssc_a": (1, 150000)}

# Field counts of the delivered files, bound by position.
MEASUREMENT_FIELDS = 17
RATING_FIELDS = 4
MOVIE_FIELDS = 3
EXPERIMENT_FIELDS = 8

TABLE_SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_arrivals": RATING_ARRIVALS,
    "experiments": EXPERIMENTS,
    "measurements": MEASUREMENTS,
    "csv_lines": CSV_LINES,
}
