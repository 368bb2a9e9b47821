"""Small hand-made deliveries, written as real files, with exact expected results.

All rows below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheaf.plans import cytometry, delivery, movies
from sheaf.schemas import MEASUREMENTS
from sheaf.sources.delimited import MalformedLinesError, read_delimited
from sheaf.sources.lines import lines_from_files

MOVIES_CSV = """movieId,title,genres
1,Alpha (1995),Comedy|Drama
2,Beta (1996),Comedy
3,"Gamma, The (1997)",Drama
4,Delta (1998),Comedy| Action
5,Alpha (1995),Comedy
6,Unrated (1999),Horror
7,Zeta (2000),Comedy
8,Eta (2001),Comedy
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1000
2,1,5.0,1001
3,1,3.0,1002
1,2,2.0,1003
2,2,3.0,1004
1,3,5.0,1005
1,4,1.0,1006
2,5,2.0,1007
3,7,4.5,1008
3,8,0.5,1009
4,99,5.0,1010
5,1
"""

EXPERIMENTS_CSV = """sample,C02,C03,C04,C05,C06,C07,researchers
s1,,,,,,,Ada; Bo
s2,,,,,,,Bo;Cy
s3,,,,,,,Di
s4,,,,,,,Ada
s1,too,short
"""

HEADER = "sample,FSC_A,SSC_A,C04,C05,C06,SCA1,CD11b,C09,C10,C11,Ly6C,C13,C14,C15,C16,C17"
P1 = HEADER + """
s1,1,1,0,0,0,0.3,0.2,0,0,0,0.1,0,0,0,0,0
s1,150000,150000,0,0,0,0.6,0.5,0,0,0,0.4,0,0,0,0,0
s1,0,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s2,500,150001,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s2,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
"""
# The second part file has no header, so its first row must survive.
P2 = """s2 ,700,700,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s2,900,900,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s3,-5,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s9,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
"""


@pytest.fixture(scope="module")
def files():
    d = tempfile.mkdtemp(prefix="sheaf-fixture-")
    for name, text in {"movies.csv": MOVIES_CSV, "ratings_00.csv": RATINGS_CSV, "experiments.csv": EXPERIMENTS_CSV,
                       "measurements_p1.csv": P1, "measurements_p2.csv": P2}.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return d


def _lines(spark, files, *patterns):
    out = None
    for p in patterns:
        df = lines_from_files(spark, os.path.join(files, p))
        out = df if out is None else out.unionByName(df)
    return out


def test_genre_totals_and_ranking(spark, files):
    lines = _lines(spark, files, "movies.csv", "ratings_*.csv")
    got = {r["genre"]: (r["rating_sum"], r["rating_count"]) for r in delivery.avg_rating_per_genre_from_files(lines).collect()}
    assert got == {"Action": (1.0, 1), "Comedy": (25.0, 9), "Drama": (17.0, 4)}
    top = delivery.top_movies_per_genre_from_files(lines).orderBy("genre", "rank").collect()
    assert [(r["genre"], r["movie_id"], r["rating_count"]) for r in top] == [
        ("Action", "4", 1),
        ("Comedy", "1", 3), ("Comedy", "2", 2), ("Comedy", "4", 1), ("Comedy", "5", 1), ("Comedy", "7", 1),
        ("Drama", "1", 3), ("Drama", "3", 1),
    ]
    by_title = {(r["title"], r["genre"]): (r["rating_sum"], r["rating_count"])
                for r in delivery.rating_totals_per_title_genre_from_files(lines).collect()}
    assert by_title[("Alpha (1995)", "Comedy")] == (14.0, 4)


def test_quotes_off_drops_the_quoted_movie(spark, files):
    schema = StructType([StructField(n, StringType()) for n in ("movie_id", "title", "genres")])
    plain = read_delimited(spark, os.path.join(files, "movies.csv"), schema, quote=None)
    quoted = read_delimited(spark, os.path.join(files, "movies.csv"), schema)
    assert plain.count() == 7 and quoted.count() == 8
    assert quoted.where(F.col("movie_id") == "3").first()["title"] == "Gamma, The (1997)"
    ratings = spark.createDataFrame(
        [(1, 3, 5.0), (1, 1, 4.0), (2, 1, 5.0), (3, 1, 3.0)], "user_id long, movie_id string, rating double"
    )
    drama = {r["genre"]: r for r in movies.avg_rating_per_genre(plain, ratings).collect()}["Drama"]
    assert (drama["rating_sum"], drama["rating_count"]) == (12.0, 3)


def test_researcher_report(spark, files):
    lines = _lines(spark, files, "experiments.csv", "measurements_*.csv")
    got = [tuple(r) for r in delivery.researcher_report_from_files(lines).collect()]
    assert got == [("Bo", 5), ("Cy", 3), ("Ada", 2)]
    first = delivery.load_measurement_lines(lines).orderBy("file_name", "line_no").first()
    assert (first["ly6c"], first["cd11b"], first["sca1"]) == (0.1, 0.2, 0.3)


def test_strict_and_lenient_reads(spark, files):
    d = tempfile.mkdtemp(prefix="sheaf-bad-")
    bad = HEADER + "\ns1,12.5,5,0,0,0,0,0,0,0,0,0,0,0,0,0,0\ns1,5,5,0,0,0,0,0,0,0,0,0\ns2,5,5,0,0,0,abc,0,0,0,0,0,0,0,0,0,0\n"
    with open(os.path.join(d, "m.csv"), "w", encoding="utf-8") as fh:
        fh.write(bad)
    with pytest.raises(MalformedLinesError):
        read_delimited(spark, os.path.join(d, "m.csv"), MEASUREMENTS, quote=None, on_malformed="fail")
    kept = read_delimited(spark, os.path.join(d, "m.csv"), MEASUREMENTS, quote=None).collect()
    assert kept == []
    # Marker text outside the gate does not make a line malformed in the measurement loader.
    lines = lines_from_files(spark, os.path.join(d, "m.csv")).withColumn("file_name", F.lit("measurements_x.csv"))
    q = {r["line_no"]: r["reason"] for r in delivery.quarantine_measurement_lines(lines).collect()}
    assert q == {2: "bad_channel", 3: "field_count"}
    assert [r["sca1"] for r in delivery.load_measurement_lines(lines).collect()] == [None]


def test_token_edge_cases(spark):
    # Made-up researcher lists: a repeated name, a trailing separator and an empty field.
    exp = spark.createDataFrame(
        [("a", *[""] * 6, "Ada;Ada"), ("b", *[""] * 6, "Ada;"), ("c", *[""] * 6, "")],
        "sample_id string, c02 string, c03 string, c04 string, c05 string, c06 string, c07 string, researchers string",
    )
    got = sorted(tuple(r) for r in cytometry.sample_researchers(exp).collect())
    assert got == [("a", "Ada"), ("a", "Ada"), ("b", ""), ("b", "Ada"), ("c", "")]
