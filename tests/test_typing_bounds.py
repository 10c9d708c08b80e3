"""Values at the edge of what typing, run contexts and CSV files can hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions.parsing import integer_from_text
from ratings_lakehouse.functions.timefns import epoch_to_timestamp, utc_date_of_epoch
from ratings_lakehouse.plans.refresh import full_refresh, read_published
from ratings_lakehouse.plans.runs import iso_to_utc
from ratings_lakehouse.sources.csv import read_movies_csv, read_ratings_csv

LINE = "userId string, movieId string, rating string, timestamp string, source_file string, landed_at timestamp"


def test_epochs_beyond_a_timestamp_are_null(spark):
    df = spark.createDataFrame([("1600000000000000",), ("16000000000000000",), ("5\n",), ("86400",)], "t string")
    n = integer_from_text("t")
    rows = df.select(n.alias("n"), epoch_to_timestamp(n).isNull().alias("ts"), utc_date_of_epoch(n).alias("day")).collect()
    assert [(r.n is None, r.ts, r.day) for r in rows] == [
        (False, True, None), (False, True, None), (True, True, None), (False, False, dt.date(1970, 1, 2))]


def test_fractional_seconds_of_a_trigger(spark):
    got = spark.createDataFrame([("2024-01-02T03:04:05.5Z",)], "t string").select(F.unix_micros(iso_to_utc("t"))).first()[0]
    assert got == 1704164645_500000


def test_csv_with_forty_columns(spark, scratch_dir):
    extra = [f"x{i}" for i in range(40)]
    path = f"{scratch_dir}/wide.csv"
    with open(path, "w") as f:
        f.write(",".join([*extra, "userId", "movieId", "rating", "timestamp"]) + "\n" + ",".join(["0"] * 40 + ["7", "8", "3.5", "9"]) + "\n")
    assert [tuple(r) for r in read_ratings_csv(spark, path).collect()] == [("7", "8", "3.5", "9")]


def test_refresh_with_changed_input_publishes_the_new_rows(spark, scratch_dir):
    at, params = dt.datetime(2024, 1, 1), RunParameters()
    lines = lambda n: spark.createDataFrame([(str(i), "1", "4.0", "1700000000", "a", at) for i in range(n)], LINE)
    movies = spark.createDataFrame([("1", "A (2000)", "Drama")], "movieId string, title string, genres string")
    for n in (3, 10):
        assert full_refresh(spark, lines(n), movies, scratch_dir, params).passed
        assert read_published(spark, scratch_dir, "bronze_ratings").count() == n


def test_csv_files_with_own_headers_and_odd_names(spark, scratch_dir):
    # Made-up exports: two column orders, a name with pattern characters, an empty file.
    for name, text in {
        "a [1].csv": "userId,movieId,rating,timestamp\n1,2,3.0,4\n", "a 1.csv": "rating,timestamp,x,movieId,userId\n5.0,8,,7,6\n", "b.csv": "",
    }.items():
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(text)
    got = read_ratings_csv(spark, scratch_dir)
    assert sorted(map(tuple, got.collect())) == [("1", "2", "3.0", "4"), ("6", "7", "5.0", "8")]
    assert "Join" not in got._jdf.queryExecution().toString()


def test_quoted_line_break_stays_in_the_title(spark, scratch_dir):
    path = f"{scratch_dir}/movies.csv"
    with open(path, "w") as f:
        f.write('movieId,title,genres\n1,"Two\nlines, ""quoted""",Drama\n2,Plain,\n')
    assert sorted(map(tuple, read_movies_csv(spark, path).collect())) == [("1", 'Two\nlines, "quoted"', "Drama"), ("2", "Plain", None)]


def test_header_without_a_wanted_column_fails_without_data_lines(spark, scratch_dir):
    path = f"{scratch_dir}/short.csv"
    with open(path, "w") as f:
        f.write("userId,movieId,rating\n")
    with pytest.raises(DataQualityError, match="timestamp"):
        read_ratings_csv(spark, path)
