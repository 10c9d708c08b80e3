"""Daily metrics under the titles of their time, and in their public form."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.plans import catalogue, editions, layers
from ratings_lakehouse.sources import tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_titles_as_rated_match_a_search_through_all_drops(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    built = layers.layers_from_folder(spark, folder)
    drops = defaultdict(list)
    for r in catalogue.dropped_catalogues(tables.archive_files(spark, folder)).collect():
        drops[r.movie_id].append((r.dropped_at, r.path, r.title))
    first = {r.movie_id: r.title for r in built["bronze_movies"].collect()}
    expected = defaultdict(int)
    for r in built["silver"].select("movie_id", "rated_at", "rating_date").collect():
        before = [d for d in drops[r.movie_id] if r.rated_at is not None and d[0] <= r.rated_at] if r.movie_id is not None else []
        title = max(before, key=lambda d: d[:2])[2] if before else first.get(r.movie_id) if r.movie_id is not None else None
        expected[r.rating_date, r.movie_id, title] += 1
    got = editions.gold_titles_as_rated_job(spark, folder).collect()
    assert len(got) == len(expected) and {(r.rating_date, r.movie_id, r.title): r.ratings_count for r in got} == expected


def test_a_changed_title_splits_its_day_and_an_equal_one_does_not(spark):
    # Made-up ratings at hours of one day, and drops between them.
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    hours = [(1, 1, 4.0), (1, 5, 2.0), (1, 9, 3.0), (2, 1, 5.0), (2, 9, 5.0), (1, None, 1.0), (None, 9, 1.0)]
    ratings = spark.createDataFrame([(m, r, None if h is None else at(h)) for m, h, r in hours], "movie_id long, rating double, rated_at timestamp")
    ratings = ratings.withColumn("rating_ts", F.unix_seconds("rated_at"))
    movies = spark.createDataFrame([(1, "Old"), (None, "Nameless")], "movie_id long, title string")
    drops = spark.createDataFrame(
        [(1, "New", at(5), "b"), (1, "Wrong", at(5), "a"), (1, "Old", at(8), "c"), (2, "Second", at(8), "c")], "movie_id long, title string, dropped_at timestamp, path string")
    got = {(r.movie_id, r.title, r.rating_date is None): (r.ratings_count, r.avg_rating) for r in editions.gold_titles_as_rated(ratings, movies, drops).collect()}
    assert got == {
        (1, "Old", False): (2, 3.5), (1, "New", False): (1, 2.0), (1, "Old", True): (1, 1.0),
        (2, None, False): (1, 5.0), (2, "Second", False): (1, 5.0), (None, None, False): (1, 1.0),
    }
    without = editions.gold_titles_as_rated(ratings, movies, drops.limit(0))
    assert without.agg(F.sum("ratings_count")).first()[0] == len(hours)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_public_release_matches_duckdb(spark, data_dir, sf):
    assert assert_same_rows(editions.gold_public_release_job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", editions.GOLD_PUBLIC_RELEASE_SQL) > 100


def test_public_release_for_single_users_keeps_every_day(spark, data_dir):
    silver = layers.silver_enriched_job(spark, f"{data_dir}/sf0.001")
    got = editions.gold_public_release(silver, min_users=1).groupBy("period").agg(F.sum("ratings_count").alias("n")).collect()
    known = silver.where("movie_id is not null and rating_date is not null")
    by_day = {r.period: r.n for r in got}["day"]
    assert known.where("user_id is not null").count() <= by_day <= known.count()


def test_public_release_reads_each_rating_once(spark):
    # Made-up ratings: ten users on one day, three on another, three in another month.
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(1, u, 4.0, "A", dt.date(2024, *day)) for n, day in ((10, (5, 1)), (3, (5, 2)), (3, (6, 1))) for u in range(n)]
    silver = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "movie_id long, user_id long, rating double, title string, rating_date date")
    got = {(r.period, r.period_start): r.ratings_count for r in editions.gold_public_release(silver, min_users=3).collect()}
    assert got == {("day", dt.date(2024, 5, 1)): 10, ("day", dt.date(2024, 5, 2)): 3, ("day", dt.date(2024, 6, 1)): 3}
    assert read.value == len(rows)
