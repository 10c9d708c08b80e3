"""Changes to published tables: backfills, change feed, versions, catalogue history and corrections."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.plans import catalogue, refresh, revisions, versions
from ratings_lakehouse.plans.layers import bronze_movies_job, gold_daily_metrics_job
from ratings_lakehouse.sources import tables
from tests.oracle import assert_same_rows

CASES = [
    (revisions.gold_change_feed_job, revisions.GOLD_CHANGE_FEED_SQL),
    (revisions.gold_backfill_days_job, revisions.GOLD_BACKFILL_DAYS_SQL),
    (catalogue.same_film_several_ids_job, catalogue.SAME_FILM_SEVERAL_IDS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_duckdb(spark, data_dir, sf, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", sql)


def test_a_version_has_no_changes_to_itself(spark, data_dir):
    gold = gold_daily_metrics_job(spark, f"{data_dir}/sf0.001")
    assert revisions.gold_changes(gold, gold).isEmpty()


def test_history_is_the_same_in_any_batches(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up drops: a title that changes and returns, a repeat, a NULL title, two drops at one time.
    drops = [
        ("a", day(1), 7, "Old", "Drama"), ("b", day(2), 7, "Old", "Drama"), ("c", day(3), 7, "New", "Drama"),
        ("d", day(4), 7, "Old", "Drama"), ("b", day(2), 8, None, None), ("e", day(5), 8, None, None),
        ("f", day(5), 8, "Named", None),
    ]
    schema = "path string, dropped_at timestamp, movie_id long, title string, genres string"
    none = spark.createDataFrame([], catalogue.HISTORY_SCHEMA)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    whole = rows(catalogue.merge_history(none, spark.createDataFrame(drops, schema)))
    assert [(r[0], r[1], r[2]) for r in whole] == [(7, 1, "Old"), (7, 2, "New"), (7, 3, "Old"), (8, 1, None), (8, 2, "Named")]
    assert [r[5] for r in whole] == [day(3), day(4), None, day(5), None]
    for split in range(1, 6):
        early = spark.createDataFrame([d for d in drops if d[1] <= day(split)], schema)
        late = spark.createDataFrame([d for d in drops if d[1] > day(split)], schema)
        assert rows(catalogue.merge_history(catalogue.merge_history(none, early), late)) == whole


def test_corrected_gold_equals_gold_of_the_corrected_catalogue(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    latest = {}
    for r in sorted(catalogue.dropped_catalogues(tables.archive_files(spark, folder)).collect(), key=lambda r: (r.dropped_at, r.path)):
        latest[r.movie_id] = r.title
    titles = {r.movie_id: r.title for r in bronze_movies_job(spark, folder).collect()} | latest
    corrected = catalogue.catalogue_correction_job(spark, folder).collect()
    gold = gold_daily_metrics_job(spark, folder).collect()
    key = lambda row: tuple(map(str, row))
    expected = [(r.rating_date, r.movie_id, titles.get(r.movie_id) if r.movie_id is not None else None, *r[3:]) for r in gold]
    assert latest and sorted(map(tuple, corrected), key=key) == sorted(expected, key=key)


def test_failed_and_new_runs_leave_earlier_versions_readable(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    params = refresh.RunParameters()
    fine = lines.where("try_cast(rating as double) between 0.5 and 5.0")
    assert versions.refresh_version(spark, fine, movies, scratch_dir, params) == 1
    assert versions.refresh_version(spark, lines.withColumn("rating", F.lit("10")), movies, scratch_dir, params) is None
    assert versions.current_version(spark, scratch_dir) == 1
    assert versions.refresh_version(spark, fine.limit(100), movies, scratch_dir, params) == 2
    assert versions.read_version(spark, scratch_dir)["bronze_ratings"].count() == 100
    assert versions.read_version(spark, scratch_dir, 1)["bronze_ratings"].count() == fine.count()


def test_strict_refresh_names_the_malformed_value(spark, data_dir, scratch_dir):
    movies = tables.movie_lines(spark, f"{data_dir}/sf0.001").where("movieId is null")
    bad = spark.createDataFrame([("1", " ", None, "12x")], "userId string, movieId string, rating string, timestamp string")
    with pytest.raises(DataQualityError, match="malformed timestamp: '12x'"):
        refresh.strict_refresh(spark, bad, movies, scratch_dir)


def test_tables_of_a_version_are_written_once(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    fine = tables.rating_lines(spark, folder).where("try_cast(rating as double) between 0.5 and 5.0")
    versions.refresh_version(spark, fine, tables.movie_lines(spark, folder), scratch_dir, refresh.RunParameters())
    [run] = os.listdir(os.path.join(scratch_dir, "runs"))
    [staged] = os.listdir(os.path.join(scratch_dir, "runs", run, "_staging"))
    assert os.listdir(os.path.join(scratch_dir, "runs", run, "_staging", staged)) == ["progress"]
