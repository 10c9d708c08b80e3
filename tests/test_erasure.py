"""Users erased from stored tables leave nothing behind, and the rest equals tables built without them."""

import os

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.plans import erasure, layers, refresh
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import read_parquet
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, data_dir, sf):
    assert_same_rows(erasure.user_erasure_job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", erasure.USER_ERASURE_SQL)


@pytest.mark.parametrize("by_user", [True, False])
def test_tables_equal_a_rebuild_without_the_users(spark, data_dir, scratch_dir, by_user):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    assert refresh.full_refresh(spark, lines, movies, scratch_dir, by_user=by_user).passed
    bronze = layers.bronze_ratings(lines, RunParameters().run_ts)
    users = [r.user_id for r in bronze.where("user_id is not null").groupBy("user_id").count().orderBy("count", "user_id").limit(3).collect()]
    users.append(erasure.most_active_user(bronze))
    erasure.erase_users(spark, scratch_dir, users)

    kept = bronze.where(~F.coalesce(F.col("user_id").isin(users), F.lit(False)))
    silver = layers.silver_enriched(kept, layers.bronze_movies(movies, RunParameters().run_ts))
    want = {"bronze_ratings": kept, "silver_ratings_enriched": silver, "gold_movie_daily_metrics": layers.gold_daily_metrics(silver)}
    for name, rows in want.items():
        stored = read_parquet(spark, refresh.published_path(scratch_dir, name), refresh.LAYER_SCHEMAS[name])
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty(), name

    # No file of any table below the folder still holds one of the users.
    folders = {folder for folder, _, files in os.walk(scratch_dir) if any(f.endswith(".parquet") for f in files)}
    for folder in folders:
        table = spark.read.parquet(folder)
        if "user_id" in table.columns:
            assert table.where(F.col("user_id").isin(users)).isEmpty(), folder

    again = {r.table_name: (r.rows_removed, r.rows_changed) for r in erasure.erase_users(spark, scratch_dir, users).collect()}
    assert set(again.values()) == {(0, 0)} and len(again) == 4


def test_stopped_erasure_is_finished_under_its_name(spark, data_dir, scratch_dir, monkeypatch):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    refresh.full_refresh(spark, lines, movies, scratch_dir, by_user=True)
    user = erasure.most_active_user(layers.bronze_ratings(lines, RunParameters().run_ts))
    write = erasure.overwrite_parquet

    def stopping(df, path, *more):
        if path.startswith(refresh.published_path(scratch_dir, "silver_ratings_enriched")):
            raise RuntimeError("stopped")
        write(df, path, *more)

    monkeypatch.setattr(erasure, "overwrite_parquet", stopping)
    with pytest.raises(RuntimeError):
        erasure.erase_users(spark, scratch_dir, [user], "request-1")
    monkeypatch.undo()
    report = {r.table_name: r.rows_removed for r in erasure.erase_users(spark, scratch_dir, [user], "request-1").collect()}
    assert report["bronze_ratings"] > 0
    silver = spark.read.parquet(refresh.published_path(scratch_dir, "silver_ratings_enriched"))
    rows = silver.count()
    erasure.erase_users(spark, scratch_dir, [user], "request-1")
    assert silver.count() == rows > 0
    assert silver.where(F.col("user_id") == user).isEmpty()


def test_users_leave_tables_that_were_written_once(spark, data_dir, scratch_dir):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    outcome = refresh.full_refresh(spark, lines, movies, scratch_dir, by_user=True, new_root=True)
    assert os.listdir(outcome.staging) == ["progress"]
    bronze = layers.bronze_ratings(lines, RunParameters().run_ts)
    user = erasure.most_active_user(bronze)
    erasure.erase_users(spark, scratch_dir, [user])
    kept = bronze.where(~F.col("user_id").eqNullSafe(user))
    silver = layers.silver_enriched(kept, layers.bronze_movies(movies, RunParameters().run_ts))
    for name, rows in {"bronze_ratings": kept, "silver_ratings_enriched": silver, "gold_movie_daily_metrics": layers.gold_daily_metrics(silver)}.items():
        stored = refresh.read_published(spark, scratch_dir, name)
        assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty(), name
