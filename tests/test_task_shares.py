"""Tasks group shares of rows that stay the same size however large the input is."""

import pytest

from ratings_lakehouse import workspace
from ratings_lakehouse.plans import approximate, insights, profiles


@pytest.fixture()
def lines(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARE_ROWS", 10)
    return spark.range(500).selectExpr("cast(id as string) as userId", "if(id % 5 = 0, ' ', null) as rating")


def test_null_profile_cuts_scans_and_shuffles(spark, lines, monkeypatch):
    seen, profile, names = [], profiles._null_profile, ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"]
    settings = lambda: [spark.conf.get(name) for name in names]
    monkeypatch.setattr(profiles, "_null_profile", lambda tables: seen.append(settings()) or profile(tables))
    before = settings()
    got = {tuple(row) for row in profiles.column_null_profile({"lines": lines}).collect()}
    assert got == {("lines", "userId", 500, 0, 0, 500), ("lines", "rating", 500, 400, 100, 1)}
    assert seen == [["50", "16m"]] and settings() == before


def test_daily_users_are_sketched_in_shares_by_group(spark, lines):
    silver = lines.selectExpr("date_add('2024-01-01', cast(userId as int) % 2) as rating_date", "cast(userId as long) % 100 as movie_id", "substr(userId, 1, 0) as title", "cast(userId as long) as user_id")
    daily = approximate.approx_distinct_users_daily(silver, shares=workspace.row_shares(spark, 500))
    assert daily.rdd.getNumPartitions() == 50
    rows = daily.collect()
    assert len(rows) == 100 and all(row.ratings_count == 5 and row.approx_users in (4, 5) for row in rows)


def test_genres_are_counted_in_shares_by_day_and_movie(spark, lines, capsys):
    # Movie 1 comes with two genre lists and one row has no movie: made up, to tell movies from rows.
    rows = [(None, 1, "Drama|War", 4.0), (None, 1, "Drama", 3.0), (None, 2, "Drama", 2.0), (None, None, "Drama", 1.0)]
    silver = spark.createDataFrame(rows, "rating_date date, movie_id long, genres string, rating double")
    daily = insights.genre_daily_metrics(silver, workspace.row_shares(spark, 500))
    assert {tuple(row)[1:] for row in daily.collect()} == {("Drama", 4, 2, 2.5), ("War", 1, 1, 4.0)}
    capsys.readouterr()
    daily.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert "50), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 2
