"""Changing published gold: recomputing a range of days, and telling consumers what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import DEFAULT_RUN_TS
from ratings_lakehouse.functions import month_start
from ratings_lakehouse.operators.aggregate import GOLD_COLUMNS, GOLD_KEYS
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.incremental import replace_partitions
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.sources import tables
from ratings_lakehouse.workspace import new_job_dir

DEFAULT_PUBLISHED_UNTIL = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY = dt.date(2024, 4, 1), dt.date(2024, 6, 30)
STORED_SCHEMA = (
    "rating_date date, movie_id long, title string, ratings_count long, avg_rating double, "
    "min_rating double, max_rating double, month date"
)


def _landed_before(lines: DataFrame, until: dt.datetime) -> DataFrame:
    return lines.where(F.col("landed_at") < F.lit(until).cast("timestamp"))


def _by_month(gold: DataFrame) -> DataFrame:
    return gold.select(*GOLD_COLUMNS, month_start("rating_date").alias("month"))


# ---------------------------------------------------------------- change feed

def gold_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two versions of gold.

    Both versions are grouped by their key, where NULL equals NULL, so one
    shuffle finds the partners of all rows.
    """
    values = F.struct(*[c for c in GOLD_COLUMNS if c not in GOLD_KEYS])
    absent = F.lit(None)
    both = old.select(*GOLD_KEYS, values.alias("was"), absent.alias("now")).unionByName(
        new.select(*GOLD_KEYS, absent.alias("was"), values.alias("now")))
    paired = both.groupBy(*GOLD_KEYS).agg(F.max("was").alias("was"), F.max("now").alias("now"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return paired.where(~F.col("was").eqNullSafe(F.col("now"))).select(
        *GOLD_KEYS, change.alias("change"), "now.*",
        F.col("was.ratings_count").alias("old_ratings_count"), F.col("was.avg_rating").alias("old_avg_rating"),
    )


def gold_change_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the ratings landed since July 2024 changed in gold."""
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    old = layer_ops.build_layers(_landed_before(lines, DEFAULT_PUBLISHED_UNTIL), movies, DEFAULT_RUN_TS)["gold"]
    return gold_changes(old, layer_ops.build_layers(lines, movies, DEFAULT_RUN_TS)["gold"])


# ---------------------------------------------------------------- backfill

def backfill_days(
    spark: SparkSession, root: str, silver: DataFrame, first_day: dt.date, last_day: dt.date, name: str
) -> None:
    """Replace the stored gold rows of first_day to last_day by those of ``silver``.

    Gold lies in one folder per month. Only the months of the range are read
    and rewritten, and their rows of other days are carried over as they are.
    ``name`` identifies the backfill: repeated under its name after a stop, it
    takes up what it had staged. A month that ends up without any row keeps
    its old folder, which cannot happen while ratings are only added.
    """
    in_range = F.col("rating_date").between(F.lit(first_day), F.lit(last_day))
    stored = read_gold_months(spark, root).where(F.col("month").between(F.lit(first_day.replace(day=1)), F.lit(last_day)))
    fresh = _by_month(layer_ops.gold_daily_metrics(silver.where(in_range)))
    replace_partitions(spark, root, "gold", stored.where(~in_range).unionByName(fresh), "month", name)


def read_gold_months(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{root}/gold")


def gold_backfill_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold published in July 2024, its second quarter recomputed from everything landed since."""
    root = new_job_dir(spark, "gold_backfill")
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    published = layer_ops.build_layers(_landed_before(lines, DEFAULT_PUBLISHED_UNTIL), movies, DEFAULT_RUN_TS)["gold"]
    replace_partitions(spark, root, "gold", _by_month(published), "month", "published")
    silver = layer_ops.build_layers(lines, movies, DEFAULT_RUN_TS)["silver"]
    backfill_days(spark, root, silver, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, "second-quarter")
    return read_gold_months(spark, root).select(*GOLD_COLUMNS)


# DuckDB statements of both, over views named rating_lines and movie_lines.
_TWO_VERSIONS_SQL = (
    "WITH now AS (" + LAYERS_CTE_SQL + " SELECT * FROM gold), was AS ("
    + LAYERS_CTE_SQL.replace("FROM rating_lines", "FROM rating_lines WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'")
    + " SELECT * FROM gold) "
)
GOLD_CHANGE_FEED_SQL = _TWO_VERSIONS_SQL + """
SELECT coalesce(n.rating_date, o.rating_date) AS rating_date, coalesce(n.movie_id, o.movie_id) AS movie_id,
       coalesce(n.title, o.title) AS title,
       CASE WHEN o.ratings_count IS NULL THEN 'added' WHEN n.ratings_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.ratings_count, n.avg_rating, n.min_rating, n.max_rating,
       o.ratings_count AS old_ratings_count, o.avg_rating AS old_avg_rating
FROM now n FULL JOIN was o ON n.rating_date IS NOT DISTINCT FROM o.rating_date
  AND n.movie_id IS NOT DISTINCT FROM o.movie_id AND n.title IS NOT DISTINCT FROM o.title
WHERE (n.ratings_count, n.avg_rating, n.min_rating, n.max_rating)
      IS DISTINCT FROM (o.ratings_count, o.avg_rating, o.min_rating, o.max_rating)
"""
GOLD_BACKFILL_DAYS_SQL = _TWO_VERSIONS_SQL + """
SELECT * FROM now WHERE rating_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
UNION ALL SELECT * FROM was WHERE (rating_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30') IS NOT TRUE
"""
