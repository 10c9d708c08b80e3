"""Active users of any range of days, from small stored figures of each day.

A day's figures are its number of ratings and a sketch of its users. Sketches of
several days merge into one that counts a user once, so any range is answered
without the ratings. Figures are appended: ratings that arrive later add a row
to their day, which merges with the earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import DEFAULT_RUN_TS
from ratings_lakehouse.functions import utc_date_of_epoch
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, bronze_ratings
from ratings_lakehouse.sources import tables
from ratings_lakehouse.workspace import new_job_dir

#: A sketch has 2^12 registers: 4 KB for a day with any number of users, and an error of about 1.5 percent.
SKETCH_BITS = 12
DAYS_SCHEMA = "rating_date date, ratings_count long, users binary"
DEFAULT_SPANS = (1, 7, 28)


def daily_figures(bronze: DataFrame) -> DataFrame:
    """rating_date, ratings_count and the sketch of users, from valid ratings with a user and a time."""
    used = keep_valid(bronze).where("user_id is not null and rating_ts is not null")
    return used.groupBy(utc_date_of_epoch("rating_ts").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("ratings_count"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def append_days(bronze: DataFrame, path: str) -> None:
    """Add the figures of newly landed ratings to those stored at ``path``."""
    daily_figures(bronze).write.mode("append").parquet(path)


def ranges_ending_on_each_day(days: DataFrame, spans: tuple[int, ...] = DEFAULT_SPANS) -> DataFrame:
    """first_day and last_day of the 1, 7 and 28 days, say, that end on each stored day."""
    span = F.explode(F.array(*map(F.lit, spans))).alias("span")
    return days.select("rating_date").distinct().select("rating_date", span).select(
        F.date_sub("rating_date", F.col("span") - 1).alias("first_day"), F.col("rating_date").alias("last_day"))


def active_users(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct range (first_day, last_day, both inclusive): ratings_count, exact, and approx_users.

    days are stored figures, with one or more rows a day. A range without
    ratings has 0 in both, also one that ends before it starts.
    """
    ranges = ranges.select("first_day", "last_day").distinct()
    each_day = F.explode(F.sequence("first_day", "last_day")).alias("rating_date")
    wanted = ranges.where("first_day <= last_day").select("first_day", "last_day", each_day)
    found = wanted.join(days, "rating_date").groupBy("first_day", "last_day").agg(
        F.sum("ratings_count").alias("ratings_count"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    return ranges.join(found, ["first_day", "last_day"], "left").fillna(0, ["ratings_count", "approx_users"])


def active_users_any_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Figures stored for every rating day, and the ranges that end on each of them answered from there."""
    path = os.path.join(new_job_dir(spark, "active_users"), "days")
    append_days(bronze_ratings(tables.rating_lines(spark, folder), DEFAULT_RUN_TS), path)
    days = spark.read.schema(DAYS_SCHEMA).parquet(path)
    return active_users(days, ranges_ending_on_each_day(days))


# DuckDB statement of the exact figures, over a view named rating_lines.
EXACT_ACTIVE_USERS_SQL = LAYERS_CTE_SQL + """,
used AS (SELECT user_id, rating_date FROM silver WHERE user_id IS NOT NULL AND rating_date IS NOT NULL),
spans AS (SELECT DISTINCT CAST(rating_date - s + 1 AS DATE) AS first_day, rating_date AS last_day FROM used, (VALUES (1), (7), (28)) v(s))
SELECT first_day, last_day, count(*) AS ratings_count, count(DISTINCT user_id) AS users
FROM spans JOIN used ON rating_date BETWEEN first_day AND last_day GROUP BY 1, 2
"""
