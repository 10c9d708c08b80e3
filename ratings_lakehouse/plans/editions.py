"""Other editions of the daily metrics: under the titles of their time, and safe to give to the public."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.functions import to_micro, utc_date_of_epoch
from ratings_lakehouse.operators.aggregate import GOLD_KEYS, daily_state, finalize_state, merge_states
from ratings_lakehouse.operators.enrich import enrich_left_join
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.plans.catalogue import dropped_catalogues
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, layers_from_folder
from ratings_lakehouse.sources import tables

# ---------------------------------------------------------------- titles as rated

def gold_titles_as_rated(bronze_ratings: DataFrame, bronze_movies: DataFrame, drops: DataFrame) -> DataFrame:
    """Gold in which each rating counts under the title its movie had at that time.

    drops (movie_id, title, dropped_at, path) are catalogues that replaced the
    titles of bronze_movies from dropped_at on; of several at one time the last
    path holds. A rating is only compared with the drops of its own day. The
    day's ratings are then summed up between them, and each sum takes the last
    title before it in one pass over its movie's days and drops. Ratings
    without a time take the title of bronze_movies.
    """
    listed = drops.where(F.col("movie_id").isNotNull() & F.col("dropped_at").isNotNull())
    changes = listed.groupBy("movie_id", "dropped_at").agg(F.max(F.struct("path", "title")).alias("change"))
    day = F.floor(F.unix_seconds("dropped_at") / 86400).alias("day")
    of_day = changes.groupBy("movie_id", day).agg(F.collect_list("dropped_at").alias("times"))
    valid = keep_valid(bronze_ratings).select("movie_id", utc_date_of_epoch("rating_ts").alias("rating_date"), "rating", "rated_at")
    valid = valid.withColumn("day", F.unix_date("rating_date").cast("long"))
    rated = enrich_left_join(valid, of_day, ["movie_id", "day"], ["times"])
    midnight = F.timestamp_seconds(F.col("day") * 86400)
    since = F.array_max(F.filter("times", lambda t: t <= F.col("rated_at")))
    since = F.when(F.col("rated_at").isNotNull(), F.coalesce(since, midnight))
    parts = daily_state(rated.withColumn("since", since), ["movie_id", "rating_date", "since"])

    marks = changes.select("movie_id", F.col("dropped_at").alias("since"), "change")
    so_far = Window.partitionBy("movie_id").orderBy(F.col("since").asc_nulls_first(), F.col("ratings_count").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.unionByName(marks, allowMissingColumns=True).withColumn("change", F.last("change", ignorenulls=True).over(so_far))
    titled = enrich_left_join(placed.where(F.col("ratings_count").isNotNull()), bronze_movies, ["movie_id"], ["title"])
    title = F.when(F.col("change").isNotNull(), F.col("change.title")).otherwise(F.col("title"))
    return finalize_state(merge_states(titled.withColumn("title", title)), GOLD_KEYS)


def gold_titles_as_rated_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold under the titles that the folder's catalogue and its ZIP drops gave each movie when it was rated."""
    built = layers_from_folder(spark, folder)
    return gold_titles_as_rated(built["bronze_ratings"], built["bronze_movies"], dropped_catalogues(tables.archive_files(spark, folder)))


# ---------------------------------------------------------------- public release

def _pooled(states: DataFrame, keys: list[str], users: Column) -> DataFrame:
    """States merged per group, with its title and the different users behind it."""
    return states.groupBy(*keys).agg(
        F.sum("ratings_count").alias("ratings_count"), F.sum("rating_micro_sum").alias("rating_micro_sum"),
        F.min("min_rating").alias("min_rating"), F.max("max_rating").alias("max_rating"),
        F.max("title").alias("title"), users.alias("users"),
    )


def gold_public_release(silver: DataFrame, min_users: int = 5) -> DataFrame:
    """Metrics per movie and period, each over the ratings of at least min_users users.

    Days with fewer users are pooled by month, months that still have fewer by
    year, and what is left is withheld. Ratings are dealt out once, by movie
    and day. From then on a day is one row with its sums, and lists its users
    only if they are too few, so the days of a movie's year fit into one task.
    """
    dated = silver.where(F.col("movie_id").isNotNull() & F.col("rating_date").isNotNull())
    ratings = dated.select("movie_id", F.col("rating_date").alias("period_start"), "title", "user_id", "rating").repartition("movie_id", "period_start")
    single = ratings.select(
        "movie_id", "period_start", "title", "user_id", F.lit(1).alias("ratings_count"), to_micro("rating").alias("rating_micro_sum"),
        F.col("rating").alias("min_rating"), F.col("rating").alias("max_rating"),
    )
    enough = F.size("users") >= min_users
    days = _pooled(single, ["movie_id", "period_start"], F.collect_set("user_id"))
    pools = days.select(
        "*", F.lit("day").alias("period"), F.trunc("period_start", "year").alias("year"), enough.alias("released")
    ).withColumn("users", F.when(~F.col("released"), F.col("users"))).repartition("movie_id", "year")
    for period in ("month", "year"):
        # Released rows pass through as groups of their own.
        pools = pools.withColumns({
            "period": F.when(F.col("released"), F.col("period")).otherwise(F.lit(period)),
            "period_start": F.when(F.col("released"), F.col("period_start")).otherwise(F.trunc("period_start", period)),
        })
        pools = _pooled(pools, ["movie_id", "year", "released", "period", "period_start"], F.array_distinct(F.flatten(F.collect_list("users"))))
        pools = pools.withColumn("released", F.col("released") | enough)
    return finalize_state(pools.where("released"), ["movie_id", "period", "period_start", "title"])


def gold_public_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's daily metrics without periods in which fewer than five users rated a movie."""
    return gold_public_release(layers_from_folder(spark, folder)["silver"])


GOLD_PUBLIC_RELEASE_SQL = LAYERS_CTE_SQL + """,
rated AS (
  SELECT *, CAST(date_trunc('month', rating_date) AS DATE) AS month, CAST(date_trunc('year', rating_date) AS DATE) AS year
  FROM silver WHERE movie_id IS NOT NULL AND rating_date IS NOT NULL
),
days AS (
  SELECT *, count(DISTINCT user_id) OVER (PARTITION BY movie_id, rating_date) >= 5 AS by_day FROM rated
),
months AS (
  SELECT *, count(DISTINCT CASE WHEN NOT by_day THEN user_id END) OVER (PARTITION BY movie_id, month) >= 5 AS by_month FROM days
),
years AS (
  SELECT *, count(DISTINCT CASE WHEN NOT by_day AND NOT by_month THEN user_id END) OVER (PARTITION BY movie_id, year) >= 5 AS by_year
  FROM months
),
placed AS (
  SELECT *, CASE WHEN by_day THEN 'day' WHEN by_month THEN 'month' ELSE 'year' END AS period,
         CASE WHEN by_day THEN rating_date WHEN by_month THEN month ELSE year END AS period_start
  FROM years WHERE by_day OR by_month OR by_year
)
SELECT movie_id, period, period_start, title, CAST(count(*) AS BIGINT) AS ratings_count,
       CAST((sum(CAST(floor(rating * 1000000 + 0.5) AS BIGINT)) * 2 + count(*) * 100)
            // (count(*) * 200) AS DOUBLE) / 10000 AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM placed
GROUP BY movie_id, period, period_start, title
"""
