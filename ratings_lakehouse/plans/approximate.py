"""Cheap estimates for questions whose exact answer costs a distinct shuffle.

* distinct users per day and movie, and per month: HyperLogLog++ sketches
  (``approx_count_distinct``), so the hot movie takes one fixed-size sketch
  instead of a set of user ids. Per month they merge map-side. A movie has few
  ratings a day, so there a sketch is larger than the ids it would replace in
  the shuffle, and ratings are dealt out by group before they are sketched;
* median and 90th percentile per movie: Greenwald-Khanna quantile summaries
  (``percentile_approx``), also mergeable and bounded in size per group;
* heavy hitters per month: count per (month, movie) combined map-side, then a
  share test against the month's total; the counts are exact, so the
  reported set is exact too;
* monthly totals from a seeded Bernoulli sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.functions import month_start
from ratings_lakehouse.operators.aggregate import GOLD_KEYS
from ratings_lakehouse.plans.layers import layers_from_folder
from ratings_lakehouse.sources import tables
from ratings_lakehouse.workspace import row_shares

DEFAULT_SAMPLE_SEED = 20240101


def approx_distinct_users_daily(silver: DataFrame, rsd: float = 0.05, shares: int | None = None) -> DataFrame:
    """Per gold group: exact rows and an estimate of distinct non-NULL users.

    The estimate is capped by the group's non-NULL user count, so it never
    exceeds ratings_count, and a group without users gives 0. The groups are
    dealt into ``shares`` tasks, each of which holds the sketches of its groups.
    """
    keyed = silver.select(*GOLD_KEYS, "user_id")
    dealt = keyed.repartition(shares, *GOLD_KEYS) if shares else keyed.repartition(*GOLD_KEYS)
    per = dealt.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.count("user_id").alias("_users_present"),
        F.approx_count_distinct("user_id", rsd).alias("_approx"),
    )
    return per.select(
        *GOLD_KEYS, "ratings_count",
        F.least(F.col("_approx"), F.col("_users_present")).cast("long").alias("approx_users"),
    )


def approx_monthly_active_users(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month: exact rows and an estimate of distinct users."""
    rows = silver.where(F.col("rating_date").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(month_start("rating_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_movie_rating_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: exact rows, and median and 90th percentile ratings from a quantile sketch.

    The rank error is at most n / accuracy; the values returned are ratings
    that occur for the movie.
    """
    per = silver.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select(
        "movie_id", "ratings_count",
        F.col("_q")[0].alias("median_rating"), F.col("_q")[1].alias("p90_rating"),
    )


def approx_top_movies_monthly(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of a month's ratings, with their counts."""
    rows = silver.where(F.col("rating_date").isNotNull() & F.col("movie_id").isNotNull())
    keyed = rows.select(month_start("rating_date").alias("month_start"), "movie_id")
    per_movie = keyed.groupBy("month_start", "movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    per_month = per_movie.groupBy("month_start").agg(F.sum("est_count").alias("_month_rows"))
    # One row per month: a small table, sized by the calendar, not by the data.
    joined = per_movie.join(per_month, "month_start")
    share_ok = F.col("est_count") >= F.col("_month_rows") * F.lit(min_share)
    return joined.where(share_ok).select("month_start", "movie_id", "est_count")


def sampled_monthly_totals(
    silver: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SAMPLE_SEED
) -> DataFrame:
    """Monthly rating totals estimated from a seeded Bernoulli sample of silver.

    Every row is kept independently with probability ``fraction``; the same
    seed over the same input files gives the same sample.
    """
    dated = silver.where(F.col("rating_date").isNotNull()).select("rating_date")
    sample = dated.sample(withReplacement=False, fraction=fraction, seed=seed)
    per = sample.groupBy(month_start("rating_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("sampled_rows")
    )
    return per.select("month_start", "sampled_rows", (F.col("sampled_rows") / fraction).alias("estimated_ratings"))


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["silver"]


def approx_distinct_users_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    shares = row_shares(spark, tables.rating_lines(spark, folder).count())
    return approx_distinct_users_daily(_silver(spark, folder), shares=shares)


def approx_monthly_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_users(_silver(spark, folder))


def approx_movie_rating_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_movie_rating_quantiles(_silver(spark, folder))


def approx_top_movies_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_movies_monthly(_silver(spark, folder))


def sampled_monthly_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_monthly_totals(_silver(spark, folder))
