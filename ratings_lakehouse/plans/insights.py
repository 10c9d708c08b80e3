"""Questions the product answers: popularity, trends, stability and activity.

Reports over silver aggregate straight from the ratings. Reports that look
along a movie's history (changes, rolling and cumulative figures, bursts,
debuts) first reduce the ratings to one row per movie and day; their window
then spans at most one row per calendar day of a movie's life, so even the
blockbuster's partition stays small however many ratings it receives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.functions import (
    iso_weekday_of_epoch,
    mean_half_up,
    month_start,
    period_start,
    to_micro,
    utc_hour_of_epoch,
)
from ratings_lakehouse.operators.aggregate import GOLD_COLUMNS, rating_summary
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, layers_from_folder
from ratings_lakehouse.sources import tables
from ratings_lakehouse.workspace import row_shares

GOLD_VIEW = "gold_movie_daily_metrics"
DEFAULT_TREND_DATE = dt.date(2024, 12, 31)


def _ratio_half_up(part: Column, whole: Column, scale: int) -> Column:
    """part / whole rounded half-up to ``scale`` decimals in decimal arithmetic."""
    q = F.try_divide(part.cast("decimal(38,0)"), F.when(whole != 0, whole).cast("decimal(38,0)"))
    return F.round(q, scale).cast("double")


def _movie_days(silver: DataFrame) -> DataFrame:
    """One row per (movie_id, rating_date): count and micro-unit sum of its ratings."""
    rated = silver.where(F.col("rating_date").isNotNull() & F.col("movie_id").isNotNull())
    return rated.groupBy("movie_id", "rating_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(to_micro("rating")).alias("s"),
        F.max("title").alias("title"),
    ).withColumn("day", F.unix_date("rating_date"))


# ---------------------------------------------------------------- consumer reads

def latest_gold_rows(gold: DataFrame, n: int = 20) -> DataFrame:
    """The newest n gold rows: day descending, then movie ascending, NULLs last."""
    order = [
        F.col("rating_date").desc_nulls_last(),
        F.col("movie_id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
    top = gold.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *GOLD_COLUMNS
    )


TOP_RECENT_BY_COUNT_STATEMENT = """
WITH top AS (
  SELECT rating_date, title, avg_rating, ratings_count, movie_id
  FROM {view}
  ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST, movie_id ASC NULLS LAST,
           title ASC NULLS LAST
  LIMIT {n})
SELECT row_number() OVER (ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST,
                                   movie_id ASC NULLS LAST, title ASC NULLS LAST) AS position,
       rating_date, title, avg_rating, ratings_count
FROM top
"""


def top_recent_by_count(spark: SparkSession, gold: DataFrame, n: int = 20) -> DataFrame:
    """The example read of the product: gold registered by name and queried in SQL."""
    gold.createOrReplaceTempView(GOLD_VIEW)
    return spark.sql(TOP_RECENT_BY_COUNT_STATEMENT.format(view=GOLD_VIEW, n=int(n)))


# ---------------------------------------------------------------- gold-based

def _rated_gold(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("rating_date").isNotNull() & F.col("movie_id").isNotNull())


def most_active_movies(gold: DataFrame, period: str = "week", k: int = 10) -> DataFrame:
    """The k most rated movies of every week (Monday start) or month; ties by movie id."""
    per = _rated_gold(gold).groupBy(
        period_start("rating_date", period).alias("period_start"), "movie_id"
    ).agg(F.sum("ratings_count").cast("long").alias("ratings_count"), F.max("title").alias("title"))
    w = Window.partitionBy("period_start").orderBy(F.desc("ratings_count"), F.asc("movie_id"))
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "period_start", "rank", "movie_id", "title", "ratings_count"
    )


def daily_avg_change(gold: DataFrame) -> DataFrame:
    """Change of each movie's daily average against its previous rated day."""
    w = Window.partitionBy("movie_id").orderBy("rating_date")
    g = _rated_gold(gold)
    prev_date = F.lag("rating_date").over(w)
    prev_avg = F.lag("avg_rating").over(w)
    return g.select(
        "movie_id", "title", "rating_date", "avg_rating",
        prev_date.alias("prev_rating_date"), prev_avg.alias("prev_avg_rating"),
    ).withColumn("avg_change", F.round(F.col("avg_rating") - F.col("prev_avg_rating"), 4))


def rating_stability(gold: DataFrame, min_days: int = 2) -> DataFrame:
    """Spread of each movie's daily averages and of all its ratings."""
    per = _rated_gold(gold).groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.count(F.lit(1)).alias("rated_days"),
        F.stddev_samp("avg_rating").alias("avg_rating_stddev"),
        (F.max("max_rating") - F.min("min_rating")).alias("rating_range"),
    )
    return per.where(F.col("rated_days") >= min_days)


def rating_burst_days(gold: DataFrame, min_count: int = 10) -> DataFrame:
    """Days when a movie got far more ratings than on its previous 28 calendar days.

    Days without a gold row count as 0. The test count > mean + 3 * stddev is
    made in integers, (28c - s) > 0 and (28c - s)^2 > 9 (28q - s^2), so it is
    exact at the boundary.
    """
    g = _rated_gold(gold).select(
        "movie_id", "rating_date", "ratings_count", F.unix_date("rating_date").alias("day")
    )
    w = Window.partitionBy("movie_id").orderBy("day").rangeBetween(-28, -1)
    s = F.coalesce(F.sum("ratings_count").over(w), F.lit(0)).cast("long")
    q = F.coalesce(F.sum(F.col("ratings_count") * F.col("ratings_count")).over(w), F.lit(0)).cast("long")
    base = g.select("movie_id", "rating_date", "ratings_count", s.alias("s"), q.alias("q"))
    excess = F.col("ratings_count") * 28 - F.col("s")
    spread = F.col("q") * 28 - F.col("s") * F.col("s")
    burst = (F.col("ratings_count") >= min_count) & (excess > 0) & (excess * excess > spread * 9)
    return base.where(burst).select(
        "movie_id", "rating_date", "ratings_count",
        (F.col("s") / 28.0).alias("baseline_mean"),
        (F.sqrt(F.greatest(spread, F.lit(0)).cast("double")) / 28.0).alias("baseline_stddev"),
    )


# ---------------------------------------------------------------- silver-based

def _distinct_per(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Distinct non-NULL ``value`` per ``key``: deduplicated pairs, then counted."""
    pairs = rows.select(key, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def movie_all_time_summary(silver: DataFrame) -> DataFrame:
    """Lifetime figures per movie, averaged over all of its ratings.

    Two distinct counts are computed as two plain aggregations (per movie and
    day, and distinct movie-user pairs) joined on the movie, instead of one
    aggregation that copies every rating once per distinct count.
    """
    rated = silver.where(F.col("movie_id").isNotNull())
    per_day = rated.groupBy("movie_id", "rating_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_micro("rating")).alias("s"), F.max("title").alias("title")
    )
    per_movie = per_day.groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.sum("n").cast("long").alias("ratings_count"),
        F.sum("s").alias("_s"),
        F.min("rating_date").alias("first_rating_date"),
        F.max("rating_date").alias("last_rating_date"),
        F.count("rating_date").alias("rated_days"),
    )
    users = _distinct_per(rated, "movie_id", "user_id", "users")
    return per_movie.join(users, "movie_id", "left").select(
        "movie_id", "title", "ratings_count", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        mean_half_up("_s", "ratings_count").alias("avg_rating"),
        "first_rating_date", "last_rating_date", "rated_days",
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Platform activity per day: ratings, distinct movies and users, average rating.

    The NULL day is one group; its rows are joined NULL-safely.
    """
    per_movie = silver.groupBy("rating_date", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_micro("rating")).alias("s")
    )
    per_day = per_movie.groupBy("rating_date").agg(
        F.sum("n").cast("long").alias("ratings_count"),
        F.count("movie_id").alias("movies"),
        F.sum("s").alias("_s"),
    )
    users = _distinct_per(silver, "rating_date", "user_id", "users").withColumnRenamed("rating_date", "_day")
    joined = per_day.join(users, per_day["rating_date"].eqNullSafe(users["_day"]), "left")
    return joined.select(
        "rating_date", "ratings_count", "movies", F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        mean_half_up("_s", "ratings_count").alias("avg_rating"),
    )


def rating_histogram(silver: DataFrame) -> DataFrame:
    """Count and share of every rating value of every movie."""
    counts = silver.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("ratings_count")
    )
    total = F.sum("ratings_count").over(Window.partitionBy("movie_id"))
    return counts.select(
        "movie_id", "rating", "ratings_count",
        _ratio_half_up(F.col("ratings_count"), total, 6).alias("share"),
    )


def monthly_movie_metrics(silver: DataFrame) -> DataFrame:
    """Gold's figures per calendar month, every rating weighted equally."""
    keyed = silver.withColumn("month_start", month_start("rating_date"))
    return rating_summary(keyed, ["month_start", "movie_id", "title"])


def user_activity_summary(silver: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, average rating and active time span."""
    return silver.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.count_distinct("movie_id").alias("movies"),
        F.sum(to_micro("rating")).alias("_s"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    ).select(
        "user_id", "ratings_count", "movies",
        mean_half_up("_s", "ratings_count").alias("avg_rating"),
        "first_rated_at", "last_rated_at",
    )


def rolling_7day_movie_avg(silver: DataFrame) -> DataFrame:
    """Ratings and average over the 7 calendar days ending on each rated day of a movie."""
    days = _movie_days(silver)
    w = Window.partitionBy("movie_id").orderBy("day").rangeBetween(-6, 0)
    n, s = F.sum("n").over(w), F.sum("s").over(w)
    return days.select(
        "movie_id", "rating_date", n.alias("ratings_7d"), mean_half_up(s, n).alias("avg_rating_7d")
    )


def cumulative_movie_ratings(silver: DataFrame) -> DataFrame:
    """Running count and running average of each movie as of every rated day."""
    days = _movie_days(silver)
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    n, s = F.sum("n").over(w), F.sum("s").over(w)
    return days.select(
        "movie_id", "rating_date", n.alias("cumulative_count"), mean_half_up(s, n).alias("cumulative_avg")
    )


def new_movie_debuts(silver: DataFrame) -> DataFrame:
    """Per day: movies rated for the first time, their ratings that day, catalogued ones."""
    days = _movie_days(silver)
    first = F.min("rating_date").over(Window.partitionBy("movie_id"))
    debuts = days.withColumn("_first", first).where(F.col("rating_date") == F.col("_first"))
    return debuts.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("debut_movies"),
        F.sum("n").cast("long").alias("debut_ratings"),
        F.count("title").alias("catalogued_debuts"),
    )


def trending_movies(silver: DataFrame, as_of_date: dt.date = DEFAULT_TREND_DATE) -> DataFrame:
    """Movies whose last 7 days run ahead of their previous 28 (ratio of daily rates)."""
    d = F.col("rating_date")
    recent_start = as_of_date - dt.timedelta(days=6)
    base_start, base_end = as_of_date - dt.timedelta(days=34), as_of_date - dt.timedelta(days=7)
    window_rows = silver.where(
        F.col("movie_id").isNotNull() & d.between(F.lit(base_start), F.lit(as_of_date))
    )
    per = window_rows.groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.count_if(d >= F.lit(recent_start)).alias("recent_ratings"),
        F.count_if(d <= F.lit(base_end)).alias("baseline_ratings"),
    )
    ratio = _ratio_half_up(F.col("recent_ratings") * 4, F.col("baseline_ratings"), 6)
    return per.select("movie_id", "title", "recent_ratings", "baseline_ratings", ratio.alias("trend_ratio"))


def genre_daily_metrics(silver: DataFrame, shares: int | None = None) -> DataFrame:
    """Per day and genre: ratings (once per genre of the movie), movies, average.

    Ratings are first reduced to one row per (day, movie); only those rows are
    exploded into genres, so the explode never multiplies raw ratings. They are
    dealt by day and movie into ``shares`` tasks. A movie's day is then in one
    task, which counts it once per genre, and only sums per day and genre are
    shuffled again.
    """
    days = ["rating_date", "movie_id"]
    rated = silver.where(F.col("genres").isNotNull()).select(*days, "genres", "rating")
    dealt = rated.repartition(shares, *days) if shares else rated.repartition(*days)
    per_movie_day = dealt.groupBy(*days, "genres").agg(F.count(F.lit(1)).alias("n"), F.sum(to_micro("rating")).alias("s"))
    pieces = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda x: x != ""))
    exploded = per_movie_day.select("rating_date", "movie_id", "n", "s", F.explode(pieces).alias("genre"))
    once = exploded.groupBy(*days, "genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    per_genre = once.groupBy("rating_date", "genre").agg(
        F.sum("n").cast("long").alias("ratings_count"),
        F.count("movie_id").alias("movies"),
        F.sum("s").alias("_s"),
    )
    return per_genre.select(
        "rating_date", "genre", "ratings_count", "movies",
        mean_half_up("_s", "ratings_count").alias("avg_rating"),
    )


def weekday_hour_profile(silver: DataFrame) -> DataFrame:
    """Ratings and average by UTC ISO weekday and hour."""
    timed = silver.where(F.col("rated_at").isNotNull()).select(
        iso_weekday_of_epoch("rating_ts").alias("iso_weekday"),
        utc_hour_of_epoch("rating_ts").alias("utc_hour"),
        "rating",
    )
    return rating_summary(timed, ["iso_weekday", "utc_hour"]).select(
        "iso_weekday", "utc_hour", "ratings_count", "avg_rating"
    )


# ---------------------------------------------------------------- jobs

def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["silver"]


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["gold"]


def latest_gold_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_gold_rows(_gold(spark, folder))


def top_recent_by_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_recent_by_count(spark, _gold(spark, folder))


def most_active_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_active_movies(_gold(spark, folder))


def daily_avg_change_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_avg_change(_gold(spark, folder))


def rating_stability_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_stability(_gold(spark, folder))


def rating_burst_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_burst_days(_gold(spark, folder))


def movie_all_time_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_all_time_summary(_silver(spark, folder))


def daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_totals(_silver(spark, folder))


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_histogram(_silver(spark, folder))


def monthly_movie_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_movie_metrics(_silver(spark, folder))


def user_activity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_summary(_silver(spark, folder))


def rolling_7day_movie_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_movie_avg(_silver(spark, folder))


def cumulative_movie_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_movie_ratings(_silver(spark, folder))


def new_movie_debuts_job(spark: SparkSession, folder: str) -> DataFrame:
    return new_movie_debuts(_silver(spark, folder))


def trending_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trends as of the latest rated day in the data (one scalar from Spark)."""
    silver = _silver(spark, folder)
    latest = silver.agg(F.max("rating_date")).first()[0]
    return trending_movies(silver, latest or DEFAULT_TREND_DATE)


def genre_daily_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    shares = row_shares(spark, tables.rating_lines(spark, folder).count())
    return genre_daily_metrics(_silver(spark, folder), shares)


def weekday_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_profile(_silver(spark, folder))


# ---------------------------------------------------------------- DuckDB statements

_MICRO_SUM = "sum(CAST(floor(rating * 1000000 + 0.5) AS BIGINT))"


def _mean_sql(s: str, n: str) -> str:
    return f"CAST((({s}) * 2 + ({n}) * 100) // (({n}) * 200) AS DOUBLE) / 10000"


_MEAN = _mean_sql(_MICRO_SUM, "count(*)")

_MOVIE_DAYS = f""",
md AS (SELECT movie_id, rating_date, count(*) AS n, {_MICRO_SUM} AS s, max(title) AS title,
              CAST(rating_date - DATE '1970-01-01' AS BIGINT) AS day
       FROM silver WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL
       GROUP BY movie_id, rating_date)
"""

LATEST_GOLD_ROWS_SQL = LAYERS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rating_date DESC NULLS LAST, movie_id ASC NULLS LAST,
                                        title ASC NULLS LAST) AS INTEGER) AS position, *
FROM gold
ORDER BY rating_date DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST
LIMIT 20
"""

TOP_RECENT_BY_COUNT_SQL = LAYERS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST,
                                        movie_id ASC NULLS LAST, title ASC NULLS LAST) AS INTEGER) AS position,
       rating_date, title, avg_rating, ratings_count
FROM gold
ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST, movie_id ASC NULLS LAST,
         title ASC NULLS LAST
LIMIT 20
"""

MOST_ACTIVE_MOVIES_SQL = LAYERS_CTE_SQL + """,
p AS (SELECT CAST(date_trunc('week', rating_date) AS DATE) AS period_start, movie_id,
             CAST(sum(ratings_count) AS BIGINT) AS ratings_count, max(title) AS title
      FROM gold WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period_start
                                        ORDER BY ratings_count DESC, movie_id) AS INTEGER) AS rank
      FROM p)
SELECT period_start, rank, movie_id, title, ratings_count FROM r WHERE rank <= 10
"""

DAILY_AVG_CHANGE_SQL = LAYERS_CTE_SQL + """
SELECT movie_id, title, rating_date, avg_rating,
       lag(rating_date) OVER w AS prev_rating_date, lag(avg_rating) OVER w AS prev_avg_rating,
       round(avg_rating - lag(avg_rating) OVER w, 4) AS avg_change
FROM gold WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL
WINDOW w AS (PARTITION BY movie_id ORDER BY rating_date)
"""

RATING_STABILITY_SQL = LAYERS_CTE_SQL + """
SELECT movie_id, max(title) AS title, count(*) AS rated_days,
       stddev_samp(avg_rating) AS avg_rating_stddev,
       max(max_rating) - min(min_rating) AS rating_range
FROM gold WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 2
"""

RATING_BURST_DAYS_SQL = LAYERS_CTE_SQL + """,
g AS (SELECT movie_id, rating_date, ratings_count,
             CAST(rating_date - DATE '1970-01-01' AS BIGINT) AS day
      FROM gold WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL),
b AS (SELECT g.movie_id, g.rating_date, g.ratings_count,
             coalesce(sum(h.ratings_count), 0) AS s,
             coalesce(sum(h.ratings_count * h.ratings_count), 0) AS q
      FROM g LEFT JOIN g h ON h.movie_id = g.movie_id AND h.day BETWEEN g.day - 28 AND g.day - 1
      GROUP BY g.movie_id, g.rating_date, g.ratings_count)
SELECT movie_id, rating_date, ratings_count, s / 28.0 AS baseline_mean,
       sqrt(greatest(q * 28 - s * s, 0)) / 28.0 AS baseline_stddev
FROM b
WHERE ratings_count >= 10 AND ratings_count * 28 - s > 0
  AND (ratings_count * 28 - s) * (ratings_count * 28 - s) > 9 * (q * 28 - s * s)
"""

MOVIE_ALL_TIME_SUMMARY_SQL = LAYERS_CTE_SQL + f"""
SELECT movie_id, max(title) AS title, count(*) AS ratings_count, count(DISTINCT user_id) AS users,
       {_MEAN} AS avg_rating, min(rating_date) AS first_rating_date,
       max(rating_date) AS last_rating_date, count(DISTINCT rating_date) AS rated_days
FROM silver WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

DAILY_TOTALS_SQL = LAYERS_CTE_SQL + f"""
SELECT rating_date, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies,
       count(DISTINCT user_id) AS users, {_MEAN} AS avg_rating
FROM silver GROUP BY rating_date
"""

RATING_HISTOGRAM_SQL = LAYERS_CTE_SQL + """,
c AS (SELECT movie_id, rating, count(*) AS ratings_count FROM silver
      WHERE movie_id IS NOT NULL GROUP BY movie_id, rating)
SELECT movie_id, rating, ratings_count,
       CAST((CAST(ratings_count AS HUGEINT) * 2000000 + sum(ratings_count) OVER (PARTITION BY movie_id))
            // (2 * sum(ratings_count) OVER (PARTITION BY movie_id)) AS DOUBLE) / 1000000 AS share
FROM c
"""

MONTHLY_MOVIE_METRICS_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(date_trunc('month', rating_date) AS DATE) AS month_start, movie_id, title,
       count(*) AS ratings_count, {_MEAN} AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM silver GROUP BY 1, 2, 3
"""

USER_ACTIVITY_SUMMARY_SQL = LAYERS_CTE_SQL + f"""
SELECT user_id, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies,
       {_MEAN} AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM silver WHERE user_id IS NOT NULL GROUP BY user_id
"""

ROLLING_7DAY_MOVIE_AVG_SQL = LAYERS_CTE_SQL + _MOVIE_DAYS + f"""
SELECT movie_id, rating_date, CAST(sum(n) OVER w AS BIGINT) AS ratings_7d,
       {_mean_sql('sum(s) OVER w', 'sum(n) OVER w')} AS avg_rating_7d
FROM md
WINDOW w AS (PARTITION BY movie_id ORDER BY day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_MOVIE_RATINGS_SQL = LAYERS_CTE_SQL + _MOVIE_DAYS + f"""
SELECT movie_id, rating_date, CAST(sum(n) OVER w AS BIGINT) AS cumulative_count,
       {_mean_sql('sum(s) OVER w', 'sum(n) OVER w')} AS cumulative_avg
FROM md
WINDOW w AS (PARTITION BY movie_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NEW_MOVIE_DEBUTS_SQL = LAYERS_CTE_SQL + _MOVIE_DAYS + """,
f AS (SELECT *, min(rating_date) OVER (PARTITION BY movie_id) AS first_day FROM md)
SELECT rating_date, count(*) AS debut_movies, CAST(sum(n) AS BIGINT) AS debut_ratings,
       count(title) AS catalogued_debuts
FROM f WHERE rating_date = first_day GROUP BY rating_date
"""

TRENDING_MOVIES_SQL = LAYERS_CTE_SQL + """,
d AS (SELECT max(rating_date) AS a FROM silver),
t AS (SELECT movie_id, max(title) AS title,
             count(CASE WHEN rating_date >= d.a - 6 THEN 1 END) AS recent_ratings,
             count(CASE WHEN rating_date <= d.a - 7 THEN 1 END) AS baseline_ratings
      FROM silver, d
      WHERE movie_id IS NOT NULL AND rating_date BETWEEN d.a - 34 AND d.a
      GROUP BY movie_id)
SELECT movie_id, title, recent_ratings, baseline_ratings,
       CASE WHEN baseline_ratings > 0
            THEN CAST((CAST(recent_ratings AS HUGEINT) * 8000000 + baseline_ratings)
                      // (2 * baseline_ratings) AS DOUBLE) / 1000000 END AS trend_ratio
FROM t
"""

GENRE_DAILY_METRICS_SQL = LAYERS_CTE_SQL + f""",
g AS (SELECT DISTINCT s.rating_date, s.movie_id, s.rating, s.rowid_ AS r, x.genre
      FROM (SELECT *, row_number() OVER () AS rowid_ FROM silver WHERE genres IS NOT NULL) s,
           unnest(string_split(s.genres, '|')) AS x(genre)
      WHERE x.genre <> '')
SELECT rating_date, genre, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies,
       {_MEAN} AS avg_rating
FROM g GROUP BY rating_date, genre
"""

WEEKDAY_HOUR_PROFILE_SQL = LAYERS_CTE_SQL + f"""
SELECT CAST(isodow(rated_at) AS INTEGER) AS iso_weekday, CAST(hour(rated_at) AS INTEGER) AS utc_hour,
       count(*) AS ratings_count, {_MEAN} AS avg_rating
FROM silver WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""
