"""The medallion layers of the ratings product: bronze, silver and gold.

    bronze ratings  every raw rating line, typed, stamped with the load time
    bronze movies   the catalogue typed, one row per movie id
    silver          valid ratings with their movie's title, genres and UTC day
    gold            per day and movie: count, exact rounded mean, min, max

Each layer is a lazy DataFrame; nothing here triggers a Spark action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.functions import utc_date_of_epoch, zoned_date_of_epoch
from ratings_lakehouse.operators.aggregate import GOLD_KEYS, daily_state, finalize_state
from ratings_lakehouse.operators.dedup import keep_smallest_per_key
from ratings_lakehouse.operators.enrich import enrich_left_join
from ratings_lakehouse.operators.typing import (
    load_time,
    type_rating_lines,
    typed_movie_columns,
)
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.sources import tables

SILVER_COLUMNS = [
    "movie_id", "user_id", "rating", "rating_ts", "rated_at", "ingested_at",
    "title", "genres", "rating_date",
]


def bronze_ratings(lines: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """Every rating line typed and stamped with ``run_ts``; nothing dropped."""
    return type_rating_lines(lines, run_ts)


def bronze_movies(lines: DataFrame, run_ts: dt.datetime | Column) -> DataFrame:
    """The catalogue typed, one row per movie_id (NULL is one key).

    Among lines of one id the smallest (title, genres) survives, NULL first,
    so the choice is the same on every run and in every layer.
    """
    typed = lines.select(*typed_movie_columns())
    kept = keep_smallest_per_key(typed, ["movie_id"], ["title", "genres"])
    return kept.select("movie_id", "title", "genres", load_time(run_ts).alias("ingested_at"))


def silver_enriched(
    bronze_ratings_df: DataFrame, bronze_movies_df: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Valid ratings (0.5 to 5.0 inclusive) with title, genres and calendar day.

    The range filter is written before the join so it also reaches a Parquet
    scan of stored bronze. ``ingested_at`` is the rating's own.
    """
    valid = keep_valid(bronze_ratings_df)
    joined = enrich_left_join(valid, bronze_movies_df, ["movie_id"], ["title", "genres"])
    day = utc_date_of_epoch("rating_ts") if zone == "UTC" else zoned_date_of_epoch("rating_ts", zone)
    return joined.select(*SILVER_COLUMNS[:-1], day.alias("rating_date"))


def gold_daily_metrics(silver: DataFrame) -> DataFrame:
    """Per (rating_date, movie_id, title): ratings_count, avg_rating, min_rating, max_rating."""
    return finalize_state(daily_state(silver, GOLD_KEYS), GOLD_KEYS)


def build_layers(
    rating_lines: DataFrame, movie_lines: DataFrame, run_ts: dt.datetime, zone: str = "UTC"
) -> dict[str, DataFrame]:
    """All four layers as lazy plans over the raw lines."""
    br = bronze_ratings(rating_lines, run_ts)
    bm = bronze_movies(movie_lines, run_ts)
    silver = silver_enriched(br, bm, zone)
    return {
        "bronze_ratings": br,
        "bronze_movies": bm,
        "silver": silver,
        "gold": gold_daily_metrics(silver),
    }


def layers_from_folder(
    spark: SparkSession, folder: str, params: RunParameters | None = None, zone: str = "UTC"
) -> dict[str, DataFrame]:
    params = params or RunParameters()
    return build_layers(
        tables.rating_lines(spark, folder), tables.movie_lines(spark, folder), params.run_ts, zone
    )


# Jobs over a folder of raw tables, with the default run parameters.

def bronze_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["bronze_ratings"]


def bronze_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["bronze_movies"]


def silver_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["silver"]


def gold_daily_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return layers_from_folder(spark, folder)["gold"]


def gold_daily_metrics_zoned(
    spark: SparkSession, folder: str, zone: str = "Europe/Warsaw"
) -> DataFrame:
    """Gold with days taken in ``zone`` (with its daylight-saving rules) instead of UTC."""
    return layers_from_folder(spark, folder, zone=zone)["gold"]


def gold_daily_metrics_zoned_job(spark: SparkSession, folder: str) -> DataFrame:
    return gold_daily_metrics_zoned(spark, folder, "Europe/Warsaw")


# DuckDB statements that state what the layers hold, over views named
# rating_lines and movie_lines, with the default load time. Tests compare the
# Spark jobs with them; averages are rounded in integers to keep ties exact.

LAYERS_CTE_SQL = r"""
WITH bronze_ratings AS (
  SELECT user_id, movie_id, rating, rating_ts,
         make_timestamp(rating_ts * 1000000) AS rated_at,
         TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
  FROM (
    SELECT
      CASE WHEN regexp_full_match(trim(userId, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(userId, ' ') AS BIGINT) END AS user_id,
      CASE WHEN regexp_full_match(trim(movieId, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(movieId, ' ') AS BIGINT) END AS movie_id,
      CASE WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN TRY_CAST(trim(rating, ' ') AS DOUBLE)
           WHEN lower(trim(rating, ' ')) = 'nan' THEN CAST('NaN' AS DOUBLE) END AS rating,
      CASE WHEN regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim("timestamp", ' ') AS BIGINT) END AS rating_ts
    FROM rating_lines) t
),
bronze_movies AS (
  SELECT movie_id, title, genres, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
                                 ORDER BY title NULLS FIRST, genres NULLS FIRST) AS rn
    FROM (SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[+-]?[0-9]+')
                      THEN TRY_CAST(trim(movieId, ' ') AS BIGINT) END AS movie_id,
                 title, genres
          FROM movie_lines) m) d
  WHERE rn = 1
),
silver AS (
  SELECT r.movie_id, r.user_id, r.rating, r.rating_ts, r.rated_at, r.ingested_at,
         m.title, m.genres,
         CAST(DATE '1970-01-01' + CAST(floor(r.rating_ts / 86400) AS INTEGER) AS DATE) AS rating_date
  FROM bronze_ratings r LEFT JOIN bronze_movies m ON r.movie_id = m.movie_id
  WHERE r.rating BETWEEN 0.5 AND 5.0
),
gold AS (
  SELECT rating_date, movie_id, title, CAST(count(*) AS BIGINT) AS ratings_count,
         CAST((sum(CAST(floor(rating * 1000000 + 0.5) AS BIGINT)) * 2 + count(*) * 100)
              // (count(*) * 200) AS DOUBLE) / 10000 AS avg_rating,
         min(rating) AS min_rating, max(rating) AS max_rating
  FROM silver
  GROUP BY rating_date, movie_id, title
)
"""

BRONZE_RATINGS_SQL = LAYERS_CTE_SQL + "SELECT * FROM bronze_ratings"
BRONZE_MOVIES_SQL = LAYERS_CTE_SQL + "SELECT * FROM bronze_movies"
SILVER_ENRICHED_SQL = LAYERS_CTE_SQL + "SELECT * FROM silver"
GOLD_DAILY_METRICS_SQL = LAYERS_CTE_SQL + "SELECT * FROM gold"
