"""Each building block of the refresh as its own job over the raw tables.

The layers compose these steps; running one alone shows what it does to the
data: typing, the load-time stamp, projections and filters, the enrichment
join, the dedup, the parts of the daily aggregate, the counts behind the run
metrics, the scalar functions, each rule of the quality gate, and the Parquet
and SQL sinks and readers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions import (
    epoch_to_timestamp,
    hours_between_seconds,
    mean_half_up,
    percent_half_up,
    to_micro,
    utc_date_of_epoch,
)
from ratings_lakehouse.operators.aggregate import GOLD_KEYS
from ratings_lakehouse.operators.enrich import enrich_left_join
from ratings_lakehouse.operators.typing import typed_movie_columns, typed_rating_columns, load_time
from ratings_lakehouse.operators.validate import keep_valid, valid_rating
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, layers_from_folder
from ratings_lakehouse.plans.metrics import (
    METRIC_COLUMNS,
    distinct_with_null,
    quality_gate_report,
    run_metrics_job,
)
from ratings_lakehouse.plans.refresh import LAYER_SCHEMAS
from ratings_lakehouse.plans.schema import DECLARED_LAYERS
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import overwrite_parquet, read_parquet


def _layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return layers_from_folder(spark, folder)


# ---------------------------------------------------------------- typing and stamps

def typed_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four rating columns typed, every line kept."""
    return tables.rating_lines(spark, folder).select(*typed_rating_columns())


def typed_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines with the id typed; title and genres pass through. No dedup."""
    return tables.movie_lines(spark, folder).select(*typed_movie_columns())


def ingest_stamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalogue lines stamped with the run's single load time."""
    stamp = load_time(RunParameters().run_ts).alias("ingested_at")
    return tables.movie_lines(spark, folder).select(*typed_movie_columns(), stamp)


def numeric_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw texts beside their typed values (the typed rating as rating_value)."""
    lines = tables.rating_lines(spark, folder)
    return lines.select("userId", "movieId", "rating", "timestamp", *typed_rating_columns()[:2],
                        typed_rating_columns()[2].alias("rating_value"), typed_rating_columns()[3])


def epoch_to_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds and the instant they name."""
    typed = typed_ratings_job(spark, folder)
    return typed.select("rating_ts", epoch_to_timestamp("rating_ts").alias("rated_at"))


def event_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds and their UTC calendar day."""
    typed = typed_ratings_job(spark, folder)
    return typed.select("rating_ts", utc_date_of_epoch("rating_ts").alias("rating_date"))


def age_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: its latest arrival and its age in hours at check time (whole seconds)."""
    as_of = F.lit(RunParameters().as_of).cast("timestamp")
    latest = tables.rating_lines(spark, folder).groupBy("source_file").agg(
        F.max("landed_at").alias("last_landed_at")
    )
    return latest.select("source_file", "last_landed_at",
                         hours_between_seconds(as_of, "last_landed_at").alias("age_hours"))


def rounded_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of typed ratings in range, as a percentage rounded half-up to 6 places."""
    bronze = _layers(spark, folder)["bronze_ratings"]
    counts = bronze.agg(F.count_if(valid_rating("rating")).alias("valid"), F.count(F.lit(1)).alias("rows"))
    return counts.select("valid", "rows", percent_half_up("valid", "rows").alias("valid_pct"))


# ---------------------------------------------------------------- projections, filters, join, dedup

def dimension_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze movies cut to the key and the attributes silver takes."""
    return _layers(spark, folder)["bronze_movies"].select("movie_id", "title", "genres")


def range_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ratings with 0.5 <= rating <= 5.0 (NULL and NaN dropped)."""
    return keep_valid(_layers(spark, folder)["bronze_ratings"])


def not_null_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze ratings that have a rating (NaN counts as present)."""
    return _layers(spark, folder)["bronze_ratings"].where(F.col("rating").isNotNull())


def enrich_left_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze rating with its movie's title and genres; unknown movies get NULLs."""
    built = _layers(spark, folder)
    return enrich_left_join(built["bronze_ratings"], built["bronze_movies"], ["movie_id"], ["title", "genres"])


def dedup_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """One catalogue row per movie id, the smallest (title, genres) kept."""
    return _layers(spark, folder)["bronze_movies"].select("movie_id", "title", "genres")


def conform_to_layer(df: DataFrame, layer: str) -> DataFrame:
    """``df`` with the declared columns of ``layer``, in order and type.

    Names are checked first: a missing column is an error, never a NULL fill.
    """
    declared = DECLARED_LAYERS[layer]
    missing = [n for n, _ in declared if n not in df.columns]
    if missing:
        raise DataQualityError(f"{layer} lacks declared columns {missing}")
    return df.select(*[F.col(n) for n, _ in declared]).to(LAYER_SCHEMAS[layer])


def conform_to_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_to_layer(_layers(spark, folder)["silver"], "silver_ratings_enriched")


# ---------------------------------------------------------------- aggregate parts

def daily_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder)["silver"].groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("ratings_count"))


def daily_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    per = _layers(spark, folder)["silver"].groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_micro("rating")).alias("s")
    )
    return per.select(*GOLD_KEYS, mean_half_up("s", "n").alias("avg_rating"))


def daily_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return _layers(spark, folder)["silver"].groupBy(*GOLD_KEYS).agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")
    )


def layer_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The six row counts of a refresh."""
    return run_metrics_job(spark, folder).select(*METRIC_COLUMNS[:6])


def conditional_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows, rows with a rating, and rows in range, in one pass."""
    bronze = _layers(spark, folder)["bronze_ratings"]
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("non_null_ratings"),
        F.count_if(valid_rating("rating")).alias("valid_ratings"),
    )


def distinct_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movie ids of bronze movies, NULL counted as one value."""
    return _layers(spark, folder)["bronze_movies"].agg(distinct_with_null("movie_id").alias("distinct_movie_ids"))


def latest_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load time of bronze ratings (NULL when empty)."""
    return _layers(spark, folder)["bronze_ratings"].agg(F.max("ingested_at").alias("latest_ingested_at"))


# ---------------------------------------------------------------- gate rules one by one

def _checks(spark: SparkSession, folder: str, orders: list[int]) -> DataFrame:
    report = quality_gate_report(run_metrics_job(spark, folder))
    return report.where(F.col("check_order").isin(orders))


def dq_required_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, list(range(1, 11)))


def dq_non_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, list(range(11, 17)))


def dq_row_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, [17])


def dq_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, [18])


def dq_uniqueness_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, [19])


def dq_validity_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, [20])


def dq_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(spark, folder, [21])


# ---------------------------------------------------------------- sinks and readers

def parquet_overwrite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold written twice in overwrite mode, then read back: the same rows, once."""
    from ratings_lakehouse.workspace import new_job_dir

    path = os.path.join(new_job_dir(spark, "parquet_overwrite"), "gold")
    gold = _layers(spark, folder)["gold"]
    overwrite_parquet(gold, path)
    overwrite_parquet(gold, path)
    return read_parquet(spark, path, LAYER_SCHEMAS["gold_movie_daily_metrics"])


def parquet_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """A published gold table read back with its declared schema."""
    from ratings_lakehouse.workspace import new_job_dir

    path = os.path.join(new_job_dir(spark, "parquet_scan"), "gold")
    overwrite_parquet(_layers(spark, folder)["gold"], path)
    return read_parquet(spark, path, LAYER_SCHEMAS["gold_movie_daily_metrics"])


SQL_VIEW_STATEMENT = """
SELECT rating_date, title, avg_rating, ratings_count
FROM {view}
ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST, movie_id ASC NULLS LAST,
         title ASC NULLS LAST
LIMIT 20
"""


def sql_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product's example SQL over gold registered under its table name."""
    from ratings_lakehouse.plans.insights import GOLD_VIEW

    _layers(spark, folder)["gold"].createOrReplaceTempView(GOLD_VIEW)
    return spark.sql(SQL_VIEW_STATEMENT.format(view=GOLD_VIEW))


# ---------------------------------------------------------------- DuckDB statements

_TYPED = LAYERS_CTE_SQL
TYPED_RATINGS_SQL = _TYPED + "SELECT user_id, movie_id, rating, rating_ts FROM bronze_ratings"
EPOCH_TO_TIMESTAMP_SQL = _TYPED + "SELECT rating_ts, rated_at FROM bronze_ratings"
EVENT_DATE_SQL = _TYPED + """
SELECT rating_ts, CAST(DATE '1970-01-01' + CAST(floor(rating_ts / 86400) AS INTEGER) AS DATE) AS rating_date
FROM bronze_ratings
"""
DIMENSION_PROJECTION_SQL = _TYPED + "SELECT movie_id, title, genres FROM bronze_movies"
DEDUP_BY_KEY_SQL = DIMENSION_PROJECTION_SQL
RANGE_FILTER_SQL = _TYPED + "SELECT * FROM bronze_ratings WHERE rating BETWEEN 0.5 AND 5.0"
NOT_NULL_FILTER_SQL = _TYPED + "SELECT * FROM bronze_ratings WHERE rating IS NOT NULL"
ENRICH_LEFT_JOIN_SQL = _TYPED + """
SELECT r.movie_id, r.user_id, r.rating, r.rating_ts, r.rated_at, r.ingested_at, m.title, m.genres
FROM bronze_ratings r LEFT JOIN bronze_movies m ON r.movie_id = m.movie_id
"""
CONFORM_TO_LAYER_SQL = _TYPED + "SELECT * FROM silver"
DAILY_COUNT_SQL = _TYPED + "SELECT rating_date, movie_id, title, ratings_count FROM gold"
DAILY_AVG_SQL = _TYPED + "SELECT rating_date, movie_id, title, avg_rating FROM gold"
DAILY_MIN_MAX_SQL = _TYPED + "SELECT rating_date, movie_id, title, min_rating, max_rating FROM gold"
CONDITIONAL_COUNT_SQL = _TYPED + """
SELECT count(*) AS rows, count(rating) AS non_null_ratings,
       count(CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN 1 END) AS valid_ratings
FROM bronze_ratings
"""
DISTINCT_COUNT_SQL = _TYPED + """
SELECT count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS distinct_movie_ids
FROM bronze_movies
"""
LATEST_INGEST_SQL = _TYPED + "SELECT max(ingested_at) AS latest_ingested_at FROM bronze_ratings"
AGE_HOURS_SQL = """
SELECT source_file, max(landed_at) AS last_landed_at,
       (epoch(TIMESTAMPTZ '2025-01-01 01:00:00+00') - CAST(floor(epoch(max(landed_at))) AS BIGINT)) / 3600.0
         AS age_hours
FROM rating_lines GROUP BY source_file
"""
SQL_VIEW_SQL = _TYPED + """
SELECT rating_date, title, avg_rating, ratings_count FROM gold
ORDER BY rating_date DESC NULLS LAST, ratings_count DESC NULLS LAST, movie_id ASC NULLS LAST,
         title ASC NULLS LAST
LIMIT 20
"""
PARQUET_SCAN_SQL = _TYPED + "SELECT * FROM gold"
PARQUET_OVERWRITE_SQL = PARQUET_SCAN_SQL
