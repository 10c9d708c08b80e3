"""Quality reports on the raw inputs and the layers.

These reports find where quality is lost: which values fail typing, which
files and arrival days pull the metrics down, which keys collide, which lines
arrived twice, which ratings have no movie. Each is a grouped aggregate that
is combined map-side before its shuffle, so a hot key (the blockbuster movie,
a busy landing file) adds one partial row per task rather than a hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import (
    COMPLETENESS_MIN_PCT,
    FRESHNESS_MAX_HOURS,
    UNIQUENESS_MIN_PCT,
    VALIDITY_MIN_PCT,
    RunParameters,
)
from ratings_lakehouse.functions import (
    is_blank,
    percent_half_up,
    rating_from_text,
    utc_date_of_epoch,
    utc_date_of_timestamp,
)
from ratings_lakehouse.functions.parsing import integer_from_text
from ratings_lakehouse.operators import typing as typing_ops
from ratings_lakehouse.operators.validate import reject_reason, valid_rating
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, layers_from_folder
from ratings_lakehouse.plans.metrics import distinct_with_null
from ratings_lakehouse.sources import tables
from ratings_lakehouse.workspace import row_shares, session_settings


# ---------------------------------------------------------------- catalogue keys

def source_key_uniqueness(movie_lines: DataFrame) -> DataFrame:
    """Key uniqueness of the raw catalogue, before dedup, where it can fail."""
    per_key = movie_lines.groupBy(integer_from_text("movieId").alias("movie_id")).count()
    totals = per_key.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("lines"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("count") >= 2).alias("duplicated_keys"),
    )
    pct = percent_half_up("distinct_keys", "lines")
    return totals.select(
        "lines", "distinct_keys", "duplicated_keys",
        pct.alias("uniqueness_pct"),
        F.coalesce(pct >= UNIQUENESS_MIN_PCT, F.lit(False)).alias("passed"),
    )


def movie_key_conflicts(movie_lines: DataFrame) -> DataFrame:
    """Movie ids with two or more distinct (title, genres) pairs, and the pair bronze keeps."""
    variants = movie_lines.groupBy(
        integer_from_text("movieId").alias("movie_id"), "title", "genres"
    ).count()
    per_key = variants.groupBy("movie_id").agg(
        F.sum("count").cast("long").alias("line_count"),
        F.count(F.lit(1)).alias("variant_count"),
        F.min(F.struct("title", "genres")).alias("_kept"),
    )
    return per_key.where(F.col("variant_count") >= 2).select(
        "movie_id", "line_count", "variant_count",
        F.col("_kept.title").alias("kept_title"), F.col("_kept.genres").alias("kept_genres"),
    )


# ---------------------------------------------------------------- typing rejects

def rating_cast_rejects(rating_lines: DataFrame) -> DataFrame:
    return typing_ops.rating_cast_rejects(rating_lines)


def movie_cast_rejects(movie_lines: DataFrame) -> DataFrame:
    return typing_ops.movie_cast_rejects(movie_lines)


def rejected_ratings(bronze_ratings: DataFrame) -> DataFrame:
    """Bronze rows that silver drops, each with the rule it broke."""
    return bronze_ratings.where(~valid_rating("rating")).select(
        *bronze_ratings.columns, reject_reason("rating").alias("reject_reason")
    )


def rating_value_profile(rating_lines: DataFrame) -> DataFrame:
    """Every distinct raw rating text: its lines, its typed value and its status."""
    counted = rating_lines.groupBy("rating").agg(F.count(F.lit(1)).alias("lines"))
    typed = rating_from_text("rating")
    status = (
        F.when(F.col("rating").isNull() | is_blank("rating"), F.lit("missing"))
        .when(typed.isNull(), F.lit("unparseable"))
        .when(F.isnan(typed), F.lit("not_a_number"))
        .when(~valid_rating("typed_rating"), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )
    return counted.select("rating", "lines", typed.alias("typed_rating")).select(
        "rating", "lines", "typed_rating", status.alias("status")
    )


# ---------------------------------------------------------------- arrival quality

def _quality_figures(typed: DataFrame, key: Column, key_name: str) -> DataFrame:
    return typed.groupBy(key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("rating").isNull()).alias("null_ratings"),
        F.count_if(valid_rating("rating")).alias("valid_ratings"),
        F.count_if(F.col("_reject")).alias("cast_rejects"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _with_reject_flag(lines: DataFrame) -> DataFrame:
    from ratings_lakehouse.functions import integer_text_fails, rating_text_fails

    flag = (
        integer_text_fails("userId") | integer_text_fails("movieId")
        | rating_text_fails("rating") | integer_text_fails("timestamp")
    )
    return lines.select(
        *typing_ops.typed_rating_columns(), "source_file", "landed_at", flag.alias("_reject")
    )


def per_file_quality(rating_lines: DataFrame) -> DataFrame:
    """Completeness and validity of every landed file, to find the files that hurt the run."""
    figures = _quality_figures(_with_reject_flag(rating_lines), F.col("source_file"), "source_file")
    return figures.select(
        "source_file", "lines", "null_ratings", "valid_ratings", "cast_rejects",
        percent_half_up(F.col("lines") - F.col("null_ratings"), "lines").alias("completeness_pct"),
        percent_half_up("valid_ratings", "lines").alias("validity_pct"),
        "first_landed_at", "last_landed_at",
    )


def landed_daily_quality(rating_lines: DataFrame) -> DataFrame:
    """Completeness and validity per UTC arrival day, with the gate's thresholds."""
    typed = rating_lines.select(
        typing_ops.rating_from_text("rating").alias("rating"),
        utc_date_of_timestamp("landed_at").alias("landed_date"),
    )
    per_day = typed.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("rating").alias("_non_null"),
        F.count_if(valid_rating("rating")).alias("_valid"),
    )
    completeness = percent_half_up("_non_null", "lines")
    validity = percent_half_up("_valid", "lines")
    return per_day.select(
        "landed_date", "lines", completeness.alias("completeness_pct"),
        validity.alias("validity_pct"),
        F.coalesce(
            (completeness >= COMPLETENESS_MIN_PCT) & (validity >= VALIDITY_MIN_PCT), F.lit(False)
        ).alias("passed"),
    )


def landing_freshness(rating_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours since ratings last arrived; fails when over 24 hours or when nothing arrived."""
    as_of_col = F.lit(as_of).cast("timestamp")
    latest = rating_lines.agg(F.max("landed_at").alias("latest_landed_at"))
    hours = F.round(
        (F.unix_micros(as_of_col) - F.unix_micros("latest_landed_at")) / 3.6e9, 6
    )
    return latest.select(
        "latest_landed_at",
        hours.alias("freshness_hours"),
        F.coalesce(hours <= FRESHNESS_MAX_HOURS, F.lit(False)).alias("passed"),
    )


def late_arrival_report(rating_lines: DataFrame, lateness_hours: float = 48) -> DataFrame:
    """Per rating day: lines, lines landing after the day's end plus the allowance,
    lines landing before their own rating time, and the longest delay."""
    ts = typing_ops.integer_from_text("timestamp")
    lines = rating_lines.select(
        ts.alias("rating_ts"), F.unix_micros("landed_at").alias("_landed_us")
    ).where(F.col("rating_ts").isNotNull())
    day = utc_date_of_epoch("rating_ts")
    day_end_us = (F.floor(F.col("rating_ts") / 86400) + 1) * 86400 * 1_000_000
    allowance_us = int(round(lateness_hours * 3600 * 1_000_000))
    delay_us = F.col("_landed_us") - F.col("rating_ts") * 1_000_000
    per_day = lines.groupBy(day.alias("rating_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_landed_us") > day_end_us + allowance_us).alias("late_lines"),
        F.count_if(delay_us < 0).alias("early_lines"),
        F.max(delay_us).alias("_max_delay_us"),
    )
    return per_day.select(
        "rating_date", "lines", "late_lines", "early_lines",
        F.round(F.col("_max_delay_us") / 3.6e9, 6).alias("max_delay_hours"),
    )


# ---------------------------------------------------------------- raw column profile

# What a task reads from files and takes from a shuffle at most.
SMALL_SHARES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

def column_null_profile(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL, blank and distinct counts of every column of every given table.

    Each table is unpivoted to (column, value) pairs and counted per value, so
    all columns share one shuffle and each distinct value is counted once.
    Timestamps are compared by their instant, not by a rendering.

    The few rows of the profile are computed here and not when they are read:
    nearly every value of some columns is distinct, so scans and shuffles are
    cut into shares whose values fit into a task's memory.
    """
    spark = next(iter(tables_by_name.values())).sparkSession
    rows = sum(df.count() for df in tables_by_name.values())
    with session_settings(spark, SMALL_SHARES | {"spark.sql.shuffle.partitions": str(row_shares(spark, rows))}):
        profile = _null_profile(tables_by_name)
        return spark.createDataFrame(profile.collect(), profile.schema)


def _null_profile(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    profiles = []
    for table_name, df in tables_by_name.items():
        cells = []
        for field in df.schema.fields:
            is_text = field.dataType.simpleString() == "string"
            if is_text:
                value = F.col(field.name)
            elif field.dataType.simpleString() == "timestamp":
                value = F.unix_micros(F.col(field.name)).cast("string")
            else:
                value = F.col(field.name).cast("string")
            cells.append(F.struct(
                F.lit(field.name).alias("column_name"),
                value.alias("value"),
                F.lit(is_text).alias("is_text"),
            ))
        unpivoted = df.select(F.inline(F.array(*cells)))
        per_value = unpivoted.groupBy("column_name", "value", "is_text").count()
        profiles.append(
            per_value.groupBy("column_name").agg(
                F.sum("count").cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0))
                .cast("long").alias("null_values"),
                F.coalesce(
                    F.sum(F.when(F.col("is_text") & is_blank("value"), F.col("count"))), F.lit(0)
                ).cast("long").alias("blank_values"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table_name).alias("table_name"), "*")
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- duplicates, orphans

def duplicate_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Raw text tuples that arrived more than once, with copies, files and arrival span."""
    keys = ["userId", "movieId", "rating", "timestamp"]
    per_file = rating_lines.groupBy(*keys, "source_file").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    per_line = per_file.groupBy(*keys).agg(
        F.sum("copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return per_line.where(F.col("copies") >= 2)


def orphan_ratings(silver: DataFrame, bronze_movies: DataFrame) -> DataFrame:
    """Valid ratings whose movie is not in the catalogue, summarised per unknown id."""
    known = bronze_movies.select("movie_id").where(F.col("movie_id").isNotNull())
    orphans = silver.join(known, "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.count_distinct("user_id").alias("users"),
        F.min("rating_date").alias("first_rating_date"),
        F.max("rating_date").alias("last_rating_date"),
    )


def gold_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per day: does gold account for every silver rating exactly once?"""
    s = silver.groupBy("rating_date").agg(
        F.count(F.lit(1)).alias("silver_rows"), distinct_with_null("movie_id").alias("movies")
    )
    g = gold.groupBy(F.col("rating_date").alias("_gold_date")).agg(
        F.count(F.lit(1)).alias("gold_rows"), F.sum("ratings_count").alias("gold_ratings")
    )
    joined = s.join(g, s["rating_date"].eqNullSafe(g["_gold_date"]), "full")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast("long")
    movies = F.coalesce(F.col("movies"), F.lit(0)).cast("long")
    gold_rows = F.coalesce(F.col("gold_rows"), F.lit(0)).cast("long")
    gold_ratings = F.coalesce(F.col("gold_ratings"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("rating_date"), F.col("_gold_date")).alias("rating_date"),
        silver_rows.alias("silver_rows"),
        movies.alias("movies"),
        gold_rows.alias("gold_rows"),
        gold_ratings.alias("gold_ratings"),
        ((silver_rows == gold_ratings) & (movies == gold_rows)).alias("balanced"),
    )


# ---------------------------------------------------------------- jobs

def source_key_uniqueness_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_key_uniqueness(tables.movie_lines(spark, folder))


def movie_key_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_key_conflicts(tables.movie_lines(spark, folder))


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Replace the quarantine table at ``path`` with ``rejects`` and read it back."""
    from ratings_lakehouse.sources.parquet import overwrite_parquet, read_parquet

    overwrite_parquet(rejects, path)
    return read_parquet(spark_of(rejects), path, rejects.schema)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def rating_cast_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines, written to a quarantine table and read back from it."""
    import os

    from ratings_lakehouse.workspace import new_job_dir

    path = os.path.join(new_job_dir(spark, "quarantine"), "rating_cast_rejects")
    return write_quarantine(rating_cast_rejects(tables.rating_lines(spark, folder)), path)


def movie_cast_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_cast_rejects(tables.movie_lines(spark, folder))


def rejected_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and its quarantine written side by side; the quarantine read back."""
    import os

    from ratings_lakehouse.sources.parquet import overwrite_parquet
    from ratings_lakehouse.workspace import new_job_dir

    root = os.path.join(new_job_dir(spark, "rejected_ratings"), "silver")
    built = layers_from_folder(spark, folder)
    overwrite_parquet(built["silver"], os.path.join(root, "ratings_enriched"))
    return write_quarantine(rejected_ratings(built["bronze_ratings"]), os.path.join(root, "rejected_ratings"))


def rating_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_value_profile(tables.rating_lines(spark, folder))


def per_file_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return per_file_quality(tables.rating_lines(spark, folder))


def landed_daily_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return landed_daily_quality(tables.rating_lines(spark, folder))


def landing_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing_freshness(tables.rating_lines(spark, folder), RunParameters().as_of)


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_report(tables.rating_lines(spark, folder))


def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_profile({
        "rating_lines": tables.rating_lines(spark, folder),
        "movie_lines": tables.movie_lines(spark, folder),
    })


def duplicate_rating_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_rating_lines(tables.rating_lines(spark, folder))


def orphan_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = layers_from_folder(spark, folder)
    return orphan_ratings(layers["silver"], layers["bronze_movies"])


def gold_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    layers = layers_from_folder(spark, folder)
    return gold_reconciliation(layers["silver"], layers["gold"])


# ---------------------------------------------------------------- DuckDB statements
# What each report returns, over views named rating_lines and movie_lines.

_INT_TEXT = r"regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+')"
_DEC_TEXT = r"regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
_INT_FAILS = "(trim({c}, ' ') <> '' AND NOT " + _INT_TEXT + ")"
_RATING_FAILS = (
    "(trim({c}, ' ') <> '' AND NOT " + _DEC_TEXT + " AND lower(trim({c}, ' ')) <> 'nan')"
)
_TYPED_RATING = (
    "CASE WHEN " + _DEC_TEXT + " THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) "
    "WHEN lower(trim({c}, ' ')) = 'nan' THEN CAST('NaN' AS DOUBLE) END"
)
_TYPED_INT = "CASE WHEN " + _INT_TEXT + " THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"


def _pct_sql(part: str, whole: str) -> str:
    return (
        f"CASE WHEN ({whole}) > 0 THEN CAST((CAST({part} AS HUGEINT) * 200000000 + ({whole}))"
        f" // (2 * ({whole})) AS DOUBLE) / 1000000 END"
    )


SOURCE_KEY_UNIQUENESS_SQL = f"""
WITH k AS (SELECT {_TYPED_INT.format(c='movieId')} AS movie_id, count(*) AS n
           FROM movie_lines GROUP BY 1)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS lines, count(*) AS distinct_keys,
       count(CASE WHEN n >= 2 THEN 1 END) AS duplicated_keys,
       {_pct_sql('count(*)', 'sum(n)')} AS uniqueness_pct,
       coalesce({_pct_sql('count(*)', 'sum(n)')} >= 100, false) AS passed
FROM k
"""

MOVIE_KEY_CONFLICTS_SQL = f"""
WITH v AS (SELECT {_TYPED_INT.format(c='movieId')} AS movie_id, title, genres, count(*) AS n
           FROM movie_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS FIRST,
                                   genres NULLS FIRST) AS rn FROM v)
SELECT movie_id, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS variant_count,
       max(CASE WHEN rn = 1 THEN title END) AS kept_title,
       max(CASE WHEN rn = 1 THEN genres END) AS kept_genres
FROM r GROUP BY movie_id HAVING count(*) >= 2
"""

RATING_CAST_REJECTS_SQL = f"""
SELECT userId, movieId, rating, "timestamp", source_file, landed_at,
       list_filter([CASE WHEN {_INT_FAILS.format(c='userId')} THEN 'userId' END,
                    CASE WHEN {_INT_FAILS.format(c='movieId')} THEN 'movieId' END,
                    CASE WHEN {_RATING_FAILS.format(c='rating')} THEN 'rating' END,
                    CASE WHEN {_INT_FAILS.format(c='"timestamp"')} THEN 'timestamp' END],
                   lambda x: x IS NOT NULL) AS failed_columns
FROM rating_lines
WHERE coalesce({_INT_FAILS.format(c='userId')}, false) OR coalesce({_INT_FAILS.format(c='movieId')}, false)
   OR coalesce({_RATING_FAILS.format(c='rating')}, false) OR coalesce({_INT_FAILS.format(c='"timestamp"')}, false)
"""

MOVIE_CAST_REJECTS_SQL = f"""
SELECT movieId, title, genres FROM movie_lines
WHERE coalesce({_INT_FAILS.format(c='movieId')}, false)
"""

REJECTED_RATINGS_SQL = LAYERS_CTE_SQL + """
SELECT *, CASE WHEN rating IS NULL THEN 'missing' WHEN isnan(rating) THEN 'not_a_number'
               ELSE 'out_of_range' END AS reject_reason
FROM bronze_ratings WHERE NOT coalesce(rating BETWEEN 0.5 AND 5.0, false)
"""

RATING_VALUE_PROFILE_SQL = f"""
SELECT rating, count(*) AS lines, {_TYPED_RATING.format(c='rating')} AS typed_rating,
       CASE WHEN rating IS NULL OR trim(rating, ' ') = '' THEN 'missing'
            WHEN {_TYPED_RATING.format(c='rating')} IS NULL THEN 'unparseable'
            WHEN isnan({_TYPED_RATING.format(c='rating')}) THEN 'not_a_number'
            WHEN NOT ({_TYPED_RATING.format(c='rating')} BETWEEN 0.5 AND 5.0) THEN 'out_of_range'
            ELSE 'valid' END AS status
FROM rating_lines GROUP BY rating
"""

PER_FILE_QUALITY_SQL = f"""
WITH t AS (
  SELECT source_file, landed_at, {_TYPED_RATING.format(c='rating')} AS rating,
         coalesce({_INT_FAILS.format(c='userId')}, false) OR coalesce({_INT_FAILS.format(c='movieId')}, false)
         OR coalesce({_RATING_FAILS.format(c='rating')}, false)
         OR coalesce({_INT_FAILS.format(c='"timestamp"')}, false) AS reject
  FROM rating_lines),
f AS (
  SELECT source_file, count(*) AS lines, count(*) - count(rating) AS null_ratings,
         count(CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN 1 END) AS valid_ratings,
         count(CASE WHEN reject THEN 1 END) AS cast_rejects,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM t GROUP BY source_file)
SELECT source_file, lines, null_ratings, valid_ratings, cast_rejects,
       {_pct_sql('lines - null_ratings', 'lines')} AS completeness_pct,
       {_pct_sql('valid_ratings', 'lines')} AS validity_pct,
       first_landed_at, last_landed_at
FROM f
"""

LANDED_DAILY_QUALITY_SQL = f"""
WITH d AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, count(*) AS lines,
         count({_TYPED_RATING.format(c='rating')}) AS non_null,
         count(CASE WHEN {_TYPED_RATING.format(c='rating')} BETWEEN 0.5 AND 5.0 THEN 1 END) AS valid
  FROM rating_lines GROUP BY 1)
SELECT landed_date, lines, {_pct_sql('non_null', 'lines')} AS completeness_pct,
       {_pct_sql('valid', 'lines')} AS validity_pct,
       coalesce({_pct_sql('non_null', 'lines')} >= 99 AND {_pct_sql('valid', 'lines')} >= 99, false) AS passed
FROM d
"""

LANDING_FRESHNESS_SQL = """
SELECT max(landed_at) AS latest_landed_at,
       round((epoch_us(TIMESTAMPTZ '2025-01-01 01:00:00+00') - epoch_us(max(landed_at))) / 3600000000.0, 6)
         AS freshness_hours,
       coalesce(round((epoch_us(TIMESTAMPTZ '2025-01-01 01:00:00+00') - epoch_us(max(landed_at)))
                      / 3600000000.0, 6) <= 24, false) AS passed
FROM rating_lines
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT {_TYPED_INT.format(c='"timestamp"')} AS rating_ts, epoch_us(landed_at) AS landed_us
  FROM rating_lines)
SELECT CAST(DATE '1970-01-01' + CAST(floor(rating_ts / 86400) AS INTEGER) AS DATE) AS rating_date,
       count(*) AS lines,
       count(CASE WHEN landed_us > (CAST(floor(rating_ts / 86400) AS BIGINT) + 1) * 86400000000
                                   + 48 * 3600000000 THEN 1 END) AS late_lines,
       count(CASE WHEN landed_us < rating_ts * 1000000 THEN 1 END) AS early_lines,
       round(max(landed_us - rating_ts * 1000000) / 3600000000.0, 6) AS max_delay_hours
FROM t WHERE rating_ts IS NOT NULL GROUP BY 1
"""

DUPLICATE_RATING_LINES_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*) AS copies,
       count(DISTINCT source_file) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM rating_lines GROUP BY userId, movieId, rating, "timestamp" HAVING count(*) >= 2
"""

ORPHAN_RATINGS_SQL = LAYERS_CTE_SQL + """
SELECT movie_id, count(*) AS ratings_count, count(DISTINCT user_id) AS users,
       min(rating_date) AS first_rating_date, max(rating_date) AS last_rating_date
FROM silver s
WHERE movie_id IS NULL OR NOT EXISTS (SELECT 1 FROM bronze_movies b WHERE b.movie_id = s.movie_id)
GROUP BY movie_id
"""

GOLD_RECONCILIATION_SQL = LAYERS_CTE_SQL + """,
s AS (SELECT rating_date, count(*) AS silver_rows,
             count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS movies
      FROM silver GROUP BY rating_date),
g AS (SELECT rating_date, count(*) AS gold_rows, sum(ratings_count) AS gold_ratings
      FROM gold GROUP BY rating_date)
SELECT coalesce(s.rating_date, g.rating_date) AS rating_date,
       CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(movies, 0) AS BIGINT) AS movies,
       CAST(coalesce(gold_rows, 0) AS BIGINT) AS gold_rows,
       CAST(coalesce(gold_ratings, 0) AS BIGINT) AS gold_ratings,
       coalesce(silver_rows, 0) = coalesce(gold_ratings, 0) AND coalesce(movies, 0) = coalesce(gold_rows, 0)
         AS balanced
FROM s FULL OUTER JOIN g ON s.rating_date IS NOT DISTINCT FROM g.rating_date
"""

COLUMN_NULL_PROFILE_SQL = """
WITH cells AS (
  SELECT 'rating_lines' AS table_name, 'userId' AS column_name, userId AS value, true AS is_text FROM rating_lines
  UNION ALL SELECT 'rating_lines', 'movieId', movieId, true FROM rating_lines
  UNION ALL SELECT 'rating_lines', 'rating', rating, true FROM rating_lines
  UNION ALL SELECT 'rating_lines', 'timestamp', "timestamp", true FROM rating_lines
  UNION ALL SELECT 'rating_lines', 'source_file', source_file, true FROM rating_lines
  UNION ALL SELECT 'rating_lines', 'landed_at', CAST(epoch_us(landed_at) AS VARCHAR), false FROM rating_lines
  UNION ALL SELECT 'movie_lines', 'movieId', movieId, true FROM movie_lines
  UNION ALL SELECT 'movie_lines', 'title', title, true FROM movie_lines
  UNION ALL SELECT 'movie_lines', 'genres', genres, true FROM movie_lines)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(value) AS null_values,
       count(CASE WHEN is_text AND trim(value, ' ') = '' THEN 1 END) AS blank_values,
       count(DISTINCT value) AS distinct_values
FROM cells GROUP BY table_name, column_name
"""
