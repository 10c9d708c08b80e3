"""Incremental loads: newly landed lines are appended or merged, each exactly once.

Each run takes the lines landed after the previous run's cutoff and at or
before its own. A small load log (a Parquet table) records every completed
run's cutoff, so repeating a run appends or merges nothing.

Stored tables are Parquet, so rows cannot be updated in place; a merge
rewrites only the partitions that the batch touches, with dynamic partition
overwrite. The merged partitions are first written to a staging folder (the
plan reading the stored table never writes to it), then copied over the
stored partitions. A run stopped at any point is safe to repeat: before the
copy starts the stored table is unchanged, and once the staged partitions are
marked complete the copy is simply done again from them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.config import DEFAULT_RUN_TS, RunParameters
from ratings_lakehouse.functions import month_start
from ratings_lakehouse.operators.aggregate import (
    GOLD_COLUMNS,
    GOLD_KEYS,
    daily_state,
    finalize_state,
    merge_states,
)
from ratings_lakehouse.operators.typing import type_rating_lines
from ratings_lakehouse.operators.validate import valid_rating
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import overwrite_parquet
from ratings_lakehouse.sources.presence import path_present

LOG_SCHEMA = "run_no int, cutoff timestamp, run_ts timestamp"
BRONZE_LINEAGE_COLUMNS = [
    "user_id", "movie_id", "rating", "rating_ts", "rated_at", "ingested_at", "source_file", "landed_at",
]
CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rating_ts", "landed_at", "lines"]

# Default cutoffs of the scheduled loads: three yearly runs, then one that takes the rest.
DEFAULT_CUTOFFS = [
    dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc),
]


# ---------------------------------------------------------------- load log

def _log_path(root: str) -> str:
    return os.path.join(root, "_loads")


def last_cutoff(spark: SparkSession, root: str) -> dt.datetime | None:
    """The cutoff of the latest completed run, or None before the first."""
    if not path_present(spark, _log_path(root)):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root)).agg(F.max("cutoff")).first()[0]


def _record(spark: SparkSession, root: str, run_no: int, cutoff: dt.datetime, run_ts: dt.datetime) -> None:
    row = spark.createDataFrame([(run_no, cutoff, run_ts)], LOG_SCHEMA)
    row.write.mode("append").parquet(_log_path(root))


def landed_between(lines: DataFrame, after: dt.datetime | None, upto: dt.datetime) -> DataFrame:
    """Lines with after < landed_at <= upto (no lower bound before the first run)."""
    cond = F.col("landed_at") <= F.lit(upto).cast("timestamp")
    if after is not None:
        cond = cond & (F.col("landed_at") > F.lit(after).cast("timestamp"))
    return lines.where(cond)


def _as_utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- bronze append

def append_bronze_run(
    spark: SparkSession, lines: DataFrame, root: str, run_no: int, cutoff: dt.datetime,
    run_ts: dt.datetime,
) -> bool:
    """Append the lines of one run to bronze; False when the range was already loaded.

    The run's rows go to their own partition (load=run_no) written with
    dynamic overwrite, so a run repeated after a stop replaces its own rows
    instead of adding them twice.
    """
    cutoff = _as_utc(cutoff)
    previous = last_cutoff(spark, root)
    if previous is not None and cutoff <= _as_utc(previous):
        return False
    batch = type_rating_lines(landed_between(lines, previous, cutoff), run_ts, keep_lineage=True)
    (
        batch.withColumn("load", F.lit(run_no))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("load").parquet(os.path.join(root, "bronze"))
    )
    _record(spark, root, run_no, cutoff, run_ts)
    return True


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()), T.StructField("rating_ts", T.LongType()),
        T.StructField("rated_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType()),
        T.StructField("load", T.IntegerType()),
    ])
    return spark.read.schema(schema).parquet(os.path.join(root, "bronze")).select(*BRONZE_LINEAGE_COLUMNS)


def run_ts_of(run_no: int) -> dt.datetime:
    """Load time of the n-th scheduled run: one hour apart from the default."""
    return DEFAULT_RUN_TS + dt.timedelta(hours=run_no - 1)


def bronze_incremental_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four scheduled runs, the second one repeated, then the bronze table."""
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "bronze_incremental")
    lines = tables.rating_lines(spark, folder)
    for run_no, cutoff in enumerate(DEFAULT_CUTOFFS, start=1):
        append_bronze_run(spark, lines, root, run_no, cutoff, run_ts_of(run_no))
        if run_no == 2:
            append_bronze_run(spark, lines, root, run_no, cutoff, run_ts_of(run_no))
    return read_bronze(spark, root)


# ---------------------------------------------------------------- partition upsert

def in_partitions(df: DataFrame, partition_col: str, touched: DataFrame) -> DataFrame:
    """Rows of the partitions that ``touched`` has, its partition values listed as literals.

    A table has few partitions (months or buckets), and literals let Spark skip
    the folders of all others when it plans the scan.
    """
    values = [row[0] for row in touched.select(partition_col).distinct().collect()]
    return df.where(F.col(partition_col).isin([v for v in values if v is not None]) | (F.col(partition_col).isNull() & F.lit(None in values)))


def replace_partitions(
    spark: SparkSession, root: str, table: str, rows: DataFrame, partition_col: str, name: str
) -> None:
    """Overwrite those partitions of the stored table that ``rows`` has, which may be computed from it.

    The rows are staged under ``name`` first; once they are complete, a repeated
    call copies them again and computes nothing, unless nothing was copied yet.
    A large partition is written by several tasks. Staged rows are emptied after
    the copy.
    """
    staged_path = os.path.join(root, "_merge", f"{table}-{name}")
    marker = staged_path + ".complete"
    if not path_present(spark, marker) or not path_present(spark, os.path.join(root, table)):
        overwrite_parquet(rows, staged_path)
        overwrite_parquet(spark.createDataFrame([(name,)], "name string"), marker)
    staged = spark.read.schema(rows.schema).parquet(staged_path).select(*rows.columns)
    (
        staged.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(os.path.join(root, table))
    )
    overwrite_parquet(spark.createDataFrame([], rows.schema), staged_path)


def upsert_partitions(
    spark: SparkSession,
    root: str,
    table: str,
    batch: DataFrame,
    partition_col: str,
    merge: Callable[[DataFrame], DataFrame],
    run_no: int,
) -> None:
    """Merge ``batch`` into the stored ``table`` under ``root``, reading and rewriting touched partitions only.

    ``merge`` turns the union of stored and new rows of the touched partitions
    into their merged rows; ``batch`` must already have the stored schema and
    be merged in itself, so the first one is stored as it is.
    """
    stored_path = os.path.join(root, table)
    if not path_present(spark, stored_path):
        replace_partitions(spark, root, table, batch, partition_col, str(run_no))
        return
    batch = batch.persist()  # read once for its partitions and once for its rows
    stored = spark.read.schema(batch.schema).parquet(stored_path).select(*batch.columns)
    rows = in_partitions(stored, partition_col, batch).unionByName(batch)
    replace_partitions(spark, root, table, merge(rows), partition_col, str(run_no))
    batch.unpersist()


# ---------------------------------------------------------------- gold merge

GOLD_STATE_SCHEMA = T.StructType([
    T.StructField("rating_date", T.DateType()), T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("ratings_count", T.LongType()),
    T.StructField("rating_micro_sum", T.LongType()), T.StructField("min_rating", T.DoubleType()),
    T.StructField("max_rating", T.DoubleType()), T.StructField("month", T.DateType()),
])


def merge_gold_run(
    spark: SparkSession, lines: DataFrame, movie_lines: DataFrame, root: str, run_no: int,
    cutoff: dt.datetime, params: RunParameters,
) -> bool:
    """Merge one run's lines into the stored gold state; False when already merged.

    The state keeps count, micro-unit sum, min and max per group, so merged
    groups publish the exact mean of all their ratings, never a mean of means.
    It is partitioned by month: a run rewrites only the months it touches.
    """
    cutoff = _as_utc(cutoff)
    previous = last_cutoff(spark, root)
    if previous is not None and cutoff <= _as_utc(previous):
        return False
    layers = layer_ops.build_layers(landed_between(lines, previous, cutoff), movie_lines, params.run_ts)
    state = daily_state(layers["silver"]).withColumn("month", month_start("rating_date"))
    batch = state.select(*[F.col(f.name).cast(f.dataType) for f in GOLD_STATE_SCHEMA])
    upsert_partitions(spark, root, "gold_state", batch, "month",
                      lambda rows: merge_states(rows, [*GOLD_KEYS, "month"])
                      .select(*GOLD_STATE_SCHEMA.fieldNames()), run_no)
    _record(spark, root, run_no, cutoff, params.run_ts)
    return True


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    state = spark.read.schema(GOLD_STATE_SCHEMA).parquet(os.path.join(root, "gold_state"))
    return finalize_state(state.select(*GOLD_STATE_SCHEMA.fieldNames()), GOLD_KEYS).select(*GOLD_COLUMNS)


def gold_incremental_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold kept current by four merges (the third repeated), equal to a full rebuild."""
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "gold_incremental")
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    params = RunParameters()
    for run_no, cutoff in enumerate(DEFAULT_CUTOFFS, start=1):
        merge_gold_run(spark, lines, movies, root, run_no, cutoff, params)
        if run_no == 3:
            merge_gold_run(spark, lines, movies, root, run_no, cutoff, params)
    return read_gold(spark, root)


# ---------------------------------------------------------------- current ratings

CURRENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rating_ts", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("lines", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])
CURRENT_BUCKETS = 64


def _recency() -> Column:
    """Order of preference: latest rating_ts (NULL oldest), then latest landed_at, then higher rating."""
    return F.struct(
        F.col("rating_ts").isNotNull().alias("has_ts"), "rating_ts", "landed_at", "rating"
    )


def current_of(rows: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the preferred rating, and the number of lines."""
    best = rows.groupBy("user_id", "movie_id").agg(
        F.max(_recency()).alias("w"), F.sum("lines").cast("long").alias("lines"),
        F.first("bucket").alias("bucket"),
    )
    return best.select(
        "user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rating_ts").alias("rating_ts"),
        F.col("w.landed_at").alias("landed_at"), "lines", "bucket",
    )


def valid_pairs(lines: DataFrame) -> DataFrame:
    """Typed lines with a user, a movie and a rating in range, one line each."""
    typed = type_rating_lines(lines, DEFAULT_RUN_TS, keep_lineage=True)
    return typed.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & valid_rating("rating")
    ).select(
        "user_id", "movie_id", "rating", "rating_ts", "landed_at",
        F.lit(1).cast("long").alias("lines"),
        F.pmod(F.xxhash64("user_id"), F.lit(CURRENT_BUCKETS)).cast("int").alias("bucket"),
    )


def current_user_ratings(lines: DataFrame) -> DataFrame:
    """Each user's current rating of each movie over all the given lines."""
    return current_of(valid_pairs(lines)).select(*CURRENT_COLUMNS)


def merge_current_run(
    spark: SparkSession, lines: DataFrame, root: str, run_no: int, cutoff: dt.datetime,
    params: RunParameters,
) -> bool:
    """Upsert one run's lines into the stored current ratings; False when already merged."""
    cutoff = _as_utc(cutoff)
    previous = last_cutoff(spark, root)
    if previous is not None and cutoff <= _as_utc(previous):
        return False
    batch = current_of(valid_pairs(landed_between(lines, previous, cutoff)))
    upsert_partitions(spark, root, "current", batch, "bucket", current_of, run_no)
    _record(spark, root, run_no, cutoff, params.run_ts)
    return True


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CURRENT_SCHEMA).parquet(os.path.join(root, "current")).select(*CURRENT_COLUMNS)


def current_user_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings built by four upserts, which equals one load of all lines."""
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "current_user_ratings")
    lines = tables.rating_lines(spark, folder)
    params = RunParameters()
    for run_no, cutoff in enumerate(DEFAULT_CUTOFFS, start=1):
        merge_current_run(spark, lines, root, run_no, cutoff, params)
    return read_current(spark, root)


# ---------------------------------------------------------------- DuckDB statements
# What the scheduled loads above end with, over views named rating_lines and movie_lines.

BRONZE_INCREMENTAL_APPEND_SQL = LAYERS_CTE_SQL.replace(
    "TIMESTAMP '2025-01-01 00:00:00' AS ingested_at\n  FROM (\n    SELECT\n",
    "CASE WHEN landed_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 00:00:00'\n"
    "            WHEN landed_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 01:00:00'\n"
    "            WHEN landed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN TIMESTAMP '2025-01-01 02:00:00'\n"
    "            ELSE TIMESTAMP '2025-01-01 03:00:00' END AS ingested_at, source_file, landed_at\n"
    "  FROM (\n    SELECT source_file, landed_at,\n",
    1,
) + "SELECT * FROM bronze_ratings WHERE landed_at <= TIMESTAMPTZ '2100-01-01 00:00:00+00'"

GOLD_INCREMENTAL_MERGE_SQL = LAYERS_CTE_SQL + "SELECT * FROM gold"

CURRENT_USER_RATINGS_SQL = LAYERS_CTE_SQL.replace(
    "TIMESTAMP '2025-01-01 00:00:00' AS ingested_at\n  FROM (\n    SELECT\n",
    "TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, landed_at\n  FROM (\n    SELECT landed_at,\n",
    1,
) + """,
v AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rating_ts DESC NULLS LAST, landed_at DESC, rating DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, movie_id) AS lines
      FROM bronze_ratings
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0)
SELECT user_id, movie_id, rating, rating_ts, landed_at, lines FROM v WHERE rn = 1
"""
