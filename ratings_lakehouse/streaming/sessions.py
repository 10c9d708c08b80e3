"""Rating sessions of users, kept current while ratings arrive.

Ratings of one user that are at most a gap apart belong together, whatever came
first. Every micro-batch adds its pieces of sessions, ratings already joined as
far as the batch allows, in a folder of its own, so it costs no more than what
it brings, and a repeated one replaces itself. Readers join pieces that lie
within a gap of each other: a late rating may extend a session or merge two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratings_lakehouse.config import DEFAULT_RUN_TS
from ratings_lakehouse.functions import mean_half_up, to_micro
from ratings_lakehouse.operators.typing import type_rating_lines
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.streaming.jobs import run_to_end, table_stream
from ratings_lakehouse.workspace import new_job_dir

PIECES_SCHEMA = "user_id long, first_ts long, last_ts long, ratings_count long, rating_micro_sum long, movies array<bigint>"
DEFAULT_GAP_MINUTES = 30


def _joined(pieces: DataFrame, *keys: str) -> DataFrame:
    """One piece for each group of pieces."""
    movies = F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies")
    return pieces.groupBy(*keys).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("ratings_count").alias("ratings_count"),
        F.sum("rating_micro_sum").alias("rating_micro_sum"), movies)


def session_pieces(lines: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Valid ratings with a user and a time, joined where they fall into the same span of one gap.

    These spans are fixed, so a very active user is cut down to one row for
    each of them before anything is put in order.
    """
    used = keep_valid(type_rating_lines(lines, DEFAULT_RUN_TS)).where("user_id is not null and rating_ts is not null")
    span = F.floor(F.col("rating_ts") / (gap_minutes * 60)).alias("span")
    grouped = used.groupBy("user_id", span).agg(
        F.min("rating_ts").alias("first_ts"), F.max("rating_ts").alias("last_ts"), F.count(F.lit(1)).alias("ratings_count"),
        F.sum(to_micro("rating")).alias("rating_micro_sum"), F.collect_set("movie_id").alias("movies"))
    return grouped.drop("span")


def sessions(pieces: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """user_id, session_start, session_end, ratings_count, movies (different ones) and avg_rating of every session."""
    order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_ts") - reached <= gap_minutes * 60, 0).otherwise(1)
    numbered = pieces.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return _joined(numbered, "user_id", "session").select(
        "user_id", F.timestamp_seconds("first_ts").alias("session_start"), F.timestamp_seconds("last_ts").alias("session_end"), "ratings_count",
        F.size("movies").cast("long").alias("movies"), mean_half_up("rating_micro_sum", "ratings_count", 4).alias("avg_rating"))


def _folder(root: str, batch: int) -> str:
    return os.path.join(root, "pieces", f"batch={batch}")


def start_sessions(spark: SparkSession, stream: DataFrame, root: str, gap_minutes: int = DEFAULT_GAP_MINUTES) -> StreamingQuery:
    """Add the pieces of every micro-batch of raw lines to those under ``root``."""

    def add(lines: DataFrame, batch: int) -> None:
        session_pieces(lines, gap_minutes).write.mode("overwrite").parquet(_folder(root, batch))

    spark.createDataFrame([], PIECES_SCHEMA).write.mode("overwrite").parquet(_folder(root, -1))  # readers find a table from the start on
    return (
        stream.writeStream.option("checkpointLocation", os.path.join(root, "_checkpoints", "sessions"))
        .foreachBatch(add).trigger(availableNow=True).start()
    )


def read_sessions(spark: SparkSession, root: str, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """All sessions as of the last finished micro-batch."""
    return sessions(spark.read.schema(PIECES_SCHEMA).parquet(os.path.join(root, "pieces")), gap_minutes)


def rating_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with gaps of up to half an hour, from the folder's lines read as a stream."""
    root = new_job_dir(spark, "rating_sessions")
    run_to_end(start_sessions(spark, table_stream(spark, folder), root))
    return read_sessions(spark, root)


# DuckDB statement of the final sessions, over a view named rating_lines.
RATING_SESSIONS_SQL = LAYERS_CTE_SQL + """,
used AS (SELECT *, rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) AS apart
         FROM bronze_ratings WHERE rating BETWEEN 0.5 AND 5.0 AND user_id IS NOT NULL AND rating_ts IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN apart <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY rating_ts) AS session FROM used)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS ratings_count, count(DISTINCT movie_id) AS movies,
       CAST((sum(CAST(floor(rating * 1000000 + 0.5) AS BIGINT)) * 2 + count(*) * 100) // (count(*) * 200) AS DOUBLE) / 10000 AS avg_rating
FROM numbered GROUP BY user_id, session
"""
