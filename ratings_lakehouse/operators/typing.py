"""Typing raw CSV lines into the bronze schemas, and listing lines that fail it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_lakehouse.functions import (
    epoch_to_timestamp,
    integer_from_text,
    integer_text_fails,
    rating_from_text,
    rating_text_fails,
)

BRONZE_RATING_COLUMNS = ["user_id", "movie_id", "rating", "rating_ts", "rated_at", "ingested_at"]
BRONZE_MOVIE_COLUMNS = ["movie_id", "title", "genres", "ingested_at"]
LINEAGE_COLUMNS = ["source_file", "landed_at"]


def load_time(run_ts: dt.datetime | Column) -> Column:
    """One literal load time for every row of a run (never the wall clock per action)."""
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")


def typed_rating_columns() -> list[Column]:
    """user_id, movie_id, rating and rating_ts typed from the raw text columns."""
    return [
        integer_from_text("userId").alias("user_id"),
        integer_from_text("movieId").alias("movie_id"),
        rating_from_text("rating").alias("rating"),
        integer_from_text("timestamp").alias("rating_ts"),
    ]


def type_rating_lines(
    lines: DataFrame,
    run_ts: dt.datetime | Column,
    keep_lineage: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Bronze ratings: every raw line typed and stamped, none dropped or deduplicated.

    With ``keep_lineage`` the landed file and arrival time ride along after
    the bronze columns; ``carry`` names further columns kept in front.
    """
    extra = [F.col(c) for c in LINEAGE_COLUMNS] if keep_lineage else []
    front = [F.col(c) for c in (carry or [])]
    typed = lines.select(*front, *typed_rating_columns(), *extra)
    return typed.select(
        *front,
        "user_id",
        "movie_id",
        "rating",
        "rating_ts",
        epoch_to_timestamp("rating_ts").alias("rated_at"),
        load_time(run_ts).alias("ingested_at"),
        *extra,
    )


def typed_movie_columns() -> list[Column]:
    return [
        integer_from_text("movieId").alias("movie_id"),
        F.col("title"),
        F.col("genres"),
    ]


def rating_cast_rejects(lines: DataFrame) -> DataFrame:
    """Raw rating lines with a present value that does not type, naming the failing columns."""
    checks = [
        ("userId", integer_text_fails("userId")),
        ("movieId", integer_text_fails("movieId")),
        ("rating", rating_text_fails("rating")),
        ("timestamp", integer_text_fails("timestamp")),
    ]
    failed = F.filter(
        F.array(*[F.when(fails, F.lit(name)) for name, fails in checks]),
        lambda x: x.isNotNull(),
    )
    any_fail = checks[0][1]
    for _, fails in checks[1:]:
        any_fail = any_fail | fails
    return lines.where(any_fail).select(
        "userId", "movieId", "rating", "timestamp", "source_file", "landed_at",
        failed.alias("failed_columns"),
    )


def movie_cast_rejects(lines: DataFrame) -> DataFrame:
    """Catalogue lines whose movie id is present but not an integer."""
    return lines.where(integer_text_fails("movieId")).select("movieId", "title", "genres")
