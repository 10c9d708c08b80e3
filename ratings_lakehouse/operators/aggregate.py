"""Daily per-movie aggregation kept in a mergeable form.

The daily state of a group is (ratings_count, rating_micro_sum, min_rating,
max_rating). Every part of it merges by addition or min/max, so states built
from different batches of lines combine into exactly the state of all lines;
the published average is computed from the merged sum and count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_lakehouse.functions import mean_half_up, to_micro

GOLD_KEYS = ["rating_date", "movie_id", "title"]
GOLD_COLUMNS = [
    "rating_date", "movie_id", "title", "ratings_count", "avg_rating", "min_rating", "max_rating",
]
STATE_COLUMNS = ["ratings_count", "rating_micro_sum", "min_rating", "max_rating"]


def daily_state(silver: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Count, micro-unit sum, min and max of ``rating`` per group; NULL keys form groups."""
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.sum(to_micro("rating")).alias("rating_micro_sum"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def merge_states(states: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Combine several state rows of the same group into one."""
    return states.groupBy(*keys).agg(
        F.sum("ratings_count").alias("ratings_count"),
        F.sum("rating_micro_sum").alias("rating_micro_sum"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )


def finalize_state(state: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Published metrics from the state: the average is the exact mean, rounded half-up."""
    return state.select(
        *keys,
        F.col("ratings_count").cast("long").alias("ratings_count"),
        mean_half_up("rating_micro_sum", "ratings_count", 4).alias("avg_rating"),
        "min_rating",
        "max_rating",
    )


def rating_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, exact rounded mean, min and max of ``rating`` per ``keys``."""
    return finalize_state(daily_state(df, keys), keys)
