"""Loading the raw input tables of the product from a Parquet folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATING_LINES = "rating_lines"
MOVIE_LINES = "movie_lines"
ARCHIVE_FILES = "archive_files"
TRIGGER_EVENTS = "trigger_events"

RAW_RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
RAW_MOVIE_COLUMNS = ["movieId", "title", "genres"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rating lines: the four CSV texts plus source_file and landed_at."""
    return read_table(spark, folder, RATING_LINES)


def movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines: movieId, title, genres as exported text."""
    return read_table(spark, folder, MOVIE_LINES)


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP drops as rows of (path, modificationTime, length, content)."""
    return read_table(spark, folder, ARCHIVE_FILES)


def trigger_events(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded refresh triggers."""
    return read_table(spark, folder, TRIGGER_EVENTS)
