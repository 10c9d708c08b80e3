"""Parquet tables: replacing, partitioned publishing and reading back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace whatever ``path`` held with ``df`` (never append).

    ``df`` must not read ``path`` itself: an overwrite removes the old files
    before the plan that reads them has run.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table, with an explicit schema when given (partition types included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def publish_by_day(gold: DataFrame, path: str) -> None:
    """Write gold with one folder per rating_date (NULL days in their own folder).

    Overwriting replaces every partition, days that no longer have rows included.
    Rows are first gathered by day, so each day is written as one file rather
    than one file per task per day.
    """
    overwrite_parquet(gold.repartition("rating_date"), path, partition_by=["rating_date"])


def read_days(
    spark: SparkSession, path: str, schema: T.StructType, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Rows of a day-partitioned table with first_day <= rating_date <= last_day.

    The filter is on the partition column, so only those days' folders are listed and read.
    """
    df = read_parquet(spark, path, schema)
    return df.where(F.col("rating_date").between(F.lit(first_day), F.lit(last_day)))
