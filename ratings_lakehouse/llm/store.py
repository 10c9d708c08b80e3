"""Tables that a job writes to shared storage and reads again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.workspace import new_job_dir


#: Lets Spark delete the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end within the block leave no shuffle files."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet under the session's shared folder, and read from there.

    What follows starts from the files: nothing before them runs twice, a lost
    executor costs no more than the tasks it had, and the shuffle files that
    led to them are deleted.
    """
    path = os.path.join(new_job_dir(spark, name), "table")
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def emptied(spark: SparkSession, *tables: DataFrame) -> None:
    """Give back the space of tables that stored() returned in this run and that nothing reads any more."""
    for table in tables:
        files = table.inputFiles()
        if files:
            spark.range(0).write.mode("overwrite").parquet(os.path.dirname(files[0]))


def with_positions(spark: SparkSession, df: DataFrame, order: list, name: str) -> DataFrame:
    """df with its 0-based rank in the given order as the long column position.

    Rows are dealt out by ranges of the order, numbered within their range, and
    raised by the sizes of the ranges before, so no task sees more than a
    range. Rows that tie share their range, so equal rows must be few.
    """
    ranges = df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = stored(spark, ranges, name)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("within", within).join(F.broadcast(bases), "range").withColumn("position", F.col("base") + F.col("within") - 1).drop("range", "within", "base")
