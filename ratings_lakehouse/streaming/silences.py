"""Alerts for landing feeds that fall silent, kept current while lines arrive.

Every micro-batch adds, in a folder of its own, when each feed delivered: one
row for each feed and fixed span as long as the shortest silence, so no silence
can lie within a row, and a repeated batch replaces itself. Silences are the
gaps between these rows. They can be read at any time, also while a feed is
still silent, and always come out the same, however often the stream restarts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratings_lakehouse.streaming.jobs import run_to_end, table_stream
from ratings_lakehouse.workspace import new_job_dir

ARRIVALS_SCHEMA = "feed string, first_at timestamp, last_at timestamp"
DEFAULT_SILENCE_HOURS = 24


def arrivals(lines: DataFrame, silence_hours: int = DEFAULT_SILENCE_HOURS) -> DataFrame:
    """First and last arrival of each feed in every span of silence_hours; lines without a time don't count.

    A feed is named by the last digits in the names of its files, or by empty text.
    """
    feed = F.coalesce(F.regexp_extract("source_file", r"([0-9]+)[^0-9]*\z", 1), F.lit("")).alias("feed")
    span = F.floor(F.unix_micros(F.col("landed_at").cast("timestamp")) / (silence_hours * 3_600_000_000)).alias("span")
    grouped = lines.where(F.col("landed_at").isNotNull()).groupBy(feed, span)
    return grouped.agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")).drop("span")


def silences(delivered: DataFrame, silence_hours: int = DEFAULT_SILENCE_HOURS, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per silence: feed, silent_since, alerted_at and resumed_at, which is NULL while it lasts.

    as_of is the time of the check, by default that of the last arrival of any
    feed; what arrived later is left out. A feed's window holds a row for each
    of its spans and batches, not for each line.
    """
    now = F.lit(as_of) if as_of else delivered.agg(F.max("last_at")).scalar()
    in_order = Window.partitionBy("feed").orderBy("first_at", "last_at")
    seen = delivered.withColumn("now", now).where(F.col("first_at") <= F.col("now"))
    # Rows of several batches may overlap; only the latest arrival so far can begin a silence.
    since = F.max(F.least("last_at", "now")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    gaps = seen.select("feed", "now", since.alias("silent_since"), F.lead("first_at").over(in_order).alias("resumed_at"))
    alerted = F.timestamp_micros(F.unix_micros("silent_since") + silence_hours * 3_600_000_000)
    return gaps.withColumn("alerted_at", alerted).where(F.coalesce("resumed_at", "now") > F.col("alerted_at")).select(
        "feed", "silent_since", "alerted_at", "resumed_at")


def start_arrivals(spark: SparkSession, stream: DataFrame, root: str, silence_hours: int = DEFAULT_SILENCE_HOURS) -> StreamingQuery:
    """Add the arrivals of every micro-batch of raw lines to those under ``root``."""

    def add(lines: DataFrame, batch: int) -> None:
        arrivals(lines, silence_hours).write.mode("overwrite").parquet(os.path.join(root, "arrivals", f"batch={batch}"))

    spark.createDataFrame([], ARRIVALS_SCHEMA).write.mode("overwrite").parquet(os.path.join(root, "arrivals", "batch=-1"))
    return (
        stream.writeStream.option("checkpointLocation", os.path.join(root, "_checkpoints", "arrivals"))
        .foreachBatch(add).trigger(availableNow=True).start()
    )


def read_silences(
    spark: SparkSession, root: str, silence_hours: int = DEFAULT_SILENCE_HOURS, as_of: dt.datetime | None = None
) -> DataFrame:
    """All silences as of the last finished micro-batch; silence_hours must be that of start_arrivals."""
    return silences(spark.read.schema(ARRIVALS_SCHEMA).parquet(os.path.join(root, "arrivals")), silence_hours, as_of)


def landing_silence_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of over a day, from the folder's lines read as a stream."""
    root = new_job_dir(spark, "landing_silences")
    run_to_end(start_arrivals(spark, table_stream(spark, folder), root))
    return read_silences(spark, root)


# DuckDB statement of the final silences, over a view named rating_lines.
LANDING_SILENCE_ALERTS_SQL = """
WITH lines AS (
  SELECT coalesce(regexp_extract(source_file, '([0-9]+)[^0-9]*$', 1), '') AS feed, landed_at FROM rating_lines WHERE landed_at IS NOT NULL
),
followed AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY feed ORDER BY landed_at) AS resumed_at, (SELECT max(landed_at) FROM lines) AS as_of FROM lines
)
SELECT feed, landed_at AS silent_since, landed_at + INTERVAL 24 HOUR AS alerted_at, resumed_at
FROM followed WHERE coalesce(resumed_at, as_of) > landed_at + INTERVAL 24 HOUR
"""
