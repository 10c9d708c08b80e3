"""Structured Streaming jobs over landed rating files.

The landing folder is read with ``readStream`` (``maxFilesPerTrigger`` bounds a
micro-batch). Every query keeps a checkpoint, so a restarted query resumes
after the last committed micro-batch:

* bronze ingest appends typed lines through the Parquet file sink, whose
  commit log makes each line land exactly once;
* dedup, daily gold and hourly counts are streaming aggregations whose state
  lives in the checkpoint; in update mode each micro-batch returns the new
  values of the groups it changed, and ``foreachBatch`` replaces just those
  groups in the stored table;
* watermarked gold closes a day 48 hours after it ends: lines arriving later
  go to a late-rating table, the rest are merged into the day's state, and the
  day's rows are written once, when it closes.

Sink writes are idempotent per micro-batch id, so a micro-batch replayed after
a failure changes nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratings_lakehouse.functions import mean_half_up, month_start, to_micro, utc_date_of_epoch
from ratings_lakehouse.operators.aggregate import GOLD_COLUMNS, GOLD_KEYS, finalize_state, merge_states
from ratings_lakehouse.operators.typing import type_rating_lines
from ratings_lakehouse.operators.validate import valid_rating
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.incremental import upsert_partitions
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.presence import path_present
from ratings_lakehouse.workspace import cluster_parallelism, session_settings

RAW_KEYS = ["userId", "movieId", "rating", "timestamp"]


def landed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Rating lines as a stream from the Parquet files of ``folder`` matching ``pattern``."""
    schema = spark.read.parquet(os.path.join(folder, pattern)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The folder's rating_lines table, a file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(tables.table_path(folder, tables.RATING_LINES)).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark takes a plain path of a stream for a folder; a pattern, here of one name, may match a file too.
    return reader.parquet(os.path.join(folder, f"{tables.RATING_LINES}.{{parquet}}"))


#: Rows of a stream's table for each state partition, so that no task's share grows with the table.
STATE_ROWS = 1_000_000
#: State is kept in RocksDB, on local disk, so its size isn't bounded by the executors' heaps. Scans are cut
#: small, as a task adds up all groups of its share in memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions and its state on disk, the caller's settings restored after.

    A streaming query takes its state partition count from
    ``spark.sql.shuffle.partitions`` when it first starts, keeps it and the
    kind of state store in its checkpoint, and runs on a copy of the session
    made at start, so the settings are changed only around ``start()``.
    """
    return session_settings(spark, STATE_SETTINGS | ({} if n is None else {"spark.sql.shuffle.partitions": str(n)}))


def default_state_partitions(spark: SparkSession, rows: int = 0) -> int:
    """One state partition per task slot of the cluster, more if many rows are to come."""
    return max(cluster_parallelism(spark), -(-rows // STATE_ROWS))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_groups(
    spark: SparkSession, root: str, table: str, keys: Sequence[str], partition: Callable[[], Column]
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that replaces the stored rows of the groups in each batch."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = F.max(F.struct("_batch", *[c for c in rows.columns if c not in (*keys, "_batch")]))
        picked = rows.groupBy(*keys).agg(newest.alias("_w"))
        return picked.select(*keys, "_w.*").select(*rows.columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("slice", partition()).withColumn("_batch", F.lit(batch_id).cast("long"))
        upsert_partitions(spark, root, table, rows, "slice", merge, batch_id)

    return write


def read_replaced(spark: SparkSession, root: str, table: str, schema: str | Sequence[str]) -> DataFrame:
    """The stored rows of a stream's table; none if it has not written any yet, which takes a schema with types."""
    path = os.path.join(root, table)
    if not path_present(spark, path):
        return spark.createDataFrame([], schema)
    columns = StructType.fromDDL(schema).names if isinstance(schema, str) else schema
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- bronze ingest

def start_bronze_ingest(stream: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Type landed lines as they arrive and append them to bronze with their lineage.

    ``ingested_at`` is the processing time of the line's micro-batch.
    """
    typed = type_rating_lines(stream, F.current_timestamp(), keep_lineage=True)
    writer = (
        typed.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "bronze"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(os.path.join(root, "bronze"))


def read_streamed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze table as committed by the file sink (its log hides partial files)."""
    return spark.read.parquet(os.path.join(root, "bronze"))


def streaming_bronze_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "streaming_bronze")
    run_to_end(start_bronze_ingest(table_stream(spark, folder), root))
    return read_streamed_bronze(spark, root)


# ---------------------------------------------------------------- dedup

def start_dedup(
    spark: SparkSession, stream: DataFrame, root: str, partitions: int | None = None
) -> StreamingQuery:
    """Keep the first arrival of every distinct raw line (earliest landed_at, then file).

    The earliest copy per line is a streaming min aggregate; its state in the
    checkpoint remembers every line seen across restarts.
    """
    first = stream.groupBy(*RAW_KEYS).agg(F.min(F.struct("landed_at", "source_file")).alias("f"))
    out = first.select(*RAW_KEYS, "f.source_file", "f.landed_at")

    def bucket() -> Column:
        return F.pmod(F.xxhash64(*RAW_KEYS), F.lit(16)).cast("int")

    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "dedup"))
        .foreachBatch(_replace_groups(spark, root, "lines", RAW_KEYS, bucket))
        .trigger(availableNow=True)
    )
    with state_partitions(spark, partitions):
        return writer.start()


def streaming_dedup_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "streaming_dedup")
    run_to_end(start_dedup(spark, table_stream(spark, folder), root, default_state_partitions(spark, tables.rating_lines(spark, folder).count())))
    return read_replaced(spark, root, "lines", "userId string, movieId string, rating string, timestamp string, source_file string, landed_at timestamp")


# ---------------------------------------------------------------- daily gold

def silver_stream(stream: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid streamed ratings joined with the static catalogue (deduplicated as bronze)."""
    bronze = type_rating_lines(stream, F.current_timestamp(), keep_lineage=True)
    catalogue = layer_ops.bronze_movies(movies, F.current_timestamp()).select("movie_id", "title", "genres")
    valid = bronze.where(F.col("rating").between(F.lit(0.5), F.lit(5.0)))
    joined = valid.join(catalogue, "movie_id", "left")
    return joined.withColumn("rating_date", utc_date_of_epoch("rating_ts"))


def _gold_state_stream(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.sum(to_micro("rating")).alias("rating_micro_sum"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def start_gold_daily(
    spark: SparkSession, stream: DataFrame, movies: DataFrame, root: str, partitions: int | None = None
) -> StreamingQuery:
    """Daily movie metrics maintained from the stream; every line counts, however late."""
    state = _gold_state_stream(silver_stream(stream, movies))
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "gold"))
        .foreachBatch(_replace_groups(spark, root, "gold_state", GOLD_KEYS,
                                      lambda: month_start("rating_date")))
        .trigger(availableNow=True)
    )
    with state_partitions(spark, partitions):
        return writer.start()


def read_gold_state(spark: SparkSession, root: str, table: str = "gold_state") -> DataFrame:
    state = read_replaced(spark, root, table, "rating_date date, movie_id long, title string, ratings_count long, "
                          "rating_micro_sum long, min_rating double, max_rating double")
    return finalize_state(state, GOLD_KEYS).select(*GOLD_COLUMNS)


def streaming_gold_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "streaming_gold")
    run_to_end(start_gold_daily(spark, table_stream(spark, folder), tables.movie_lines(spark, folder), root,
                                default_state_partitions(spark, tables.rating_lines(spark, folder).count())))
    return read_gold_state(spark, root)


# ---------------------------------------------------------------- watermarked gold

def day_close_micros(lateness_hours: float) -> Column:
    """End of the rating's UTC day plus the allowance, in epoch microseconds."""
    return (F.floor(F.col("rating_ts") / 86400) + 1) * 86400 * 1_000_000 + int(lateness_hours * 3.6e9)


CLOSED_GOLD = (
    "rating_date date, movie_id bigint, title string, ratings_count bigint, avg_rating double, "
    "min_rating double, max_rating double, batch bigint"
)
END_OF_INPUT = -1  # the batch number of days closed because nothing more is read


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows as a partition of their own; a repeated batch replaces it."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _open_from(spark: SparkSession, root: str, before: int | None = None) -> dt.date | None:
    """The first day still open after the batches before ``before``, or after all; None if none has closed a day."""
    path = os.path.join(root, "open_from")
    if not path_present(spark, path):
        return None
    days = spark.read.schema("day date, batch bigint").parquet(path)
    return (days if before is None else days.where(F.col("batch") < before)).agg(F.max("day")).first()[0]


def _emit(spark: SparkSession, root: str, batch_id: int, which: Column, since: dt.date | None) -> None:
    """Write the final rows of the chosen days of the state, of which none is before ``since``."""
    state = spark.read.parquet(os.path.join(root, "gold_state")).where(which)
    if since:
        state = state.where((F.col("slice") >= F.lit(since.replace(day=1))) | F.col("slice").isNull())  # skips older folders
    _write_batch(finalize_state(state, GOLD_KEYS).select(*GOLD_COLUMNS), os.path.join(root, "closed_gold"), batch_id)


def start_gold_watermarked(
    spark: SparkSession, stream: DataFrame, movies: DataFrame, root: str, lateness_hours: float = 48
) -> StreamingQuery:
    """Daily metrics that close each day ``lateness_hours`` after it ends; lines must come in order of landed_at.

    A line counts when it lands by its day's close, or has no rating day;
    later lines go to the late-rating table with their bronze columns and
    landed_at. Counted lines are merged into the stored day states. Once a
    line that landed after a day's close has been read, the day's rows are
    added to the closed days, and never change again. ``close_open_days``
    adds the others at the end of the input.
    """
    allowed = int(lateness_hours * 3.6e9)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        closes = day_close_micros(lateness_hours)
        late = F.col("rating_ts").isNotNull() & (F.unix_micros("landed_at") > closes)
        typed = type_rating_lines(batch, F.current_timestamp(), keep_lineage=True)
        _write_batch(typed.where(late), os.path.join(root, "late_ratings"), batch_id)

        on_time = F.col("rating_date").isNull() | (F.unix_micros("landed_at") <= closes)
        delta = _gold_state_stream(silver_stream(batch, movies).where(on_time)).withColumn("slice", month_start("rating_date"))
        upsert_partitions(spark, root, "gold_state", delta, "slice",
                          lambda rows: merge_states(rows, [*GOLD_KEYS, "slice"]), batch_id)

        latest = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        before = _open_from(spark, root, batch_id)
        if latest is not None:
            # Days whose close lies before the latest landing: the first open day ends at or after it.
            open_from = dt.date(1970, 1, 1) + dt.timedelta(days=-((allowed - latest) // 86_400_000_000) - 1)
            if before is None or open_from > before:
                newly = F.col("rating_date") < F.lit(open_from)
                _emit(spark, root, batch_id, newly if before is None else newly & (F.col("rating_date") >= F.lit(before)), before)
                _write_batch(spark.createDataFrame([(open_from,)], "day date"), os.path.join(root, "open_from"), batch_id)
        batch.unpersist()

    return (stream.writeStream.outputMode("append")
            .option("checkpointLocation", os.path.join(root, "_checkpoints", "gold"))
            .foreachBatch(write).trigger(availableNow=True).start())


def close_open_days(spark: SparkSession, root: str) -> None:
    """At the end of the input, add the days still open and the rows without a day."""
    if path_present(spark, os.path.join(root, "gold_state")):
        since = _open_from(spark, root)
        still_open = F.lit(True) if since is None else F.col("rating_date").isNull() | (F.col("rating_date") >= F.lit(since))
        _emit(spark, root, END_OF_INPUT, still_open, since)


def read_closed_gold(spark: SparkSession, root: str) -> DataFrame:
    """The metrics of all days closed so far."""
    path = os.path.join(root, "closed_gold")
    if not path_present(spark, path):
        return spark.createDataFrame([], CLOSED_GOLD).drop("batch")
    return spark.read.schema(CLOSED_GOLD).parquet(path).drop("batch")


def streaming_gold_watermarked_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "streaming_gold_watermarked")
    run_to_end(start_gold_watermarked(spark, table_stream(spark, folder),
                                      tables.movie_lines(spark, folder), root))
    close_open_days(spark, root)
    return read_closed_gold(spark, root)


# ---------------------------------------------------------------- hourly counts

def start_hourly_counts(
    spark: SparkSession, stream: DataFrame, root: str, partitions: int | None = None
) -> StreamingQuery:
    """Rating count and average per movie and UTC clock hour of the rating; late lines count."""
    typed = type_rating_lines(stream, F.current_timestamp())
    counted = typed.where(F.col("movie_id").isNotNull() & F.col("rating_ts").isNotNull() & valid_rating("rating"))
    hour_start = F.timestamp_seconds(F.floor(F.col("rating_ts") / 3600) * 3600)
    per_hour = counted.groupBy(hour_start.alias("window_start"), "movie_id").agg(
        F.count(F.lit(1)).alias("ratings_count"), F.sum(to_micro("rating")).alias("rating_micro_sum")
    )
    keys = ["window_start", "movie_id"]
    writer = (
        per_hour.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(root, "_checkpoints", "hourly"))
        .foreachBatch(_replace_groups(
            spark, root, "hourly", keys,
            lambda: month_start(F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int"))),
        ))
        .trigger(availableNow=True)
    )
    with state_partitions(spark, partitions):
        return writer.start()


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    rows = read_replaced(spark, root, "hourly", "window_start timestamp, movie_id long, ratings_count long, rating_micro_sum long")
    return rows.select(
        "window_start", "movie_id", "ratings_count",
        mean_half_up("rating_micro_sum", "ratings_count").alias("avg_rating"),
    )


def streaming_hourly_movie_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    root = new_job_dir(spark, "streaming_hourly")
    run_to_end(start_hourly_counts(spark, table_stream(spark, folder), root, default_state_partitions(spark, tables.rating_lines(spark, folder).count())))
    return read_hourly(spark, root)


# ---------------------------------------------------------------- DuckDB statements
# What each stream's table holds once every line has been processed.

STREAMING_DEDUP_LINES_SQL = """
SELECT userId, movieId, rating, "timestamp", source_file, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId, rating, "timestamp"
                               ORDER BY landed_at, source_file) AS rn
  FROM rating_lines) t
WHERE rn = 1
"""

STREAMING_GOLD_DAILY_SQL = layer_ops.LAYERS_CTE_SQL + "SELECT * FROM gold"

STREAMING_GOLD_WATERMARKED_SQL = layer_ops.LAYERS_CTE_SQL.replace(
    "TIMESTAMP '2025-01-01 00:00:00' AS ingested_at\n  FROM (\n    SELECT\n",
    "TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, landed_at\n  FROM (\n    SELECT landed_at,\n",
    1,
).replace(
    "  WHERE r.rating BETWEEN 0.5 AND 5.0\n",
    "  WHERE r.rating BETWEEN 0.5 AND 5.0\n"
    "    AND (r.rating_ts IS NULL OR epoch_us(r.landed_at)\n"
    "         <= (CAST(floor(r.rating_ts / 86400) AS BIGINT) + 1) * 86400000000 + 48 * 3600000000)\n",
    1,
) + "SELECT * FROM gold"

STREAMING_HOURLY_MOVIE_COUNTS_SQL = layer_ops.LAYERS_CTE_SQL + """
SELECT make_timestamp(CAST(floor(rating_ts / 3600) AS BIGINT) * 3600 * 1000000) AS window_start, movie_id,
       count(*) AS ratings_count,
       CAST((sum(CAST(floor(rating * 1000000 + 0.5) AS BIGINT)) * 2 + count(*) * 100)
            // (count(*) * 200) AS DOUBLE) / 10000 AS avg_rating
FROM bronze_ratings
WHERE movie_id IS NOT NULL AND rating_ts IS NOT NULL AND rating BETWEEN 0.5 AND 5.0
GROUP BY 1, 2
"""
