"""Run context: resolving recorded triggers and keeping one audit row per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.plans.metrics import COUNT_COLUMNS, QUALITY_COLUMNS
from ratings_lakehouse.sources import tables

CONTEXT_COLUMNS = ["trigger_source", "scheduled_at", "dag_id", "ratings_path", "movies_path"]

AUDIT_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in CONTEXT_COLUMNS]
    + [T.StructField("run_ts", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in QUALITY_COLUMNS]
)

# ISO 8601 date and time: T or space between, optional fraction, optional Z or +HH:MM.
_ISO = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)


def resolved_trigger_source() -> Column:
    """airflow when a DAG id is recorded, else the recorded source, NULL meaning local-trigger."""
    return (
        F.when(F.col("dag_id").isNotNull(), F.lit("airflow"))
        .otherwise(F.coalesce(F.col("trigger_source"), F.lit("local-trigger")))
    )


def iso_to_utc(text: str | Column) -> Column:
    """An ISO 8601 timestamp text as a UTC instant; NULL for NULL, empty or invalid text.

    Text without an offset is taken as UTC. Impossible dates (month 13) give NULL.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _ISO, i)

    frac = F.when(part(7) != "", F.rpad(F.substring(part(7), 2, 6), 6, "0")).otherwise(F.lit("0"))
    secs = (part(6).cast("int").cast("decimal(8,6)") + frac.cast("decimal(14,6)") / F.lit(1_000_000))
    wall = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), secs.cast("decimal(8,6)"), F.lit("UTC"),
    )
    offset = part(8)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(
        offset.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(offset, 2, 2).cast("int") * 3600 + F.substring(offset, 5, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    utc = F.timestamp_micros(F.unix_micros(wall) - offset_seconds.cast("long") * 1_000_000)
    return F.when(t.rlike(_ISO), utc)


def trigger_context_resolve(triggers: DataFrame) -> DataFrame:
    """One clean context row per distinct recorded trigger."""
    distinct = triggers.select("run_id", *CONTEXT_COLUMNS).distinct()
    return distinct.select(
        "run_id",
        resolved_trigger_source().alias("trigger_source"),
        "scheduled_at",
        iso_to_utc("scheduled_at").alias("scheduled_utc"),
        "dag_id", "ratings_path", "movies_path",
    )


def run_context(triggers: DataFrame, run_id: str) -> DataFrame:
    """The recorded context of ``run_id``: one row, NULL fields when it is unknown.

    When several distinct rows share the id, the smallest (trigger_source,
    scheduled_at, dag_id, ratings_path, movies_path) wins, NULL first.
    """
    mine = triggers.where(F.col("run_id") == F.lit(run_id))
    best = mine.agg(F.min(F.struct(*CONTEXT_COLUMNS)).alias("c"))
    return best.select(
        F.lit(run_id).alias("run_id"),
        F.when(F.col("c").isNotNull(),
               F.when(F.col("c.dag_id").isNotNull(), F.lit("airflow"))
               .otherwise(F.coalesce(F.col("c.trigger_source"), F.lit("local-trigger"))))
        .alias("trigger_source"),
        *[F.col(f"c.{c}").alias(c) for c in CONTEXT_COLUMNS[1:]],
    )


def audit_rows(context: DataFrame, run_ts: dt.datetime, metrics: DataFrame) -> DataFrame:
    """The audit row: context, load time and every run metric (both inputs are one row)."""
    row = context.unionByName(metrics, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["run_id", *CONTEXT_COLUMNS, *COUNT_COLUMNS, *QUALITY_COLUMNS]]
    )
    return row.select(
        "run_id", *CONTEXT_COLUMNS, F.lit(run_ts).cast("timestamp").alias("run_ts"),
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        *[F.col(c).cast("double").alias(c) for c in QUALITY_COLUMNS],
    )


def append_audit(audit: DataFrame, path: str) -> None:
    """Append audit rows, replacing any earlier row of the same run_id.

    The table is partitioned by run_id and written with dynamic partition
    overwrite, so only the partitions of these runs are replaced.
    """
    (
        audit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path).select(*AUDIT_SCHEMA.fieldNames())


def trigger_context_resolve_job(spark: SparkSession, folder: str) -> DataFrame:
    return trigger_context_resolve(tables.trigger_events(spark, folder))


# DuckDB statement of the resolved trigger contexts, over a view named trigger_events.
TRIGGER_CONTEXT_RESOLVE_SQL = r"""
SELECT run_id,
       CASE WHEN dag_id IS NOT NULL THEN 'airflow' ELSE coalesce(trigger_source, 'local-trigger') END
         AS trigger_source,
       scheduled_at,
       CASE WHEN regexp_full_match(trim(scheduled_at),
                 '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN timezone('UTC', TRY_CAST(
                   CASE WHEN regexp_full_match(trim(scheduled_at), '.*(Z|[+-]\d{2}:\d{2})')
                        THEN trim(scheduled_at) ELSE trim(scheduled_at) || '+00:00' END AS TIMESTAMPTZ))
       END AS scheduled_utc,
       dag_id, ratings_path, movies_path
FROM (SELECT DISTINCT run_id, trigger_source, scheduled_at, dag_id, ratings_path, movies_path
      FROM trigger_events) t
"""
