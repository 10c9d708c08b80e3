"""Publishing gold: replacing a table, day partitions, and the run audit."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.plans.layers import layers_from_folder
from ratings_lakehouse.plans.metrics import metrics_of_layers
from ratings_lakehouse.plans.refresh import LAYER_SCHEMAS
from ratings_lakehouse.plans.runs import append_audit, audit_rows, read_audit, run_context
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import overwrite_parquet, publish_by_day, read_days, read_parquet

GOLD_SCHEMA = LAYER_SCHEMAS["gold_movie_daily_metrics"]
DEFAULT_FIRST_DAY = dt.date(2024, 1, 1)
DEFAULT_LAST_DAY = dt.date(2024, 1, 31)


def replace_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back with ``df``'s own schema."""
    overwrite_parquet(df, path)
    return read_parquet(spark, path, df.schema)


def gold_partitioned_publish(
    spark: SparkSession, gold: DataFrame, path: str,
    first_day: dt.date = DEFAULT_FIRST_DAY, last_day: dt.date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Publish gold by day, then read only the partitions of [first_day, last_day]."""
    publish_by_day(gold, path)
    return read_days(spark, path, GOLD_SCHEMA, first_day, last_day)


def gold_partitioned_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.workspace import new_job_dir

    gold = layers_from_folder(spark, folder)["gold"]
    return gold_partitioned_publish(spark, gold, new_job_dir(spark, "gold_by_day"))


def record_run(
    spark: SparkSession, folder: str, audit_path: str, run_id: str,
    params: RunParameters | None = None,
) -> DataFrame:
    """Measure a refresh of ``folder`` and append its audit row for ``run_id``."""
    params = params or RunParameters()
    layers = layers_from_folder(spark, folder, params)
    metrics = metrics_of_layers(
        layers, tables.rating_lines(spark, folder), tables.movie_lines(spark, folder), params.as_of
    )
    context = run_context(tables.trigger_events(spark, folder), run_id)
    append_audit(audit_rows(context, params.run_ts, metrics), audit_path)
    return read_audit(spark, audit_path)


def run_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The audit table after recording the first recorded run twice: one row remains."""
    from ratings_lakehouse.workspace import new_job_dir

    audit_path = os.path.join(new_job_dir(spark, "run_audit"), "audit")
    first = tables.trigger_events(spark, folder).agg(F.min("run_id").alias("r")).first()["r"]
    run_id = first if first is not None else "local-run"
    record_run(spark, folder, audit_path, run_id)
    return record_run(spark, folder, audit_path, run_id)
