"""Published tables that switch together.

Every refresh writes its four tables to folders of its own. A small version
table says which folders make up each version, and publishing adds a
version's rows to it as one file. Readers look the folders up there, so they
get all tables of one version at any moment, also while a run publishes or
after one was stopped, and earlier versions stay readable by number.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import DEFAULT_RUN_TS, RunParameters
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.plans.refresh import LAYER_ORDER, LAYER_SCHEMAS, full_refresh, published_path
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import read_parquet
from ratings_lakehouse.sources.presence import path_present
from ratings_lakehouse.workspace import new_job_dir

VERSION_SCHEMA = "version int, table_name string, path string"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """version, table_name and path of every published table under ``root``."""
    path = os.path.join(root, "_versions")
    if not path_present(spark, path):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def current_version(spark: SparkSession, root: str) -> int | None:
    return published_versions(spark, root).agg(F.max("version")).first()[0]


def publish_version(spark: SparkSession, root: str, paths: dict[str, str]) -> int:
    """Make the tables at ``paths`` the current version; its rows appear in one file, all at once."""
    version = (current_version(spark, root) or 0) + 1
    rows = spark.createDataFrame([(version, name, path) for name, path in paths.items()], VERSION_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "_versions"))
    return version


def version_paths(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Folder of each table in a version, the current one unless a number is given."""
    version = version or current_version(spark, root)
    found = published_versions(spark, root).where(F.col("version") == F.lit(version)).collect()
    if not found:
        raise LookupError(f"no published version {version} under {root}")
    return {row.table_name: row.path for row in found}


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The four tables of one version."""
    return {name: read_parquet(spark, path, LAYER_SCHEMAS[name]) for name, path in version_paths(spark, root, version).items()}


def refresh_version(
    spark: SparkSession, rating_lines: DataFrame, movie_lines: DataFrame, root: str, params: RunParameters
) -> int | None:
    """Refresh from raw lines and publish the result as the next version; None when the gate fails."""
    folder = os.path.join(root, "runs", uuid.uuid4().hex)
    if not full_refresh(spark, rating_lines, movie_lines, folder, params, new_root=True).passed:
        return None
    return publish_version(spark, root, {layer: published_path(folder, layer) for layer in LAYER_ORDER})


def version_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """version, table_name, row_count read back from the version's files, and is_current."""
    current = current_version(spark, root)
    counts = spark.createDataFrame([], "version int, table_name string, row_count long, is_current boolean")
    for version in range(1, (current or 0) + 1):
        for name, table in read_version(spark, root, version).items():
            counts = counts.union(table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(version), F.lit(name), "row_count", F.lit(version == current)))
    return counts


# Landing times up to which the scheduled runs read; the last one reads everything.
DEFAULT_CUTOFFS = (dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc), None)


def published_table_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two refreshes published as versions, the first without the lines that landed later."""
    root = new_job_dir(spark, "table_versions")
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    for run, cutoff in enumerate(DEFAULT_CUTOFFS):
        run_ts = DEFAULT_RUN_TS + dt.timedelta(hours=run)
        landed = lines if cutoff is None else lines.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp"))
        refresh_version(spark, landed, movies, root, RunParameters(run_ts, run_ts))
    return version_row_counts(spark, root)


# DuckDB statement of the current version's row counts, over views named rating_lines and movie_lines.
CURRENT_VERSION_COUNTS_SQL = LAYERS_CTE_SQL + """
SELECT 'bronze_ratings' AS table_name, count(*) AS row_count FROM bronze_ratings
UNION ALL SELECT 'bronze_movies', count(*) FROM bronze_movies
UNION ALL SELECT 'silver_ratings_enriched', count(*) FROM silver
UNION ALL SELECT 'gold_movie_daily_metrics', count(*) FROM gold
"""
