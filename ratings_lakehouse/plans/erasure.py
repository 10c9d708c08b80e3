"""Erasing users from everything a refresh has stored.

Tables with users are published in folders of user buckets, so the folders that
hold a user are known from the id, and only those are read and rewritten. Gold
figures that a user's ratings went into are computed again from the silver rows
that stay. All new contents are staged before the first table is touched, so an
erasure that was stopped ends the same when it is started again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.operators.aggregate import GOLD_COLUMNS, GOLD_KEYS
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.plans.refresh import (
    LAYER_SCHEMAS,
    QUARANTINE_FOLDER,
    USER_BUCKET,
    USER_BUCKETS,
    discard_staged,
    full_refresh,
    published_path,
    staged_runs,
)
from ratings_lakehouse.plans.revisions import gold_changes
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.parquet import overwrite_parquet
from ratings_lakehouse.workspace import new_job_dir

REPORT_SCHEMA = "table_name string, rows_before long, rows_removed long, rows_changed long, rows_after long"
GOLD, SILVER, REJECTED = "gold_movie_daily_metrics", "silver_ratings_enriched", "rejected_ratings"
REJECTED_SCHEMA = T.StructType([*LAYER_SCHEMAS["bronze_ratings"], T.StructField("reject_reason", T.StringType())])
# Stored tables that hold users, with their columns.
WITH_USERS = {"bronze_ratings": LAYER_SCHEMAS["bronze_ratings"], SILVER: LAYER_SCHEMAS[SILVER], REJECTED: REJECTED_SCHEMA}


def _path(root: str, name: str) -> str:
    return os.path.join(root, QUARANTINE_FOLDER) if name == REJECTED else published_path(root, name)


def _same_keys(left: DataFrame, right: DataFrame):
    """Equal gold keys, where NULL equals NULL."""
    condition = left[GOLD_KEYS[0]].eqNullSafe(right[GOLD_KEYS[0]])
    for key in GOLD_KEYS[1:]:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def _step(spark: SparkSession, work: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(os.path.join(work, "steps"))


def _stage(spark: SparkSession, root: str, work: str, gone: DataFrame) -> None:
    """Write what the tables will hold, and the report, under ``work``; the stored tables stay as they are."""
    buckets = [row[0] for row in gone.select(F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS))).distinct().collect()]
    counts = []
    for name in WITH_USERS:
        table = spark.read.parquet(_path(root, name))
        bucketed = USER_BUCKET in table.columns
        held = table.where(F.col(USER_BUCKET).isin(buckets)) if bucketed else table
        leaving = held.join(gone, "user_id", "left_semi")
        if name == SILVER:
            overwrite_parquet(leaving.select(*GOLD_KEYS).distinct(), os.path.join(work, "keys"))
        if name != REJECTED:
            before, removed = table.count(), leaving.count()
            counts.append((name, before, removed, 0, before - removed))
        kept = held.join(gone, "user_id", "left_anti").select(*table.columns)
        overwrite_parquet(kept.hint("rebalance", USER_BUCKET) if bucketed else kept, os.path.join(work, name), [USER_BUCKET] if bucketed else [])

    keys = spark.read.parquet(os.path.join(work, "keys"))
    silver, gold = spark.read.parquet(_path(root, SILVER)), spark.read.schema(LAYER_SCHEMAS[GOLD]).parquet(_path(root, GOLD))
    # The groups are few and their size is known, so silver is cut to them before anything else.
    touched = silver.join(keys, _same_keys(silver, keys), "left_semi")
    fresh = layer_ops.gold_daily_metrics(touched.join(gone, "user_id", "left_anti").select(*GOLD_KEYS, "rating"))
    overwrite_parquet(fresh, os.path.join(work, "fresh"))
    fresh = spark.read.schema(LAYER_SCHEMAS[GOLD]).parquet(os.path.join(work, "fresh"))
    overwrite_parquet(gold.join(keys, _same_keys(gold, keys), "left_anti").select(*GOLD_COLUMNS).unionByName(fresh.select(*GOLD_COLUMNS)), os.path.join(work, GOLD))
    changes = dict(gold_changes(gold.join(keys, _same_keys(gold, keys), "left_semi"), fresh).groupBy("change").count().collect())
    before, movies = gold.count(), spark.read.parquet(_path(root, "bronze_movies")).count()
    counts += [("bronze_movies", movies, 0, 0, movies), (GOLD, before, changes.get("removed", 0), changes.get("changed", 0), before - changes.get("removed", 0))]
    if not bucketed:
        buckets = [None]  # stands for whole tables
    overwrite_parquet(spark.createDataFrame([(b,) for b in buckets], "bucket int"), os.path.join(work, "buckets"))
    overwrite_parquet(spark.createDataFrame(counts, REPORT_SCHEMA), os.path.join(work, "report"))


def erase_users(spark: SparkSession, root: str, user_ids: Sequence[int], name: str | None = None) -> DataFrame:
    """Erase users from the tables that refreshes published under ``root``.

    Bronze, silver and the quarantine lose the users' rows. Gold rows that the
    ratings went into are corrected, or go if no rating is left. Tables staged
    by any run are emptied. Rows without a user and all movies stay. Returns
    table_name, rows_before, rows_removed, rows_changed and rows_after of each
    published table. Tables published without user buckets are rewritten whole.

    ``name`` identifies the erasure: repeated under its name after a stop, it
    finishes what it had staged, and once finished it only reports again. The raw files that refreshes read are not
    touched; without the users' lines there, later refreshes stay free of them.
    Versions kept in roots of their own are erased by a call for each.
    """
    work = os.path.join(root, "_erasures", name or uuid.uuid4().hex)
    report = spark.read.schema(REPORT_SCHEMA)
    _step(spark, work, "begun")
    steps = {row.step for row in spark.read.schema("step string").parquet(os.path.join(work, "steps")).collect()}
    if "finished" in steps:
        return report.parquet(os.path.join(work, "report"))
    if "staged" not in steps:
        _stage(spark, root, work, spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id long"))
        _step(spark, work, "staged")
    buckets = [row.bucket for row in spark.read.parquet(os.path.join(work, "buckets")).collect()]
    for name, schema in WITH_USERS.items():
        path, staged = _path(root, name), os.path.join(work, name)
        if buckets != [None]:
            # A folder is replaced on its own, so one without any row left is emptied too.
            rows = spark.read.schema(T.StructType([*schema, T.StructField(USER_BUCKET, T.IntegerType())])).parquet(staged)
            for bucket in buckets:
                overwrite_parquet(rows.where(F.col(USER_BUCKET) == bucket).drop(USER_BUCKET), os.path.join(path, f"{USER_BUCKET}={bucket}"))
        else:
            overwrite_parquet(spark.read.schema(schema).parquet(staged), path)
    overwrite_parquet(spark.read.schema(LAYER_SCHEMAS[GOLD]).parquet(os.path.join(work, GOLD)), _path(root, GOLD))
    for run in staged_runs(spark, root):
        discard_staged(spark, run)
    _step(spark, work, "finished")
    for table in (*WITH_USERS, GOLD, "fresh", "keys"):
        overwrite_parquet(spark.range(0), os.path.join(work, table))
    return report.parquet(os.path.join(work, "report"))


def most_active_user(bronze_ratings: DataFrame) -> int | None:
    """The user with the most rating lines, the smallest id on ties."""
    users = bronze_ratings.where("user_id is not null").groupBy("user_id").count()
    first = users.orderBy(F.desc("count"), "user_id").first()
    return first.user_id if first else None


def user_erasure_job(spark: SparkSession, folder: str) -> DataFrame:
    """All tables published from the folder's lines, then freed of their most active user."""
    root = new_job_dir(spark, "user_erasure")
    # Lines that fail the gate are published here all the same: tables of a new root stay in their place.
    full_refresh(spark, tables.rating_lines(spark, folder), tables.movie_lines(spark, folder), root, by_user=True, new_root=True)
    user = most_active_user(spark.read.parquet(published_path(root, "bronze_ratings")))
    return erase_users(spark, root, [] if user is None else [user])


# DuckDB statement of the report, over views named rating_lines and movie_lines.
USER_ERASURE_SQL = LAYERS_CTE_SQL + """,
gone AS (SELECT user_id FROM bronze_ratings WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
later AS (""" + LAYERS_CTE_SQL[LAYERS_CTE_SQL.index("gold AS (") + len("gold AS ("):].rstrip().removesuffix(")").replace(
    "FROM silver", "FROM silver WHERE user_id IS DISTINCT FROM (SELECT user_id FROM gone)") + """),
paired AS (
  SELECT g.ratings_count AS n, l.ratings_count AS m, (g.ratings_count, g.avg_rating, g.min_rating, g.max_rating)
         IS DISTINCT FROM (l.ratings_count, l.avg_rating, l.min_rating, l.max_rating) AS differs
  FROM gold g LEFT JOIN later l ON g.rating_date IS NOT DISTINCT FROM l.rating_date
    AND g.movie_id IS NOT DISTINCT FROM l.movie_id AND g.title IS NOT DISTINCT FROM l.title),
counts AS (
  SELECT 'bronze_ratings' AS table_name, count(*) AS before, count_if(user_id = (SELECT user_id FROM gone)) AS removed, 0 AS changed FROM bronze_ratings
  UNION ALL SELECT 'silver_ratings_enriched', count(*), count_if(user_id = (SELECT user_id FROM gone)), 0 FROM silver
  UNION ALL SELECT 'bronze_movies', count(*), 0, 0 FROM bronze_movies
  UNION ALL SELECT 'gold_movie_daily_metrics', count(*), count_if(m IS NULL), count_if(m IS NOT NULL AND differs) FROM paired)
SELECT table_name, before AS rows_before, removed AS rows_removed, changed AS rows_changed, before - removed AS rows_after FROM counts
"""
