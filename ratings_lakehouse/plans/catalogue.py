"""The movie catalogue over time: versions of titles, corrections of published tables, films listed twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.config import DEFAULT_RUN_TS, RunParameters
from ratings_lakehouse.operators.dedup import keep_smallest_per_key
from ratings_lakehouse.operators.typing import load_time, typed_movie_columns
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from ratings_lakehouse.plans.refresh import LAYER_ORDER
from ratings_lakehouse.plans.versions import publish_version, read_version, version_paths
from ratings_lakehouse.sources import archives as zips
from ratings_lakehouse.sources import tables
from ratings_lakehouse.sources.csv import MOVIES_CSV_COLUMNS
from ratings_lakehouse.sources.parquet import overwrite_parquet, read_parquet
from ratings_lakehouse.workspace import new_job_dir


def dropped_catalogues(archives: DataFrame) -> DataFrame:
    """What each ZIP drop lists: path, dropped_at, movie_id, title, genres; one row per drop and movie."""
    lines = zips.extract_csv_member(archives, "movies.csv", MOVIES_CSV_COLUMNS)
    typed = lines.select("path", *typed_movie_columns()).where(F.col("movie_id").isNotNull())
    kept = keep_smallest_per_key(typed, ["path", "movie_id"], ["title", "genres"])
    return kept.join(archives.select("path", F.col("modificationTime").alias("dropped_at")), "path")


# ---------------------------------------------------------------- history

HISTORY_SCHEMA = "movie_id long, version int, title string, genres string, valid_from timestamp, valid_to timestamp"


def merge_history(history: DataFrame, drops: DataFrame) -> DataFrame:
    """The history with later drops merged in; a version lasts as long as title and genres stay the same.

    A stored version stands for all drops it covers, so merging drops batch by
    batch, in order of time, gives the same history as all at once. A movie has
    at most one row per drop, which bounds its window.
    """
    stored = history.select("movie_id", "title", "genres", "version", F.col("valid_from"), F.lit("").alias("path"))
    new = drops.select("movie_id", "title", "genres", F.lit(None).cast("int").alias("version"), F.col("dropped_at").alias("valid_from"), "path")
    in_order = Window.partitionBy("movie_id").orderBy(F.col("version").asc_nulls_last(), "valid_from", "path")
    listed = F.struct("title", "genres")
    marked = stored.unionByName(new).withColumn("same", F.lag(listed).over(in_order).eqNullSafe(listed))
    starts = marked.where(~F.col("same"))
    return starts.select(
        "movie_id", F.row_number().over(in_order).alias("version"), "title", "genres",
        "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def movie_catalogue_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every title and genre list of each movie, loaded in two batches: the older half of the time, then the rest."""
    root, archives = new_job_dir(spark, "catalogue_history"), tables.archive_files(spark, folder)
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    first, last = archives.agg(F.min("modificationTime"), F.max("modificationTime")).first()
    middle = F.lit(first and first + (last - first) / 2).cast("timestamp")
    for name, batch in (("older", archives.where(F.col("modificationTime") <= middle)), ("newer", archives.where(F.col("modificationTime") > middle))):
        path = os.path.join(root, name)
        overwrite_parquet(merge_history(history, dropped_catalogues(batch)), path)
        history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return history


# ---------------------------------------------------------------- corrections

def correct_catalogue(spark: SparkSession, root: str, drops: DataFrame, run_ts: dt.datetime) -> int:
    """Carry the latest dropped title and genres of each movie into the published tables, as a new version.

    Silver rows take the corrected texts by movie id. A gold group has one
    title per movie, so gold only changes titles and no rating is read again.
    Bronze ratings do not depend on the catalogue and keep their files.
    """
    latest = drops.groupBy("movie_id").agg(F.max(F.struct("dropped_at", "path", "title", "genres")).alias("last"))
    folder = new_job_dir(spark, "catalogue_correction")
    overwrite_parquet(latest.select("movie_id", F.struct("last.title", "last.genres").alias("now")), os.path.join(folder, "corrections"))
    corrections = read_parquet(spark, os.path.join(folder, "corrections"))
    published, paths = read_version(spark, root), version_paths(spark, root)

    def corrected(table: DataFrame, how: str = "left") -> DataFrame:
        new = table.join(corrections, "movie_id", how)
        for name in {"title", "genres"} & set(table.columns):
            new = new.withColumn(name, F.when(F.col("now").isNotNull(), F.col(f"now.{name}")).otherwise(F.col(name)))
        return new.select(*table.columns)

    movies = corrected(published["bronze_movies"], "full").withColumn("ingested_at", F.coalesce("ingested_at", load_time(run_ts)))
    for name, table in (
        ("bronze_movies", movies),
        ("silver_ratings_enriched", corrected(published["silver_ratings_enriched"])),
        ("gold_movie_daily_metrics", corrected(published["gold_movie_daily_metrics"])),
    ):
        paths[name] = os.path.join(folder, name)
        overwrite_parquet(table, paths[name])
    return publish_version(spark, root, paths)


def catalogue_correction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gold published with the folder's catalogue, then corrected by the catalogues of its ZIP drops."""
    root, params = new_job_dir(spark, "corrected_tables"), RunParameters()
    built = layer_ops.layers_from_folder(spark, folder, params)
    paths = {layer: os.path.join(root, layer) for layer in LAYER_ORDER}
    for layer, name in zip(LAYER_ORDER, ("bronze_ratings", "bronze_movies", "silver", "gold")):
        overwrite_parquet(built[name], paths[layer])
    publish_version(spark, root, paths)
    correct_catalogue(spark, root, dropped_catalogues(tables.archive_files(spark, folder)), params.run_ts)
    return read_version(spark, root)["gold_movie_daily_metrics"]


# ---------------------------------------------------------------- films listed twice

def same_film_several_ids(rating_lines: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Movies of one film under several ids: movie_id, film_id (the smallest of them), title, ratings_count.

    Films are told apart by name and year, whatever the letter case, repeated
    spaces, or an article moved behind the name.
    """
    title = r"(?s)^(.*)\(([0-9]{4})\)\z"
    movies = layer_ops.bronze_movies(movie_lines, DEFAULT_RUN_TS).where(F.col("movie_id").isNotNull())
    name = F.regexp_replace(F.lower(F.trim(F.regexp_extract(F.trim("title"), title, 1))), " +", " ")
    named = movies.select(
        "movie_id", "title", F.regexp_extract(F.trim("title"), title, 2).alias("year"),
        F.trim(F.regexp_replace(name, r"(?s)^(.*), the\z", "the $1")).alias("name"),
    ).where("year <> '' and name <> ''")
    films = named.groupBy("year", "name").agg(F.min("movie_id").alias("film_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    rated = keep_valid(layer_ops.bronze_ratings(rating_lines, DEFAULT_RUN_TS)).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings_count"))
    return named.join(films, ["year", "name"]).join(rated, "movie_id", "left").select(
        "movie_id", "film_id", "title", F.coalesce("ratings_count", F.lit(0)).cast("long").alias("ratings_count"))


def same_film_several_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return same_film_several_ids(tables.rating_lines(spark, folder), tables.movie_lines(spark, folder))


# DuckDB statement of the same report, over views named rating_lines and movie_lines.
SAME_FILM_SEVERAL_IDS_SQL = LAYERS_CTE_SQL + r""",
split AS (SELECT movie_id, title, regexp_extract(trim(title, ' '), '\(([0-9]{4})\)$', 1) AS year,
                 regexp_replace(lower(trim(regexp_replace(trim(title, ' '), '\([0-9]{4}\)$', ''), ' ')), ' +', ' ', 'g') AS name
          FROM bronze_movies WHERE movie_id IS NOT NULL),
named AS (SELECT movie_id, title, year,
                 CASE WHEN name LIKE '%, the' THEN trim('the ' || left(name, length(name) - 5), ' ') ELSE name END AS name
          FROM split WHERE year <> '' AND name <> '')
SELECT movie_id, min(movie_id) OVER film AS film_id, title,
       (SELECT count(*) FROM silver s WHERE s.movie_id = named.movie_id) AS ratings_count
FROM named WINDOW film AS (PARTITION BY year, name) QUALIFY count(*) OVER film > 1
"""
