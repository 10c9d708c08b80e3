"""Refreshing every ZIP drop as its own data set, all drops in one set of Spark jobs.

Each drop's ratings.csv and movies.csv take the place of the landed lines.
Instead of looping over drops, the archive path is carried as an extra key
through every operator: bronze movies are deduplicated per (path, movie_id),
silver joins on (path, movie_id), gold groups by path as well, and the run
metrics and the 21 gate checks are computed per path. The work of all drops
shares the same shuffles and scales with the number of drops. Drops that pass
their gate are published into day-of-run tables partitioned by drop name,
with dynamic partition overwrite, so re-running replaces just those drops.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions import utc_date_of_epoch
from ratings_lakehouse.operators.aggregate import GOLD_KEYS, daily_state, finalize_state
from ratings_lakehouse.operators.dedup import keep_smallest_per_key
from ratings_lakehouse.operators.enrich import enrich_left_join
from ratings_lakehouse.operators.typing import load_time, type_rating_lines, typed_movie_columns
from ratings_lakehouse.operators.validate import keep_valid
from ratings_lakehouse.plans.layers import SILVER_COLUMNS
from ratings_lakehouse.plans.metrics import COUNT_COLUMNS, quality_gate_report, run_metrics
from ratings_lakehouse.sources import archives as zips
from ratings_lakehouse.sources.csv import MOVIES_CSV_COLUMNS, RATINGS_CSV_COLUMNS
from ratings_lakehouse.sources.parquet import overwrite_parquet, read_parquet

RESULT_COLUMNS = [
    "path", "missing_member", "source_ratings_rows", "source_movies_rows", "silver_rows",
    "gold_rows", "gate_passed",
]


def drop_name() -> F.Column:
    """The drop's name: the archive file name without .zip."""
    return F.regexp_extract("path", r"([^/]+?)(\.zip)?$", 1)


def keyed_layers(ratings: DataFrame, movies: DataFrame, params: RunParameters) -> dict[str, DataFrame]:
    """Bronze, silver and gold with ``path`` as a leading key of every table."""
    bronze_r = type_rating_lines(ratings, params.run_ts, carry=["path"])
    typed_m = movies.select("path", *typed_movie_columns())
    bronze_m = keep_smallest_per_key(typed_m, ["path", "movie_id"], ["title", "genres"]).select(
        "path", "movie_id", "title", "genres", load_time(params.run_ts).alias("ingested_at")
    )
    joined = enrich_left_join(keep_valid(bronze_r), bronze_m, ["path", "movie_id"], ["title", "genres"])
    silver = joined.select("path", *SILVER_COLUMNS[:-1], utc_date_of_epoch("rating_ts").alias("rating_date"))
    keys = ["path", *GOLD_KEYS]
    gold = finalize_state(daily_state(silver, keys), keys)
    return {"bronze_ratings": bronze_r, "bronze_movies": bronze_m, "silver": silver, "gold": gold}


def archive_refresh(
    spark: SparkSession, archives: DataFrame, root: str, params: RunParameters | None = None
) -> DataFrame:
    """Refresh every drop; one outcome row per archive.

    A drop missing a member reports it (ratings.csv first), has NULL counts,
    does not pass and publishes nothing.
    """
    params = params or RunParameters()
    check = zips.member_check(archives).cache()
    complete = check.where(F.col("missing_member").isNull()).select("path")
    ratings = zips.extract_csv_member(archives, "ratings.csv", RATINGS_CSV_COLUMNS)
    movies = zips.extract_csv_member(archives, "movies.csv", MOVIES_CSV_COLUMNS)
    ratings = ratings.join(complete, "path", "left_semi")
    movies = movies.join(complete, "path", "left_semi")

    # Stage the raw members once, so the archives are decompressed once.
    staging = os.path.join(root, "_staging")
    overwrite_parquet(ratings, os.path.join(staging, "ratings_lines"))
    overwrite_parquet(movies, os.path.join(staging, "movie_lines"))
    ratings = read_parquet(spark, os.path.join(staging, "ratings_lines"))
    movies = read_parquet(spark, os.path.join(staging, "movie_lines"))
    built = keyed_layers(ratings, movies, params)
    for name in ("bronze_ratings", "bronze_movies", "silver", "gold"):
        overwrite_parquet(built[name], os.path.join(staging, name))
    staged = {n: read_parquet(spark, os.path.join(staging, n)) for n in built}

    metrics = run_metrics(
        ratings, movies, staged["bronze_ratings"], staged["bronze_movies"], staged["silver"],
        staged["gold"], params.as_of, keys=["path"],
    )
    gate = quality_gate_report(metrics, keys=["path"]).groupBy("path").agg(
        F.bool_and("passed").alias("gate_passed")
    )
    per_path = complete.join(metrics, "path", "left").join(gate, "path", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLUMNS}
    outcome = check.select("path", "missing_member").join(
        per_path.select("path", *[v.alias(c) for c, v in counts.items()], "gate_passed"), "path", "left"
    ).select(
        "path", "missing_member", "source_ratings_rows", "source_movies_rows", "silver_rows",
        "gold_rows", F.coalesce(F.col("gate_passed"), F.lit(False)).alias("gate_passed"),
    )
    overwrite_parquet(outcome, os.path.join(staging, "outcome"))
    outcome = read_parquet(spark, os.path.join(staging, "outcome"))

    passing = outcome.where("gate_passed").select("path")
    for name, folder in (("bronze_ratings", "bronze/ratings"), ("bronze_movies", "bronze/movies"),
                         ("silver", "silver/ratings_enriched"), ("gold", "gold/movie_daily_metrics")):
        rows = staged[name].join(passing, "path", "left_semi").withColumn("drop", drop_name())
        (rows.drop("path").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("drop").parquet(os.path.join(root, folder)))
    check.unpersist()
    return outcome.select(*RESULT_COLUMNS)


def require_members(archives: DataFrame) -> None:
    """Raise DataQualityError naming the first missing member of any archive given.

    One small row per archive reaches the driver.
    """
    missing = zips.member_check(archives).where(F.col("missing_member").isNotNull()).select(
        "path", "missing_member").orderBy("path").collect()
    if missing:
        raise DataQualityError(
            "archives lack members: " + "; ".join(f"{r.path} lacks {r.missing_member}" for r in missing)
        )


def refresh_drop(spark: SparkSession, archive: DataFrame, root: str, params: RunParameters | None = None) -> DataFrame:
    """Refresh one drop (or a set that must all be complete): a missing member fails it by name."""
    require_members(archive)
    return archive_refresh(spark, archive, root, params)


def archive_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.sources import tables
    from ratings_lakehouse.workspace import new_job_dir

    return archive_refresh(spark, tables.archive_files(spark, folder), new_job_dir(spark, "archive_refresh"))


def zip_csv_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.sources import tables

    return zips.extract_csv_member(tables.archive_files(spark, folder), "ratings.csv", RATINGS_CSV_COLUMNS)


def zip_movies_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.sources import tables

    return zips.extract_csv_member(tables.archive_files(spark, folder), "movies.csv", MOVIES_CSV_COLUMNS)


def archive_member_check_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.sources import tables

    return zips.member_check(tables.archive_files(spark, folder))
