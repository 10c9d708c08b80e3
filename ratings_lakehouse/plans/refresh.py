"""The full refresh: stage, measure, gate, then publish; and its per-drop variant.

A refresh writes bronze ratings, bronze movies, silver and gold to a staging
folder of its own, each layer built from the stored layer before it, so every
input file is parsed once and later layers read columnar Parquet with pushed
filters. It then measures the staged tables, evaluates the 21 gate checks,
checks the layer schemas, and only when everything passes overwrites the four
published tables from staging. A failed gate leaves the published tables as
they were. One audit row per run_id is written either way.

Restarts: the staging folder is named by the run (run_id and run_ts). A small
progress table in it records each staged table that is complete, and which input
rows it was made from. A run started again over the same rows reuses complete
tables, rewrites incomplete ones and publishes all four from that one staging
folder. Published tables therefore never mix two attempts, and a repeated run
gives the same tables. Raw ratings are read once: their number and fingerprint
are taken while bronze is written.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions import integer_text_fails, rating_text_fails
from ratings_lakehouse.plans import layers as layer_ops
from ratings_lakehouse.plans.metrics import (
    METRIC_COLUMNS,
    quality_gate_report,
    run_metrics,
)
from ratings_lakehouse.plans.runs import append_audit, audit_rows, run_context
from ratings_lakehouse.plans.schema import DECLARED_LAYERS, require_conformance
from ratings_lakehouse.sources.csv import read_movies_csv, read_ratings_csv
from ratings_lakehouse.sources.parquet import overwrite_parquet, read_parquet
from ratings_lakehouse.sources.presence import require_sources

# Published layer -> folder under the publish root.
PUBLISHED_FOLDERS = {
    "bronze_ratings": "bronze/ratings",
    "bronze_movies": "bronze/movies",
    "silver_ratings_enriched": "silver/ratings_enriched",
    "gold_movie_daily_metrics": "gold/movie_daily_metrics",
}
LAYER_ORDER = list(PUBLISHED_FOLDERS)
# Bronze rating rows that silver drops, published beside silver with their reason.
QUARANTINE_FOLDER = "silver/rejected_ratings"
# Tables with users can be published in one folder for each of these buckets of users.
USER_BUCKET, USER_BUCKETS = "user_bucket", 64
PROGRESS_SCHEMA = "table_name string, input string, noted_at long"

_TYPES = {
    "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp": T.TimestampType(), "date": T.DateType(),
}
LAYER_SCHEMAS = {
    layer: T.StructType([T.StructField(n, _TYPES[t]) for n, t in cols])
    for layer, cols in DECLARED_LAYERS.items()
}

CONTEXT_SCHEMA = "run_id string, trigger_source string, scheduled_at string, dag_id string, ratings_path string, movies_path string"

OUTCOME_DDL = (
    "source_ratings_rows bigint, source_movies_rows bigint, bronze_ratings_rows bigint, "
    "bronze_movies_rows bigint, silver_rows bigint, gold_rows bigint, "
    "dq_completeness_rating_pct double, dq_uniqueness_movie_id_pct double, "
    "dq_valid_rating_range_pct double, dq_freshness_hours double, gate_passed boolean"
)


class RefreshStopped(Exception):
    """Raised by the ``stop_at`` hook to stop a refresh the way a lost driver would."""


@dataclass
class RefreshOutcome:
    metrics: Row
    report: list[Row]
    passed: bool
    staging: str
    publish_root: str

    def failures(self) -> list[str]:
        return [f"{r.check_order}:{r.rule}({r.metric})" for r in self.report if not r.passed]

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        values = tuple(self.metrics[c] for c in METRIC_COLUMNS) + (self.passed,)
        return spark.createDataFrame([values], OUTCOME_DDL)


def run_key(params: RunParameters, run_id: str) -> str:
    stamp = params.run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return re.sub(r"[^A-Za-z0-9_.-]", "_", f"{run_id}-{stamp}")


def _fingerprint(columns: list[str]) -> list[Column]:
    """Number of rows, and a sum that changes with any row, whatever their order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("sum")]


def published_path(root: str, layer: str) -> str:
    return os.path.join(root, PUBLISHED_FOLDERS[layer])


def read_published(spark: SparkSession, root: str, layer: str) -> DataFrame:
    return read_parquet(spark, published_path(root, layer), LAYER_SCHEMAS[layer])


def _bucketed(table: DataFrame) -> DataFrame:
    """The table with the bucket of each row's user."""
    return table.withColumn(USER_BUCKET, F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int"))


def _note(spark: SparkSession, staging: str, name: str, made_from: str | None) -> None:
    """Record that a staged table is complete and what it was made from; None takes that back."""
    row = spark.createDataFrame([(name, made_from, time.time_ns())], PROGRESS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(os.path.join(staging, "progress"))


def _staged_inputs(spark: SparkSession, staging: str) -> dict[str, str | None]:
    """What each complete staged table was made from."""
    noted = spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(staging, "progress"))
    return {row.table_name: row.input for row in noted.orderBy("noted_at").collect()}


def staged_runs(spark: SparkSession, root: str) -> list[str]:
    """Staging folders of all runs that refreshed ``root``."""
    folder = os.path.join(root, "_staging")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    runs = files.select(F.regexp_extract("path", "/_staging/([^/]+)/", 1).alias("run")).distinct().orderBy("run")
    return [os.path.join(folder, row.run) for row in runs.collect()]


def discard_staged(spark: SparkSession, staging: str) -> None:
    """Empty the staged tables of a run, which stages its input anew if it is started again."""
    for name in (*LAYER_ORDER, "rejected_ratings"):
        _note(spark, staging, name, None)
        overwrite_parquet(spark.range(0), os.path.join(staging, name))


def publish_staged(spark: SparkSession, staging: str, root: str, by_user: bool = False, stop_at: str | None = None) -> None:
    """Overwrite the four published tables and the quarantine by the staged ones of a run.

    ``by_user`` keeps each bucket of users in a folder of its own, so that later
    erasures rewrite only the folders of their users.
    """
    targets = [(layer, published_path(root, layer)) for layer in LAYER_ORDER]
    for name, path in [*targets, ("rejected_ratings", os.path.join(root, QUARANTINE_FOLDER))]:
        table = spark.read.parquet(os.path.join(staging, name))
        if by_user and "user_id" in table.columns:
            overwrite_parquet(_bucketed(table).hint("rebalance", USER_BUCKET), path, [USER_BUCKET])
        else:
            overwrite_parquet(table, path)
        if stop_at == f"publish:{name}":
            raise RefreshStopped(f"stopped after publishing {name}")


def _input_name(ratings: dict, movies: Row) -> str:
    """Identifies the input rows of a run; starts with the number of ratings."""
    return "/".join(str(v or 0) for v in (ratings.get("rows"), ratings.get("sum"), *movies))


def full_refresh(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    root: str,
    params: RunParameters | None = None,
    run_id: str = "local-run",
    triggers: DataFrame | None = None,
    stop_at: str | None = None,
    raise_on_failure: bool = False,
    *,
    ratings_path: str | None = None,
    movies_path: str | None = None,
    by_user: bool = False,
    new_root: bool = False,
) -> RefreshOutcome:
    """Refresh the published layers under ``root`` from raw rating and movie lines.

    The run's audit row takes its trigger from the row of ``triggers`` with this
    run_id, if there is one, and its input locations from ``ratings_path`` and
    ``movies_path``. ``by_user`` publishes tables with users in buckets of users.
    ``new_root`` is for a root of this run alone, which nobody reads before the
    outcome is known: the tables are written once, where they are published, and
    are left there if the gate fails.
    ``stop_at`` names a point at which to stop, for restart testing: a layer
    name (after its staged write), ``during:<layer>``, or ``publish:<layer>``.
    """
    params = params or RunParameters()
    staging = os.path.join(root, "_staging", run_key(params, run_id))

    def staged(name: str) -> str:
        if new_root:
            return os.path.join(root, QUARANTINE_FOLDER) if name == "rejected_ratings" else published_path(root, name)
        return os.path.join(staging, name)

    def write(df: DataFrame, folder: str) -> None:
        if not (new_root and by_user and "user_id" in df.columns):
            overwrite_parquet(df, staged(folder))
            return
        # Later tables read bronze by buckets, so few of these are in each of their tasks.
        rows = _bucketed(df)
        overwrite_parquet(rows.hint("rebalance", USER_BUCKET) if folder == "bronze_ratings" else rows, staged(folder), [USER_BUCKET])

    _note(spark, staging, "run", run_id)
    done = _staged_inputs(spark, staging)

    def stage(df: DataFrame, folder: str, name: str, made_from: Callable[[], str]) -> str:
        if done.get(folder):
            _note(spark, staging, folder, None)
        if stop_at == f"during:{name}":
            # A write cut short: some files land, but nothing says that they are complete.
            df.limit(1).write.mode("overwrite").parquet(staged(folder))
            raise RefreshStopped(f"stopped while writing {name}")
        write(df, folder)
        _note(spark, staging, folder, made_from())
        if stop_at == name:
            raise RefreshStopped(f"stopped after writing {name}")
        return made_from()

    # 1. bronze ratings. Staged tables are only taken up again by a run over the same input rows.
    movies_seen = movie_lines.agg(*_fingerprint(movie_lines.columns)).first()
    source = done.get("bronze_ratings")
    if source is None or source != _input_name(rating_lines.agg(*_fingerprint(rating_lines.columns)).first().asDict(), movies_seen):
        seen = Observation()
        lines = rating_lines.observe(seen, *_fingerprint(rating_lines.columns))
        source = stage(layer_ops.bronze_ratings(lines, params.run_ts), "bronze_ratings", "bronze_ratings",
                       lambda: _input_name(seen.get, movies_seen))

    def complete(name: str) -> bool:
        return done.get(name) == source

    # 2. bronze movies
    if not complete("bronze_movies"):
        stage(layer_ops.bronze_movies(movie_lines, params.run_ts), "bronze_movies", "bronze_movies", lambda: source)

    def stored(layer: str) -> DataFrame:
        return read_parquet(spark, staged(layer), LAYER_SCHEMAS[layer])

    # 3. silver from stored bronze: the range filter reaches the Parquet scan
    if not complete("silver_ratings_enriched"):
        silver = layer_ops.silver_enriched(stored("bronze_ratings"), stored("bronze_movies"))
        stage(silver, "silver_ratings_enriched", "silver", lambda: source)

    # 3b. the rows silver drops, quarantined beside it
    if not complete("rejected_ratings"):
        from ratings_lakehouse.plans.profiles import rejected_ratings

        stage(rejected_ratings(stored("bronze_ratings")), "rejected_ratings", "rejected", lambda: source)

    # 4. gold from stored silver
    if not complete("gold_movie_daily_metrics"):
        gold = layer_ops.gold_daily_metrics(stored("silver_ratings_enriched"))
        stage(gold, "gold_movie_daily_metrics", "gold", lambda: source)

    # 5. measure the staged tables and evaluate the gate
    tables = {layer: stored(layer) for layer in LAYER_ORDER}
    produced = {layer: spark.read.parquet(staged(layer)).drop(USER_BUCKET) for layer in LAYER_ORDER}
    require_conformance(produced)
    metrics_df = run_metrics(
        rating_lines, movie_lines, tables["bronze_ratings"], tables["bronze_movies"],
        tables["silver_ratings_enriched"], tables["gold_movie_daily_metrics"], params.as_of,
        source_ratings_rows=int(source.split("/")[0]),
    )
    metrics = metrics_df.first()
    if metrics["source_ratings_rows"] != metrics["bronze_ratings_rows"]:
        raise DataQualityError(
            f"bronze holds {metrics['bronze_ratings_rows']} of {metrics['source_ratings_rows']} source ratings"
        )
    metrics_row = spark.createDataFrame([metrics], metrics_df.schema)
    report = quality_gate_report(metrics_row).orderBy("check_order").collect()
    passed = all(r.passed for r in report)

    # 6. publish all four from this staging folder, only on a pass
    if passed and not new_root:
        publish_staged(spark, staging, root, by_user, stop_at)

    # 7. one audit row per run_id
    recorded = spark.createDataFrame([(run_id, None, None, None, None, None)], CONTEXT_SCHEMA)
    context = run_context(recorded if triggers is None else triggers, run_id)
    context = context.withColumns({
        "trigger_source": F.coalesce("trigger_source", F.lit("local-trigger")),
        "ratings_path": F.coalesce(F.lit(ratings_path), "ratings_path"),
        "movies_path": F.coalesce(F.lit(movies_path), "movies_path"),
    })
    append_audit(audit_rows(context, params.run_ts, metrics_row), os.path.join(root, "_audit"))

    outcome = RefreshOutcome(metrics, report, passed, staging, root)
    if not passed and raise_on_failure:
        raise DataQualityError("quality gate failed: " + "; ".join(outcome.failures()))
    return outcome


def full_refresh_from_csv(
    spark: SparkSession,
    ratings_csv: str,
    movies_csv: str,
    root: str,
    params: RunParameters | None = None,
    run_id: str = "local-run",
    triggers: DataFrame | None = None,
    raise_on_failure: bool = True,
) -> RefreshOutcome:
    """The refresh as one entry point over CSV exports: inputs must exist, ratings first."""
    require_sources(spark, ratings_csv, movies_csv)
    return full_refresh(
        spark, read_ratings_csv(spark, ratings_csv), read_movies_csv(spark, movies_csv), root, params, run_id, triggers,
        raise_on_failure=raise_on_failure, ratings_path=ratings_csv, movies_path=movies_csv,
    )


def require_clean_text(rating_lines: DataFrame, movie_lines: DataFrame) -> None:
    """Raise DataQualityError naming a malformed id, rating or timestamp, if there is any; missing values are fine."""
    for lines, checks in (
        (rating_lines, {"userId": integer_text_fails, "movieId": integer_text_fails, "rating": rating_text_fails, "timestamp": integer_text_fails}),
        (movie_lines, {"movieId": integer_text_fails}),
    ):
        failing = F.coalesce(*[F.when(fails(name), F.struct(F.lit(name).alias("column"), F.col(name).alias("text"))) for name, fails in checks.items()])
        found = lines.select(failing.alias("bad")).where(F.col("bad").isNotNull()).select("bad.*").first()
        if found:
            raise DataQualityError(f"malformed {found['column']}: {found['text']!r}")


def strict_refresh(
    spark: SparkSession, rating_lines: DataFrame, movie_lines: DataFrame, root: str, params: RunParameters | None = None
) -> RefreshOutcome:
    """The refresh for exports that must be clean: one malformed value fails it before anything is written."""
    require_clean_text(rating_lines, movie_lines)
    return full_refresh(spark, rating_lines, movie_lines, root, params)


def published_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the four published tables."""
    parts = [
        read_published(spark, root, layer).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("table_name"), "row_count")
        for layer in LAYER_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    from ratings_lakehouse.sources import tables

    return tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)


def full_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh of the folder's raw lines into a fresh publish root; its outcome row."""
    from ratings_lakehouse.workspace import new_job_dir

    ratings, movies = _raw(spark, folder)
    outcome = full_refresh(spark, ratings, movies, new_job_dir(spark, "full_refresh"),
                           ratings_path=f"{folder}/rating_lines.parquet", movies_path=f"{folder}/movie_lines.parquet")
    return outcome.as_dataframe(spark)


def staged_row_counts(spark: SparkSession, staging: str) -> DataFrame:
    """(table_name, row_count) of the four staged tables of a run."""
    parts = [
        read_parquet(spark, os.path.join(staging, layer), LAYER_SCHEMAS[layer])
        .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("table_name"), "row_count")
        for layer in LAYER_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_restart_job(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped while writing silver, then started again.

    Returns the row counts of the published tables; when the gate fails
    nothing is published, and the counts are those of the staged tables the
    run kept back.
    """
    from ratings_lakehouse.workspace import new_job_dir

    ratings, movies = _raw(spark, folder)
    root = new_job_dir(spark, "refresh_restart")
    try:
        full_refresh(spark, ratings, movies, root, run_id="restart", stop_at="during:silver")
    except RefreshStopped:
        pass
    outcome = full_refresh(spark, ratings, movies, root, run_id="restart")
    if outcome.passed:
        return published_row_counts(spark, root)
    return staged_row_counts(spark, outcome.staging)


def layer_schema_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns of each layer against the tables a refresh stages."""
    from ratings_lakehouse.plans.schema import layer_schema_check
    from ratings_lakehouse.workspace import new_job_dir

    ratings, movies = _raw(spark, folder)
    outcome = full_refresh(spark, ratings, movies, new_job_dir(spark, "layer_schema_check"))
    produced = {layer: spark.read.parquet(os.path.join(outcome.staging, layer)) for layer in LAYER_ORDER}
    return layer_schema_check(spark, produced)


# DuckDB statements of the refresh outcome and the published row counts, with
# the default load and check times, over views named rating_lines and movie_lines.
def _outcome_sql() -> str:
    from ratings_lakehouse.plans.metrics import DQ_GATE_SQL, RUN_METRICS_SQL

    return (
        "SELECT m.*, (SELECT bool_and(passed) FROM (" + DQ_GATE_SQL + ") g) AS gate_passed FROM ("
        + RUN_METRICS_SQL + ") m"
    )


FULL_REFRESH_SQL = _outcome_sql()


def _counts_sql() -> str:
    from ratings_lakehouse.plans.metrics import RUN_METRICS_SQL

    return (
        "SELECT table_name, row_count FROM (" + RUN_METRICS_SQL + ") m, LATERAL (VALUES "
        "('bronze_ratings', m.bronze_ratings_rows), ('bronze_movies', m.bronze_movies_rows), "
        "('silver_ratings_enriched', m.silver_rows), ('gold_movie_daily_metrics', m.gold_rows)) "
        "AS v(table_name, row_count)"
    )


REFRESH_RESTART_SQL = _counts_sql()
