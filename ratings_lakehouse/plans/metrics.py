"""Run metrics of a refresh and the quality gate that decides whether it publishes.

The metrics are one row: six layer row counts and four quality values
(completeness, uniqueness, validity, freshness). Each input table is measured
in a single pass; the passes are combined with a union and one final
aggregate, so the row is a lazy DataFrame and no table is scanned twice.

The gate turns the row into 21 checks in a fixed order and reports every
failure, not only the first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.config import (
    COMPLETENESS_MIN_PCT,
    FRESHNESS_MAX_HOURS,
    UNIQUENESS_MIN_PCT,
    VALIDITY_MIN_PCT,
    RunParameters,
)
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions import percent_half_up
from ratings_lakehouse.operators.validate import valid_rating
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL, layers_from_folder

COUNT_COLUMNS = [
    "source_ratings_rows", "source_movies_rows", "bronze_ratings_rows",
    "bronze_movies_rows", "silver_rows", "gold_rows",
]
QUALITY_COLUMNS = [
    "dq_completeness_rating_pct", "dq_uniqueness_movie_id_pct",
    "dq_valid_rating_range_pct", "dq_freshness_hours",
]
METRIC_COLUMNS = COUNT_COLUMNS + QUALITY_COLUMNS



def _one_pass(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    cols = [c.alias(n) for n, c in aggs.items()]
    return df.groupBy(*keys).agg(*cols) if keys else df.agg(*cols)


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def run_metrics(
    source_ratings: DataFrame,
    source_movies: DataFrame,
    bronze_ratings: DataFrame,
    bronze_movies: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    as_of: dt.datetime,
    keys: list[str] | None = None,
    source_ratings_rows: int | None = None,
) -> DataFrame:
    """The ten run metrics measured on the given tables: one row, or one per ``keys``.

    ``source_ratings_rows`` replaces the scan of the raw ratings when the count
    was already observed while bronze was written.
    """
    keys = list(keys or [])
    parts = [
        _one_pass(source_movies, keys, source_movies_rows=F.count(F.lit(1))),
        _one_pass(
            bronze_ratings, keys,
            bronze_ratings_rows=F.count(F.lit(1)),
            _non_null=F.count("rating"),
            _valid=F.count_if(valid_rating("rating")),
            _latest_ingest=F.max("ingested_at"),
        ),
        _one_pass(
            bronze_movies, keys,
            bronze_movies_rows=F.count(F.lit(1)),
            _distinct_keys=distinct_with_null("movie_id"),
        ),
        _one_pass(silver, keys, silver_rows=F.count(F.lit(1))),
        _one_pass(gold, keys, gold_rows=F.count(F.lit(1))),
    ]
    if source_ratings_rows is None:
        parts.insert(0, _one_pass(source_ratings, keys, source_ratings_rows=F.count(F.lit(1))))
    union = parts[0]
    for df in parts[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    values = [F.max(c).alias(c) for c in union.columns if c not in keys]
    row = union.groupBy(*keys).agg(*values) if keys else union.agg(*values)
    if source_ratings_rows is not None:
        row = row.withColumn("source_ratings_rows", F.lit(source_ratings_rows))
    as_of_col = F.lit(as_of).cast("timestamp")
    freshness = F.round(
        (F.unix_seconds(as_of_col) - F.unix_seconds(F.col("_latest_ingest"))) / 3600.0, 6
    )
    return row.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS],
        percent_half_up("_non_null", "bronze_ratings_rows").alias("dq_completeness_rating_pct"),
        percent_half_up("_distinct_keys", "bronze_movies_rows").alias("dq_uniqueness_movie_id_pct"),
        percent_half_up("_valid", "bronze_ratings_rows").alias("dq_valid_rating_range_pct"),
        freshness.cast("double").alias("dq_freshness_hours"),
    )


def quality_gate_report(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The 21 checks of the gate on a metrics row, in order.

    1-10 every metric is reported (a NULL value still counts as reported);
    11-16 each count is positive; 17 silver has no more rows than bronze
    ratings; 18-21 completeness, uniqueness, validity and freshness against
    their inclusive thresholds. A NULL observed value fails.
    """
    present = set(metrics.columns) - set(keys or [])
    checks: list[Column] = []

    def check(order: int, rule: str, metric: str, observed: Column, threshold: Column, passed: Column):
        checks.append(
            F.struct(
                F.lit(order).cast("int").alias("check_order"),
                F.lit(rule).alias("rule"),
                F.lit(metric).alias("metric"),
                observed.cast("double").alias("observed"),
                threshold.cast("double").alias("threshold"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )

    def metric(name: str) -> Column:
        return F.col(name).cast("double") if name in present else F.lit(None).cast("double")

    for i, name in enumerate(METRIC_COLUMNS, start=1):
        observed = F.lit(1.0 if name in present else 0.0)
        check(i, "required", name, observed, F.lit(1.0), observed >= 1.0)
    for i, name in enumerate(COUNT_COLUMNS, start=11):
        check(i, "positive", name, metric(name), F.lit(0.0), metric(name) > 0)
    check(17, "reconciliation", "silver_rows", metric("silver_rows"),
          metric("bronze_ratings_rows"), metric("silver_rows") <= metric("bronze_ratings_rows"))
    for order, rule, name, limit, at_least in [
        (18, "completeness", "dq_completeness_rating_pct", COMPLETENESS_MIN_PCT, True),
        (19, "uniqueness", "dq_uniqueness_movie_id_pct", UNIQUENESS_MIN_PCT, True),
        (20, "validity", "dq_valid_rating_range_pct", VALIDITY_MIN_PCT, True),
        (21, "freshness", "dq_freshness_hours", FRESHNESS_MAX_HOURS, False),
    ]:
        passed = metric(name) >= limit if at_least else metric(name) <= limit
        check(order, rule, name, metric(name), F.lit(limit), passed)
    return metrics.select(*(keys or []), F.inline(F.array(*checks)))


def failed_checks(report: DataFrame) -> list[str]:
    """Descriptions of the failed checks (at most 21 small rows reach the driver)."""
    rows = report.where(~F.col("passed")).orderBy("check_order").collect()
    return [
        f"{r.check_order}:{r.rule}({r.metric}) observed={r.observed} threshold={r.threshold}"
        for r in rows
    ]


def enforce_gate(report: DataFrame) -> None:
    """Raise DataQualityError naming every failed check."""
    failures = failed_checks(report)
    if failures:
        raise DataQualityError("quality gate failed: " + "; ".join(failures))


def metrics_of_layers(layers: dict[str, DataFrame], source_ratings: DataFrame,
                      source_movies: DataFrame, as_of: dt.datetime) -> DataFrame:
    return run_metrics(
        source_ratings, source_movies, layers["bronze_ratings"], layers["bronze_movies"],
        layers["silver"], layers["gold"], as_of,
    )


def run_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    from ratings_lakehouse.sources import tables

    params = RunParameters()
    layers = layers_from_folder(spark, folder, params)
    return metrics_of_layers(
        layers, tables.rating_lines(spark, folder), tables.movie_lines(spark, folder), params.as_of
    )


def dq_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_gate_report(run_metrics_job(spark, folder))


def empty_metrics_row(spark: SparkSession) -> DataFrame:
    """A metrics row of NULLs, the shape the gate expects."""
    schema = T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
        + [T.StructField(c, T.DoubleType()) for c in QUALITY_COLUMNS]
    )
    return spark.createDataFrame([tuple([None] * len(METRIC_COLUMNS))], schema)


# DuckDB statement of the run metrics with the default load and check times.
RUN_METRICS_SQL = LAYERS_CTE_SQL + """
SELECT
  (SELECT count(*) FROM rating_lines) AS source_ratings_rows,
  (SELECT count(*) FROM movie_lines) AS source_movies_rows,
  (SELECT count(*) FROM bronze_ratings) AS bronze_ratings_rows,
  (SELECT count(*) FROM bronze_movies) AS bronze_movies_rows,
  (SELECT count(*) FROM silver) AS silver_rows,
  (SELECT count(*) FROM gold) AS gold_rows,
  (SELECT CAST((CAST(count(rating) AS HUGEINT) * 200000000 + count(*)) // (2 * count(*)) AS DOUBLE) / 1000000
     FROM bronze_ratings) AS dq_completeness_rating_pct,
  (SELECT CAST(((count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END))
                * CAST(200000000 AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000000
     FROM bronze_movies) AS dq_uniqueness_movie_id_pct,
  (SELECT CAST((CAST(count(CASE WHEN rating BETWEEN 0.5 AND 5.0 THEN 1 END) AS HUGEINT) * 200000000
                + count(*)) // (2 * count(*)) AS DOUBLE) / 1000000
     FROM bronze_ratings) AS dq_valid_rating_range_pct,
  (SELECT round((epoch(TIMESTAMP '2025-01-01 01:00:00') - epoch(max(ingested_at))) / 3600.0, 6)
     FROM bronze_ratings) AS dq_freshness_hours
"""

DQ_GATE_SQL = """
WITH m AS (""" + RUN_METRICS_SQL + """),
checks AS (
  SELECT 1 AS check_order, 'required' AS rule, 'source_ratings_rows' AS metric, 1.0 AS observed, 1.0 AS threshold FROM m
  UNION ALL SELECT 2, 'required', 'source_movies_rows', 1.0, 1.0 FROM m
  UNION ALL SELECT 3, 'required', 'bronze_ratings_rows', 1.0, 1.0 FROM m
  UNION ALL SELECT 4, 'required', 'bronze_movies_rows', 1.0, 1.0 FROM m
  UNION ALL SELECT 5, 'required', 'silver_rows', 1.0, 1.0 FROM m
  UNION ALL SELECT 6, 'required', 'gold_rows', 1.0, 1.0 FROM m
  UNION ALL SELECT 7, 'required', 'dq_completeness_rating_pct', 1.0, 1.0 FROM m
  UNION ALL SELECT 8, 'required', 'dq_uniqueness_movie_id_pct', 1.0, 1.0 FROM m
  UNION ALL SELECT 9, 'required', 'dq_valid_rating_range_pct', 1.0, 1.0 FROM m
  UNION ALL SELECT 10, 'required', 'dq_freshness_hours', 1.0, 1.0 FROM m
  UNION ALL SELECT 11, 'positive', 'source_ratings_rows', source_ratings_rows, 0.0 FROM m
  UNION ALL SELECT 12, 'positive', 'source_movies_rows', source_movies_rows, 0.0 FROM m
  UNION ALL SELECT 13, 'positive', 'bronze_ratings_rows', bronze_ratings_rows, 0.0 FROM m
  UNION ALL SELECT 14, 'positive', 'bronze_movies_rows', bronze_movies_rows, 0.0 FROM m
  UNION ALL SELECT 15, 'positive', 'silver_rows', silver_rows, 0.0 FROM m
  UNION ALL SELECT 16, 'positive', 'gold_rows', gold_rows, 0.0 FROM m
  UNION ALL SELECT 17, 'reconciliation', 'silver_rows', silver_rows, bronze_ratings_rows FROM m
  UNION ALL SELECT 18, 'completeness', 'dq_completeness_rating_pct', dq_completeness_rating_pct, 99.0 FROM m
  UNION ALL SELECT 19, 'uniqueness', 'dq_uniqueness_movie_id_pct', dq_uniqueness_movie_id_pct, 100.0 FROM m
  UNION ALL SELECT 20, 'validity', 'dq_valid_rating_range_pct', dq_valid_rating_range_pct, 99.0 FROM m
  UNION ALL SELECT 21, 'freshness', 'dq_freshness_hours', dq_freshness_hours, 24.0 FROM m
)
SELECT CAST(check_order AS INTEGER) AS check_order, rule, metric,
       CAST(observed AS DOUBLE) AS observed, CAST(threshold AS DOUBLE) AS threshold,
       COALESCE(CASE WHEN rule = 'required' THEN observed >= threshold
                     WHEN rule = 'positive' THEN observed > threshold
                     WHEN rule IN ('reconciliation', 'freshness') THEN observed <= threshold
                     ELSE observed >= threshold END, false) AS passed
FROM checks
"""
