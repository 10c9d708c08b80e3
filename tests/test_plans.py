"""Physical plans: filters reach the Parquet scan, aggregation is partial, no Python in the core."""

import os

from ratings_lakehouse.plans import insights, layers, refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_filter_reaches_stored_bronze_scan(spark, data_dir, scratch_dir):
    built = layers.layers_from_folder(spark, f"{data_dir}/sf0.001")
    built["bronze_ratings"].write.parquet(os.path.join(scratch_dir, "br"))
    built["bronze_movies"].write.parquet(os.path.join(scratch_dir, "bm"))
    br = spark.read.schema(refresh.LAYER_SCHEMAS["bronze_ratings"]).parquet(os.path.join(scratch_dir, "br"))
    bm = spark.read.schema(refresh.LAYER_SCHEMAS["bronze_movies"]).parquet(os.path.join(scratch_dir, "bm"))
    plan = _plan(layers.silver_enriched(br, bm))
    assert "GreaterThanOrEqual(rating,0.5)" in plan and "LessThanOrEqual(rating,5.0)" in plan
    assert "ingested_at" not in plan.split("ReadSchema: struct<movie_id")[1].split(">")[0]


def test_gold_aggregates_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(layers.gold_daily_metrics_job(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan


def test_core_plans_stay_in_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (layers.gold_daily_metrics_job, insights.rolling_7day_movie_avg_job,
                insights.genre_daily_metrics_job, insights.daily_totals_job):
        df = job(spark, folder)
        df.collect()
        plan = _plan(df)
        assert "isFinalPlan=true" in plan
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow"):
            assert python_node not in plan, (job.__name__, python_node)
        assert "WholeStageCodegen" in plan or "*(" in plan
