"""What a refresh reads and records."""

import datetime as dt

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.plans import refresh
from ratings_lakehouse.plans.runs import CONTEXT_COLUMNS, read_audit
from ratings_lakehouse.sources import tables


def test_ratings_are_read_once_and_again_only_to_compare_a_restart(spark, data_dir, scratch_dir):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched, total = lines.mapInArrow(counted, lines.schema), lines.count()
    first = refresh.full_refresh(spark, watched, movies, scratch_dir)
    assert first.passed and read.value == total == first.metrics.source_ratings_rows
    assert refresh.full_refresh(spark, watched, movies, scratch_dir).metrics == first.metrics and read.value == 2 * total
    fewer = refresh.full_refresh(spark, watched.where("userId is not null"), movies, scratch_dir)
    assert fewer.metrics.source_ratings_rows == lines.where("userId is not null").count() < total
    assert refresh.read_published(spark, scratch_dir, "bronze_ratings").count() == fewer.metrics.source_ratings_rows


def test_audit_row_names_the_run_its_inputs_and_its_trigger(spark, data_dir, scratch_dir):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    run_ts = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
    done = refresh.full_refresh(spark, lines, movies, scratch_dir, RunParameters(run_ts, run_ts), ratings_path="/in/r", movies_path="/in/m")
    row = read_audit(spark, f"{scratch_dir}/_audit").first().asDict()
    assert row == {"run_id": "local-run", "trigger_source": "local-trigger", "scheduled_at": None, "dag_id": None, "ratings_path": "/in/r",
                   "movies_path": "/in/m", "run_ts": dt.datetime(2025, 2, 1), **done.metrics.asDict()}

    # A made-up recorded trigger; its input locations give way to the run's own.
    triggers = spark.createDataFrame([("nightly", "cron", "2025-02-01T00:00:00Z", None, "/old/r", "/old/m")], refresh.CONTEXT_SCHEMA)
    refresh.full_refresh(spark, lines, movies, scratch_dir, run_id="nightly", triggers=triggers, ratings_path="/in/r")
    rows = {r.run_id: r for r in read_audit(spark, f"{scratch_dir}/_audit").collect()}
    assert len(rows) == 2 and tuple(rows["nightly"][c] for c in CONTEXT_COLUMNS) == ("cron", "2025-02-01T00:00:00Z", None, "/in/r", "/old/m")


def test_no_ratings_fail_the_gate_and_leave_a_row(spark, data_dir, scratch_dir):
    lines, movies = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    empty = refresh.full_refresh(spark, spark.createDataFrame([], lines.schema), movies, scratch_dir)
    assert not empty.passed and empty.metrics.source_ratings_rows == 0
    assert read_audit(spark, f"{scratch_dir}/_audit").count() == 1
