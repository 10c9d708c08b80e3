"""Streams checked against DuckDB, and stopped and restarted over a multi-file landing folder."""

import os

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.plans import incremental
from ratings_lakehouse.sources import tables
from ratings_lakehouse.streaming import jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.streaming_dedup_lines_job, jobs.STREAMING_DEDUP_LINES_SQL),
    (jobs.streaming_gold_daily_job, jobs.STREAMING_GOLD_DAILY_SQL),
    (jobs.streaming_gold_watermarked_job, jobs.STREAMING_GOLD_WATERMARKED_SQL),
    (jobs.streaming_hourly_movie_counts_job, jobs.STREAMING_HOURLY_MOVIE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_matches_duckdb(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.001"
    assert_same_rows(job(spark, folder), folder, sql)


def _landing(spark, data_dir, scratch_dir):
    """rating_lines split into one file per landed year, as arrivals would land."""
    landing = os.path.join(scratch_dir, "landing")
    lines = tables.rating_lines(spark, f"{data_dir}/sf0.001")
    years = [r[0] for r in lines.select(F.year("landed_at")).distinct().orderBy(F.col("year(landed_at)")).collect()]
    for i, year in enumerate(years):
        part = lines.where(F.year("landed_at") == year).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(scratch_dir, "years", str(i)))
        [name] = [f for f in os.listdir(os.path.join(scratch_dir, "years", str(i))) if f.endswith(".parquet")]
        os.makedirs(landing, exist_ok=True)
        os.link(os.path.join(scratch_dir, "years", str(i), name), os.path.join(landing, f"lines-{i:03d}.parquet"))
    return landing, lines


def test_bronze_ingest_survives_restart(spark, data_dir, scratch_dir):
    landing, lines = _landing(spark, data_dir, scratch_dir)
    root = os.path.join(scratch_dir, "sink")
    # First run processes two files, then the query is stopped.
    q = jobs.start_bronze_ingest(jobs.landed_stream(spark, landing, "*.parquet", max_files=1), root,
                                 available_now=False)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    # Restarted with the same checkpoint, it finishes the rest.
    jobs.run_to_end(jobs.start_bronze_ingest(jobs.landed_stream(spark, landing, "*.parquet", 1), root))
    out = jobs.read_streamed_bronze(spark, root)
    assert out.count() == lines.count()
    key = ["source_file", "landed_at", "user_id", "movie_id", "rating_ts"]
    typed = out.select(*key)
    from ratings_lakehouse.operators.typing import type_rating_lines
    expected = type_rating_lines(lines, F.current_timestamp(), keep_lineage=True).select(*key)
    assert typed.exceptAll(expected).count() == 0 and expected.exceptAll(typed).count() == 0


def test_gold_stream_restart_equals_batch(spark, data_dir, scratch_dir):
    landing, lines = _landing(spark, data_dir, scratch_dir)
    root = os.path.join(scratch_dir, "gold")
    movies = tables.movie_lines(spark, f"{data_dir}/sf0.001")
    jobs.run_to_end(jobs.start_gold_daily(spark, jobs.landed_stream(spark, landing, "*.parquet", 2), movies, root))
    jobs.run_to_end(jobs.start_gold_daily(spark, jobs.landed_stream(spark, landing, "*.parquet", 2), movies, root))
    folder = f"{data_dir}/sf0.001"
    assert_same_rows(jobs.read_gold_state(spark, root), folder, jobs.STREAMING_GOLD_DAILY_SQL)


def test_late_table_and_counted_lines_make_up_all_lines(spark, data_dir, scratch_dir):
    from tests.oracle import duckdb_rows

    folder = f"{data_dir}/sf0.001"
    root = os.path.join(scratch_dir, "wm")
    jobs.run_to_end(jobs.start_gold_watermarked(spark, jobs.table_stream(spark, folder),
                                                tables.movie_lines(spark, folder), root))
    late = spark.read.parquet(os.path.join(root, "late_ratings"))
    [(want_late,)] = duckdb_rows(folder, """
        SELECT count(*) FROM rating_lines
        WHERE regexp_full_match(trim("timestamp", ' '), '[+-]?[0-9]+')
          AND epoch_us(landed_at) > (CAST(floor(CAST(trim("timestamp", ' ') AS BIGINT) / 86400) AS BIGINT) + 1)
                                    * 86400000000 + 48 * 3600000000""")
    assert late.count() == want_late > 0
    assert {"user_id", "movie_id", "rating", "rating_ts", "rated_at", "landed_at"} <= set(late.columns)


def test_days_are_held_back_until_they_close(spark, data_dir, scratch_dir):
    folder, root = f"{data_dir}/sf0.001", os.path.join(scratch_dir, "held")
    lines, movies = tables.rating_lines(spark, folder), tables.movie_lines(spark, folder)
    cut = F.lit("2021-06-15 12:00:00").cast("timestamp")
    table = os.path.join(scratch_dir, "in", "rating_lines.parquet")  # a folder of part files
    run = lambda: jobs.run_to_end(jobs.start_gold_watermarked(spark, jobs.table_stream(spark, os.path.join(scratch_dir, "in")), movies, root))
    lines.where(F.col("landed_at") < cut).write.parquet(table)
    run()
    early = jobs.read_closed_gold(spark, root)
    latest = lines.where(F.col("landed_at") < cut).agg(F.max("landed_at").cast("string")).first()[0]
    early = set(map(tuple, early.collect()))
    lines.where(F.col("landed_at") >= cut).write.mode("append").parquet(table)
    run()
    jobs.close_open_days(spark, root)
    final = jobs.read_closed_gold(spark, root)
    closed = final.where(F.date_add("rating_date", 3).cast("timestamp") < F.lit(latest).cast("timestamp"))
    assert early and early == set(map(tuple, closed.collect()))
    assert_same_rows(final, folder, jobs.STREAMING_GOLD_WATERMARKED_SQL)


def test_dedup_survives_restart(spark, data_dir, scratch_dir):
    landing, _ = _landing(spark, data_dir, scratch_dir)
    root = os.path.join(scratch_dir, "dedup")
    q = jobs.start_dedup(spark, jobs.landed_stream(spark, landing, "*.parquet", max_files=1), root)
    while q.lastProgress is None:
        q.awaitTermination(0.2)
    q.stop()
    jobs.run_to_end(jobs.start_dedup(spark, jobs.landed_stream(spark, landing, "*.parquet", max_files=1), root))
    folder = f"{data_dir}/sf0.001"
    got = jobs.read_replaced(spark, root, "lines", [*jobs.RAW_KEYS, "source_file", "landed_at"])
    assert_same_rows(got, folder, jobs.STREAMING_DEDUP_LINES_SQL)


def test_state_stays_on_disk_in_shares_of_bounded_size(spark, data_dir, scratch_dir):
    landing, _ = _landing(spark, data_dir, scratch_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    jobs.run_to_end(jobs.start_hourly_counts(spark, jobs.landed_stream(spark, landing), os.path.join(scratch_dir, "hourly"), 3))
    state = os.path.join(scratch_dir, "hourly", "_checkpoints", "hourly", "state", "0")
    assert {"0", "1", "2"} <= set(os.listdir(state)) and any(f.endswith(".zip") for f in os.listdir(os.path.join(state, "0")))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    slots = jobs.default_state_partitions(spark)
    assert jobs.default_state_partitions(spark, 1000 * jobs.STATE_ROWS * slots) == 1000 * slots


def test_first_batch_stopped_before_its_copy_is_repeated_with_its_state(spark, data_dir, scratch_dir, monkeypatch):
    landing, _ = _landing(spark, data_dir, scratch_dir)
    root, write = os.path.join(scratch_dir, "stopped"), incremental.overwrite_parquet
    start = lambda: jobs.start_dedup(spark, jobs.landed_stream(spark, landing, "*.parquet", max_files=3), root)

    def stopping(df, path, *more):
        write(df, path, *more)
        if path.endswith(".complete"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "overwrite_parquet", stopping)
    with pytest.raises(Exception):
        jobs.run_to_end(start())
    monkeypatch.undo()
    jobs.run_to_end(start())
    got = jobs.read_replaced(spark, root, "lines", [*jobs.RAW_KEYS, "source_file", "landed_at"])
    assert_same_rows(got, f"{data_dir}/sf0.001", jobs.STREAMING_DEDUP_LINES_SQL)
