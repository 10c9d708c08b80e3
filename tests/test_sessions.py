"""Rating sessions of a stream, whatever the order of arrival."""

import os

import pytest
from pyspark.sql import functions as F
from ratings_lakehouse.streaming import jobs, sessions
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_match_duckdb(spark, data_dir, sf):
    assert assert_same_rows(sessions.rating_sessions_job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", sessions.RATING_SESSIONS_SQL) > 1_000


def test_late_ratings_extend_and_merge_sessions_across_restarts(spark, scratch_dir):
    # Made-up minutes at which one user rates; each list lands on its own, and the stream stops in between.
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    arrivals = [[0, 20, 100, 400], [75, 130], [50], [431, 50]]
    seen = []
    for minutes in arrivals:
        rows = [("7", str(m % 3), "4.0", str(m * 60)) for m in minutes]
        spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string").coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(sessions.start_sessions(spark, jobs.landed_stream(spark, landing, max_files=1), root))
        found = sessions.read_sessions(spark, root).orderBy("session_start")
        seen.append([(r.a // 60, r.b // 60, r.n) for r in found.select(F.unix_seconds("session_start").alias("a"), F.unix_seconds("session_end").alias("b"), F.col("ratings_count").alias("n")).collect()])
    assert seen == [
        [(0, 20, 2), (100, 100, 1), (400, 400, 1)],
        [(0, 20, 2), (75, 130, 3), (400, 400, 1)],
        [(0, 130, 6), (400, 400, 1)],
        [(0, 130, 7), (400, 400, 1), (431, 431, 1)],
    ]
