"""Silences of landing feeds, during and after them."""

import datetime as dt
import os

import pytest

from ratings_lakehouse.streaming import jobs, silences
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silences_match_duckdb(spark, data_dir, sf):
    assert assert_same_rows(silences.landing_silence_alerts_job(spark, f"{data_dir}/{sf}"), f"{data_dir}/{sf}", silences.LANDING_SILENCE_ALERTS_SQL) > 10


def test_an_alert_is_open_during_the_silence_and_closed_after_it(spark, scratch_dir):
    # Made-up hours at which files of feed 07 land; the stream stops after each list.
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    at = lambda hour: dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour)
    seen = []
    for hours, check in (([0, 10, 34], 58), ([], 59), ([70], 71), ([60, 71], 72)):
        if hours:
            rows = [("1", "1", "x", "1", "part-3-07.csv", at(h)) for h in hours]
            schema = "userId string, movieId string, rating string, timestamp string, source_file string, landed_at timestamp"
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.run_to_end(silences.start_arrivals(spark, jobs.landed_stream(spark, landing, max_files=1), root))
        seen.append([tuple(r) for r in silences.read_silences(spark, root, as_of=at(check)).collect()])
    assert seen == [[], [("07", at(34), at(58), None)], [("07", at(34), at(58), at(70))], [("07", at(34), at(58), at(60))]]
    assert silences.read_silences(spark, root, as_of=at(40)).collect() == []
