"""Active users of day ranges against exact counts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.plans import active_users
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_all_ranges_are_within_the_error_bounds(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    got = {(r.first_day, r.last_day): r for r in active_users.active_users_any_range_job(spark, folder).collect()}
    exact = duckdb_rows(folder, active_users.EXACT_ACTIVE_USERS_SQL)
    assert len(got) == len(exact) > 1_000
    errors = []
    for first, last, ratings, users in exact:
        row = got[first, last]
        assert row.ratings_count == ratings and abs(row.approx_users - users) <= max(1, 0.1 * users)
        errors.append(row.approx_users / users - 1)
    assert np.sqrt(np.mean(np.square(errors))) <= 0.03


def test_many_users_and_figures_added_later(spark, data_dir, scratch_dir):
    # Made-up ratings: 40,000 users on two days, half of them on both.
    rows = spark.range(60_000).select(
        (F.col("id") % 40_000).alias("user_id"), F.lit(4.0).alias("rating"), (F.when(F.col("id") < 40_000, 0).otherwise(1) * 86_400).cast("long").alias("rating_ts"))
    active_users.append_days(rows.where("user_id % 2 = 0"), scratch_dir + "/days")
    active_users.append_days(rows.where("user_id % 2 = 1"), scratch_dir + "/days")
    days = spark.read.schema(active_users.DAYS_SCHEMA).parquet(scratch_dir + "/days")
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(n)
    ranges = spark.createDataFrame([(day(0), day(1)), (day(0), day(1)), (day(1), day(1)), (day(5), day(9)), (day(1), day(0))], "first_day date, last_day date")
    got = {(r.first_day, r.last_day): (r.ratings_count, r.approx_users) for r in active_users.active_users(days, ranges).collect()}
    assert len(got) == 4 and got[day(5), day(9)] == got[day(1), day(0)] == (0, 0)
    assert got[day(0), day(1)][0] == 60_000 and abs(got[day(0), day(1)][1] / 40_000 - 1) < 0.06
    assert got[day(1), day(1)][0] == 20_000 and abs(got[day(1), day(1)][1] / 20_000 - 1) < 0.06
    assert days.agg(F.max(F.length("users"))).first()[0] < 5_000
