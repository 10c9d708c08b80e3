import pytest

from ratings_lakehouse.plans import incremental
from tests.oracle import assert_same_rows

CASES = [
    (incremental.bronze_incremental_append_job, incremental.BRONZE_INCREMENTAL_APPEND_SQL),
    (incremental.gold_incremental_merge_job, incremental.GOLD_INCREMENTAL_MERGE_SQL),
    (incremental.current_user_ratings_job, incremental.CURRENT_USER_RATINGS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_incremental_matches_duckdb(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_batches_give_the_same_current_ratings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    from ratings_lakehouse.sources import tables

    one_load = incremental.current_user_ratings(tables.rating_lines(spark, folder))
    merged = incremental.current_user_ratings_job(spark, folder)
    assert one_load.exceptAll(merged).count() == 0
    assert merged.exceptAll(one_load).count() == 0
