import pytest

from ratings_lakehouse.plans import refresh, runs
from tests.oracle import assert_same_rows

CASES = [
    (runs.trigger_context_resolve_job, runs.TRIGGER_CONTEXT_RESOLVE_SQL),
    (refresh.full_refresh_job, refresh.FULL_REFRESH_SQL),
    (refresh.refresh_restart_job, refresh.REFRESH_RESTART_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_refresh_outcome_matches_duckdb(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)
