import pytest

from ratings_lakehouse.plans import layers
from tests.oracle import assert_same_rows

CASES = [
    (layers.bronze_ratings_job, layers.BRONZE_RATINGS_SQL),
    (layers.bronze_movies_job, layers.BRONZE_MOVIES_SQL),
    (layers.silver_enriched_job, layers.SILVER_ENRICHED_SQL),
    (layers.gold_daily_metrics_job, layers.GOLD_DAILY_METRICS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_layer_matches_duckdb(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    n = assert_same_rows(job(spark, folder), folder, sql)
    assert n > 0
