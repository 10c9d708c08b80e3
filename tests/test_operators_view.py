import pytest

from ratings_lakehouse.plans import operators_view as ov
from tests.oracle import assert_same_rows

NAMES = [n[: -len("_SQL")].lower() for n in dir(ov) if n.endswith("_SQL") and not n.startswith("_")
         and n != "LAYERS_CTE_SQL"]


@pytest.mark.parametrize("name", sorted(NAMES))
def test_building_block_matches_duckdb(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    assert_same_rows(getattr(ov, f"{name}_job")(spark, folder), folder, getattr(ov, f"{name.upper()}_SQL"))


def test_gate_rules_partition_the_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    orders = []
    for job in (ov.dq_required_metrics_job, ov.dq_non_empty_job, ov.dq_row_reconciliation_job,
                ov.dq_completeness_job, ov.dq_uniqueness_job, ov.dq_validity_job, ov.dq_freshness_job):
        orders += [r.check_order for r in job(spark, folder).collect()]
    assert sorted(orders) == list(range(1, 22))


def test_conform_refuses_missing_columns(spark):
    from ratings_lakehouse.errors import DataQualityError

    df = spark.createDataFrame([(1,)], "movie_id bigint")
    with pytest.raises(DataQualityError, match="title"):
        ov.conform_to_layer(df, "bronze_movies")
