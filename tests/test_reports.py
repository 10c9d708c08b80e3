import pytest

from ratings_lakehouse.plans import metrics, profiles
from tests.oracle import assert_same_rows

CASES = [
    (metrics.run_metrics_job, metrics.RUN_METRICS_SQL),
    (metrics.dq_gate_job, metrics.DQ_GATE_SQL),
    (profiles.source_key_uniqueness_job, profiles.SOURCE_KEY_UNIQUENESS_SQL),
    (profiles.movie_key_conflicts_job, profiles.MOVIE_KEY_CONFLICTS_SQL),
    (profiles.rating_cast_rejects_job, profiles.RATING_CAST_REJECTS_SQL),
    (profiles.movie_cast_rejects_job, profiles.MOVIE_CAST_REJECTS_SQL),
    (profiles.rejected_ratings_job, profiles.REJECTED_RATINGS_SQL),
    (profiles.rating_value_profile_job, profiles.RATING_VALUE_PROFILE_SQL),
    (profiles.per_file_quality_job, profiles.PER_FILE_QUALITY_SQL),
    (profiles.landed_daily_quality_job, profiles.LANDED_DAILY_QUALITY_SQL),
    (profiles.landing_freshness_job, profiles.LANDING_FRESHNESS_SQL),
    (profiles.late_arrival_report_job, profiles.LATE_ARRIVAL_REPORT_SQL),
    (profiles.column_null_profile_job, profiles.COLUMN_NULL_PROFILE_SQL),
    (profiles.duplicate_rating_lines_job, profiles.DUPLICATE_RATING_LINES_SQL),
    (profiles.orphan_ratings_job, profiles.ORPHAN_RATINGS_SQL),
    (profiles.gold_reconciliation_job, profiles.GOLD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_duckdb(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)
