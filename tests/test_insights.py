import pytest

from ratings_lakehouse.plans import insights
from tests.oracle import assert_same_rows

CASES = [
    (insights.latest_gold_rows_job, insights.LATEST_GOLD_ROWS_SQL),
    (insights.top_recent_by_count_job, insights.TOP_RECENT_BY_COUNT_SQL),
    (insights.most_active_movies_job, insights.MOST_ACTIVE_MOVIES_SQL),
    (insights.daily_avg_change_job, insights.DAILY_AVG_CHANGE_SQL),
    (insights.rating_stability_job, insights.RATING_STABILITY_SQL),
    (insights.rating_burst_days_job, insights.RATING_BURST_DAYS_SQL),
    (insights.movie_all_time_summary_job, insights.MOVIE_ALL_TIME_SUMMARY_SQL),
    (insights.daily_totals_job, insights.DAILY_TOTALS_SQL),
    (insights.rating_histogram_job, insights.RATING_HISTOGRAM_SQL),
    (insights.monthly_movie_metrics_job, insights.MONTHLY_MOVIE_METRICS_SQL),
    (insights.user_activity_summary_job, insights.USER_ACTIVITY_SUMMARY_SQL),
    (insights.rolling_7day_movie_avg_job, insights.ROLLING_7DAY_MOVIE_AVG_SQL),
    (insights.cumulative_movie_ratings_job, insights.CUMULATIVE_MOVIE_RATINGS_SQL),
    (insights.new_movie_debuts_job, insights.NEW_MOVIE_DEBUTS_SQL),
    (insights.trending_movies_job, insights.TRENDING_MOVIES_SQL),
    (insights.genre_daily_metrics_job, insights.GENRE_DAILY_METRICS_SQL),
    (insights.weekday_hour_profile_job, insights.WEEKDAY_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_insight_matches_duckdb(spark, data_dir, sf, job, sql):
    folder = f"{data_dir}/{sf}"
    assert_same_rows(job(spark, folder), folder, sql)
