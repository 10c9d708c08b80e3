"""Estimates checked against exact answers computed by DuckDB over the same tables."""

import math

import pytest

from ratings_lakehouse.plans import approximate
from ratings_lakehouse.plans.layers import LAYERS_CTE_SQL
from tests.oracle import duckdb_rows, norm

SFS = ["sf0.01", "odd"]


def _exact(folder, sql):
    return {tuple(norm(x) for x in r[:-1]): r[-1] for r in duckdb_rows(folder, LAYERS_CTE_SQL + sql)}


@pytest.mark.parametrize("sf", SFS)
def test_distinct_users_daily_within_bounds(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    exact = _exact(folder, """
        SELECT rating_date, movie_id, title, count(*), count(DISTINCT user_id) FROM silver GROUP BY ALL""")
    got = approximate.approx_distinct_users_daily_job(spark, folder).collect()
    assert len(got) == len(exact)
    sq = 0.0
    for r in got:
        key = (norm(r.rating_date), r.movie_id, r.title, r.ratings_count)
        true = exact[key]
        assert r.approx_users <= r.ratings_count
        assert abs(r.approx_users - true) <= max(1, 0.3 * true)
        sq += ((r.approx_users - true) / true) ** 2 if true else (0 if r.approx_users == 0 else 1)
    assert math.sqrt(sq / len(got)) <= 0.05


@pytest.mark.parametrize("sf", SFS)
def test_monthly_active_users_within_five_percent(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    exact = _exact(folder, """
        SELECT CAST(date_trunc('month', rating_date) AS DATE), count(*), count(DISTINCT user_id)
        FROM silver WHERE rating_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1""")
    got = approximate.approx_monthly_active_users_job(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(norm(r.month_start), r.ratings_count)]
        assert abs(r.approx_users - true) <= 0.05 * true


@pytest.mark.parametrize("sf", SFS)
def test_quantiles_rank_within_one_percent(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    ratings = {}
    for movie_id, rating in duckdb_rows(folder, LAYERS_CTE_SQL + "SELECT movie_id, rating FROM silver WHERE movie_id IS NOT NULL"):
        ratings.setdefault(movie_id, []).append(rating)
    got = approximate.approx_movie_rating_quantiles_job(spark, folder).collect()
    assert len(got) == len(ratings)
    for r in got:
        values = sorted(ratings[r.movie_id])
        n = len(values)
        assert r.ratings_count == n
        assert r.median_rating <= r.p90_rating
        for q, v in ((0.5, r.median_rating), (0.9, r.p90_rating)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "value must occur for the movie"
            assert any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("sf", SFS)
def test_heavy_hitters_complete_and_precise(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    rows = duckdb_rows(folder, LAYERS_CTE_SQL + """
        SELECT CAST(date_trunc('month', rating_date) AS DATE) m, movie_id, count(*) c,
               sum(count(*)) OVER (PARTITION BY 1) n
        FROM silver WHERE rating_date IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2""")
    got = {(norm(r.month_start), r.movie_id): r.est_count
           for r in approximate.approx_top_movies_monthly_job(spark, folder).collect()}
    month_total = {}
    for m, _, c, _ in rows:
        month_total[norm(m)] = month_total.get(norm(m), 0) + c
    for m, movie, c, _ in rows:
        n = month_total[norm(m)]
        if c >= 0.01 * n:
            assert (norm(m), movie) in got
        if c < 0.009 * n:
            assert (norm(m), movie) not in got
        if (norm(m), movie) in got:
            assert abs(got[(norm(m), movie)] - c) <= 0.001 * n


def test_sampled_totals_seeded_and_close(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    a = {norm(r.month_start): r.estimated_ratings
         for r in approximate.sampled_monthly_totals_job(spark, folder).collect()}
    b = {norm(r.month_start): r.estimated_ratings
         for r in approximate.sampled_monthly_totals_job(spark, folder).collect()}
    assert a == b
    exact = {norm(m): c for m, c in duckdb_rows(folder, LAYERS_CTE_SQL + """
        SELECT CAST(date_trunc('month', rating_date) AS DATE), count(*) FROM silver
        WHERE rating_date IS NOT NULL GROUP BY 1""")}
    for m, est in a.items():
        if exact[m] * 0.01 >= 1000:
            assert abs(est - exact[m]) <= 0.1 * exact[m]
    assert set(a) <= set(exact)
    # About 6,500 sampled rows over all months: the total is within a few percent.
    assert abs(sum(a.values()) - sum(exact.values())) <= 0.1 * sum(exact.values())
