"""Hand-written rows: edge cases of typing, joining, rounding, quality rules and publishing.

All ids, titles and times below are made up for the tests.
"""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError
from ratings_lakehouse.functions import integer_from_text
from ratings_lakehouse.plans import layers, metrics, profiles, refresh
from ratings_lakehouse.plans.archive_refresh import archive_refresh
from ratings_lakehouse.sources import csv as csv_source

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1704067200
2,1,5.0,1704110400
3,1,0.5,1704153599
1,1,3.0,1704153600
2,2,3.5,1704067200
2,2,3.5,1704067200
3,3,2.0,1704067200
4,99,4.5,1704067200
5,,1.0,1704067200
6,2,2.5,
7,1,,1704067200
8,1,0.0,1704067200
9,1,5.5,1704067200
10,1,NaN,1704067200
"""

MOVIES_CSV = '''movieId,title,genres
1,Harbor Lights (1995),Comedy|Drama
2,"Orchard, The (2002)",Drama
2,"Orchard, The (2001)",Drama
3,"Say ""When"" (1987)",Thriller
4,Unseen (2020),(no genres listed)
,No Key (1999),Drama
'''

EXPECTED_GOLD = {
    ("2024-01-01", 1, "Harbor Lights (1995)", 3, 3.1667, 0.5, 5.0),
    ("2024-01-02", 1, "Harbor Lights (1995)", 1, 3.0, 3.0, 3.0),
    ("2024-01-01", 2, "Orchard, The (2001)", 2, 3.5, 3.5, 3.5),
    (None, 2, "Orchard, The (2001)", 1, 2.5, 2.5, 2.5),
    ("2024-01-01", 3, 'Say "When" (1987)', 1, 2.0, 2.0, 2.0),
    ("2024-01-01", 99, None, 1, 4.5, 4.5, 4.5),
    ("2024-01-01", None, None, 1, 1.0, 1.0, 1.0),
}

PARAMS = RunParameters(dt.datetime(2024, 2, 1, 0, 0), dt.datetime(2024, 2, 1, 6, 0))


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def edge_inputs(spark, scratch_dir):
    ratings = _write(os.path.join(scratch_dir, "ratings"), "ratings.csv", RATINGS_CSV)
    movies = _write(scratch_dir, "movies.csv", MOVIES_CSV)
    return csv_source.read_ratings_csv(spark, ratings), csv_source.read_movies_csv(spark, movies)


def _gold_rows(df):
    return {
        (None if r.rating_date is None else r.rating_date.isoformat(), r.movie_id, r.title,
         r.ratings_count, r.avg_rating, r.min_rating, r.max_rating)
        for r in df.collect()
    }


def test_edge_case_gold(edge_inputs):
    ratings, movies = edge_inputs
    built = layers.build_layers(ratings, movies, PARAMS.run_ts)
    assert _gold_rows(built["gold"]) == EXPECTED_GOLD


def test_edge_case_metrics_and_failing_gate(spark, edge_inputs):
    ratings, movies = edge_inputs
    built = layers.build_layers(ratings, movies, PARAMS.run_ts)
    row = metrics.metrics_of_layers(built, ratings, movies, PARAMS.as_of).first()
    assert (row.source_ratings_rows, row.source_movies_rows, row.bronze_ratings_rows,
            row.bronze_movies_rows, row.silver_rows, row.gold_rows) == (14, 6, 14, 5, 10, 7)
    assert row.dq_completeness_rating_pct == 92.857143
    assert row.dq_uniqueness_movie_id_pct == 100.0
    assert row.dq_valid_rating_range_pct == 71.428571
    assert row.dq_freshness_hours == 6.0
    report = metrics.quality_gate_report(spark.createDataFrame([row]))
    failed = [r.rule for r in report.where(~F.col("passed")).orderBy("check_order").collect()]
    assert failed == ["completeness", "validity"]
    with pytest.raises(DataQualityError, match="completeness.*validity"):
        metrics.enforce_gate(report)


def test_duplicate_source_keys_fail_uniqueness(edge_inputs):
    _, movies = edge_inputs
    row = profiles.source_key_uniqueness(movies).first()
    assert (row.lines, row.distinct_keys, row.duplicated_keys) == (6, 5, 1)
    assert row.uniqueness_pct == 83.333333 and row.passed is False


def test_reordered_header_reads_the_same(spark, scratch_dir, edge_inputs):
    lines = RATINGS_CSV.strip().split("\n")
    reordered = ["movieId,userId,timestamp,rating"]
    for line in lines[1:]:
        u, m, r, t = line.split(",")
        reordered.append(",".join([m, u, t, r]))
    path = _write(os.path.join(scratch_dir, "reordered"), "r.csv", "\r\n".join(reordered) + "\r\n")
    got = csv_source.read_ratings_csv(spark, path)
    want, _ = edge_inputs
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_missing_csv_column_names_it(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "bad"), "r.csv", "userId,movieId,rating\n1,2,3.0\n")
    with pytest.raises(Exception, match="timestamp"):
        csv_source.read_ratings_csv(spark, path).collect()


def test_malformed_numbers_become_null(spark):
    # Made-up raw lines with text that does not type.
    lines = spark.createDataFrame(
        [("abc", "1.5", "4,5", "12.0"), (" 7 ", "+3", " NaN", "-5"), ("", " ", "5", None)],
        "userId string, movieId string, rating string, timestamp string",
    )
    rows = layers.bronze_ratings(lines, PARAMS.run_ts).collect()
    assert (rows[0].user_id, rows[0].movie_id, rows[0].rating, rows[0].rating_ts) == (None, None, None, None)
    assert (rows[1].user_id, rows[1].movie_id, rows[1].rating_ts) == (7, 3, -5)
    assert rows[1].rating != rows[1].rating  # NaN
    assert (rows[2].user_id, rows[2].movie_id, rows[2].rating, rows[2].rating_ts) == (None, None, 5.0, None)


def test_header_only_fails_positive_rules_without_error(spark, scratch_dir):
    ratings = csv_source.read_ratings_csv(
        spark, _write(os.path.join(scratch_dir, "empty"), "r.csv", "userId,movieId,rating,timestamp\n"))
    movies = csv_source.read_movies_csv(spark, _write(scratch_dir, "m.csv", "movieId,title,genres\n"))
    built = layers.build_layers(ratings, movies, PARAMS.run_ts)
    measured = metrics.metrics_of_layers(built, ratings, movies, PARAMS.as_of)
    row = measured.first()
    assert row.source_ratings_rows == 0 and row.dq_completeness_rating_pct is None
    assert row.dq_freshness_hours is None
    report = {r.check_order: r.passed for r in metrics.quality_gate_report(measured).collect()}
    assert not any(report[i] for i in range(11, 17))
    assert report[18] is False and report[21] is False


def _metrics_row(spark, **values):
    base = {c: 1 for c in metrics.COUNT_COLUMNS}
    base.update(dq_completeness_rating_pct=100.0, dq_uniqueness_movie_id_pct=100.0,
                dq_valid_rating_range_pct=100.0, dq_freshness_hours=0.0)
    base.update(values)
    return spark.createDataFrame([tuple(base[c] for c in metrics.METRIC_COLUMNS)],
                                 metrics.empty_metrics_row(spark).schema)


@pytest.mark.parametrize("pct,passes", [(99.0, True), (98.0, False)])
def test_threshold_is_inclusive(spark, pct, passes):
    report = metrics.quality_gate_report(_metrics_row(spark, dq_completeness_rating_pct=pct))
    assert report.where("check_order = 18").first().passed is passes


def test_freshness_boundaries(spark):
    def fresh(ingested_hours_ago):
        lines = spark.createDataFrame([("1", "1", "4.0", "1704067200")],
                                      "userId string, movieId string, rating string, timestamp string")
        run_ts = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
        built = layers.build_layers(lines, spark.createDataFrame([("1", "t", "g")], "movieId string, title string, genres string"), run_ts)
        as_of = run_ts + dt.timedelta(seconds=ingested_hours_ago)
        row = metrics.metrics_of_layers(built, lines, lines, as_of)
        return metrics.quality_gate_report(row).where("check_order = 21").first()

    at_limit, over = fresh(86400), fresh(86401)
    assert at_limit.observed == 24.0 and at_limit.passed
    assert over.observed == 24.000278 and not over.passed
    report = metrics.quality_gate_report(_metrics_row(spark, dq_freshness_hours=None))
    assert report.where("check_order = 21").first().passed is False


def test_dimension_fan_out_fails_reconciliation(spark, edge_inputs):
    ratings, movies = edge_inputs
    br = layers.bronze_ratings(ratings, PARAMS.run_ts).where(F.col("rating").between(0.5, 5.0))
    undeduplicated = movies.select(integer_from_text("movieId").alias("movie_id"), "title", "genres")
    fanned = br.join(undeduplicated, "movie_id", "left")
    built = {"bronze_ratings": br, "bronze_movies": layers.bronze_movies(movies, PARAMS.run_ts),
             "silver": fanned, "gold": fanned}
    row = metrics.metrics_of_layers(built, ratings, movies, PARAMS.as_of)
    assert metrics.quality_gate_report(row).where("check_order = 17").first().passed is False


def test_autumn_hour_gives_two_instants_one_day(spark):
    lines = spark.createDataFrame(
        [("1", "1", "4.0", "1698539400"), ("2", "1", "2.0", "1698543000")],
        "userId string, movieId string, rating string, timestamp string")
    movies = spark.createDataFrame([("1", "t", "g")], "movieId string, title string, genres string")
    built = layers.build_layers(lines, movies, PARAMS.run_ts, zone="Europe/Warsaw")
    silver = built["silver"].collect()
    assert len({r.rated_at for r in silver}) == 2
    assert {r.rating_date for r in silver} == {dt.date(2023, 10, 29)}
    assert built["gold"].first().ratings_count == 2


def test_rounding_tie_goes_up(spark):
    rows = [(str(i), "1", "0.5", "1704067200") for i in range(373)]
    rows += [(str(1000 + i), "1", "1.0", "1704067200") for i in range(27)]
    lines = spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")
    movies = spark.createDataFrame([("1", "t", "g")], "movieId string, title string, genres string")
    gold = layers.build_layers(lines, movies, PARAMS.run_ts)["gold"].first()
    assert gold.ratings_count == 400 and gold.avg_rating == 0.5338


def test_gold_does_not_depend_on_session_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    utc = set(map(tuple, layers.gold_daily_metrics_job(spark, folder).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = set(map(tuple, layers.gold_daily_metrics_job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local


def test_rerun_replaces_and_failed_gate_keeps_published(spark, data_dir, scratch_dir, edge_inputs):
    from ratings_lakehouse.sources import tables

    root = os.path.join(scratch_dir, "medallion")
    good_r, good_m = tables.rating_lines(spark, f"{data_dir}/sf0.001"), tables.movie_lines(spark, f"{data_dir}/sf0.001")
    first = refresh.full_refresh(spark, good_r, good_m, root, RunParameters(), run_id="a")
    assert first.passed
    counts = {r.table_name: r.row_count for r in refresh.published_row_counts(spark, root).collect()}
    again = refresh.full_refresh(spark, good_r, good_m, root, RunParameters(), run_id="a")
    assert again.passed
    assert {r.table_name: r.row_count for r in refresh.published_row_counts(spark, root).collect()} == counts
    bad_r, bad_m = edge_inputs
    failed = refresh.full_refresh(spark, bad_r, bad_m, root, PARAMS, run_id="b")
    assert not failed.passed and [f.split(":")[1].split("(")[0] for f in failed.failures()] == ["completeness", "validity"]
    assert {r.table_name: r.row_count for r in refresh.published_row_counts(spark, root).collect()} == counts
    audit = spark.read.parquet(os.path.join(root, "_audit")).groupBy("run_id").count().collect()
    assert sorted((r.run_id, r["count"]) for r in audit) == [("a", 1), ("b", 1)]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archive_refresh_per_drop(spark, scratch_dir):
    archives = spark.createDataFrame(
        [
            ("file:/drops/drop-a.zip", dt.datetime(2024, 2, 1), 0,
             _zip({"drop-a/ratings.csv": RATINGS_CSV.replace("\n", "\r\n"), "drop-a/movies.csv": MOVIES_CSV,
                   "drop-a/README.txt": "notes"})),
            ("file:/drops/drop-b.zip", dt.datetime(2024, 2, 1), 0, _zip({"drop-b/ratings.csv": RATINGS_CSV})),
        ],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    out = {r.path: r for r in archive_refresh(spark, archives, os.path.join(scratch_dir, "drops"), PARAMS).collect()}
    a, b = out["file:/drops/drop-a.zip"], out["file:/drops/drop-b.zip"]
    assert (a.missing_member, a.source_ratings_rows, a.source_movies_rows, a.silver_rows, a.gold_rows) == (
        None, 14, 6, 10, 7)
    assert a.gate_passed is False
    assert b.missing_member == "movies.csv" and b.source_ratings_rows is None and b.gate_passed is False


def test_drop_missing_a_member_fails_by_name(spark, scratch_dir):
    from ratings_lakehouse.plans.archive_refresh import refresh_drop

    archive = spark.createDataFrame(
        [("file:/drops/drop-c.zip", dt.datetime(2024, 2, 1), 0, _zip({"drop-c/ratings.csv": RATINGS_CSV}))],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    with pytest.raises(DataQualityError, match="drop-c.zip lacks movies.csv"):
        refresh_drop(spark, archive, os.path.join(scratch_dir, "drop"), PARAMS)
    assert not os.path.exists(os.path.join(scratch_dir, "drop"))
