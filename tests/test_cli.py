"""The command line runs a refresh from CSV exports and reports the gate."""

import json
import os

from ratings_lakehouse.__main__ import main


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_refresh_command(spark, scratch_dir, capsys):
    # Made-up exports with one movie and two ratings.
    ratings = _write(os.path.join(scratch_dir, "r.csv"),
                     "userId,movieId,rating,timestamp\n1,1,4.0,1704067200\n2,1,3.5,1704067300\n")
    movies = _write(os.path.join(scratch_dir, "m.csv"), 'movieId,title,genres\n1,"Made Up, The (2001)",Drama\n')
    root = os.path.join(scratch_dir, "pub")
    code = main(["refresh", ratings, movies, root, "--run-ts", "2024-01-02T00:00:00Z",
                 "--as-of", "2024-01-02T01:00:00Z", "--run-id", "cli"])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and out["gate_passed"] is True
    assert out["silver_rows"] == 2 and out["gold_rows"] == 1 and out["dq_freshness_hours"] == 1.0
    assert os.path.isdir(os.path.join(root, "gold", "movie_daily_metrics"))


def test_refresh_command_reports_missing_input(spark, scratch_dir, capsys):
    movies = _write(os.path.join(scratch_dir, "m.csv"), "movieId,title,genres\n1,t,g\n")
    code = main(["refresh", os.path.join(scratch_dir, "absent"), movies, os.path.join(scratch_dir, "pub")])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 1 and "absent" in out["error"]
