"""Command line: run a refresh from CSV exports or from a folder of ZIP drops.

    python -m ratings_lakehouse refresh RATINGS_CSV MOVIES_CSV PUBLISH_ROOT \\
        [--run-ts 2025-01-01T00:00:00Z] [--as-of 2025-01-01T01:00:00Z] [--run-id ID]
    python -m ratings_lakehouse archive-refresh DROPS_FOLDER PUBLISH_ROOT [--run-ts ...] [--as-of ...]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or spark-defaults). The exit code is 0 when the gate passes.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from ratings_lakehouse.config import RunParameters
from ratings_lakehouse.errors import DataQualityError


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratings_lakehouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh_p = sub.add_parser("refresh", help="stage, gate and publish from CSV exports")
    refresh_p.add_argument("ratings_csv")
    refresh_p.add_argument("movies_csv")
    refresh_p.add_argument("publish_root")
    refresh_p.add_argument("--run-id", default="local-run")
    drops_p = sub.add_parser("archive-refresh", help="refresh every ZIP drop of a folder")
    drops_p.add_argument("drops_folder")
    drops_p.add_argument("publish_root")
    for p in (refresh_p, drops_p):
        p.add_argument("--run-ts", type=_instant, help="load time; now if left out")
        p.add_argument("--as-of", type=_instant, help="time of the checks; now if left out")
    args = parser.parse_args(argv)
    now = dt.datetime.now(dt.timezone.utc)
    params = RunParameters(args.run_ts or now, args.as_of or now)
    spark = SparkSession.builder.appName("ratings-lakehouse").getOrCreate()

    if args.command == "refresh":
        from ratings_lakehouse.plans.refresh import full_refresh_from_csv

        try:
            outcome = full_refresh_from_csv(spark, args.ratings_csv, args.movies_csv, args.publish_root,
                                            params, run_id=args.run_id, raise_on_failure=False)
        except DataQualityError as exc:
            print(json.dumps({"gate_passed": False, "error": str(exc)}))
            return 1
        print(json.dumps({**outcome.metrics.asDict(), "gate_passed": outcome.passed,
                          "failed_checks": outcome.failures()}))
        return 0 if outcome.passed else 1

    from ratings_lakehouse.plans.archive_refresh import archive_refresh

    drops = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(args.drops_folder)
    rows = archive_refresh(spark, drops, args.publish_root, params).collect()
    for r in rows:
        print(json.dumps(r.asDict()))
    return 0 if rows and all(r.gate_passed for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())
