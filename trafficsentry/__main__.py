"""Command line: build the suspicious-activity report.

    python -m trafficsentry folder-report LANDING_FOLDER OUTPUT [--threshold T] [--min-streak N]
    python -m trafficsentry table-report TABLES_FOLDER OUTPUT [--landing] [--threshold T] [--min-streak N]

folder-report reads a landing folder of files (psxattrs.csv, client.parquet,
plan.json, subscribers.csv, optional physical/phisical.parquet and
company.parquet, psx_<code>_*.csv / *.txt). table-report reads a folder of
Parquet tables; with --landing the raw session lines are parsed and added.
The report is written as a CSV folder under OUTPUT/report.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trafficsentry import DEFAULT_MIN_STREAK, DEFAULT_THRESHOLD
from trafficsentry.plans import folder, landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trafficsentry", description="Suspicious-activity report on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("folder-report", "table-report"):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("output")
        p.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
        p.add_argument("--min-streak", type=int, default=DEFAULT_MIN_STREAK)
        if name == "table-report":
            p.add_argument("--landing", action="store_true", help="also parse the raw session lines")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("trafficsentry")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "folder-report":
        folder.write_folder_report(spark, args.source, args.output, args.threshold, args.min_streak)
    elif args.landing:
        landing.run_landing_report(spark, args.source, args.output, args.threshold, args.min_streak)
    else:
        landing.run_report(spark, args.source, args.output, args.threshold, args.min_streak)


if __name__ == "__main__":
    main()
