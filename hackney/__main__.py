"""Command line: run the main jobs with ``spark-submit -m hackney`` or ``python -m hackney``.

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); jobs that store outputs write where they are told.

    python -m hackney clean   --tables DIR --out TABLE
    python -m hackney verify  --table TABLE
    python -m hackney report  NAME --tables DIR --out ROOT
    python -m hackney nightly --csv DIR --out ROOT
    python -m hackney load-by-file --tables DIR --out TABLE --ledger DIR
    python -m hackney stream-clean --watch DIR --out TABLE --checkpoint DIR [--continuous]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hackney", description="Trip-record analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="clean trip_records and store them by pickup date")
    clean.add_argument("--tables", required=True, help="folder holding trip_records.parquet")
    clean.add_argument("--out", required=True, help="table folder to replace")

    verify = sub.add_parser("verify", help="show schema, sample rows, earliest dates and counts of a stored clean table")
    verify.add_argument("--table", required=True)

    report = sub.add_parser("report", help="compute one of the six reports and publish it twice as CSV")
    report.add_argument("name", help="avg_trip_distance_by_hour, fare_by_hour, daily_tip_percent, "
                        "passenger_count_distribution, revenue_per_mile or trip_duration_stats")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="root folder of the published copies")

    nightly = sub.add_parser("nightly", help="land CSV files, clean, store and publish the six reports")
    nightly.add_argument("--csv", required=True, help="folder of CSV trip files")
    nightly.add_argument("--out", required=True)

    by_file = sub.add_parser("load-by-file", help="build the clean table one source file at a time, resumably")
    by_file.add_argument("--tables", required=True)
    by_file.add_argument("--out", required=True)
    by_file.add_argument("--ledger", required=True, help="folder recording fully loaded files")

    stream = sub.add_parser("stream-clean", help="clean trip record files as they arrive")
    stream.add_argument("--watch", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep watching instead of stopping when idle")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hackney-{args.command}").getOrCreate()

    from hackney.plans import clean_table, reports, text_feed
    from hackney.plans.common import clean_trip_records
    from hackney.sources.tables import trip_records
    from hackney.streaming import jobs

    if args.command == "clean":
        clean_table.store_clean_trips(trip_records(spark, args.tables), args.out)
    elif args.command == "verify":
        clean_table.verify_dataset(spark, args.table).show()
    elif args.command == "report":
        if args.name not in reports.REPORTS:
            print(f"unknown report {args.name}; choose from {', '.join(reports.REPORTS)}", file=sys.stderr)
            return 2
        report = reports.REPORTS[args.name](clean_trip_records(spark, args.tables))
        reports.publish(spark, args.name, report, args.out).show(50, truncate=False)
    elif args.command == "nightly":
        text_feed.nightly_trip_reports(spark, args.csv, args.out).show(truncate=False)
    elif args.command == "load-by-file":
        loaded = clean_table.load_trips_by_file(trip_records(spark, args.tables), args.out, args.ledger)
        print("loaded:", ", ".join(loaded) if loaded else "nothing new")
    elif args.command == "stream-clean":
        jobs.stream_clean_trips(spark, args.watch, args.out, args.checkpoint, available_now=not args.continuous).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
