"""Command line for the scheduled jobs: ``python -m velomart <job> ...``.

A scheduler calls one command per run; each builds (or joins) a Spark
session, runs one job over the landed tables and exits non-zero on failure.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from velomart.session import use_utc
from velomart.sources import LandedTables


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("velomart").getOrCreate()
    use_utc(spark)
    return spark


def main(argv: list[str] | None = None) -> int:
    """Run one job from the command line; returns the process exit status."""
    parser = argparse.ArgumentParser(prog="velomart", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    hourly = jobs.add_parser("hourly", help="sync and export stations, clean feeds, rebuild marts, check")
    hourly.add_argument("--tables", required=True, help="folder of landed tables (<name>.parquet)")
    hourly.add_argument("--warehouse", required=True, help="warehouse folder on shared storage")
    hourly.add_argument("--run-at", help="run time stamped on synced stations, ISO format (default: now, UTC)")

    monthly = jobs.add_parser("monthly", help="load new trip months, append rides, rebuild the trip mart")
    monthly.add_argument("--tables", required=True)
    monthly.add_argument("--warehouse", required=True)
    monthly.add_argument("--months", nargs="+", default=["202401", "202402", "202404", "202405"])
    monthly.add_argument("--members", choices=["all", "first"], default="all")

    stream = jobs.add_parser("ingest", help="ingest landed files of one feed into silver, then stop")
    stream.add_argument("feed", choices=["status", "weather", "trips"])
    stream.add_argument("--landing", required=True)
    stream.add_argument("--silver", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")

    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "hourly":
        from velomart.plans.jobs import hourly_station_refresh
        run_at = (dt.datetime.fromisoformat(args.run_at) if args.run_at
                  else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        hourly_station_refresh(spark, LandedTables(spark, args.tables), args.warehouse, run_at).show()
    elif args.job == "monthly":
        from velomart.plans.jobs import monthly_trip_refresh
        monthly_trip_refresh(spark, LandedTables(spark, args.tables), args.warehouse, args.months,
                             args.members).show()
    else:
        from velomart.streaming import ingest
        run = {"status": ingest.ingest_status, "weather": ingest.ingest_weather, "trips": ingest.ingest_trips}
        run[args.feed](spark, args.landing, args.silver, args.checkpoint, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
