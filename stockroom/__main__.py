"""Command line: run the daily batch, or any ready-made job, with spark-submit or python -m.

    python -m stockroom daily --tables /data/shop --out /data/published --run-date 2025-10-31
    python -m stockroom job best_sellers --tables /data/shop --out /data/reports/best_sellers

``job`` writes the job's result as Parquet to ``--out``, replacing it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stockroom import jobs
from stockroom.plans.daily_job import run_daily
from stockroom.sources.sinks import write_parquet
from stockroom.sources.tables import read_inputs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and name not in ("today", "category_lookup_of")
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the command, and return the exit status."""
    parser = argparse.ArgumentParser(prog="stockroom")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="snapshot, gate and publish one run date")
    daily.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    daily.add_argument("--out", required=True, help="root folder of the published outputs")
    daily.add_argument("--run-date", default=None, help="YYYY-MM-DD; today in UTC by default")
    one = sub.add_parser("job", help="run one ready-made job and write its result as Parquet")
    one.add_argument("name", choices=_job_names())
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stockroom-{args.command}").getOrCreate()
    if args.command == "daily":
        run = run_daily(read_inputs(spark, args.tables), args.out, args.run_date or jobs.today())
        run.gate(spark).show(truncate=False)
        return 0 if run.published else 1
    write_parquet(getattr(jobs, args.name)(spark, args.tables), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
