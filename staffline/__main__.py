"""Run one packaged job from the command line.

    python -m staffline compensation_statement /data/hr --out /data/reports/statement
    python -m staffline refresh_headcount /data/hr --store /data/headcount
    python -m staffline --list

Without ``--out`` the first rows are printed. The output path must not exist
yet; the job never overwrites an existing folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from staffline import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m staffline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date of the statement (default: today)")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="clock of a refresh (default: the current time)")
    parser.add_argument("--store", help="folder that keeps a job's tables between runs")
    parser.add_argument("--periods", nargs="+", metavar="YYYY-MM", help="months to work on instead of those due")
    parser.add_argument("--first", metavar="YYYY-MM", help="first month to read (default: the earliest)")
    parser.add_argument("--last", metavar="YYYY-MM", help="last month to read (default: the latest)")
    parser.add_argument("--before", type=dt.date.fromisoformat, help="run date of the edition to compare with")
    parser.add_argument("--table", help="publish under this name in the catalog")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.source_dir or args.job not in registry:
        parser.error("give a job from --list and a source folder")
    accepted = inspect.signature(registry[args.job]).parameters
    given = {name: getattr(args, name) for name in ("as_of", "now", "store", "periods", "first", "last", "before", "table")}
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := sorted(set(options) - set(accepted)):
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    today = {"as_of": dt.date.today(), "now": dt.datetime.now()}
    options = {name: value for name, value in today.items() if name in accepted} | options
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"staffline {args.job}").getOrCreate()
    result = registry[args.job](spark, args.source_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
