"""Run one job over a folder of Parquet tables from the command line.

    python -m wayfare list
    python -m wayfare JOB TABLES_DIR [--out PATH] [--show N]

The job's result is written as Parquet to ``--out`` when given, and its
first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wayfare.plans import comparisons, destination, embeddings, feature_jobs, new_users, next_booking, scoring, session_features
from wayfare.plans import selection, session_reports, signup_reports, signup_tables, tuning
from wayfare.streaming import jobs as streaming

MODULES = [
    signup_reports, feature_jobs, signup_tables, session_reports, session_features, destination, comparisons, tuning,
    embeddings, scoring, new_users, next_booking, selection, streaming,
]


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, tables_dir) and
    return a DataFrame."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_varnames[:2] != ("spark", "tables_dir"):
                continue
            required = code.co_argcount - len(fn.__defaults__ or ())
            if required == 2 and fn.__annotations__.get("return") in ("DataFrame", "pyspark.sql.DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wayfare")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"wayfare-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
