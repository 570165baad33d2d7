"""Run one analysis from the command line.

    spark-submit casebook/__main__.py loyalty ranked_ledger /data/shop --out /data/out/ledger
    python -m casebook flights delay_fit /data/flights

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

STUDIES = ("loyalty", "delivery", "flights", "indicators")


def analyses(study: str) -> dict:
    """The jobs of ``study`` that need only a session and a path, by name."""
    module = importlib.import_module(f"casebook.jobs.{study}")
    jobs = {}
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = inspect.signature(fn).parameters
        names = list(params)
        needs_more = any(p.default is inspect.Parameter.empty for p in list(params.values())[2:])
        if (fn.__module__ == module.__name__ and not name.startswith("_")
                and names[:2] in (["spark", "data_dir"], ["spark", "csv_path"]) and not needs_more):
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casebook", description=__doc__.splitlines()[0])
    parser.add_argument("study", choices=STUDIES)
    parser.add_argument("analysis", help="analysis name, e.g. ranked_ledger")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files (a CSV path for indicators)")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    jobs = analyses(args.study)
    if args.analysis not in jobs:
        parser.error(f"unknown analysis {args.analysis!r}; one of: {', '.join(sorted(jobs))}")
    spark = SparkSession.builder.appName(f"casebook-{args.study}-{args.analysis}").getOrCreate()
    result = jobs[args.analysis](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
