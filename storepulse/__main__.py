"""Run one batch job from the command line.

    python -m storepulse <job> <input_folder> [--out PATH] [--show N]

``input_folder`` holds the raw Parquet tables (``app_logs.parquet``,
``db_changes.parquet``, ...). With ``--out`` the result is written as
Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from storepulse.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="storepulse", description="Run one storepulse batch job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("input_folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storepulse-{args.job}").getOrCreate()
    result = found[args.job](spark, args.input_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
