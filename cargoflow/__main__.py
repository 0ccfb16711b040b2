"""Run one job from the command line.

    python -m cargoflow <job> <data_dir> [--output PATH] [--format parquet|csv] [--show N] [--run-id ID]

Without ``--output`` the first rows are printed. ``python -m cargoflow --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cargoflow import queries


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cargoflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--run-id", help="keep this run's stored state apart from earlier runs over the same input")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    from pyspark.sql import SparkSession

    from cargoflow.sources.tables import write_csv

    spark = (
        SparkSession.builder.appName(f"cargoflow-{args.job}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true").getOrCreate()
    )
    if args.run_id:
        from cargoflow.sources.storage import RUN_TAG_CONF

        spark.conf.set(RUN_TAG_CONF, args.run_id)
    result = jobs[args.job](spark, args.data_dir)
    if args.output and args.format == "csv":
        write_csv(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
