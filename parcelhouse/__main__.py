"""Command line: run one job over a folder of raw tables.

    python -m parcelhouse sla_breach_by_seller_state /data/raw --output /data/out/sla
    spark-submit --py-files parcelhouse.zip parcelhouse/__main__.py build_warehouse /data/raw

The job's result is shown (``--show N`` rows, default 20) or, with
``--output``, written there as Parquet. ``--list`` prints the job names.
With ``--warehouse ROOT`` a report is computed from the gold tables stored
under ROOT by an earlier build instead of from a raw folder:

    python -m parcelhouse seller_scorecard --warehouse /data/wh/warehouse-20270109T101500-1a2b3c4d
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from parcelhouse.plans import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_dir"]
        and fn.__annotations__.get("return") == "DataFrame"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelhouse", description="Run a logistics warehouse job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_warehouse or monthly_kpis")
    parser.add_argument("raw_dir", nargs="?", help="folder holding raw_orders.parquet and the other raw tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --output is given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--warehouse", help="compute a report from the gold tables stored under this build folder")
    args = parser.parse_args(argv)

    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.warehouse:
        from parcelhouse.plans.warehouse import ANALYSIS_NAMES

        if args.job not in ANALYSIS_NAMES:
            parser.error(f"reports over a stored build: {', '.join(ANALYSIS_NAMES)}")
    elif args.job not in names or not args.raw_dir:
        parser.error(f"give a job name and a raw folder; jobs: {', '.join(names)}")

    from pyspark.sql import SparkSession

    from parcelhouse.plans import jobs
    from parcelhouse.plans.layers import Warehouse
    from parcelhouse.plans.warehouse import stored_report

    spark = SparkSession.builder.appName(f"parcelhouse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    if args.warehouse:
        result = stored_report(Warehouse(spark, args.warehouse), args.job)
    else:
        result = getattr(jobs, args.job)(spark, args.raw_dir)
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
