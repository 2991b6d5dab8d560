"""Run one report from the command line.

    python -m storelens list
    python -m storelens <report> <source folder> [--out <folder>] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed; with it the report is written to the folder.
"""

from __future__ import annotations

import argparse
import inspect

from storelens.plans import acquisition, buyers, changes, checks, customers, dashboard, fulfilment, ingest, mart, products, refunds, sales, segments
from storelens.streaming import order_export, sales as stream_sales, status_feed

MODULES = (sales, products, fulfilment, refunds, acquisition, customers, buyers, changes, segments, checks, ingest, mart, dashboard, status_feed, stream_sales, order_export)
HELPERS = {"refund_rows_per_account", "apple_leaderboard", "merged_orders", "merged_status", "export_winners", "order_mart", "monthly_region_sales"}


def reports() -> dict:
    found = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_") and name not in HELPERS:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source"]:
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report")
    parser.add_argument("source", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    known = reports()
    if args.report == "list":
        for name in sorted(known):
            print(f"{name}: {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.report not in known or not args.source:
        parser.error(f"unknown report {args.report!r} or missing source; try 'list'")
    from pyspark.sql import SparkSession

    # Under spark-submit the cluster's master and settings apply; run plainly, Spark runs locally.
    spark = SparkSession.builder.appName("storelens-cli").config("spark.ui.enabled", "false").getOrCreate()
    df = known[args.report](spark, args.source)
    if args.out:
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
