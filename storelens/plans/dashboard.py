"""Rebuild the dashboard tables: sales trend, monthly and yearly growth, loyalty, product mix.

Each table is written as a whole to ``<out_dir>/<run>/<table>``, followed by a one-row
marker in ``<out_dir>/<run>/_done/<table>``.  A run that stopped part-way is resumed and skips
the tables already marked done; after a complete run, the next one rebuilds everything in a
folder of its own, so readers keep the last complete tables meanwhile.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import acquisition, products, sales
from storelens.session import job_dir
from storelens.sources.store import load_store

DASHBOARD_TABLES: dict[str, Callable] = {
    "sales_trend": sales.sales_trend,
    "monthly_growth": sales.monthly_growth,
    "yearly_growth": sales.yearly_growth,
    "loyalty_performance": acquisition.loyalty_performance,
    "product_mix": products.product_mix,
}


def _done(spark: SparkSession, marker: str) -> bool:
    try:
        return spark.read.parquet(marker).limit(1).count() == 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _next_run(spark: SparkSession, out_dir: str) -> str:
    """Name of the first run that is not complete."""
    number = 0
    while all(_done(spark, posixpath.join(out_dir, str(number), "_done", name)) for name in DASHBOARD_TABLES):
        number += 1
    return str(number)


def refresh_dashboard_tables(spark: SparkSession, source, out_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Write every dashboard table and return the manifest.

    A named ``run`` writes each table once; without a name, the last run is resumed if it was
    stopped, else a new one begins.

    The manifest has one row per table: ``table_name, path, rows, written_at``.
    """
    out_dir = out_dir or job_dir(spark, "refresh_dashboard_tables", source)
    out_dir = posixpath.join(out_dir, run or _next_run(spark, out_dir))
    store = load_store(spark, source)
    for name, build in DASHBOARD_TABLES.items():
        path = posixpath.join(out_dir, name)
        marker = posixpath.join(out_dir, "_done", name)
        if _done(spark, marker):
            continue
        build(spark, store).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        spark.createDataFrame(
            [(name, path, rows, dt.datetime.now(dt.timezone.utc))], "table_name string, path string, rows bigint, written_at timestamp"
        ).write.mode("overwrite").parquet(marker)
    return spark.read.parquet(*[posixpath.join(out_dir, "_done", n) for n in DASHBOARD_TABLES]).orderBy("table_name")
