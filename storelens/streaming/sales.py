"""Continuous monthly sales trend from the orders stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, DecimalType

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.session import job_dir
from storelens.sources import schema as S
from storelens.sources.store import source_folder
from storelens.streaming import runner

ORDER_FILES = "shop_orders*.parquet"

_STATE = StructType(
    [
        StructField("period", DateType()),
        StructField("id", LongType()),
        StructField("cents", DecimalType(38, 0)),
        StructField("priced", LongType()),
    ]
)


def stream_sales_trend(spark: SparkSession, source, out_dir: str | None = None, landing: str | None = None, files: str = ORDER_FILES, grain: str = "month", max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders, revenue and AOV per period, maintained as orders stream in.

    State is kept per (period, order id): its price total in cents and priced rows.  A late
    order updates its own period however late it arrives.  Equal to the batch sales trend.
    """
    out_dir = out_dir or job_dir(spark, "stream_sales_trend", source)
    orders = runner.file_stream(spark, landing or source_folder(source), S.ORDERS, files, max_files_per_trigger)
    period = D.period_start(D.utc_date("purchase_ts"), grain).alias("period")
    state = orders.groupBy(period, F.col("id")).agg(
        F.sum(N.scaled_whole("usd_price", 2)).alias("cents"), F.count("usd_price").alias("priced")
    )
    runner.run_available(state, out_dir, "sales_trend")
    return compact_sales_trend(spark, out_dir)


def compact_sales_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trend from the latest state of every (period, order id)."""
    latest = runner.latest_changes(runner.read_changes(spark, out_dir, _STATE), ["period", "id"], ["cents", "priced"])
    trend = latest.groupBy("period").agg(
        F.count("id").alias("order_count"),
        (F.sum("cents").cast("double") / F.lit(100.0)).alias("total_sales"),
        N.as_double(N.rounded_ratio(F.sum("cents"), F.sum("priced") * 100, 2)).alias("aov"),
    )
    path = posixpath.join(out_dir, "trend")
    trend.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("period")
