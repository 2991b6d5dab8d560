"""Fulfilment reports: shipping months, days to ship and to deliver, monthly summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import approx as A
from storelens.operators import enrich as E
from storelens.operators import metrics as M
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store


def orders_by_ship_month(spark: SparkSession, source) -> DataFrame:
    """Distinct orders per UTC shipping month, newest first; unshipped orders in a null month."""
    s = load_store(spark, source).status
    month = D.period_start(D.utc_date("ship_ts"), "month").alias("month")
    return M.count_entities(s, [month], order_count="order_id").orderBy(F.col("month").desc_nulls_last())


ORDERS_BY_SHIP_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {Q.utc_date('ship_ts')}) AS DATE) AS month, count(DISTINCT order_id) AS order_count
FROM order_status GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""


def days_to_ship(spark: SparkSession, source) -> DataFrame:
    """Every status row with its signed days from the status purchase date to shipment."""
    s = load_store(spark, source).status
    return s.withColumn("days_to_ship", D.days_between("purchase_ts", "ship_ts"))


DAYS_TO_SHIP_SQL = f"""
SELECT *, CAST({Q.days('purchase_ts', 'ship_ts')} AS INTEGER) AS days_to_ship FROM order_status
"""


def slowest_shipments(spark: SparkSession, source, first: dt.date = dt.date(2020, 1, 1), last: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Status rows purchased from ``first`` to ``last`` (UTC dates), slowest shipment first."""
    s = load_store(spark, source).status.where(D.ts_between_dates("purchase_ts", first, last))
    return s.withColumn("time_to_ship", D.days_between("purchase_ts", "ship_ts")).orderBy(
        F.col("time_to_ship").desc_nulls_last(), "order_id"
    )


SLOWEST_SHIPMENTS_SQL = f"""
SELECT *, CAST({Q.days('purchase_ts', 'ship_ts')} AS INTEGER) AS time_to_ship FROM order_status
WHERE {Q.utc_date('purchase_ts')} BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
ORDER BY time_to_ship DESC NULLS LAST, order_id
"""


def avg_days_to_ship_eur(spark: SparkSession, source, currency: str = "EUR") -> DataFrame:
    """Mean days from the status purchase date to shipment of orders paid in ``currency``."""
    store = load_store(spark, source)
    o = store.orders.where(F.col("currency") == currency).select("id")
    j = E.with_status(o, store, ["purchase_ts", "ship_ts"], how="inner")
    days = D.days_between("status_purchase_ts", "ship_ts")
    return j.agg(N.as_double(N.mean_rounded(days, 2, scale=0)).alias("avg_days_to_ship"))


AVG_DAYS_TO_SHIP_EUR_SQL = f"""
SELECT {Q.int_mean(Q.days('s.purchase_ts', 's.ship_ts'), 2)} AS avg_days_to_ship
FROM order_status s JOIN shop_orders o ON o.id = s.order_id WHERE o.currency = 'EUR'
"""


def _mean_days_by_place(orders: DataFrame, store, start: str, end: str, place: str, name: str) -> DataFrame:
    """Mean days from ``start`` to ``end`` per region or country of the buyer.

    Days are summed per customer first, so the account join reads one row per customer.
    """
    days = D.days_between(start, end)
    per_customer = orders.groupBy("customer_id").agg(F.sum(days).alias("days"), F.count(days).alias("n"))
    placed = E.with_accounts(per_customer, store, region=True)
    return placed.groupBy(place).agg(N.share(F.sum("days"), F.sum("n")).alias(name))


def delivery_days_by_region(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Mean days from the status purchase date to delivery per region.

    For orders purchased in ``year`` on the website, or on the mobile app in any year.
    """
    store = load_store(spark, source)
    s = store.status.select(F.col("order_id"), F.col("purchase_ts").alias("status_purchase_ts"), "delivery_ts")
    o = store.orders.select("id", "customer_id", "purchase_ts", "purchase_platform")
    j = s.join(o, s["order_id"] == o["id"], "left")
    platform = F.col("purchase_platform")
    j = j.where((D.ts_in_year("purchase_ts", year) & (platform == "website")) | (platform == "mobile app"))
    return _mean_days_by_place(j, store, "status_purchase_ts", "delivery_ts", "region", "time_to_deliver").orderBy(
        F.col("time_to_deliver").desc_nulls_last()
    )


DELIVERY_DAYS_BY_REGION_SQL = f"""
SELECT g.region, {Q.plain_mean(Q.days('s.purchase_ts', 's.delivery_ts'))} AS time_to_deliver
FROM order_status s LEFT JOIN shop_orders o ON s.order_id = o.id {Q.REGION_JOIN}
WHERE ({Q.utc_year('o.purchase_ts')} = 2022 AND o.purchase_platform = 'website') OR o.purchase_platform = 'mobile app'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""


def delivery_days_by_platform(spark: SparkSession, source, places: int = 4) -> DataFrame:
    """Mean days from the order's purchase date to delivery per platform, rounded to ``places``."""
    store = load_store(spark, source)
    o = store.orders.select("id", "purchase_ts", "purchase_platform")
    j = E.with_status(o, store, ["delivery_ts"])
    return M.mean_elapsed(j, "purchase_ts", "delivery_ts", ["purchase_platform"], places, "avg_time_to_deliver")


DELIVERY_DAYS_BY_PLATFORM_SQL = f"""
SELECT o.purchase_platform, {Q.int_mean(Q.days('o.purchase_ts', 's.delivery_ts'), 4)} AS avg_time_to_deliver
FROM shop_orders o LEFT JOIN order_status s ON o.id = s.order_id GROUP BY 1
"""


def delivery_days_by_country(spark: SparkSession, source) -> DataFrame:
    """Mean days from purchase to delivery per matched country, refunded orders left out.

    Orders without a status row are not refunded, so they stay (with no delivery days).
    """
    store = load_store(spark, source)
    o = store.orders.select("id", "customer_id", "purchase_ts")
    j = E.with_status(o, store, ["delivery_ts", "refund_ts"])
    j = j.where(F.col("refund_ts").isNull())
    return _mean_days_by_place(j, store, "purchase_ts", "delivery_ts", "country", "avg_delivery_days").orderBy(
        F.col("country").asc_nulls_first()
    )


DELIVERY_DAYS_BY_COUNTRY_SQL = f"""
SELECT g.country, {Q.plain_mean(Q.days('o.purchase_ts', 's.delivery_ts'))} AS avg_delivery_days
FROM shop_orders o {Q.REGION_JOIN} LEFT JOIN order_status s ON s.order_id = o.id
WHERE s.refund_ts IS NULL GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def fulfilment_summary_by_month(spark: SparkSession, source) -> DataFrame:
    """Per UTC purchase month of the status rows: orders, shipped, delivered, refunded, mean days.

    order_status holds one row per order id, so counting rows with a milestone counts
    distinct orders, and the whole summary is one aggregation.
    """
    s = load_store(spark, source).status
    month = D.period_start(D.utc_date("purchase_ts"), "month").alias("month")
    return (
        s.groupBy(month)
        .agg(
            F.count("order_id").alias("orders"),
            F.count_if(F.col("ship_ts").isNotNull()).alias("shipped"),
            F.count_if(F.col("delivery_ts").isNotNull()).alias("delivered"),
            F.count_if(F.col("refund_ts").isNotNull()).alias("refunded"),
            N.mean_exact(D.days_between("purchase_ts", "ship_ts")).alias("avg_days_to_ship"),
            N.mean_exact(D.days_between("purchase_ts", "delivery_ts")).alias("avg_days_to_deliver"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


FULFILMENT_SUMMARY_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {Q.utc_date('purchase_ts')}) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE ship_ts IS NOT NULL) AS shipped,
       count(DISTINCT order_id) FILTER (WHERE delivery_ts IS NOT NULL) AS delivered,
       count(DISTINCT order_id) FILTER (WHERE refund_ts IS NOT NULL) AS refunded,
       {Q.plain_mean(Q.days('purchase_ts', 'ship_ts'))} AS avg_days_to_ship,
       {Q.plain_mean(Q.days('purchase_ts', 'delivery_ts'))} AS avg_days_to_deliver
FROM order_status GROUP BY 1
"""


def approx_delivery_days_quantiles(spark: SparkSession, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to delivery per platform.

    Each value is one of the group's own day counts, within ``1 / accuracy`` in rank.
    """
    store = load_store(spark, source)
    o = store.orders.select("id", "purchase_ts", "purchase_platform")
    j = E.with_status(o, store, ["delivery_ts"]).withColumn("days", D.days_between("purchase_ts", "delivery_ts"))
    return A.approx_quantiles(j, ["purchase_platform"], "days", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)
