"""Sales reports: purchase date ranges, average order value, regional sales, trends, growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import approx as A
from storelens.operators import enrich as E
from storelens.operators import metrics as M
from storelens.operators import ranking as R
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store

MACBOOK = "Macbook"
APPLE_NAMED = ("Apple Airpods Headphones", "Apple iPhone", "Macbook Air Laptop")
GROWTH_METRICS = {"order_growth": ("order_count", 0), "sales_growth": ("total_sales", 2), "aov_growth": ("aov", 2)}


def _aov(df: DataFrame, name: str) -> DataFrame:
    return df.agg(N.as_double(N.mean_rounded("usd_price", 2)).alias(name))


def _regional_price_totals(spark, store, orders: DataFrame) -> DataFrame:
    """Price totals per region, pre-aggregated per customer before the account join.

    The join then moves one row per customer instead of one per order.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.sum(N.scaled_whole("usd_price", 2)).alias("cents"), F.count("usd_price").alias("priced")
    )
    return E.with_accounts(per_customer, store, region=True)


# ---------------------------------------------------------------- purchase date ranges

def purchase_date_range(spark: SparkSession, source, currency: str = "AUD", above: float = 50) -> DataFrame:
    """First and last purchase date of orders in ``currency`` priced over ``above`` USD."""
    o = load_store(spark, source).orders
    o = o.where((F.col("currency") == currency) & (F.col("usd_price") > F.lit(above)))
    return o.agg(
        D.utc_date(F.min("purchase_ts")).alias("earliest_purchase"),
        D.utc_date(F.max("purchase_ts")).alias("latest_purchase"),
    )


PURCHASE_DATE_RANGE_SQL = f"""
SELECT min({Q.utc_date('purchase_ts')}) AS earliest_purchase, max({Q.utc_date('purchase_ts')}) AS latest_purchase
FROM shop_orders WHERE currency = 'AUD' AND usd_price > 50
"""


def purchase_date_range_under_50(spark: SparkSession, source, currency: str = "AUD", below: float = 50) -> DataFrame:
    """First and last purchase date of orders in ``currency`` priced under ``below`` USD."""
    o = load_store(spark, source).orders
    o = o.where((F.col("currency") == currency) & (F.col("usd_price") < F.lit(below)))
    return o.agg(
        D.utc_date(F.min("purchase_ts")).alias("earliest_purchase"),
        D.utc_date(F.max("purchase_ts")).alias("latest_purchase"),
    )


PURCHASE_DATE_RANGE_UNDER_50_SQL = PURCHASE_DATE_RANGE_SQL.replace("usd_price > 50", "usd_price < 50")


# ---------------------------------------------------------------- average order value

def aov_usd_2019(spark: SparkSession, source, currency: str = "USD", year: int = 2019) -> DataFrame:
    """Average order value of orders paid in ``currency`` and purchased in ``year``."""
    o = load_store(spark, source).orders
    return _aov(o.where((F.col("currency") == currency) & D.ts_in_year("purchase_ts", year)), "avg_usd_order")


AOV_USD_2019_SQL = f"""
SELECT {Q.money_mean('usd_price')} AS avg_usd_order
FROM shop_orders WHERE currency = 'USD' AND {Q.utc_year('purchase_ts')} = 2019
"""


def aov_usd_all_time(spark: SparkSession, source, currency: str = "USD") -> DataFrame:
    """Average order value of orders paid in ``currency``, over all time."""
    o = load_store(spark, source).orders
    return _aov(o.where(F.col("currency") == currency), "avg_usd_order")


AOV_USD_ALL_TIME_SQL = f"""
SELECT {Q.money_mean('usd_price')} AS avg_usd_order FROM shop_orders WHERE currency = 'USD'
"""


def aov_by_year(spark: SparkSession, source) -> DataFrame:
    """Average order value per UTC purchase year; a null purchase time forms a null year."""
    o = load_store(spark, source).orders
    return (
        o.groupBy(F.year(D.utc_date("purchase_ts")).alias("year"))
        .agg(N.as_double(N.mean_rounded("usd_price", 2)).alias("aov"))
        .orderBy("year")
    )


AOV_BY_YEAR_SQL = f"""
SELECT CAST({Q.utc_year('purchase_ts')} AS INTEGER) AS year, {Q.money_mean('usd_price')} AS aov
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def apple_aov_like(spark: SparkSession, source, prefix: str = "Apple ") -> DataFrame:
    """Average order value of products whose name starts with ``prefix`` (case-sensitive)."""
    o = load_store(spark, source).orders
    return _aov(o.where(F.col("product_name").startswith(prefix)), "average_apple")


APPLE_AOV_LIKE_SQL = f"""
SELECT {Q.money_mean('usd_price')} AS average_apple FROM shop_orders WHERE starts_with(product_name, 'Apple ')
"""


def apple_aov_in(spark: SparkSession, source, names=APPLE_NAMED) -> DataFrame:
    """Average order value of the exactly named products."""
    o = load_store(spark, source).orders
    return _aov(o.where(F.col("product_name").isin(list(names))), "average_apple")


APPLE_AOV_IN_SQL = f"""
SELECT {Q.money_mean('usd_price')} AS average_apple FROM shop_orders
WHERE product_name IN ('Apple Airpods Headphones', 'Apple iPhone', 'Macbook Air Laptop')
"""


def apple_aov_like_with_macbook(spark: SparkSession, source, prefix: str = "Apple ", also: str = "Macbook Air Laptop") -> DataFrame:
    """Average order value of names starting with ``prefix`` plus the exact name ``also``."""
    o = load_store(spark, source).orders
    name = F.col("product_name")
    return _aov(o.where(name.startswith(prefix) | (name == also)), "average_apple")


APPLE_AOV_LIKE_WITH_MACBOOK_SQL = f"""
SELECT {Q.money_mean('usd_price')} AS average_apple FROM shop_orders
WHERE starts_with(product_name, 'Apple ') OR product_name = 'Macbook Air Laptop'
"""


# ---------------------------------------------------------------- Macbook in North America

def _macbook_quarters(spark, source, word: str, region: str) -> DataFrame:
    store = load_store(spark, source)
    o = store.orders.where(F.col("product_name").contains(word))
    o = E.with_accounts(o, store, region=True).where(F.col("region") == region)
    quarter = D.period_start(D.utc_date("purchase_ts"), "quarter").alias("quarter")
    return M.sales_metrics(o, [quarter], exact=True)


def macbook_quarterly_trend(spark: SparkSession, source, word: str = MACBOOK, region: str = "NA") -> DataFrame:
    """Per UTC quarter: orders, sales and AOV of products named with ``word`` in ``region``."""
    q = _macbook_quarters(spark, source, word, region)
    return q.select(
        "quarter", "order_count", N.as_double("total_sales").alias("total_sales"), N.as_double("aov").alias("aov")
    ).orderBy(F.col("quarter").desc())


_MACBOOK_QUARTERS_SQL = f"""
SELECT date_trunc('quarter', {Q.utc_date('o.purchase_ts')}) AS quarter,
       count(DISTINCT o.id) AS order_count,
       CAST(sum(o.usd_price) AS DOUBLE) AS total_sales,
       {Q.money_mean('o.usd_price')} AS aov
FROM shop_orders o {Q.REGION_JOIN}
WHERE contains(o.product_name, 'Macbook') AND g.region = 'NA'
GROUP BY 1
"""

MACBOOK_QUARTERLY_TREND_SQL = f"""
SELECT CAST(quarter AS DATE) AS quarter, order_count, total_sales, aov
FROM ({_MACBOOK_QUARTERS_SQL}) t ORDER BY quarter DESC
"""


def macbook_quarterly_averages(spark: SparkSession, source, word: str = MACBOOK, region: str = "NA") -> DataFrame:
    """Plain means over quarters of the quarterly orders, sales and AOV (not re-rounded)."""
    q = _macbook_quarters(spark, source, word, region)
    return q.agg(
        N.mean_exact("order_count").alias("avg_orders"),
        N.mean_exact("total_sales").alias("avg_sales"),
        N.mean_exact("aov").alias("avg_aov"),
    )


MACBOOK_QUARTERLY_AVERAGES_SQL = f"""
SELECT CAST(sum(order_count) AS DOUBLE) / nullif(count(order_count), 0) AS avg_orders,
       CAST(sum(s) AS DOUBLE) / nullif(count(s), 0) AS avg_sales,
       CAST(sum(a) AS DOUBLE) / nullif(count(a), 0) AS avg_aov
FROM (
  SELECT count(DISTINCT o.id) AS order_count, sum(o.usd_price) AS s,
         CAST({Q.money_mean('o.usd_price')} AS DECIMAL(38,2)) AS a
  FROM shop_orders o {Q.REGION_JOIN}
  WHERE contains(o.product_name, 'Macbook') AND g.region = 'NA'
  GROUP BY date_trunc('quarter', {Q.utc_date('o.purchase_ts')})
) t
"""


def top_regions_macbook_sales(spark: SparkSession, source, word: str = MACBOOK, year: int = 2020, n: int = 2) -> DataFrame:
    """The ``n`` regions (null region included) with the highest ``word`` sales in ``year``."""
    store = load_store(spark, source)
    o = store.orders.where(F.col("product_name").contains(word) & D.ts_in_year("purchase_ts", year))
    per_customer = o.groupBy("customer_id").agg(F.sum("usd_price").alias("sales"))
    by_region = (
        E.with_accounts(per_customer, store, region=True)
        .groupBy("region")
        .agg(N.as_double(F.sum("sales")).alias("macbook_sales"))
    )
    return R.top_n(by_region, [F.col("macbook_sales").desc_nulls_last(), F.col("region").asc_nulls_first()], n)


TOP_REGIONS_MACBOOK_SALES_SQL = f"""
SELECT g.region, CAST(sum(o.usd_price) AS DOUBLE) AS macbook_sales
FROM shop_orders o {Q.REGION_JOIN}
WHERE contains(o.product_name, 'Macbook') AND {Q.utc_year('o.purchase_ts')} = 2020
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 2
"""


def q1_aov_by_region(spark: SparkSession, source, fill_region: str = "NA") -> DataFrame:
    """AOV per region of January-March purchases; a missing region counts as ``fill_region``."""
    store = load_store(spark, source)
    o = store.orders.where(F.month(D.utc_date("purchase_ts")).between(1, 3))
    joined = _regional_price_totals(spark, store, o)
    return joined.groupBy(F.coalesce(F.col("region"), F.lit(fill_region)).alias("region")).agg(
        N.as_double(N.rounded_ratio(F.sum("cents"), F.sum("priced") * 100, 2)).alias("aov")
    )


Q1_AOV_BY_REGION_SQL = f"""
SELECT coalesce(g.region, 'NA') AS region, {Q.money_mean('o.usd_price')} AS aov
FROM shop_orders o {Q.REGION_JOIN}
WHERE month({Q.utc_date('o.purchase_ts')}) BETWEEN 1 AND 3
GROUP BY coalesce(g.region, 'NA')
"""


def region_customer_order_counts(spark: SparkSession, source) -> DataFrame:
    """Distinct matched buying accounts and distinct orders per region, null region included.

    A region belongs to an account, so buying accounts per region come from the orders
    reduced to one row per customer and matched to accounts; only the order count needs the
    row-level join.  Two single-distinct aggregations replace one double-distinct (which
    would expand every joined row twice); the account count stays distinct because a repeated
    account row or country row must not count an account twice.
    """
    store = load_store(spark, source)
    orders = E.with_accounts(store.orders.select("id", "customer_id"), store, region=True)
    order_counts = M.count_entities(orders, ["region"], orders_count="id")
    buyers = store.orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    buyer_counts = (
        E.with_accounts(buyers, store, region=True, how="inner")
        .groupBy(F.col("region").alias("_r"))
        .agg(F.countDistinct("account_id").alias("customer_count"))
    )
    joined = order_counts.join(buyer_counts, order_counts["region"].eqNullSafe(buyer_counts["_r"]), "left")
    return joined.select(
        "region", F.coalesce(F.col("customer_count"), F.lit(0)).alias("customer_count"), "orders_count"
    ).orderBy("region")


REGION_CUSTOMER_ORDER_COUNTS_SQL = f"""
SELECT g.region, count(DISTINCT a.id) AS customer_count, count(DISTINCT o.id) AS orders_count
FROM shop_orders o {Q.REGION_JOIN} GROUP BY 1 ORDER BY 1
"""


def approx_region_customer_order_counts(spark: SparkSession, source, log_size: int = A.DEFAULT_LOG_SIZE) -> DataFrame:
    """Estimated distinct buying accounts and orders per region, exact for small counts.

    Same groups as :func:`region_customer_order_counts`, for dashboards at large scale: the
    sketches are merged map-side, so there is no shuffle of distinct keys.
    """
    store = load_store(spark, source)
    o = E.with_accounts(store.orders.select("id", "customer_id"), store, region=True)
    return A.approx_distinct(o, ["region"], {"customer_count": "account_id", "orders_count": "id"}, log_size)


def top_channels_by_platform(spark: SparkSession, source, n: int = 2) -> DataFrame:
    """Per purchase platform, the ``n`` marketing channels with the highest rounded AOV."""
    store = load_store(spark, source)
    per_customer = store.orders.groupBy("purchase_platform", "customer_id").agg(
        F.sum(N.scaled_whole("usd_price", 2)).alias("cents"), F.count("usd_price").alias("priced")
    )
    joined = E.with_accounts(per_customer, store, ["marketing_channel"])
    groups = joined.groupBy("purchase_platform", "marketing_channel").agg(
        N.rounded_ratio(F.sum("cents"), F.sum("priced") * 100, 2).alias("aov")
    )
    ranked = R.top_n_per_group(
        groups,
        ["purchase_platform"],
        [F.col("aov").desc_nulls_last(), F.col("marketing_channel").asc_nulls_first()],
        n,
        "ranking",
    )
    return ranked.select(
        "purchase_platform", "marketing_channel", N.as_double("aov").alias("aov"), "ranking"
    ).orderBy(F.col("purchase_platform").asc_nulls_first(), "ranking")


TOP_CHANNELS_BY_PLATFORM_SQL = f"""
SELECT purchase_platform, marketing_channel, aov, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_platform
                               ORDER BY aov DESC NULLS LAST, marketing_channel ASC NULLS FIRST) AS ranking
  FROM (SELECT o.purchase_platform, a.marketing_channel, {Q.money_mean('o.usd_price')} AS aov
        FROM shop_orders o LEFT JOIN accounts a ON o.customer_id = a.id GROUP BY 1, 2) t
) r WHERE ranking <= 2
"""


# ---------------------------------------------------------------- trend and growth

def sales_trend(spark: SparkSession, source, grain: str = "month", week_start: str = "sunday", exact: bool = False) -> DataFrame:
    """Orders, revenue and AOV per period of ``grain`` (week, month, quarter or year).

    Periods are identified by their first day; a null purchase time forms a null period.
    """
    o = load_store(spark, source).orders
    period = D.period_start(D.utc_date("purchase_ts"), grain, week_start).alias("period")
    return M.sales_metrics(o, [period], exact=exact)


SALES_TREND_SQL = f"""
SELECT CAST(date_trunc('month', {Q.utc_date('purchase_ts')}) AS DATE) AS period,
       count(DISTINCT id) AS order_count, CAST(sum(usd_price) AS DOUBLE) AS total_sales,
       {Q.money_mean('usd_price')} AS aov
FROM shop_orders GROUP BY 1
"""


def _growth(spark, source, grain: str) -> DataFrame:
    trend = sales_trend(spark, source, grain, exact=True)
    out = M.growth(trend, "period", grain, GROWTH_METRICS)
    return out.select(
        "period",
        "order_count",
        N.as_double("total_sales").alias("total_sales"),
        N.as_double("aov").alias("aov"),
        "order_growth",
        "sales_growth",
        "aov_growth",
    ).orderBy("period")


def monthly_growth(spark: SparkSession, source) -> DataFrame:
    """Monthly trend with the percent change of each figure on the calendar month before."""
    return _growth(spark, source, "month")


def yearly_growth(spark: SparkSession, source) -> DataFrame:
    """Yearly trend with the percent change of each figure on the calendar year before."""
    return _growth(spark, source, "year")


def growth_by_region(spark: SparkSession, source, grain: str = "month") -> DataFrame:
    """Trend of each region with the percent change of each figure on the region's calendar period before."""
    store = load_store(spark, source)
    orders = E.with_accounts(store.orders.select("id", "customer_id", "purchase_ts", "usd_price"), store, region=True)
    orders = orders.withColumn("period", D.period_start(D.utc_date("purchase_ts"), grain))
    trend = M.sales_metrics(orders, ["region", "period"], exact=True)
    out = M.growth(trend, "period", grain, GROWTH_METRICS, by=["region"])
    money = [N.as_double(c).alias(c) for c in ("total_sales", "aov")]
    return out.select("region", "period", "order_count", *money, *GROWTH_METRICS)


def _growth_sql(unit: str) -> str:
    t = f"""
    SELECT CAST(date_trunc('{unit}', {Q.utc_date('purchase_ts')}) AS DATE) AS period,
           count(DISTINCT id) AS order_count, sum(usd_price) AS total_sales,
           CAST({Q.money_mean('usd_price')} AS DECIMAL(38,2)) AS aov
    FROM shop_orders GROUP BY 1"""
    def pct(col, scale):
        m = 10**scale
        return Q.round_ratio(f"(c.{col} - p.{col}) * {m} * 100", f"p.{col} * {m}", 2)
    return f"""
WITH t AS ({t})
SELECT c.period, c.order_count, CAST(c.total_sales AS DOUBLE) AS total_sales, CAST(c.aov AS DOUBLE) AS aov,
       {pct('order_count', 0)} AS order_growth,
       {pct('total_sales', 2)} AS sales_growth,
       {pct('aov', 2)} AS aov_growth
FROM t c LEFT JOIN t p ON p.period = CAST(c.period - INTERVAL 1 {unit} AS DATE)
"""


MONTHLY_GROWTH_SQL = _growth_sql("month")
YEARLY_GROWTH_SQL = _growth_sql("year")

GROWTH_BY_REGION_SQL = (
    MONTHLY_GROWTH_SQL.replace("SELECT CAST(date_trunc", "SELECT g.region, CAST(date_trunc")
    .replace("count(DISTINCT id)", "count(DISTINCT o.id)")
    .replace("FROM shop_orders GROUP BY 1", f"FROM shop_orders o {Q.REGION_JOIN} GROUP BY 1, 2")
    .replace("SELECT c.period", "SELECT c.region, c.period")
    .replace("LEFT JOIN t p ON", "LEFT JOIN t p ON p.region IS NOT DISTINCT FROM c.region AND")
)


def approx_monthly_active_buyers(spark: SparkSession, source, log_size: int = 15) -> DataFrame:
    """Estimated distinct buying customers per UTC purchase month, exact for small counts.

    A sketch of 2^15 hashes has a standard error near 0.55%, so 3% are more than five of them.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    o = o.select("customer_id", D.period_start(D.utc_date("purchase_ts"), "month").alias("month"))
    return A.approx_distinct(o, ["month"], {"active_buyers": "customer_id"}, log_size).orderBy("month")
