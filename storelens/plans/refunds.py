"""Refund reports: flags, date ranges, rates by brand and product, periods, repeat refunders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.functions import rules as RU
from storelens.operators import enrich as E
from storelens.operators import lifecycle as L
from storelens.operators import metrics as M
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store

def _refunded():
    return F.col("refund_ts").isNotNull()


def refund_flag(spark: SparkSession, source, n: int = 20) -> DataFrame:
    """The ``n`` status rows with the smallest order ids, with a 0/1 ``is_refund`` flag."""
    s = load_store(spark, source).status
    return s.orderBy("order_id").limit(n).withColumn("is_refund", _refunded().cast("int"))


REFUND_FLAG_SQL = """
SELECT *, CAST(CASE WHEN refund_ts IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_refund
FROM order_status ORDER BY order_id LIMIT 20
"""


def refund_date_range(spark: SparkSession, source, currency: str = "AUD", below: float = 50) -> DataFrame:
    """First and last refund date of orders in ``currency`` priced under ``below`` USD."""
    store = load_store(spark, source)
    o = store.orders.where((F.col("currency") == currency) & (F.col("usd_price") < F.lit(below))).select("id")
    j = E.with_status(o, store, ["refund_ts"], how="inner")
    return j.agg(
        D.utc_date(F.min("refund_ts")).alias("earliest_return"), D.utc_date(F.max("refund_ts")).alias("latest_return")
    )


REFUND_DATE_RANGE_SQL = f"""
SELECT min({Q.utc_date('s.refund_ts')}) AS earliest_return, max({Q.utc_date('s.refund_ts')}) AS latest_return
FROM shop_orders o JOIN order_status s ON o.id = s.order_id
WHERE o.currency = 'AUD' AND o.usd_price < 50
"""


def _orders_with_refunds(store, *cols) -> DataFrame:
    o = store.orders.select("id", *cols)
    return E.with_status(o, store, ["refund_ts"])


def refund_rate_by_brand(spark: SparkSession, source) -> DataFrame:
    """Share of order rows refunded per brand found case-insensitively in the name."""
    store = load_store(spark, source)
    j = _orders_with_refunds(store, "product_name").withColumn("brand", RU.brand_any_case("product_name"))
    return M.flag_rate(j, _refunded(), ["brand"], 3, rate_name="refund_rate").orderBy(F.col("refund_rate").desc())


_BRAND_ANY_CASE_SQL = """CASE WHEN lower(o.product_name) LIKE 'apple%' OR lower(o.product_name) = 'macbook air laptop' THEN 'Apple'
            WHEN lower(o.product_name) LIKE '%thinkpad%' THEN 'ThinkPad'
            WHEN lower(o.product_name) LIKE '%samsung%' THEN 'Samsung'
            WHEN lower(o.product_name) LIKE '%bose%' THEN 'Bose' ELSE 'unknown' END"""

REFUND_RATE_BY_BRAND_SQL = f"""
SELECT {_BRAND_ANY_CASE_SQL} AS brand,
       {Q.round_ratio('count(s.refund_ts)', 'count(*)', 3)} AS refund_rate
FROM shop_orders o LEFT JOIN order_status s ON o.id = s.order_id
GROUP BY 1 ORDER BY 2 DESC
"""


def _refund_rate_by_clean_name(spark, source, mapping, name: str) -> DataFrame:
    store = load_store(spark, source)
    j = _orders_with_refunds(store, "product_name").withColumn(name, RU.recode("product_name", mapping))
    return M.flag_rate(j, _refunded(), [name], None, count_name="refunds", rate_name="refund_rate").orderBy(
        F.col("refund_rate").desc()
    )


def refund_rate_by_product(spark: SparkSession, source, order_by: str = "refund_rate") -> DataFrame:
    """Refunded rows and unrounded refund rate per cleaned product name.

    ``order_by`` may be ``'refund_rate'`` or ``'refunds'``.
    """
    out = _refund_rate_by_clean_name(spark, source, RU.PRODUCT_CLEANING, "product_clean")
    return out.orderBy(F.col(order_by).desc())


def refund_rate_by_product_4k(spark: SparkSession, source) -> DataFrame:
    """As :func:`refund_rate_by_product`, merging the doubled-quote name into the lower-case 4k spelling."""
    return _refund_rate_by_clean_name(spark, source, RU.PRODUCT_CLEANING_4K, "product_c")


def _refund_rate_by_product_sql(target: str, name: str) -> str:
    return f"""
SELECT CASE WHEN o.product_name = '27in"" 4k gaming monitor' THEN '{target}' ELSE o.product_name END AS {name},
       count(s.refund_ts) AS refunds,
       CAST(count(s.refund_ts) AS DOUBLE) / count(*) AS refund_rate
FROM shop_orders o LEFT JOIN order_status s ON o.id = s.order_id GROUP BY 1
"""


REFUND_RATE_BY_PRODUCT_SQL = _refund_rate_by_product_sql("27in 4K gaming monitor", "product_clean")
REFUND_RATE_BY_PRODUCT_4K_SQL = _refund_rate_by_product_sql("27in 4k gaming monitor", "product_c")


def _refunds_by_period(spark, source, grain: str, year: int, name: str) -> DataFrame:
    s = load_store(spark, source).status.where(D.ts_in_year("refund_ts", year))
    period = D.period_start(D.utc_date("refund_ts"), grain).alias(name)
    return M.count_entities(s, [period], refunds="order_id").orderBy(name)


def refunds_by_month(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Distinct refunded orders per UTC refund month of ``year``."""
    return _refunds_by_period(spark, source, "month", year, "month")


def refunds_by_quarter(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Distinct refunded orders per UTC refund quarter of ``year``."""
    return _refunds_by_period(spark, source, "quarter", year, "quarter")


def refunds_by_week(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Distinct refunded orders per Sunday-start week of the refunds of ``year``."""
    return _refunds_by_period(spark, source, "week", year, "week")


def _refunds_by_period_sql(expr: str, name: str) -> str:
    return f"""
SELECT CAST({expr} AS DATE) AS {name}, count(DISTINCT order_id) AS refunds
FROM order_status WHERE {Q.utc_year('refund_ts')} = 2021 GROUP BY 1 ORDER BY 1
"""


REFUNDS_BY_MONTH_SQL = _refunds_by_period_sql(f"date_trunc('month', {Q.utc_date('refund_ts')})", "month")
REFUNDS_BY_QUARTER_SQL = _refunds_by_period_sql(f"date_trunc('quarter', {Q.utc_date('refund_ts')})", "quarter")
REFUNDS_BY_WEEK_SQL = _refunds_by_period_sql(
    f"{Q.utc_date('refund_ts')} - CAST(dayofweek({Q.utc_date('refund_ts')}) AS INTEGER)", "week"
)


# ---------------------------------------------------------------- refunds per account

def refund_rows_per_account(spark: SparkSession, source, year: int) -> DataFrame:
    """``id, refund_count``: refund rows of ``year`` per existing account.

    A refund row is an order row of the account joined to a status row refunded in
    ``year``; a repeated order row counts twice.  Orders are counted per customer before
    the account check, so the account join sees one row per customer.
    """
    store = load_store(spark, source)
    refunds = store.status.where(D.ts_in_year("refund_ts", year)).select("order_id")
    rows = store.orders.select("id", "customer_id").join(refunds, F.col("id") == F.col("order_id"), "inner")
    per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("refund_count"))
    accounts = store.accounts.select(F.col("id").alias("account_id"))
    return per_customer.join(accounts, per_customer["customer_id"] == accounts["account_id"], "inner").select(
        F.col("account_id").alias("id"), "refund_count"
    )


_REFUND_ROWS_SQL = """
SELECT a.id, count(*) AS refund_count
FROM accounts a JOIN shop_orders o ON o.customer_id = a.id JOIN order_status s ON s.order_id = o.id
WHERE year(s.refund_ts AT TIME ZONE 'UTC') = {year} GROUP BY a.id
"""


def refund_sequence_2020(spark: SparkSession, source, year: int = 2020) -> DataFrame:
    """Each refund row of ``year`` numbered within its account: ``id, refund_count``.

    An account with n refund rows gives the rows numbered 1..n.  Only the account and the
    number are reported, so the numbers come from the per-account counts, expanded in
    bounded chunks, and no account's rows are sorted in one task.
    """
    counts = refund_rows_per_account(spark, source, year)
    seq = L.enumerate_counts(counts, "id", "refund_count", "refund_count")
    return seq.orderBy(F.col("refund_count").desc(), "id")


REFUND_SEQUENCE_2020_SQL = """
SELECT a.id, CAST(row_number() OVER (PARTITION BY a.id ORDER BY s.refund_ts, o.id) AS INTEGER) AS refund_count
FROM accounts a JOIN shop_orders o ON o.customer_id = a.id JOIN order_status s ON s.order_id = o.id
WHERE year(s.refund_ts AT TIME ZONE 'UTC') = 2020 ORDER BY 2 DESC
"""


def _second_refund(spark, source, year: int) -> DataFrame:
    counts = refund_rows_per_account(spark, source, year)
    return counts.where(F.col("refund_count") >= 2).select("id", F.lit(2).cast("int").alias("refund_count"))


def second_refund_2020(spark: SparkSession, source, year: int = 2020) -> DataFrame:
    """Accounts with at least two refund rows in ``year``, once each, at the second refund."""
    return _second_refund(spark, source, year)


def second_refund_2021(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Accounts with at least two refund rows in ``year``, once each, at the second refund."""
    return _second_refund(spark, source, year)


def _second_refund_sql(year: int) -> str:
    return f"""
SELECT id, CAST(2 AS INTEGER) AS refund_count FROM ({_REFUND_ROWS_SQL.format(year=year)}) t WHERE refund_count >= 2
"""


SECOND_REFUND_2020_SQL = _second_refund_sql(2020)
SECOND_REFUND_2021_SQL = _second_refund_sql(2021)


def most_refunds_2020(spark: SparkSession, source, year: int = 2020) -> DataFrame:
    """Accounts with the highest number of refund rows in ``year``, all ties kept."""
    counts = refund_rows_per_account(spark, source, year)
    top = counts.select(F.max("refund_count")).scalar()
    return counts.where(F.col("refund_count") == top)


MOST_REFUNDS_2020_SQL = f"""
WITH t AS ({_REFUND_ROWS_SQL.format(year=2020)})
SELECT id, refund_count FROM t WHERE refund_count = (SELECT max(refund_count) FROM t)
"""


def exactly_two_refunds_2020(spark: SparkSession, source, year: int = 2020, count: int = 2) -> DataFrame:
    """Accounts with exactly ``count`` refund rows in ``year``."""
    counts = refund_rows_per_account(spark, source, year)
    return counts.where(F.col("refund_count") == count)


EXACTLY_TWO_REFUNDS_2020_SQL = f"""
SELECT id, refund_count FROM ({_REFUND_ROWS_SQL.format(year=2020)}) t WHERE refund_count = 2
"""


def refund_rate_by_region_brand(spark: SparkSession, source) -> DataFrame:
    """Order rows and refund rate per region and case-insensitive brand.

    Rows are counted per customer and brand before the account join.
    """
    store = load_store(spark, source)
    o = store.orders.select("id", "customer_id", "product_name")
    j = E.with_status(o, store, ["refund_ts"]).withColumn("brand", RU.brand_any_case("product_name"))
    counts = j.groupBy("customer_id", "brand").agg(F.count(F.lit(1)).alias("rows"), F.count("refund_ts").alias("refunds"))
    rate = N.as_double(N.rounded_ratio(F.sum("refunds"), F.sum("rows"), 3))
    placed = E.with_accounts(counts, store, region=True)
    return placed.groupBy("region", "brand").agg(F.sum("rows").alias("orders"), rate.alias("refund_rate"))


REFUND_RATE_BY_REGION_BRAND_SQL = f"""
SELECT g.region, {_BRAND_ANY_CASE_SQL} AS brand, count(*) AS orders,
       {Q.round_ratio('count(s.refund_ts)', 'count(*)', 3)} AS refund_rate
FROM shop_orders o {Q.REGION_JOIN} LEFT JOIN order_status s ON o.id = s.order_id
GROUP BY 1, 2
"""


def refund_lag_by_brand(spark: SparkSession, source) -> DataFrame:
    """Per case-insensitive brand: refunded order rows and the mean days from delivery to
    refund (signed, two places), over rows with both dates.
    """
    store = load_store(spark, source)
    o = store.orders.select("id", "product_name")
    j = E.with_status(o, store, ["delivery_ts", "refund_ts"], how="inner").where(F.col("refund_ts").isNotNull())
    j = j.withColumn("brand", RU.brand_any_case("product_name"))
    days = D.days_between("delivery_ts", "refund_ts")
    return (
        j.groupBy("brand")
        .agg(F.count(F.lit(1)).alias("refunds"), N.as_double(N.mean_rounded(days, 2, scale=0)).alias("avg_days_delivery_to_refund"))
        .orderBy("brand")
    )


REFUND_LAG_BY_BRAND_SQL = f"""
SELECT {_BRAND_ANY_CASE_SQL} AS brand, count(*) AS refunds,
       {Q.int_mean(Q.days('s.delivery_ts', 's.refund_ts'), 2)} AS avg_days_delivery_to_refund
FROM shop_orders o JOIN order_status s ON o.id = s.order_id
WHERE s.refund_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""
