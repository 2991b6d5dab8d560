"""Customer value and lifecycle reports: leaderboards, purchase sequences, retention, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import enrich as E
from storelens.operators import lifecycle as L
from storelens.operators import metrics as M
from storelens.operators import ranking as R
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store

APPLE_WORDS = ("Apple", "Macbook")
PRODUCT_ID_PATTERNS = ("0%", "%c", "%a%")


def top_customers_by_platform(spark: SparkSession, source, n: int = 3) -> DataFrame:
    """Per platform, the ``n`` customers (null customer included) with the most distinct orders."""
    o = load_store(spark, source).orders
    counts = M.count_entities(o, ["purchase_platform", "customer_id"], num_purchases="id")
    return R.top_n_per_group(
        counts,
        ["purchase_platform"],
        [F.col("num_purchases").desc(), F.col("customer_id").asc_nulls_first()],
        n,
        "order_ranking",
    )


TOP_CUSTOMERS_BY_PLATFORM_SQL = """
SELECT purchase_platform, customer_id, num_purchases, CAST(order_ranking AS INTEGER) AS order_ranking FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_platform ORDER BY num_purchases DESC, customer_id ASC NULLS FIRST) AS order_ranking
  FROM (SELECT purchase_platform, customer_id, count(DISTINCT id) AS num_purchases FROM shop_orders GROUP BY 1, 2) t
) r WHERE order_ranking <= 3
"""


def apple_leaderboard(spark: SparkSession, source, n: int = 5, words=APPLE_WORDS) -> DataFrame:
    """The ``n`` existing accounts with the highest unrounded AOV on names containing ``words``.

    Returns ``customer_id, aov, customer_ranking``.  Orders are averaged per customer first,
    so the account check joins one row per customer.
    """
    store = load_store(spark, source)
    name = F.col("product_name")
    cond = None
    for w in words:
        cond = name.contains(w) if cond is None else cond | name.contains(w)
    per_customer = store.orders.where(cond).groupBy("customer_id").agg(N.mean_exact("usd_price").alias("aov"))
    accounts = store.accounts.select(F.col("id").alias("account_id"))
    matched = per_customer.join(accounts, per_customer["customer_id"] == accounts["account_id"], "left_semi")
    return R.top_n(matched, [F.col("aov").desc_nulls_last(), F.col("customer_id").asc()], n, "customer_ranking")


def top_apple_customers(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest average order value on Apple and Macbook products."""
    return apple_leaderboard(spark, source, n)


_APPLE_LEADERS_SQL = """
SELECT customer_id, aov, CAST(row_number() OVER (ORDER BY aov DESC NULLS LAST, customer_id) AS INTEGER) AS customer_ranking
FROM (SELECT o.customer_id, CAST(sum(o.usd_price) AS DOUBLE) / nullif(count(o.usd_price), 0) AS aov
      FROM shop_orders o JOIN accounts a ON o.customer_id = a.id
      WHERE contains(o.product_name, 'Apple') OR contains(o.product_name, 'Macbook')
      GROUP BY 1) t
ORDER BY aov DESC NULLS LAST, customer_id LIMIT 5
"""

TOP_APPLE_CUSTOMERS_SQL = _APPLE_LEADERS_SQL


def top_apple_customer_products(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """Every order row (any product, repeats kept) of the top ``n`` Apple customers, by rank."""
    store = load_store(spark, source)
    leaders = apple_leaderboard(spark, store, n).withColumnRenamed("customer_id", "leader_id")
    rows = R.drill_through(leaders, store.orders.select("customer_id", "product_name"), "leader_id", "customer_id")
    return rows.select("customer_id", "aov", "customer_ranking", "product_name").orderBy("customer_ranking", "product_name")


TOP_APPLE_CUSTOMER_PRODUCTS_SQL = f"""
SELECT l.customer_id, l.aov, l.customer_ranking, o.product_name
FROM ({_APPLE_LEADERS_SQL}) l JOIN shop_orders o ON o.customer_id = l.customer_id
ORDER BY l.customer_ranking
"""


def top_customers_by_region(spark: SparkSession, source, n: int = 2, patterns=PRODUCT_ID_PATTERNS) -> DataFrame:
    """Per region, accounts with the ``n`` highest sales on matching product ids, ties kept."""
    store = load_store(spark, source)
    pid = F.col("product_id")
    cond = None
    for p in patterns:
        cond = pid.like(p) if cond is None else cond | pid.like(p)
    per_customer = store.orders.where(cond).groupBy("customer_id").agg(F.sum("usd_price").alias("sales"))
    j = E.with_accounts(per_customer, store, region=True, how="inner")
    ranked = R.top_n_per_group(
        j.select("region", F.col("account_id").alias("id"), N.as_double("sales").alias("total_sales")),
        ["region"],
        [F.col("total_sales").desc_nulls_last()],
        n,
        "customer_rank",
        ties=True,
    )
    return ranked


TOP_CUSTOMERS_BY_REGION_SQL = """
SELECT region, id, total_sales, CAST(customer_rank AS INTEGER) AS customer_rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY total_sales DESC NULLS LAST) AS customer_rank
  FROM (SELECT g.region, a.id, CAST(sum(o.usd_price) AS DOUBLE) AS total_sales
        FROM accounts a LEFT JOIN geo_lookup g ON a.country_code = g.country
        JOIN shop_orders o ON o.customer_id = a.id
        WHERE o.product_id LIKE '0%' OR o.product_id LIKE '%c' OR o.product_id LIKE '%a%'
        GROUP BY 1, 2) t
) r WHERE customer_rank <= 2
"""


def first_to_fifth_purchase(spark: SparkSession, source, nth: int = 5) -> DataFrame:
    """For customers with at least ``nth`` order rows: calendar months from first to nth purchase."""
    o = load_store(spark, source).orders.select("customer_id", "id", "purchase_ts")
    gaps = L.event_gap(o, "customer_id", "purchase_ts", 1, nth, "month", tie="id")
    return gaps.select(
        "customer_id",
        F.col("first_date").alias("first_purchase_date"),
        F.col("last_date").alias("fifth_purchase_date"),
        F.col("gap").alias("first_to_fifth_purchase_months"),
    )


FIRST_TO_FIFTH_PURCHASE_SQL = f"""
WITH r AS (
  SELECT customer_id, purchase_ts,
         row_number() OVER (PARTITION BY customer_id ORDER BY purchase_ts ASC NULLS FIRST, id) AS rn
  FROM shop_orders WHERE customer_id IS NOT NULL
), p AS (
  SELECT customer_id,
         {Q.utc_date('max(CASE WHEN rn = 1 THEN purchase_ts END)')} AS f,
         {Q.utc_date('max(CASE WHEN rn = 5 THEN purchase_ts END)')} AS v
  FROM r WHERE rn <= 5 GROUP BY 1 HAVING max(rn) = 5
)
SELECT customer_id, f AS first_purchase_date, v AS fifth_purchase_date,
       CAST((year(v) - year(f)) * 12 + month(v) - month(f) AS INTEGER) AS first_to_fifth_purchase_months
FROM p WHERE v IS NOT NULL
"""


def _retention_rate(spark, source, base_year: int, target_year: int) -> DataFrame:
    o = load_store(spark, source).orders
    return L.retention(o, "customer_id", D.ts_in_year("purchase_ts", base_year), D.ts_in_year("purchase_ts", target_year), 4)


def retention_2021_2022(spark: SparkSession, source, base_year: int = 2021, target_year: int = 2022) -> DataFrame:
    """Percent (four places) of ``base_year`` buyers who also bought in ``target_year``."""
    return _retention_rate(spark, source, base_year, target_year).select(N.as_double("retention_rate").alias("retention_rate"))


RETENTION_2021_2022_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id FROM shop_orders WHERE {Q.utc_year('purchase_ts')} = 2021),
     t AS (SELECT DISTINCT customer_id FROM shop_orders WHERE {Q.utc_year('purchase_ts')} = 2022 AND customer_id IS NOT NULL)
SELECT {Q.round_ratio('100 * count(t.customer_id)', 'count(*)', 4)} AS retention_rate
FROM b LEFT JOIN t ON b.customer_id = t.customer_id
"""


def retention_formatted(spark: SparkSession, source, base_year: int = 2021, target_year: int = 2022) -> DataFrame:
    """The retention rate as text with exactly four decimals and a percent sign."""
    r = _retention_rate(spark, source, base_year, target_year)
    return r.select(F.concat(F.col("retention_rate").cast("string"), F.lit("%")).alias("retention_rate"))


RETENTION_FORMATTED_SQL = f"""
SELECT CAST(CAST(retention_rate AS DECIMAL(38,4)) AS VARCHAR) || '%' AS retention_rate
FROM ({RETENTION_2021_2022_SQL}) r
"""


def _latest_order(spark, source, min_rows: int) -> DataFrame:
    o = load_store(spark, source).orders
    latest = L.latest_for_frequent(o, "customer_id", "purchase_ts", "id", ["product_name"], min_rows)
    return latest.select("customer_id", "id", "product_name", "purchase_ts", F.lit(1).alias("order_ranking"))


def latest_order_frequent_customers(spark: SparkSession, source, min_rows: int = 4) -> DataFrame:
    """Most recent order row of each customer with at least ``min_rows`` order rows."""
    return _latest_order(spark, source, min_rows)


def latest_order_over_four(spark: SparkSession, source, more_than: int = 4) -> DataFrame:
    """Most recent order row of each customer with more than ``more_than`` order rows."""
    return _latest_order(spark, source, more_than + 1)


def _latest_order_sql(min_rows: int) -> str:
    return f"""
SELECT customer_id, id, product_name, purchase_ts, CAST(1 AS INTEGER) AS order_ranking FROM (
  SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
         row_number() OVER (PARTITION BY customer_id ORDER BY purchase_ts DESC NULLS LAST, id ASC, product_name DESC NULLS LAST) AS rn
  FROM shop_orders WHERE customer_id IS NOT NULL
) t WHERE n >= {min_rows} AND rn = 1
"""


LATEST_ORDER_FREQUENT_CUSTOMERS_SQL = _latest_order_sql(4)
LATEST_ORDER_OVER_FOUR_SQL = _latest_order_sql(5)


def customer_order_summary(spark: SparkSession, source) -> DataFrame:
    """One row per buying customer id: orders, rows, spend, first and last purchase, refunds,
    loyalty flag and region (null when the account is missing).

    Rows are first reduced per (customer, order id), then per customer, so distinct counts
    need no expansion and a hot customer is spread over its orders.
    """
    store = load_store(spark, source)
    o = store.orders.where(F.col("customer_id").isNotNull()).select("id", "customer_id", "purchase_ts", "usd_price")
    j = E.with_status(o, store, ["refund_ts"])
    per_order = j.groupBy("customer_id", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("usd_price").alias("spend"),
        F.min("purchase_ts").alias("first_ts"),
        F.max("purchase_ts").alias("last_ts"),
        F.max(F.col("refund_ts").isNotNull().cast("int")).alias("refunded"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("id").alias("order_count"),
        F.sum("rows").alias("order_rows"),
        F.sum("spend").alias("total_spend"),
        D.utc_date(F.min("first_ts")).alias("first_purchase"),
        D.utc_date(F.max("last_ts")).alias("last_purchase"),
        F.count_if(F.col("refunded") == 1).alias("refunded_orders"),
    )
    out = E.with_accounts(per_customer, store, ["loyalty_program"], region=True)
    return out.select(
        "customer_id",
        "order_count",
        "order_rows",
        N.as_double("total_spend").alias("total_spend"),
        "first_purchase",
        "last_purchase",
        "refunded_orders",
        "loyalty_program",
        "region",
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH c AS (
  SELECT o.customer_id, count(DISTINCT o.id) AS order_count, count(*) AS order_rows,
         CAST(sum(o.usd_price) AS DOUBLE) AS total_spend,
         min({Q.utc_date('o.purchase_ts')}) AS first_purchase, max({Q.utc_date('o.purchase_ts')}) AS last_purchase,
         count(DISTINCT CASE WHEN s.refund_ts IS NOT NULL THEN o.id END) AS refunded_orders
  FROM shop_orders o LEFT JOIN order_status s ON o.id = s.order_id
  WHERE o.customer_id IS NOT NULL GROUP BY 1
)
SELECT c.*, a.loyalty_program, g.region
FROM c LEFT JOIN accounts a ON c.customer_id = a.id LEFT JOIN geo_lookup g ON a.country_code = g.country
"""


def cohort_retention_by_month(spark: SparkSession, source) -> DataFrame:
    """Monthly acquisition cohorts: members active in each later month and their share."""
    o = load_store(spark, source).orders
    return L.cohort_retention(o, "customer_id", "purchase_ts").select(
        "cohort_month", "months_since", "active_customers", "cohort_size", "retention_rate"
    ).orderBy("cohort_month", "months_since")


COHORT_RETENTION_BY_MONTH_SQL = f"""
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', {Q.utc_date('purchase_ts')}) AS DATE) AS m
  FROM shop_orders WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
), c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
k AS (
  SELECT c.cohort_month, CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM a JOIN c USING (customer_id) GROUP BY 1, 2
), s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT k.cohort_month, k.months_since, k.active_customers, s.cohort_size,
       CAST(k.active_customers AS DOUBLE) / s.cohort_size AS retention_rate
FROM k JOIN s USING (cohort_month)
"""
