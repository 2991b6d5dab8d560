"""Acquisition and loyalty reports over accounts: signups, channels, loyalty members and rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import enrich as E
from storelens.operators import metrics as M
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store

def _method():
    return F.col("account_creation_method")


def _channel():
    return F.col("marketing_channel")


def desktop_mobile_customers(spark: SparkSession, source, methods=("desktop", "mobile")) -> DataFrame:
    """Accounts created with one of ``methods``, under report column names."""
    a = load_store(spark, source).accounts.where(_method().isin(list(methods)))
    return a.select(
        F.col("id").alias("customer_id"),
        F.col("loyalty_program").alias("customer_loyalty_status"),
        F.col("created_on").alias("customer_account_created_date"),
    )


DESKTOP_MOBILE_CUSTOMERS_SQL = """
SELECT id AS customer_id, loyalty_program AS customer_loyalty_status, created_on AS customer_account_created_date
FROM accounts WHERE account_creation_method IN ('desktop', 'mobile')
"""


def na_countries(spark: SparkSession, source, region: str = "NA", n: int = 10) -> DataFrame:
    """Up to ``n`` country codes of ``region``, in descending order."""
    g = load_store(spark, source).geo.where(F.col("region") == region)
    return g.select("country").orderBy(F.col("country").desc()).limit(n)


NA_COUNTRIES_SQL = "SELECT country FROM geo_lookup WHERE region = 'NA' ORDER BY country DESC LIMIT 10"


def signups_by_method(spark: SparkSession, source, year: int = 2021) -> DataFrame:
    """Accounts created in ``year`` per creation method (null included), most first."""
    a = load_store(spark, source).accounts.where(D.date_in_year("created_on", year))
    return M.count_entities(a, ["account_creation_method"], signup_count="id").orderBy(F.col("signup_count").desc())


SIGNUPS_BY_METHOD_SQL = """
SELECT account_creation_method, count(DISTINCT id) AS signup_count FROM accounts
WHERE year(created_on) = 2021 GROUP BY 1 ORDER BY 2 DESC
"""


def signups_by_region(spark: SparkSession, source, first: dt.date = dt.date(2022, 1, 1), last: dt.date = dt.date(2022, 3, 31)) -> DataFrame:
    """Accounts created from ``first`` to ``last`` per region (null included), most first."""
    store = load_store(spark, source)
    a = store.accounts.where(D.date_between("created_on", first, last))
    geo = store.geo
    j = a.join(geo, a["country_code"] == geo["country"], "left")
    return M.count_entities(j, ["region"], customer_count="id").orderBy(F.col("customer_count").desc())


SIGNUPS_BY_REGION_SQL = """
SELECT g.region, count(DISTINCT a.id) AS customer_count
FROM accounts a LEFT JOIN geo_lookup g ON a.country_code = g.country
WHERE a.created_on BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' GROUP BY 1 ORDER BY 2 DESC
"""


def channel_method_customers(spark: SparkSession, source) -> DataFrame:
    """Count of accounts from email on mobile or from affiliates on desktop."""
    a = load_store(spark, source).accounts
    cond = ((_channel() == "email") & (_method() == "mobile")) | ((_channel() == "affiliate") & (_method() == "desktop"))
    return a.where(cond).agg(F.count_distinct("id").alias("customer_count"))


CHANNEL_METHOD_CUSTOMERS_SQL = """
SELECT count(DISTINCT id) AS customer_count FROM accounts
WHERE (marketing_channel = 'email' AND account_creation_method = 'mobile')
   OR (marketing_channel = 'affiliate' AND account_creation_method = 'desktop')
"""


def earliest_signup_by_channel(spark: SparkSession, source) -> DataFrame:
    """First account creation date per marketing channel (null included), earliest first."""
    a = load_store(spark, source).accounts
    return M.date_extent(a, "created_on", ["marketing_channel"], ("earliest_created_on", "_latest")).drop(
        "_latest"
    ).orderBy(F.col("earliest_created_on").asc_nulls_first())


EARLIEST_SIGNUP_BY_CHANNEL_SQL = """
SELECT marketing_channel, min(created_on) AS earliest_created_on FROM accounts GROUP BY 1 ORDER BY 2 NULLS FIRST
"""


def loyalty_members(spark: SparkSession, source, year: int = 2022) -> DataFrame:
    """Loyalty members among (``year`` mobile signups) or (desktop signups of any year).

    'and' binds before 'or', as the analysts wrote it.
    """
    a = load_store(spark, source).accounts
    a = a.where((D.date_in_year("created_on", year) & (_method() == "mobile")) | (_method() == "desktop"))
    return a.agg(F.sum("loyalty_program").cast("bigint").alias("loyalty_count"))


LOYALTY_MEMBERS_SQL = """
SELECT CAST(sum(loyalty_program) AS BIGINT) AS loyalty_count FROM accounts
WHERE (year(created_on) = 2022 AND account_creation_method = 'mobile') OR account_creation_method = 'desktop'
"""


def loyalty_members_2022(spark: SparkSession, source, year: int = 2022, methods=("mobile", "desktop")) -> DataFrame:
    """Loyalty members among accounts created in ``year`` with one of ``methods``."""
    a = load_store(spark, source).accounts
    a = a.where(D.date_in_year("created_on", year) & _method().isin(list(methods)))
    return a.agg(F.sum("loyalty_program").cast("bigint").alias("loyalty_count"))


LOYALTY_MEMBERS_2022_SQL = """
SELECT CAST(sum(loyalty_program) AS BIGINT) AS loyalty_count FROM accounts
WHERE year(created_on) = 2022 AND account_creation_method IN ('mobile', 'desktop')
"""


def loyalty_rate_tablet(spark: SparkSession, source, year: int = 2022, method: str = "tablet") -> DataFrame:
    """Share (0-1, two places) of ``year`` signups on ``method`` that joined the loyalty program."""
    a = load_store(spark, source).accounts.where(D.date_in_year("created_on", year) & (_method() == method))
    return a.agg(N.as_double(N.mean_rounded("loyalty_program", 2, scale=0)).alias("loyalty_program_perc"))


LOYALTY_RATE_TABLET_SQL = f"""
SELECT {Q.int_mean('loyalty_program', 2)} AS loyalty_program_perc FROM accounts
WHERE year(created_on) = 2022 AND account_creation_method = 'tablet'
"""


def loyalty_by_channel(spark: SparkSession, source) -> DataFrame:
    """Loyalty signup rate (0-1, two places) and member count per marketing channel."""
    a = load_store(spark, source).accounts
    return (
        a.groupBy("marketing_channel")
        .agg(
            N.as_double(N.mean_rounded("loyalty_program", 2, scale=0)).alias("loyalty_signup_rate"),
            F.sum("loyalty_program").cast("bigint").alias("loyalty_signup_count"),
        )
        .orderBy(F.col("loyalty_signup_rate").desc_nulls_last())
    )


LOYALTY_BY_CHANNEL_SQL = f"""
SELECT marketing_channel, {Q.int_mean('loyalty_program', 2)} AS loyalty_signup_rate,
       CAST(sum(loyalty_program) AS BIGINT) AS loyalty_signup_count
FROM accounts GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""


def loyalty_performance(spark: SparkSession, source) -> DataFrame:
    """Members against non-members per UTC purchase year: orders, revenue, AOV, refund rate."""
    store = load_store(spark, source)
    o = store.orders.select("id", "customer_id", "purchase_ts", "usd_price")
    j = E.with_status(E.with_accounts(o, store, ["loyalty_program"]), store, ["refund_ts"])
    year = F.year(D.utc_date("purchase_ts")).alias("year")
    return (
        j.groupBy(year, "loyalty_program")
        .agg(
            F.count_distinct("id").alias("order_count"),
            N.as_double(F.sum("usd_price")).alias("total_sales"),
            N.as_double(N.mean_rounded("usd_price", 2)).alias("aov"),
            N.as_double(N.rounded_ratio(F.count_if(F.col("refund_ts").isNotNull()), F.count(F.lit(1)), 3)).alias(
                "refund_rate"
            ),
        )
        .orderBy(F.col("year").asc_nulls_first(), F.col("loyalty_program").asc_nulls_first())
    )


LOYALTY_PERFORMANCE_SQL = f"""
SELECT CAST({Q.utc_year('o.purchase_ts')} AS INTEGER) AS year, a.loyalty_program,
       count(DISTINCT o.id) AS order_count, CAST(sum(o.usd_price) AS DOUBLE) AS total_sales,
       {Q.money_mean('o.usd_price')} AS aov,
       {Q.round_ratio('count(s.refund_ts)', 'count(*)', 3)} AS refund_rate
FROM shop_orders o LEFT JOIN accounts a ON o.customer_id = a.id LEFT JOIN order_status s ON o.id = s.order_id
GROUP BY 1, 2
"""


def channel_customer_value(spark: SparkSession, source) -> DataFrame:
    """Per marketing channel of the buying accounts: buyers, orders and revenue per buyer,
    and the loyalty members' share of buyers.

    Orders are reduced per customer first, so the account join sees one row per customer.
    Orders with no account form the null channel with no loyalty share.
    """
    store = load_store(spark, source)
    per_customer = store.orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("id").alias("orders"), F.sum("usd_price").alias("spend")
    )
    j = E.with_accounts(per_customer, store, ["marketing_channel", "loyalty_program"])
    return (
        j.groupBy("marketing_channel")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            N.as_double(N.rounded_ratio(F.sum("orders"), F.count(F.lit(1)), 2)).alias("orders_per_buyer"),
            N.as_double(N.rounded_ratio(F.sum(N.scaled_whole("spend", 2)), F.count(F.lit(1)) * 100, 2)).alias("revenue_per_buyer"),
            N.as_double(N.mean_rounded("loyalty_program", 3, scale=0)).alias("loyalty_share"),
        )
        .orderBy(F.col("revenue_per_buyer").desc_nulls_last())
    )


CHANNEL_CUSTOMER_VALUE_SQL = f"""
WITH c AS (
  SELECT customer_id, count(DISTINCT id) AS orders, sum(usd_price) AS spend
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT a.marketing_channel, count(*) AS buyers,
       {Q.round_ratio('sum(c.orders)', 'count(*)', 2)} AS orders_per_buyer,
       {Q.round_ratio('sum(CAST(c.spend * 100 AS HUGEINT))', 'count(*) * 100', 2)} AS revenue_per_buyer,
       {Q.int_mean('a.loyalty_program', 3)} AS loyalty_share
FROM c LEFT JOIN accounts a ON c.customer_id = a.id GROUP BY 1
"""


def loyalty_effect(spark: SparkSession, source) -> DataFrame:
    """How much more loyalty members order and spend than comparable accounts that didn't join, per year of joining the shop.

    Accounts are comparable if created in the same month, by the same method, through the same channel and in the same
    region.  A member's difference is its own figure minus the mean of all comparable non-members, so sums per group of
    comparable accounts are all it takes; no accounts are paired.
    """
    store = load_store(spark, source)
    o = store.orders.where(F.col("customer_id").isNotNull())
    per_order = o.groupBy("customer_id", "id").agg(F.sum("usd_price").alias("spend"))
    customers = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("spend").alias("spend"))
    traits = ["marketing_channel", "account_creation_method"]
    accounts = E.account_regions(store, [*traits, "loyalty_program", "created_on"]).where(F.col("loyalty_program").isin(0, 1))
    joined = accounts.join(customers, accounts["account_id"] == customers["customer_id"], "left")
    joined = joined.withColumn("spend", N.as_double("spend")).fillna(0, ["orders", "spend"])

    member, other = F.col("loyalty_program") == 1, F.col("loyalty_program") == 0
    groups = joined.groupBy(F.trunc("created_on", "month").alias("month"), *traits, "region").agg(
        F.count_if(member).alias("members"),
        F.count_if(other).alias("others"),
        *[F.sum(F.when(member, F.col(c))).alias(f"{c}_members") for c in ("orders", "spend")],
        *[F.avg(F.when(other, F.col(c))).alias(f"{c}_others") for c in ("orders", "spend")],
    )
    compared = F.sum(F.when(F.col("others") > 0, F.col("members")).otherwise(0))
    difference = {c: F.sum(F.col(f"{c}_members") - F.col("members") * F.col(f"{c}_others")) for c in ("orders", "spend")}
    return groups.where("members > 0").groupBy(F.year("month").alias("year")).agg(
        F.sum("members").alias("members"),
        compared.alias("compared_members"),
        N.share(difference["orders"], compared).alias("order_difference"),
        N.share(difference["spend"], compared).alias("spend_difference"),
    )


LOYALTY_EFFECT_SQL = """
WITH a AS (
  SELECT a.id, a.loyalty_program AS l, year(a.created_on) AS year, a.marketing_channel AS c, a.account_creation_method AS m, g.region AS r,
         date_trunc('month', a.created_on) AS month, count(DISTINCT o.id) AS orders, CAST(coalesce(sum(o.usd_price), 0) AS DOUBLE) AS spend
  FROM accounts a LEFT JOIN geo_lookup g ON g.country = a.country_code LEFT JOIN shop_orders o ON o.customer_id = a.id
  WHERE a.loyalty_program IN (0, 1) GROUP BY ALL
), d AS (
  SELECT x.id, x.year, count(y.id) > 0 AS compared, any_value(x.orders) - avg(y.orders) AS od, any_value(x.spend) - avg(y.spend) AS sd
  FROM a x LEFT JOIN a y ON y.l = 0 AND x.month IS NOT DISTINCT FROM y.month AND x.c IS NOT DISTINCT FROM y.c
       AND x.m IS NOT DISTINCT FROM y.m AND x.r IS NOT DISTINCT FROM y.r
  WHERE x.l = 1 GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS members, count(*) FILTER (WHERE compared) AS compared_members,
       avg(od) AS order_difference, avg(sd) AS spend_difference
FROM d GROUP BY 1
"""
