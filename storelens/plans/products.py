"""Product reports: name review, Apple and laptop popularity, regional top products, mix."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.functions import rules as RU
from storelens.operators import enrich as E
from storelens.operators import metrics as M
from storelens.operators import ranking as R
from storelens.operators import spelling as S
from storelens.plans import sqltext as Q
from storelens.sources.store import load_store


def product_names(spark: SparkSession, source) -> DataFrame:
    """Distinct product names exactly as recorded (null included), ascending."""
    o = load_store(spark, source).orders
    return o.select("product_name").distinct().orderBy(F.col("product_name").asc_nulls_first())


PRODUCT_NAMES_SQL = "SELECT DISTINCT product_name FROM shop_orders ORDER BY 1 NULLS FIRST"


def products_aud_mobile(spark: SparkSession, source, currency: str = "AUD", platform_prefix: str = "mobile") -> DataFrame:
    """Distinct (name, platform) pairs bought in ``currency`` on a platform starting ``platform_prefix``."""
    o = load_store(spark, source).orders
    o = o.where((F.col("currency") == currency) & F.col("purchase_platform").startswith(platform_prefix))
    return o.select("product_name", "purchase_platform").distinct().orderBy(F.col("product_name").asc_nulls_first())


PRODUCTS_AUD_MOBILE_SQL = """
SELECT DISTINCT product_name, purchase_platform FROM shop_orders
WHERE currency = 'AUD' AND starts_with(purchase_platform, 'mobile') ORDER BY 1 NULLS FIRST
"""


def apple_products(spark: SparkSession, source, word: str = "Apple", also: str = "Macbook Air Laptop") -> DataFrame:
    """Distinct (product_id, product_name) pairs naming ``word`` anywhere, or exactly ``also``."""
    o = load_store(spark, source).orders
    name = F.col("product_name")
    return o.where(name.contains(word) | (name == also)).select("product_id", "product_name").distinct()


APPLE_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_name FROM shop_orders
WHERE contains(product_name, 'Apple') OR product_name = 'Macbook Air Laptop'
"""


def platform_popularity(spark: SparkSession, source, suffix: str = "Laptop", prefix: str = "Apple") -> DataFrame:
    """Distinct orders per platform of names ending ``suffix`` or starting ``prefix``."""
    o = load_store(spark, source).orders
    name = F.col("product_name")
    o = o.where(name.endswith(suffix) | name.startswith(prefix))
    return M.count_entities(o, ["purchase_platform"], order_count="id").orderBy(F.col("order_count").desc())


PLATFORM_POPULARITY_SQL = """
SELECT purchase_platform, count(DISTINCT id) AS order_count FROM shop_orders
WHERE ends_with(product_name, 'Laptop') OR starts_with(product_name, 'Apple')
GROUP BY 1 ORDER BY 2 DESC
"""


def top_product_by_region(spark: SparkSession, source) -> DataFrame:
    """Per region (null included), the raw product name with the most distinct orders."""
    store = load_store(spark, source)
    o = E.with_accounts(store.orders.select("id", "customer_id", "product_name"), store, region=True)
    counts = M.count_entities(o, ["region", "product_name"], total_orders="id")
    top = R.top_n_per_group(
        counts,
        ["region"],
        [F.col("total_orders").desc(), F.col("product_name").asc_nulls_first()],
        1,
        "order_ranking",
    )
    return top.select("region", "product_name", "total_orders", "order_ranking")


TOP_PRODUCT_BY_REGION_SQL = f"""
SELECT region, product_name, total_orders, CAST(order_ranking AS INTEGER) AS order_ranking FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_orders DESC, product_name ASC NULLS FIRST) AS order_ranking
  FROM (SELECT g.region, o.product_name, count(DISTINCT o.id) AS total_orders
        FROM shop_orders o {Q.REGION_JOIN} GROUP BY 1, 2) t
) r WHERE order_ranking = 1
"""


def top_brand_apac(spark: SparkSession, source, region: str = "APAC") -> DataFrame:
    """The brand (case-sensitive name prefixes) with the most distinct orders in ``region``."""
    store = load_store(spark, source)
    o = E.with_accounts(store.orders.select("id", "customer_id", "product_name"), store, region=True)
    o = o.where(F.col("region") == region).withColumn("brand", RU.brand_by_prefix("product_name"))
    counts = M.count_entities(o, ["brand"], order_count="id")
    return R.top_n(counts, [F.col("order_count").desc(), F.col("brand").asc()], 1)


TOP_BRAND_APAC_SQL = f"""
SELECT brand, count(DISTINCT id) AS order_count FROM (
  SELECT o.id, CASE WHEN o.product_name LIKE 'Apple%' OR o.product_name LIKE 'Macbook%' THEN 'Apple'
                    WHEN o.product_name LIKE 'Samsung%' THEN 'Samsung'
                    WHEN o.product_name LIKE 'ThinkPad%' THEN 'ThinkPad'
                    WHEN o.product_name LIKE 'bose%' THEN 'Bose' ELSE 'Unknown' END AS brand
  FROM shop_orders o {Q.REGION_JOIN} WHERE g.region = 'APAC'
) t GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_product_na_not_samsung(spark: SparkSession, source, region: str = "NA", exclude: str = "Samsung") -> DataFrame:
    """The raw product name with the most distinct orders in ``region``, names containing ``exclude`` left out."""
    store = load_store(spark, source)
    o = store.orders.select("id", "customer_id", "product_name").where(~F.col("product_name").contains(exclude))
    o = E.with_accounts(o, store, region=True).where(F.col("region") == region)
    counts = M.count_entities(o, ["product_name"], order_count="id")
    return R.top_n(counts, [F.col("order_count").desc(), F.col("product_name").asc()], 1)


TOP_PRODUCT_NA_NOT_SAMSUNG_SQL = f"""
SELECT o.product_name, count(DISTINCT o.id) AS order_count
FROM shop_orders o {Q.REGION_JOIN}
WHERE g.region = 'NA' AND NOT contains(o.product_name, 'Samsung')
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def product_mix(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue and percent of all revenue per cleaned product name.

    The grand total is the sum of the per-product sums (exact decimals), so the orders are read once.
    """
    o = load_store(spark, source).orders
    per_product = M.sales_metrics(
        o.withColumn("product_clean", RU.recode("product_name", RU.PRODUCT_CLEANING)), ["product_clean"], exact=True
    ).drop("aov")
    out = M.share_of_total(per_product, "total_sales", name="sales_share")
    return out.select("product_clean", "order_count", N.as_double("total_sales").alias("total_sales"), "sales_share")


PRODUCT_MIX_SQL = f"""
WITH t AS (
  SELECT CASE WHEN product_name = '27in"" 4k gaming monitor' THEN '27in 4K gaming monitor' ELSE product_name END AS product_clean,
         count(DISTINCT id) AS order_count, sum(usd_price) AS total_sales
  FROM shop_orders GROUP BY 1
), w AS (SELECT sum(usd_price) AS total FROM shop_orders)
SELECT product_clean, order_count, CAST(total_sales AS DOUBLE) AS total_sales,
       {Q.round_ratio('total_sales * 100 * 100', 'w.total * 100', 2)} AS sales_share
FROM t, w
"""


def product_mix_by_region(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue and percent of the region's revenue per region and cleaned product name."""
    store = load_store(spark, source)
    orders = E.with_accounts(store.orders.select("id", "customer_id", "product_name", "usd_price"), store, region=True)
    orders = orders.withColumn("product_clean", RU.recode("product_name", RU.PRODUCT_CLEANING))
    mix = M.sales_metrics(orders, ["region", "product_clean"], exact=True)
    out = M.share_of_total(mix, "total_sales", name="sales_share", by=["region"])
    return out.select("region", "product_clean", "order_count", N.as_double("total_sales").alias("total_sales"), "sales_share")


PRODUCT_MIX_BY_REGION_SQL = f"""
WITH t AS (
  SELECT g.region, CASE WHEN product_name = '27in"" 4k gaming monitor' THEN '27in 4K gaming monitor' ELSE product_name END AS product_clean,
         count(DISTINCT o.id) AS order_count, sum(usd_price) AS total_sales
  FROM shop_orders o {Q.REGION_JOIN} GROUP BY 1, 2
), w AS (SELECT region, sum(total_sales) AS total FROM t GROUP BY 1)
SELECT t.region, product_clean, order_count, CAST(total_sales AS DOUBLE) AS total_sales,
       {Q.round_ratio('total_sales * 100 * 100', 'w.total * 100', 2)} AS sales_share
FROM t JOIN w ON t.region IS NOT DISTINCT FROM w.region
"""


def product_catalog(spark: SparkSession, source) -> DataFrame:
    """One row per product id: its most ordered name, all spellings, orders, first and last sale.

    Rows are first reduced per product, name and order id, so a popular product is spread over its orders.
    """
    o = load_store(spark, source).orders.where(F.col("product_id").isNotNull())
    per_order = o.groupBy("product_id", "product_name", "id").agg(F.min("purchase_ts").alias("first_ts"), F.max("purchase_ts").alias("last_ts"))
    per_name = per_order.where(F.col("product_name").isNotNull()).groupBy("product_id", "product_name").agg((-F.count("id")).alias("rank"))
    names = per_name.groupBy("product_id").agg(
        F.min(F.struct("rank", "product_name"))["product_name"].alias("canonical_name"),
        F.sort_array(F.collect_list("product_name")).alias("spellings"),
    )
    totals = per_order.groupBy("product_id").agg(
        F.count_distinct("id").alias("order_count"),
        D.utc_date(F.min("first_ts")).alias("first_sold"),
        D.utc_date(F.max("last_ts")).alias("last_sold"),
    )
    spellings = F.coalesce("spellings", F.array().cast("array<string>")).alias("spellings")
    return totals.join(names, "product_id", "left").select("product_id", "canonical_name", spellings, "order_count", "first_sold", "last_sold")


PRODUCT_CATALOG_SQL = f"""
WITH o AS (SELECT * FROM shop_orders WHERE product_id IS NOT NULL),
n AS (SELECT product_id, product_name, count(DISTINCT id) AS orders FROM o WHERE product_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT product_id, product_name FROM n QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, product_name) = 1),
s AS (SELECT product_id, list(product_name ORDER BY product_name) AS spellings FROM n GROUP BY 1),
t AS (SELECT product_id, count(DISTINCT id) AS order_count, min({Q.utc_date('purchase_ts')}) AS first_sold, max({Q.utc_date('purchase_ts')}) AS last_sold
      FROM o GROUP BY 1)
SELECT t.product_id, c.product_name AS canonical_name, coalesce(s.spellings, []) AS spellings, order_count, first_sold, last_sold
FROM t LEFT JOIN c USING (product_id) LEFT JOIN s USING (product_id)
"""


def products_bought_together(spark: SparkSession, source) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than chance they share them.

    Customers are reduced to their set of products and counted per set, so pairs are formed once
    per distinct set, not once per customer.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = o.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    baskets = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("customers"))
    first = baskets.select("products", "customers", F.explode("products").alias("product_a"))
    pairs = first.select("product_a", "customers", F.explode("products").alias("product_b")).where("product_a <= product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.sum("customers").alias("buyers_both"))
    buyers = counts.where("product_a = product_b")
    buyers_a = buyers.select("product_a", F.col("buyers_both").alias("buyers_a"))
    buyers_b = buyers.select("product_b", F.col("buyers_both").alias("buyers_b"))
    everyone = baskets.agg(F.sum("customers")).scalar()
    lift = (F.col("buyers_both") * everyone).cast("double") / (F.col("buyers_a") * F.col("buyers_b"))
    joined = counts.where("product_a < product_b").join(buyers_a, "product_a").join(buyers_b, "product_b")
    return joined.select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM shop_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers_both
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, a.buyers AS buyers_a, c.buyers AS buyers_b, buyers_both,
       CAST(buyers_both * (SELECT count(DISTINCT customer_id) FROM b) AS DOUBLE) / (a.buyers * c.buyers) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""


def product_name_corrections(spark: SparkSession, source, max_edits: int = 3) -> DataFrame:
    """For each recorded product name, the most ordered name at most ``max_edits`` edits away (often itself).

    Outer spaces and the case of A-Z don't count as differences.  Names that differ in nothing else are
    compared as one, by the most ordered of them.
    """
    o = load_store(spark, source).orders.where(F.col("product_name").isNotNull())
    plain = F.translate(F.trim("product_name"), string.ascii_uppercase, string.ascii_lowercase)
    names = o.groupBy("product_name").agg(F.count_distinct("id").alias("order_count")).withColumn("plain", plain)
    best = names.groupBy("plain").agg(F.min(F.struct((-F.col("order_count")).alias("rank"), "product_name")).alias("best"))
    near = S.similar_texts(best, "plain", max_edits).union(best.select("plain", "plain", F.lit(0)))
    offered = near.join(best.select(F.col("plain").alias("b"), "best"), "b")
    chosen = offered.groupBy(F.col("a").alias("plain")).agg(F.min(F.struct("best", "edits")).alias("chosen"))
    return names.join(chosen, "plain").select(
        "product_name", "order_count", F.col("chosen.best.product_name").alias("suggested_name"), F.col("chosen.edits").alias("edits")
    )
