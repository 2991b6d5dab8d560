"""How customers buy over time: numbered orders, active buyers, time to the next purchase, common paths."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import bitmaps as B
from storelens.operators import lifecycle as L
from storelens.operators.spread import spread
from storelens.plans import sqltext as Q
from storelens.session import checkpoint_root, job_dir
from storelens.sources.store import load_store


def order_sequence(spark: SparkSession, source) -> DataFrame:
    """Every order row numbered within its customer, oldest first (rows without a time before all others).

    Rows without a customer are left out; repeated rows count as orders of their own.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull()).select("customer_id", "id", "purchase_ts")
    numbered = L.number_events(o, "customer_id", [F.col("purchase_ts").asc_nulls_first(), F.col("id").asc()], "order_number")
    return numbered.select("customer_id", "order_number", "id", "purchase_ts")


ORDER_SEQUENCE_SQL = """
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY purchase_ts ASC NULLS FIRST, id) AS INTEGER) AS order_number,
       id, purchase_ts
FROM shop_orders WHERE customer_id IS NOT NULL
"""


def rolling_active_buyers(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Distinct buyers of each day and of the 7 and 30 days up to it, days without purchases included.

    Writes one bitmap of buyers per day to ``<out_dir>/buyer_bitmaps`` and counts from those, as
    :func:`storelens.operators.bitmaps.distinct_over_days` can do for any other span without reading the orders.
    """
    path = posixpath.join(out_dir or job_dir(spark, "rolling_active_buyers", source), "buyer_bitmaps")
    o = load_store(spark, source).orders
    bitmaps = B.daily_bitmaps(o.withColumn("day", D.utc_date("purchase_ts")), "customer_id", "day")
    bitmaps.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(bitmaps.schema).parquet(path)
    return B.distinct_over_days(stored, {"buyers_1d": 1, "buyers_7d": 7, "buyers_30d": 30})


ROLLING_ACTIVE_BUYERS_SQL = f"""
WITH b AS (
  SELECT DISTINCT customer_id, {Q.utc_date('purchase_ts')} AS bought FROM shop_orders
  WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL
), d AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, count(DISTINCT customer_id) FILTER (WHERE bought = day) AS buyers_1d,
       count(DISTINCT customer_id) FILTER (WHERE bought > day - 7) AS buyers_7d, count(DISTINCT customer_id) AS buyers_30d
FROM d LEFT JOIN b ON bought BETWEEN day - 29 AND day GROUP BY 1
"""


def repurchase_curve(spark: SparkSession, source) -> DataFrame:
    """Share of customers who have bought again within so many days, per loyalty group.

    A survival estimate: customers without a second purchase count as waiting for as long as the orders
    tell, so recent customers don't lower the share.  A purchase is one order id of a customer at its
    earliest time.  There is one row per day on which anyone of the group returned.
    """
    store = load_store(spark, source)
    o = store.orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    purchases = o.groupBy("customer_id", "id").agg(F.min("purchase_ts").alias("ts"))
    first_two = L.nth_events(purchases, "customer_id", [F.col("ts").asc(), F.col("id").asc()], 2)
    customers = first_two.groupBy("customer_id").agg(F.min("ts").alias("first_ts"), F.max(F.when(F.col("event_number") == 2, F.col("ts"))).alias("second_ts"))
    last_ts = o.agg(F.max("purchase_ts")).scalar()
    waits = customers.select(
        "customer_id", F.col("second_ts").isNotNull().alias("came"), D.days_between("first_ts", F.coalesce("second_ts", last_ts)).alias("days")
    )
    accounts = store.accounts.select(F.col("id").alias("account_id"), "loyalty_program")
    waits = waits.join(accounts, waits["customer_id"] == accounts["account_id"], "left")
    per_day = waits.groupBy("loyalty_program", "days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("came").alias("returned"))

    # One row per group and day from here on.
    group = Window.partitionBy("loyalty_program")
    at_risk = F.sum("customers").over(group.orderBy(F.col("days").desc()))
    stays = per_day.withColumn("at_risk", at_risk).where("returned > 0").withColumn("stay", 1 - N.share("returned", "at_risk"))
    share = 1 - F.product("stay").over(group.orderBy("days"))
    return stays.select("loyalty_program", "days", "at_risk", "returned", share.alias("share_returned"))


REPURCHASE_CURVE_SQL = f"""
WITH o AS (SELECT * FROM shop_orders WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL),
p AS (SELECT customer_id, id, min(purchase_ts) AS ts FROM o GROUP BY 1, 2),
f AS (
  SELECT customer_id, ts, lead(ts) OVER w AS second_ts FROM p
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, id) QUALIFY row_number() OVER w = 1
), c AS (
  SELECT a.loyalty_program, second_ts IS NOT NULL AS came,
         CAST({Q.days('ts', 'coalesce(second_ts, (SELECT max(purchase_ts) FROM o))')} AS INTEGER) AS days
  FROM f LEFT JOIN accounts a ON a.id = f.customer_id
), d AS (
  SELECT loyalty_program, days, count(*) AS n, count(*) FILTER (WHERE came) AS returned FROM c GROUP BY 1, 2
), r AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY loyalty_program ORDER BY days DESC) AS BIGINT) AS at_risk FROM d
)
SELECT loyalty_program, days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY loyalty_program ORDER BY days) AS share_returned
FROM r WHERE returned > 0
"""


# Pairs of products that a purchase adds to its customer's, about.
PAIRS_PER_PURCHASE = 4


def common_purchase_paths(spark: SparkSession, source, min_percent: float = 1) -> DataFrame:
    """Two or three products that at least ``min_percent`` of the customers buy one after another.

    Other purchases may lie between; each customer counts once per path.  Paths grow product by product:
    a path is followed by no more customers than any path inside it, so rare ones are given up early.  Of a
    customer's purchases only the earliest end of each path is kept, however many lie behind it.
    """
    orders = load_store(spark, source).orders
    o = orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    checkpoint_root(spark)  # names the folder that checkpoint() writes to
    purchases = spread(o, orders.count(), "id").groupBy("customer_id", "id").agg(F.min("purchase_ts").alias("ts"), F.min("product_id").alias("product_id"))
    purchases = purchases.where(F.col("product_id").isNotNull()).select("customer_id", "product_id", "ts").checkpoint()
    customers = purchases.agg(F.count_distinct("customer_id")).scalar()
    pairs_about = purchases.count() * PAIRS_PER_PURCHASE

    def by_customer(rows: DataFrame) -> DataFrame:
        return spread(rows, pairs_about, "customer_id")

    def common(paths: DataFrame, *steps: str) -> DataFrame:
        counts = paths.groupBy(*steps).agg(F.count(F.lit(1)).alias("customers"))
        return counts.where(F.col("customers") * 100 >= customers * min_percent)

    spans = purchases.groupBy("customer_id", "product_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    spans = spans.join(common(spans, "product_id"), "product_id", "left_semi").checkpoint()

    # The first time that a customer buys b after a.  Each purchase meets one row, with one entry per common product.
    begun = by_customer(spans).groupBy("customer_id").agg(F.collect_list(F.struct(F.col("product_id").alias("a"), "first")).alias("begun"))
    later = by_customer(purchases).withColumnRenamed("product_id", "b").join(begun, "customer_id").select("customer_id", "b", "ts", F.inline("begun"))
    pairs = later.where("first < ts").groupBy("customer_id", "a", "b").agg(F.min("ts").alias("ts")).checkpoint()
    common_pairs = common(pairs, "a", "b").checkpoint()

    longer = by_customer(pairs.join(common_pairs.select("a", "b"), ["a", "b"], "left_semi"))
    last = by_customer(spans).select("customer_id", F.col("product_id").alias("c"), "last")
    triples = longer.join(last, "customer_id").where("last > ts")
    found = common_pairs.select(F.array("a", "b").alias("path"), "customers").union(
        common(triples, "a", "b", "c").select(F.array("a", "b", "c"), "customers")
    )
    return found.select("path", "customers", N.share("customers", customers).alias("share"))


COMMON_PURCHASE_PATHS_SQL = """
WITH p AS (
  SELECT customer_id, min(purchase_ts) AS ts, min(product_id) AS product FROM shop_orders
  WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY customer_id, id HAVING min(product_id) IS NOT NULL
), s AS (SELECT customer_id, product, min(ts) AS first, max(ts) AS last FROM p GROUP BY 1, 2),
two AS (
  SELECT p.customer_id, s.product AS a, p.product AS b, min(p.ts) AS ts
  FROM p JOIN s ON s.customer_id = p.customer_id AND s.first < p.ts GROUP BY 1, 2, 3
), paths AS (
  SELECT [a, b] AS path FROM two
  UNION ALL SELECT [a, b, s.product] FROM two JOIN s ON s.customer_id = two.customer_id AND s.last > two.ts
), n AS (SELECT count(DISTINCT customer_id) AS n FROM p)
SELECT path, count(*) AS customers, count(*) / any_value(n.n) AS share FROM paths, n GROUP BY 1 HAVING count(*) * 100 >= any_value(n.n)
"""
