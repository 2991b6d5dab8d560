"""Who comes back: customer segments, repeat purchases by first product, chance of buying again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.operators import lifecycle as L
from storelens.operators import ranking as R
from storelens.plans import sqltext as Q
from storelens.session import checkpoint_root
from storelens.sources.store import load_store


def customer_segments(spark: SparkSession, source) -> DataFrame:
    """Recency, frequency and spend of each buying customer, each scored 1 to 5 against all customers.

    5 is best: the latest purchase, the most orders, the highest spend.  Rows are first reduced per
    (customer, order id), which spreads a hot customer over its orders.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    per_order = o.groupBy("customer_id", "id").agg(F.max("purchase_ts").alias("last_ts"), F.sum("usd_price").alias("spend"))
    customers = per_order.groupBy("customer_id").agg(
        F.unix_date(D.utc_date(F.max("last_ts"))).alias("last_day"),
        F.count("id").alias("order_count"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
    )
    customers = customers.withColumn("cents", N.scaled_whole("spend", 2).cast("bigint"))
    scored = R.score_by_rank(customers, ["last_day", "order_count", "cents"])
    latest_day = o.agg(F.unix_date(D.utc_date(F.max("purchase_ts")))).scalar()
    scores = ["last_day_score", "order_count_score", "cents_score"]
    return scored.select(
        "customer_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "order_count",
        N.as_double("spend").alias("total_spend"),
        *[F.col(c).alias(name) for c, name in zip(scores, ("r_score", "f_score", "m_score"))],
        F.concat(*[F.col(c).cast("string") for c in scores]).alias("segment"),
    )


CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS (
  SELECT customer_id, max({Q.utc_date('purchase_ts')}) AS last_date, count(DISTINCT id) AS order_count,
         coalesce(sum(usd_price), 0) AS spend
  FROM shop_orders WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY 1
), s AS (
  SELECT *, CAST(max(last_date) OVER () - last_date AS INTEGER) AS recency_days,
         CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS r_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS f_score,
         CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS m_score
  FROM c
)
SELECT customer_id, recency_days, order_count, CAST(spend AS DOUBLE) AS total_spend, r_score, f_score, m_score,
       concat(r_score, f_score, m_score) AS segment
FROM s
"""


def repeat_purchase_by_first_product(spark: SparkSession, source) -> DataFrame:
    """Per product of a customer's first purchase: customers, how many bought again, and the median days until then.

    A purchase is one order id of a customer, at the earliest time among its rows and with the
    smallest product id among them.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    purchases = o.groupBy("customer_id", "id").agg(F.min("purchase_ts").alias("ts"), F.min("product_id").alias("product_id"))
    first_two = L.nth_events(purchases, "customer_id", [F.col("ts").asc(), F.col("id").asc()], 2)
    second = F.lead("ts").over(Window.partitionBy("customer_id").orderBy("event_number"))
    first = first_two.withColumn("second_ts", second).where(F.col("event_number") == 1)
    return (
        first.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("second_ts").alias("returned"),
            F.median(D.days_between("ts", "second_ts")).alias("median_days_to_second"),
        )
        .select("product_id", "customers", "returned", N.share("returned", "customers").alias("return_rate"), "median_days_to_second")
    )


REPEAT_PURCHASE_BY_FIRST_PRODUCT_SQL = f"""
WITH p AS (
  SELECT customer_id, id, min(purchase_ts) AS ts, min(product_id) AS product_id
  FROM shop_orders WHERE customer_id IS NOT NULL AND purchase_ts IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT product_id, ts, lead(ts) OVER w AS second_ts FROM p
  WINDOW w AS (PARTITION BY customer_id ORDER BY ts, id) QUALIFY row_number() OVER w = 1
)
SELECT product_id, count(*) AS customers, count(second_ts) AS returned,
       CAST(count(second_ts) AS DOUBLE) / count(*) AS return_rate,
       median(CAST({Q.days('ts', 'second_ts')} AS DOUBLE)) AS median_days_to_second
FROM f GROUP BY 1
"""

HORIZON_DAYS = 90
FEATURES = ("orders", "orders_year", "orders_recent", "days_since_first", "days_since_last")


def customer_history(purchases: DataFrame, day: dt.date) -> DataFrame:
    """What is known of each customer on the morning of ``day``, from purchases before it.

    ``purchases`` has one row per customer and order id with its first time ``ts``.  Counts and
    days come as logarithms, as a second order says more than a twentieth.
    """
    def since(days: int):
        return F.count_if(F.col("ts") >= D.utc_instant(day - dt.timedelta(days=days)))

    def days_ago(ts):
        return F.datediff(F.lit(day), D.utc_date(ts))

    known = purchases.where(F.col("ts") < D.utc_instant(day)).groupBy("customer_id")
    figures = (F.count(F.lit(1)), since(365), since(HORIZON_DAYS), days_ago(F.min("ts")), days_ago(F.max("ts")))
    return known.agg(*[F.log1p(figure).alias(name) for name, figure in zip(FEATURES, figures)])


def repurchase_scores(spark: SparkSession, source, cutoff: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """Chance that each customer with a purchase before ``cutoff`` buys in the 90 days from then on.

    A logistic regression learns from the 90 days before the cutoff, given what was known of the
    customers when those began; nothing from the cutoff on is read.  If nobody or everybody known
    then bought, there is nothing to tell customers apart by and all get the (smoothed) share of buyers.
    """
    o = load_store(spark, source).orders.where(F.col("customer_id").isNotNull() & (F.col("purchase_ts") < D.utc_instant(cutoff)))
    checkpoint_root(spark)  # names the folder that checkpoint() writes to
    purchases = o.groupBy("customer_id", "id").agg(F.min("purchase_ts").alias("ts"), F.max("purchase_ts").alias("last_ts")).checkpoint()

    start = cutoff - dt.timedelta(days=HORIZON_DAYS)
    buyers = purchases.where(F.col("last_ts") >= D.utc_instant(start)).select("customer_id").distinct().withColumn("bought", F.lit(1))
    lessons = customer_history(purchases, start).join(buyers, "customer_id", "left").fillna(0, ["bought"])
    known, bought = lessons.agg(F.count(F.lit(1)), F.count_if(F.col("bought") == 1)).first()
    customers = customer_history(purchases, cutoff)
    if bought in (0, known):
        return customers.select("customer_id", F.lit((bought + 1) / (known + 2)).alias("score"))
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=0.001).fit(features.transform(lessons))
    return model.transform(features.transform(customers)).select("customer_id", vector_to_array("probability")[1].alias("score"))
