"""Data checks of the four order tables: row counts, null and repeated keys, orphan rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.spread import spread
from storelens.sources.store import load_store

# Table -> key column checked for nulls and repeats.
TABLE_KEYS = {"shop_orders": "id", "accounts": "id", "geo_lookup": "country", "order_status": "order_id"}


def _as_rows(agg: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into (table_name, check_name, value) rows.

    ``checks`` lists ``(column of agg, table_name, check_name)``.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("check_name"),
                F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias("value"),
            )
            for col, t, c in checks
        ]
    )
    return agg.select(F.explode(pairs).alias("_p")).select("_p.table_name", "_p.check_name", "_p.value")


def _sides(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """The keys of both tables as ``_key``, with a 1 in ``_l`` or ``_r`` for the table that holds the row."""
    one, none = F.lit(1), F.lit(0)
    return left.select(F.col(left_key).alias("_key"), one.alias("_l"), none.alias("_r")).unionByName(
        right.select(F.col(right_key).alias("_key"), none.alias("_l"), one.alias("_r"))
    )


def _key_domain(sides: DataFrame) -> DataFrame:
    """Per key value: rows holding it in the left table (``_l``) and in the right one (``_r``).

    One shuffle replaces the key check of each table and the anti join between them.
    """
    return sides.groupBy("_key").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))


def _key_stats(n: str, prefix: str) -> list:
    """rows, null_keys and repeated_key_rows of the table counted in column ``n``."""
    key = F.col("_key")
    return [
        F.sum(n).alias(f"{prefix}rows"),
        F.sum(F.when(key.isNull(), F.col(n))).alias(f"{prefix}null_keys"),
        F.sum(F.when(key.isNotNull() & (F.col(n) > 1), F.col(n))).alias(f"{prefix}repeated_key_rows"),
    ]


def _key_checks(table: str, prefix: str) -> list[tuple[str, str, str]]:
    return [(f"{prefix}{c}", table, c) for c in ("rows", "null_keys", "repeated_key_rows")]


def dataset_checks(spark: SparkSession, source) -> DataFrame:
    """One row per (table_name, check_name) with a bigint value, 0 when nothing is found.

    Three aggregations cover every check: order ids against status order ids, account ids
    against the orders' customer ids, and lookup countries against the accounts' country
    codes.  Each key domain is reduced to one row in a single pass that yields all of its
    checks.  Order ids are nearly as many as rows, so they are spread over tasks of bounded size.
    """
    store = load_store(spark, source)
    orders, accounts, geo, status = store.orders, store.accounts, store.geo, store.status

    order_ids = _sides(orders, "id", status, "order_id")
    ids = _key_domain(spread(order_ids, order_ids.count(), "_key")).agg(
        *_key_stats("_l", "o_"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_l") > 0) & (F.col("_r") == 0)).alias("missing_status"),
        *_key_stats("_r", "s_"),
        # A null order_id matches no order, so those rows are orphans too.
        F.sum(F.when(F.col("_key").isNull() | (F.col("_l") == 0), F.col("_r"))).alias("orphan_order"),
    )
    customers = _key_domain(_sides(accounts, "id", orders, "customer_id")).agg(
        *_key_stats("_l", "a_"),
        F.sum(F.when(F.col("_key").isNotNull() & (F.col("_l") == 0), F.col("_r"))).alias("orphan_customer"),
    )
    countries = _key_domain(_sides(geo, "country", accounts, "country_code")).agg(
        *_key_stats("_l", "g_"),
        F.sum(F.when(F.col("_key").isNotNull() & (F.col("_l") == 0), F.col("_r"))).alias("orphan_country"),
    )

    parts = [
        _as_rows(
            ids,
            _key_checks("shop_orders", "o_")
            + [("missing_status", "shop_orders", "missing_status")]
            + _key_checks("order_status", "s_")
            + [("orphan_order", "order_status", "orphan_order")],
        ),
        _as_rows(customers, _key_checks("accounts", "a_") + [("orphan_customer", "shop_orders", "orphan_customer")]),
        _as_rows(countries, _key_checks("geo_lookup", "g_") + [("orphan_country", "accounts", "orphan_country")]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _key_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS value FROM {table}
UNION ALL SELECT '{table}', 'null_keys', CAST(count(*) AS BIGINT) FROM {table} WHERE {key} IS NULL
UNION ALL SELECT '{table}', 'repeated_key_rows', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) r"""


DATASET_CHECKS_SQL = (
    " UNION ALL ".join(_key_sql(t, k) for t, k in TABLE_KEYS.items())
    + """
UNION ALL SELECT 'shop_orders', 'orphan_customer', CAST(count(*) AS BIGINT) FROM shop_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = o.customer_id)
UNION ALL SELECT 'shop_orders', 'missing_status', CAST(count(DISTINCT o.id) AS BIGINT) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_status s WHERE s.order_id = o.id)
UNION ALL SELECT 'accounts', 'orphan_country', CAST(count(*) AS BIGINT) FROM accounts a
  WHERE a.country_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM geo_lookup g WHERE g.country = a.country_code)
UNION ALL SELECT 'order_status', 'orphan_order', CAST(count(*) AS BIGINT) FROM order_status s
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = s.order_id)
"""
)


# ---------------------------------------------------------------- feed and loader quality

# Columns compared between the repeated rows of one order id.
REPEAT_COLUMNS = ("customer_id", "purchase_ts", "product_id", "product_name", "currency", "usd_price", "purchase_platform")


def conflicting_order_repeats(spark: SparkSession, source) -> DataFrame:
    """Order ids whose repeated rows disagree, with the columns that differ.

    A column differs when its values are not all equal, a null next to a value included.
    One aggregation per id (minimum, maximum and non-null count per column), so a hot id
    costs no more than any other.  Minimum and maximum of text have no hash-aggregate
    buffer, so that aggregation sorts its input; a hash count of rows per id first keeps it
    to the rows of repeated ids (the semi join broadcasts the ids when adaptive execution
    measures them small, and is a merge join on the id otherwise, which leaves the rows
    sorted for the aggregation).  Returns ``id, rows, differing`` (sorted column names),
    plus the smallest and largest price and purchase time.
    """
    o = load_store(spark, source).orders.where(F.col("id").isNotNull())
    repeated = o.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select("id")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in REPEAT_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    per_id = o.join(repeated, "id", "left_semi").groupBy("id").agg(*aggs)
    flags = [
        F.when(
            (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("rows"))),
            F.lit(c),
        )
        for c in REPEAT_COLUMNS
    ]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        per_id.select(
            "id",
            "rows",
            differing.alias("differing"),
            F.col("_min_usd_price").alias("min_usd_price"),
            F.col("_max_usd_price").alias("max_usd_price"),
            F.col("_min_purchase_ts").alias("min_purchase_ts"),
            F.col("_max_purchase_ts").alias("max_purchase_ts"),
        )
        .where(F.size("differing") > 0)
        .orderBy("id")
    )


CONFLICTING_ORDER_REPEATS_SQL = """
SELECT id, rows, differing, min_usd_price, max_usd_price, min_purchase_ts, max_purchase_ts FROM (
  SELECT id, count(*) AS rows,
    list_filter([
      CASE WHEN min(customer_id) <> max(customer_id) OR (count(customer_id) > 0 AND count(customer_id) < count(*)) THEN 'customer_id' END,
      CASE WHEN min(purchase_ts) <> max(purchase_ts) OR (count(purchase_ts) > 0 AND count(purchase_ts) < count(*)) THEN 'purchase_ts' END,
      CASE WHEN min(product_id) <> max(product_id) OR (count(product_id) > 0 AND count(product_id) < count(*)) THEN 'product_id' END,
      CASE WHEN min(product_name) <> max(product_name) OR (count(product_name) > 0 AND count(product_name) < count(*)) THEN 'product_name' END,
      CASE WHEN min(currency) <> max(currency) OR (count(currency) > 0 AND count(currency) < count(*)) THEN 'currency' END,
      CASE WHEN min(usd_price) <> max(usd_price) OR (count(usd_price) > 0 AND count(usd_price) < count(*)) THEN 'usd_price' END,
      CASE WHEN min(purchase_platform) <> max(purchase_platform) OR (count(purchase_platform) > 0 AND count(purchase_platform) < count(*)) THEN 'purchase_platform' END
    ], lambda x: x IS NOT NULL) AS differing,
    min(usd_price) AS min_usd_price, max(usd_price) AS max_usd_price,
    min(purchase_ts) AS min_purchase_ts, max(purchase_ts) AS max_purchase_ts
  FROM shop_orders GROUP BY id HAVING count(*) > 1
) t WHERE len(differing) > 0 ORDER BY id
"""


def feed_lateness_by_source(spark: SparkSession, source, late_after_hours: int = 48, accuracy: int = 10_000) -> DataFrame:
    """Per feed source (null included): events, re-sent copies and how late events arrive.

    Lateness is ``received_at - event_ts`` in whole hours, measured once per event (copies
    of one event_id are equal rows).  ``late_events`` counts events later than
    ``late_after_hours``; the median and 90th percentile come from a mergeable sketch.
    """
    from storelens.sources.store import read_status_feed

    feed = read_status_feed(spark, str(getattr(source, "source", source)))
    per_event = feed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("source").alias("source"),
        F.max("event_ts").alias("event_ts"),
        F.max("received_at").alias("received_at"),
    )
    hours = F.floor((F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(3_600_000_000)).cast("long")
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    out = per_event.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("resent_copies"),
        F.count_if(hours > late_after_hours).alias("late_events"),
        q.alias("_q"),
    )
    return out.select(
        "source", "events", "resent_copies", "late_events",
        F.col("_q")[0].alias("p50_lateness_hours"), F.col("_q")[1].alias("p90_lateness_hours"),
    ).orderBy(F.col("source").asc_nulls_first())
