"""Batch loading jobs: the typed store, the order export load and the status feed merge.

Jobs that produce a table write it under a folder the caller names (on a cluster, a shared
folder such as the one in ``spark.checkpoint.dir``) and return it read back.  Every write
replaces its target as a whole, and inputs are read in full each run, so a rerun after a
stop gives the same table.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import merge as MG
from storelens.operators import validate as V
from storelens.sources import schema as S
from storelens.session import job_dir
from storelens.sources.store import load_store, read_export_lines, read_status_feed


def load_typed_store(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Load the four tables with their fixed schemas and report each one's shape.

    Returns ``table_name, columns, rows``; loading fails with the missing column names when
    a table lacks a required column.
    """
    store = load_store(spark, source, fmt)
    parts = [
        store.table(t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.lit(len(schema.fields)).alias("columns"), "rows"
        )
        for t, schema in S.STORE_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def order_export_rejects(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Export lines that fail validation, with the first failing field as ``reason``.

    Writes them to ``<out_dir>/quarantine``, replacing an earlier run's, and returns that table.
    """
    path = posixpath.join(out_dir or job_dir(spark, "order_export_rejects", source), "quarantine")
    rejects = V.rejected(V.check_export_lines(read_export_lines(spark, source)))
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


ORDER_EXPORT_REJECTS_SQL = r"""
WITH c AS (
  SELECT line_no, source_file,
    trim(id) AS i, trim(customer_id) AS cu, purchase_ts AS t, usd_price AS p
  FROM order_landing
)
SELECT line_no, source_file,
  CASE
    WHEN i IS NULL OR NOT regexp_full_match(i, '[0-9]+') OR TRY_CAST(i AS BIGINT) IS NULL OR TRY_CAST(i AS BIGINT) <= 0 THEN 'bad_id'
    WHEN NOT (cu IS NULL OR cu = '' OR (regexp_full_match(cu, '[0-9]+') AND TRY_CAST(cu AS BIGINT) IS NOT NULL)) THEN 'bad_customer_id'
    WHEN t IS NULL OR NOT (
         (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') AND try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
    ) THEN 'bad_purchase_ts'
    WHEN NOT (p IS NULL OR trim(p) = '' OR (regexp_full_match(p, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(p AS DECIMAL(18,2)) IS NOT NULL)) THEN 'bad_usd_price'
  END AS reason
FROM c WHERE reason IS NOT NULL
"""


def export_winners(lines: DataFrame) -> DataFrame:
    """Valid export lines parsed to orders, the highest line_no winning per order id."""
    valid = V.valid_orders(V.check_export_lines(lines))
    cols = [f.name for f in S.ORDERS.fields]
    return MG.latest_by_key(valid, "id", "line_no", cols).select(*cols)


def merged_orders(spark: SparkSession, source) -> DataFrame:
    """The orders table after upserting the valid export lines (lazy, not written)."""
    store = load_store(spark, source)
    return MG.upsert(store.orders, export_winners(read_export_lines(spark, source)), "id")


def ingest_order_export(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Validate the export lines, quarantine the invalid ones and upsert the valid orders.

    Writes ``<out_dir>/quarantine`` (line_no, source_file, reason) and ``<out_dir>/orders``
    (the new orders table: old rows of ids without a valid line, repeats kept, plus one row
    per winning line), then returns the orders table as written.  ``out_dir`` defaults to
    a folder under the session's checkpoint folder.
    """
    out_dir = out_dir or job_dir(spark, "ingest_order_export", source)
    order_export_rejects(spark, source, out_dir)
    orders_path = posixpath.join(out_dir, "orders")
    merged_orders(spark, source).write.mode("overwrite").parquet(orders_path)
    return spark.read.schema(S.ORDERS).parquet(orders_path)


def merged_status(spark: SparkSession, source) -> DataFrame:
    """The status snapshot with the milestone feed applied (lazy, not written)."""
    store = load_store(spark, source)
    feed = read_status_feed(spark, source)
    return MG.apply_milestones(store.status, MG.milestone_winners(feed))


def apply_status_updates(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Merge the milestone feed into the status snapshot and write ``<out_dir>/order_status``.

    For each order and milestone the event received last wins (ties to the larger event
    id); re-sent events change nothing, so applying the same feed twice gives the same table.
    ``out_dir`` defaults to a folder under the session's checkpoint folder.
    """
    out_dir = out_dir or job_dir(spark, "apply_status_updates", source)
    path = posixpath.join(out_dir, "order_status")
    merged_status(spark, source).write.mode("overwrite").parquet(path)
    return spark.read.schema(S.ORDER_STATUS).parquet(path)


APPLY_STATUS_UPDATES_SQL = """
WITH w AS (
  SELECT order_id, milestone, arg_max(event_ts, (received_at, event_id)) AS ts
  FROM status_updates GROUP BY 1, 2
), f AS (
  SELECT order_id,
         max(ts) FILTER (WHERE milestone = 'shipped') AS ship_u, count(*) FILTER (WHERE milestone = 'shipped') AS ship_n,
         max(ts) FILTER (WHERE milestone = 'delivered') AS del_u, count(*) FILTER (WHERE milestone = 'delivered') AS del_n,
         max(ts) FILTER (WHERE milestone = 'refunded') AS ref_u, count(*) FILTER (WHERE milestone = 'refunded') AS ref_n
  FROM w GROUP BY 1
)
SELECT coalesce(s.order_id, f.order_id) AS order_id, s.purchase_ts,
       CASE WHEN coalesce(f.ship_n, 0) > 0 THEN f.ship_u ELSE s.ship_ts END AS ship_ts,
       CASE WHEN coalesce(f.del_n, 0) > 0 THEN f.del_u ELSE s.delivery_ts END AS delivery_ts,
       CASE WHEN coalesce(f.ref_n, 0) > 0 THEN f.ref_u ELSE s.refund_ts END AS refund_ts
FROM order_status s FULL OUTER JOIN f ON s.order_id = f.order_id
"""

INGEST_ORDER_EXPORT_SQL = r"""
WITH c AS (
  SELECT line_no, trim(id) AS i, trim(customer_id) AS cu, purchase_ts AS t, usd_price AS p,
         product_id, product_name, currency, purchase_platform
  FROM order_landing
), v AS (
  SELECT line_no, CAST(i AS BIGINT) AS id,
         CASE WHEN cu IS NULL OR cu = '' THEN NULL ELSE CAST(cu AS BIGINT) END AS customer_id,
         coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M:%SZ')) AS ts,
         product_id, product_name, currency,
         CASE WHEN p IS NULL OR trim(p) = '' THEN NULL ELSE CAST(p AS DECIMAL(18,2)) END AS usd_price,
         purchase_platform
  FROM c
  WHERE i IS NOT NULL AND regexp_full_match(i, '[0-9]+') AND TRY_CAST(i AS BIGINT) > 0
    AND (cu IS NULL OR cu = '' OR (regexp_full_match(cu, '[0-9]+') AND TRY_CAST(cu AS BIGINT) IS NOT NULL))
    AND t IS NOT NULL AND (
         (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z') AND try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))
    AND (p IS NULL OR trim(p) = '' OR (regexp_full_match(p, '[0-9]+(\.[0-9]{1,2})?') AND TRY_CAST(p AS DECIMAL(18,2)) IS NOT NULL))
), w AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)
SELECT id, customer_id, timezone('UTC', ts) AS purchase_ts, product_id, product_name, currency, usd_price, purchase_platform FROM w
UNION ALL
SELECT o.* FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = o.id)
"""
