"""Tables that other jobs read: the order mart and the history of milestone times."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.operators import enrich as E
from storelens.operators.merge import MILESTONE_COLUMNS, milestone_winners
from storelens.operators.monthly import held_months, read_months, write_months
from storelens.operators.spread import spread
from storelens.plans import ingest
from storelens.plans import sqltext as Q
from storelens.session import checkpoint_root, job_dir
from storelens.sources import schema as S
from storelens.sources.store import Store, load_store, read_export_lines, read_status_feed

# Of an order id's rows, the greatest by these columns is kept.
ROW_ORDER = ("purchase_ts", "usd_price", "customer_id", "product_id", "product_name", "currency", "purchase_platform")


def order_mart(spark: SparkSession, source) -> DataFrame:
    """One row per order id with its account, region and milestones (lazy, not written).

    Of repeated ids, the latest row stays whole (ties: the greatest by ``ROW_ORDER``, nulls
    lowest) and ``copies`` counts them.  What has no match is null.
    """
    store = load_store(spark, source)
    best = store.orders.groupBy("id").agg(F.max(F.struct(*ROW_ORDER)).alias("row"), F.count(F.lit(1)).alias("copies"))
    return _mart_rows(E.with_status(best.select("id", "row.*", "copies"), store), store)


def _mart_rows(orders: DataFrame, store: Store, *others: str) -> DataFrame:
    """Columns of the mart, and ``others``, from orders that have their ``copies`` and milestones."""
    orders = E.with_accounts(orders, store, ["marketing_channel", "loyalty_program"], region=True)
    return orders.select(
        "id", "customer_id", "purchase_ts", "product_id", "product_name", "currency", "usd_price", "purchase_platform", "copies",
        D.period_start(D.utc_date("purchase_ts"), "month").alias("purchase_month"),
        "marketing_channel", "loyalty_program", "region", "ship_ts", "delivery_ts", "refund_ts", *others,
    )


def build_order_mart(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write :func:`order_mart` to ``<out_dir>/order_mart``, one folder per purchase month, and return it.

    Orders without a purchase time have a folder of their own.  A rerun replaces the table; whoever reads
    it meanwhile has the old one.
    """
    path = posixpath.join(out_dir or job_dir(spark, "build_order_mart", source), "order_mart")
    mart = order_mart(spark, source)
    write_months(mart, path, "purchase_month")
    return read_months(spark, path, mart.schema, "purchase_month")


def _order_mart_sql(orders: str, status: str) -> str:
    return f"""
WITH o AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM {orders}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in ROW_ORDER)}) = 1
)
SELECT o.id, o.customer_id, o.purchase_ts, o.product_id, o.product_name, o.currency, o.usd_price, o.purchase_platform, o.copies,
       CAST(date_trunc('month', {Q.utc_date('o.purchase_ts')}) AS DATE) AS purchase_month,
       a.marketing_channel, a.loyalty_program, g.region, s.ship_ts, s.delivery_ts, s.refund_ts
FROM o {Q.REGION_JOIN} LEFT JOIN {status} s ON s.order_id = o.id
"""


ORDER_MART_SQL = _order_mart_sql("shop_orders", "order_status")


def changed_orders(mart: DataFrame, lines: DataFrame, events: DataFrame, store: Store) -> DataFrame:
    """Rows of the mart that new export lines and milestone events add or change, with ``old_month``.

    ``lines`` has one valid line per order id, which replaces the order's own columns; of ``events``, the one
    received last sets a milestone.  Orders that come out as they were are left out.  An order that is new to
    the mart has its other milestones from the status table, and its own month as ``old_month``.
    """
    own = [c for c in S.ORDERS.names if c != "id"]
    new = lines.select("id", F.struct(*own).alias("line"))
    sent = milestone_winners(events).select(F.col("order_id").alias("id"), F.struct(*MILESTONE_COLUMNS.values()).alias("sent"))
    before = mart.select("id", F.struct(*mart.columns).alias("old"))
    found = new.join(sent, "id", "full").join(before, "id", "left").where("line IS NOT NULL OR old IS NOT NULL")
    found = E.with_status(found, store)

    def milestone(column: str) -> Column:
        known = F.when(F.col("old").isNotNull(), F.col(f"old.{column}")).otherwise(F.col(column))
        return F.when(F.col(f"sent.{column}").isNotNull(), F.col(f"sent.{column}.value")).otherwise(known).alias(column)

    orders = found.select(
        "id", "old", *[F.when(F.col("line").isNotNull(), F.col(f"line.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in own],
        F.when(F.col("line").isNotNull(), F.lit(1)).otherwise(F.col("old.copies")).cast("bigint").alias("copies"),
        *[milestone(c) for c in MILESTONE_COLUMNS.values()],
    )
    changed = _mart_rows(orders, store, "old").where(~F.struct(*mart.columns).eqNullSafe(F.col("old")))
    old_month = F.when(F.col("old").isNotNull(), F.col("old.purchase_month")).otherwise(F.col("purchase_month"))
    return changed.select(*mart.columns, old_month.alias("old_month"))


def update_order_mart(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Apply the valid export lines and all milestone events to ``<out_dir>/order_mart``, and return the whole mart.

    Only months with changed orders are written anew; an order that moves to another month leaves the old one.
    Invalid lines go to ``<out_dir>/quarantine``.  Applying the same lines and events again changes nothing, so
    a run that was stopped can be repeated.  Without a mart, one is built first.
    """
    out_dir = out_dir or job_dir(spark, "update_order_mart", source)
    path = posixpath.join(out_dir, "order_mart")
    if held_months(spark, path)[0] < 0:
        build_order_mart(spark, source, out_dir)
    ingest.order_export_rejects(spark, source, out_dir)

    schema = order_mart(spark, source).schema
    lines = ingest.export_winners(read_export_lines(spark, source))
    checkpoint_root(spark)  # names the folder that checkpoint() writes to
    mart = read_months(spark, path, schema, "purchase_month")
    changed = changed_orders(mart, lines, read_status_feed(spark, source), load_store(spark, source)).checkpoint()
    months = {row[0] for row in changed.select(F.explode(F.array("purchase_month", "old_month"))).distinct().collect()}
    if months:
        kept = read_months(spark, path, schema, "purchase_month", months).join(changed.select("id"), "id", "left_anti")
        write_months(kept.unionByName(changed.drop("old_month")), path, "purchase_month", months)
    return read_months(spark, path, schema, "purchase_month")


UPDATED_ORDER_MART_SQL = _order_mart_sql(f"({ingest.INGEST_ORDER_EXPORT_SQL})", f"({ingest.APPLY_STATUS_UPDATES_SQL})")


def milestone_history(status: DataFrame, events: DataFrame) -> DataFrame:
    """Each time that an order's milestone was believed to have, and from when until when.

    The snapshot's time is known from the start (``known_from`` null); each event replaces it when it
    is received.  Of events received together the one with the largest id counts, and an event that
    repeats the known time starts no new row.  All steps share one shuffle and sort, in tasks of bounded size.
    """
    names = {column: milestone for milestone, column in MILESTONE_COLUMNS.items()}
    known = (
        status.select("order_id", *[F.col(c).alias(name) for c, name in names.items()])
        .unpivot("order_id", list(names.values()), "milestone", "milestone_ts")
        .where(F.col("milestone_ts").isNotNull())
        .select("order_id", "milestone", "milestone_ts", F.lit(None).cast("timestamp").alias("known_from"), F.lit(None).cast("bigint").alias("event_id"))
    )
    sent = events.where(F.col("milestone").isin(*names.values())).select(
        "order_id", "milestone", F.col("event_ts").alias("milestone_ts"), F.col("received_at").alias("known_from"), "event_id"
    )
    w = Window.partitionBy("order_id", "milestone").orderBy(F.col("known_from").asc_nulls_first(), F.col("event_id").asc_nulls_first())
    next_from = F.lead(F.struct("known_from")).over(w)
    times = spread(known.unionByName(sent), status.count() * len(names) + events.count(), "order_id")
    last_received = times.withColumn("_next", next_from).where(~F.struct("known_from").eqNullSafe(F.col("_next")))
    before = F.lag(F.struct("milestone_ts")).over(w)
    changed = last_received.withColumn("_before", before).where(~F.struct("milestone_ts").eqNullSafe(F.col("_before")))
    held = changed.withColumn("known_to", F.lead("known_from").over(w)).where(F.col("milestone_ts").isNotNull())
    return held.select("order_id", "milestone", "milestone_ts", "known_from", "known_to")


def order_status_history(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write the history of all milestone times to ``<out_dir>/order_status_history`` and return it.

    The rows without ``known_to`` are the times that hold now.  A rerun replaces the table.
    """
    path = posixpath.join(out_dir or job_dir(spark, "order_status_history", source), "order_status_history")
    history = milestone_history(load_store(spark, source).status, read_status_feed(spark, source))
    history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


ORDER_STATUS_HISTORY_SQL = """
WITH k AS (
  SELECT order_id, 'shipped' AS milestone, ship_ts AS ts, NULL AS known_from FROM order_status WHERE ship_ts IS NOT NULL
  UNION ALL SELECT order_id, 'delivered', delivery_ts, NULL FROM order_status WHERE delivery_ts IS NOT NULL
  UNION ALL SELECT order_id, 'refunded', refund_ts, NULL FROM order_status WHERE refund_ts IS NOT NULL
  UNION ALL SELECT order_id, milestone, arg_max(event_ts, event_id), received_at FROM status_updates
            WHERE milestone IN ('shipped', 'delivered', 'refunded') GROUP BY order_id, milestone, received_at
), c AS (
  SELECT * FROM k
  QUALIFY ts IS DISTINCT FROM lag(ts) OVER (PARTITION BY order_id, milestone ORDER BY known_from NULLS FIRST)
)
SELECT order_id, milestone, ts AS milestone_ts, known_from,
       lead(known_from) OVER (PARTITION BY order_id, milestone ORDER BY known_from NULLS FIRST) AS known_to
FROM c
"""


def with_known_milestones(rows: DataFrame, history: DataFrame, key: str, at: Column) -> DataFrame:
    """Add the ship, delivery and refund times that were known of each row's order just before the instant ``at``.

    ``history`` is the table of :func:`order_status_history`.  It is brought to one row per order, with its few
    changes, so each row of ``rows`` meets one row.  A milestone unknown by then is null, as is one of an order
    without history or a row without ``at``.
    """
    change = F.struct("milestone", "milestone_ts", "known_from", "known_to")
    changes = history.groupBy(F.col("order_id").alias("_order")).agg(F.collect_list(change).alias("_changes"))
    joined = rows.withColumn("_at", at).join(changes, F.col(key) == F.col("_order"), "left")

    def known(milestone: str) -> Column:
        def holds(c: Column) -> Column:
            begun = c["known_from"].isNull() | (c["known_from"] < F.col("_at"))
            return (c["milestone"] == milestone) & F.col("_at").isNotNull() & begun & (c["known_to"].isNull() | (c["known_to"] >= F.col("_at")))

        return F.get(F.filter("_changes", holds), F.lit(0))["milestone_ts"]

    return joined.select(*rows.columns, *[known(m).alias(c) for m, c in MILESTONE_COLUMNS.items()])


def _month_end(month: Column) -> Column:
    """The instant at which a UTC month ends, given its first day."""
    return F.timestamp_seconds(F.unix_date(F.add_months(month, 1)) * D.SECONDS_PER_DAY)


def fulfilment_as_reported(spark: SparkSession, source, days_after: int = 0) -> DataFrame:
    """Per purchase month: orders, and those known as shipped, delivered and refunded ``days_after`` days after its end.

    This is the report that could be drawn up at that time; later and corrected events don't change it.
    """
    store = load_store(spark, source)
    history = milestone_history(store.status, read_status_feed(spark, source))
    orders = store.orders.where(F.col("purchase_ts").isNotNull()).groupBy("id").agg(F.max("purchase_ts").alias("ts"))
    orders = orders.select("id", D.period_start(D.utc_date("ts"), "month").alias("purchase_month"))
    at = _month_end(F.col("purchase_month")) + F.make_dt_interval(F.lit(days_after))
    known = with_known_milestones(orders, history, "id", at)
    return known.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(c) < at).alias(m) for m, c in MILESTONE_COLUMNS.items()]
    )


FULFILMENT_AS_REPORTED_SQL = f"""
WITH o AS (
  SELECT id, CAST(date_trunc('month', max({Q.utc_date('purchase_ts')})) AS DATE) AS month,
         date_trunc('month', max({Q.utc_date('purchase_ts')})) + INTERVAL 1 MONTH AS month_end
  FROM shop_orders WHERE purchase_ts IS NOT NULL GROUP BY 1
), e AS (
  SELECT o.id, u.milestone, arg_max(u.event_ts, (u.received_at, u.event_id)) AS ts
  FROM o JOIN status_updates u ON u.order_id = o.id AND u.received_at < timezone('UTC', o.month_end) GROUP BY 1, 2
), k AS (
  SELECT o.*, {', '.join(f"coalesce((SELECT ts FROM e WHERE e.id = o.id AND milestone = '{m}'), s.{c}) < timezone('UTC', o.month_end) AS {m}" for m, c in MILESTONE_COLUMNS.items())}
  FROM o LEFT JOIN order_status s ON s.order_id = o.id
)
SELECT month AS purchase_month, count(*) AS orders, {', '.join(f"count(*) FILTER (WHERE {m}) AS {m}" for m in MILESTONE_COLUMNS)} FROM k GROUP BY 1
"""


def restated_months(spark: SparkSession, source) -> DataFrame:
    """Per month and milestone: orders reported at the month's end, those added and removed since, and the current number.

    An order is reported in a month if the time known of its milestone when the month ended lies in it, and
    current if the time known now does.
    """
    history = milestone_history(load_store(spark, source).status, read_status_feed(spark, source))
    month = D.period_start(D.utc_date("milestone_ts"), "month")
    end = _month_end(F.col("month"))
    begun = F.col("known_from").isNull() | (F.col("known_from") < end)
    held = begun & (F.col("known_to").isNull() | (F.col("known_to") >= end))
    orders = history.withColumn("month", month).groupBy("order_id", "milestone", "month").agg(
        F.bool_or(held).alias("reported"), F.bool_or(F.col("known_to").isNull()).alias("current")
    )
    return (
        orders.where("reported OR current")
        .groupBy("month", "milestone")
        .agg(
            F.count_if("reported").alias("reported"),
            F.count_if(F.expr("current AND NOT reported")).alias("added"),
            F.count_if(F.expr("reported AND NOT current")).alias("removed"),
            F.count_if("current").alias("current"),
        )
    )


RESTATED_MONTHS_SQL = f"""
WITH s AS (
  SELECT order_id, 'shipped' AS milestone, ship_ts AS ts FROM order_status
  UNION ALL SELECT order_id, 'delivered', delivery_ts FROM order_status
  UNION ALL SELECT order_id, 'refunded', refund_ts FROM order_status
), u AS (SELECT DISTINCT * EXCLUDE (source) FROM status_updates WHERE milestone IN ('shipped', 'delivered', 'refunded')),
m AS (
  SELECT DISTINCT order_id, milestone, CAST(date_trunc('month', {Q.utc_date('ts')}) AS DATE) AS month
  FROM (SELECT * FROM s UNION ALL SELECT order_id, milestone, event_ts FROM u) WHERE ts IS NOT NULL
), e AS (
  SELECT m.*, arg_max(u.event_ts, (u.received_at, u.event_id)) AS now,
         arg_max(u.event_ts, (u.received_at, u.event_id)) FILTER (WHERE u.received_at < timezone('UTC', m.month + INTERVAL 1 MONTH)) AS then
  FROM m LEFT JOIN u USING (order_id, milestone) GROUP BY ALL
), k AS (
  SELECT month, milestone,
         coalesce(date_trunc('month', {Q.utc_date('coalesce(e.then, s.ts)')}) = month, false) AS r,
         coalesce(date_trunc('month', {Q.utc_date('coalesce(e.now, s.ts)')}) = month, false) AS c
  FROM e LEFT JOIN s USING (order_id, milestone)
)
SELECT month, milestone, count(*) FILTER (WHERE r) AS reported, count(*) FILTER (WHERE c AND NOT r) AS added,
       count(*) FILTER (WHERE r AND NOT c) AS removed, count(*) FILTER (WHERE c) AS current
FROM k WHERE r OR c GROUP BY 1, 2
"""
