"""Merging feeds into tables: milestone events into the status snapshot, exports into orders.

Both merges are "latest wins" per key and are written as one aggregation over the union of
the old rows and the new ones, with a struct maximum choosing the winner.  That needs one
shuffle on the key, no join, and map-side partial aggregation keeps a hot key cheap.
Applying the same feed twice gives the same result, since the maximum ignores repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

# Milestone name in the feed -> status column it sets.
MILESTONE_COLUMNS = {"shipped": "ship_ts", "delivered": "delivery_ts", "refunded": "refund_ts"}

# A candidate value of a status column: feed events (from_feed = 1) beat the snapshot (0),
# then the later received_at, then the larger event_id.
PICK_TYPE = StructType(
    [
        StructField("from_feed", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("event_id", LongType()),
        StructField("value", TimestampType()),
    ]
)

# Shape of milestone_winners(): one candidate per status column.
WINNERS_TYPE = StructType(
    [StructField("order_id", LongType())] + [StructField(c, PICK_TYPE) for c in MILESTONE_COLUMNS.values()]
)


def _pick(from_feed, received_at, event_id, value):
    return F.struct(
        F.lit(from_feed).cast("int").alias("from_feed"),
        received_at.cast("timestamp").alias("received_at"),
        event_id.cast("bigint").alias("event_id"),
        value.cast("timestamp").alias("value"),
    )


def milestone_winners(events: DataFrame) -> DataFrame:
    """Per order: for each milestone, the event received last (ties to the larger event id).

    Returns ``order_id`` and one struct column per status column, with fields
    ``from_feed, received_at, event_id, value``; null where the order has no such event.
    """
    aggs = []
    for milestone, column in MILESTONE_COLUMNS.items():
        pick = _pick(1, F.col("received_at"), F.col("event_id"), F.col("event_ts"))
        aggs.append(F.max(F.when(F.col("milestone") == milestone, pick)).alias(column))
    return events.groupBy("order_id").agg(*aggs)


def apply_milestones(status: DataFrame, winners: DataFrame) -> DataFrame:
    """New status table: every order of ``status`` or ``winners``, feed values winning.

    ``winners`` is the output of :func:`milestone_winners` (or the same shape kept as
    streaming state).  A milestone without feed events keeps the snapshot value; orders
    only in the feed get a null purchase time.
    """
    null_pick = F.lit(None).cast(PICK_TYPE)
    snap = status.select(
        "order_id",
        F.col("purchase_ts"),
        *[
            _pick(0, F.lit(None), F.lit(None), F.col(c)).alias(c)
            for c in MILESTONE_COLUMNS.values()
        ],
    )
    feed = winners.select(
        "order_id",
        F.lit(None).cast("timestamp").alias("purchase_ts"),
        *[F.coalesce(F.col(c).cast(PICK_TYPE), null_pick).alias(c) for c in MILESTONE_COLUMNS.values()],
    )
    merged = snap.unionByName(feed).groupBy("order_id").agg(
        F.max("purchase_ts").alias("purchase_ts"),
        *[F.max(c).alias(c) for c in MILESTONE_COLUMNS.values()],
    )
    return merged.select(
        "order_id", "purchase_ts", *[F.col(f"{c}.value").alias(c) for c in MILESTONE_COLUMNS.values()]
    )


def latest_by_key(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """For each ``key``, the row with the largest ``order`` value (one aggregation)."""
    best = F.max(F.struct(F.col(order).alias("_order"), *[F.col(c) for c in columns if c != key]))
    return rows.groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key]
    )


def upsert(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """``table`` rows whose key has no update (repeats kept), plus every ``updates`` row.

    ``updates`` holds at most one row per key.  The anti join is planned by Spark: the
    update side is broadcast when its measured size allows, otherwise both are shuffled.
    """
    keys = updates.select(F.col(key).alias("_upd_key"))
    kept = table.join(keys, table[key] == keys["_upd_key"], "left_anti")
    return kept.unionByName(updates.select(*table.columns))
