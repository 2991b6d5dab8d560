"""Left-join only the tables a report needs onto its driving table.

Each report keeps its own driving table, since that decides whether orphan rows count.  Name
clashes are resolved here: the account key becomes ``account_id`` (kept apart from the
order's ``customer_id``) and the status copy of the purchase time becomes
``status_purchase_ts``.

The region lookup is small and fixed, so the planner broadcasts it from its file size; the
accounts and status joins are shuffle joins whose hot keys (a reseller account, guest
orders with a null customer) are split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.store import Store

ACCOUNT_COLUMNS = ("marketing_channel", "account_creation_method", "country_code", "loyalty_program", "created_on")


def account_regions(store: Store, columns: Sequence[str] = ()) -> DataFrame:
    """Accounts with their region: ``account_id``, ``country``, ``region`` and ``columns``.

    ``country`` is the matched ``geo_lookup.country``; both it and ``region`` are null when
    the account's country code matches no lookup row exactly.
    """
    geo = store.geo.select(F.col("country"), F.col("region"))
    acc = store.accounts.select(F.col("id").alias("account_id"), "country_code", *[c for c in columns if c != "country_code"])
    out = acc.join(geo, acc["country_code"] == geo["country"], "left")
    keep = ["account_id", "country", "region", *columns]
    return out.select(*keep)


def with_accounts(orders: DataFrame, store: Store, columns: Sequence[str] = (), region: bool = False, how: str = "left") -> DataFrame:
    """Join accounts (optionally with region) onto orders by ``customer_id``.

    Adds ``account_id`` (null when unmatched) and the requested account ``columns``.
    """
    if region:
        acc = account_regions(store, columns)
    else:
        acc = store.accounts.select(F.col("id").alias("account_id"), *columns)
    return orders.join(acc, orders["customer_id"] == acc["account_id"], how)


def with_status(orders: DataFrame, store: Store, columns: Sequence[str] = ("ship_ts", "delivery_ts", "refund_ts"), how: str = "left") -> DataFrame:
    """Join the status snapshot onto orders by order id.

    Adds ``status_order_id`` and the requested status ``columns``; the status copy of the
    purchase time is exposed as ``status_purchase_ts``.
    """
    names = {"purchase_ts": "status_purchase_ts"}
    st = store.status.select(
        F.col("order_id").alias("status_order_id"), *[F.col(c).alias(names.get(c, c)) for c in columns]
    )
    return orders.join(st, orders["id"] == st["status_order_id"], how)
