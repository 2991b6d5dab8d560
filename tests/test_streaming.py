"""Streaming jobs: several landing files, late and re-sent rows, and a restart mid-feed.

Each stream is compared with its batch job over the same rows.
"""

import datetime as dt
import decimal
import os

from storelens.plans import ingest
from storelens.plans import sales as batch_sales
from storelens.sources import schema as S
from storelens.streaming import order_export, status_feed
from storelens.streaming import sales as stream_sales
from tests.fixture_tables import ORDERS, STATUS, write_fixture

UTC = dt.timezone.utc


def t(day, hour=12):
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land(spark, folder, name, part, data, schema):
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_stage_{name}_{part}"))
    staged = os.path.join(folder, f"_stage_{name}_{part}")
    files = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.rename(os.path.join(staged, files[0]), os.path.join(folder, f"{name}-{part:03d}.parquet"))


# Made-up milestone events: a re-send (event 2), a correction received later (event 4 beats 3),
# a late refund for an early order, an order found only in the feed, and a tie on received_at.
EVENTS_1 = [
    (1, 104, "delivered", t("2022-01-08"), t("2022-01-08"), "carrier"),
    (2, 105, "shipped", t("2022-01-03"), t("2022-01-03"), "warehouse"),
    (2, 105, "shipped", t("2022-01-03"), t("2022-01-03"), "warehouse"),
    (3, 106, "refunded", t("2021-04-01"), t("2021-04-02"), "support"),
]
EVENTS_2 = [
    (4, 106, "refunded", t("2021-05-01"), t("2021-05-03"), "support"),
    (5, 101, "refunded", t("2021-02-20"), t("2021-03-15"), "manual"),
    (6, 999, "shipped", t("2022-02-01"), t("2022-02-01"), None),
    (7, 108, "refunded", t("2021-06-01"), t("2021-06-10"), "support"),
    (8, 108, "refunded", t("2021-07-01"), t("2021-06-10"), "support"),
    (2, 105, "shipped", t("2022-01-03"), t("2022-01-03"), "warehouse"),
]


def test_status_stream_survives_restart_and_equals_batch(spark, tmp_path):
    base = write_fixture(spark, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    land(spark, landing, "status_updates", 1, EVENTS_1, S.STATUS_UPDATES)
    status_feed.stream_status_updates(spark, base, out, landing=landing)
    land(spark, landing, "status_updates", 2, EVENTS_2, S.STATUS_UPDATES)
    got = status_feed.stream_status_updates(spark, base, out, landing=landing)

    # Batch merge over the same events.
    land(spark, base, "status_updates", 0, EVENTS_1 + EVENTS_2, S.STATUS_UPDATES)
    os.rename(os.path.join(base, "status_updates-000.parquet"), os.path.join(base, "status_updates.parquet"))
    want = ingest.merged_status(spark, base)
    assert rows(got) == rows(want)
    by_id = {r.order_id: r for r in got.collect()}
    assert by_id[106].refund_ts == t("2021-05-01").replace(tzinfo=None)
    assert by_id[108].refund_ts == t("2021-07-01").replace(tzinfo=None)
    assert by_id[999].purchase_ts is None and by_id[999].ship_ts is not None
    assert len(by_id) == len(STATUS) + 1

    refunds = status_feed.stream_refunds_by_month(spark, base, str(tmp_path / "refunds"), landing=landing)
    assert rows(refunds) == [(dt.date(2021, 2, 1), 1), (dt.date(2021, 5, 1), 1), (dt.date(2021, 7, 1), 1)]


def test_sales_stream_counts_late_orders_and_equals_batch(spark, tmp_path):
    base = write_fixture(spark, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    late = [(112, 2, t("2021-01-05"), "0b11", "Macbook Air Laptop", "USD", decimal.Decimal("999.99"), "website")]
    repeat = [ORDERS[0]]
    land(spark, landing, "shop_orders", 1, ORDERS[:6], S.ORDERS)
    stream_sales.stream_sales_trend(spark, base, out, landing=landing)
    land(spark, landing, "shop_orders", 2, ORDERS[6:] + late + repeat, S.ORDERS)
    got = stream_sales.stream_sales_trend(spark, base, out, landing=landing)

    whole = str(tmp_path / "whole")
    write_fixture(spark, whole)
    spark.createDataFrame(ORDERS + late + repeat, S.ORDERS).write.mode("overwrite").parquet(os.path.join(whole, "shop_orders.parquet"))
    assert rows(got) == rows(batch_sales.sales_trend(spark, whole))


def test_export_stream_upserts_latest_line_and_equals_batch(spark, tmp_path):
    base = write_fixture(spark, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    # Made-up export lines: a correction of order 101 arriving in a later file, a new order,
    # a padded customer id, and invalid lines.
    first = [
        (1, "d1", "101", "1", "2021-01-31 12:00:00", "0b11", "Macbook Air Laptop", "USD", "990.00", "website"),
        (2, "d1", "200", " 3 ", "2022-12-01T08:00:00Z", "77dc", "Apple iPhone", "AUD", "", "Website"),
        (3, "d1", "201-X", "3", "2022-12-01 08:00:00", "77dc", "Apple iPhone", "AUD", "1.00", "website"),
    ]
    second = [
        (4, "d2", "101", "1", "2021-01-31 12:00:00", "0b11", "Macbook Air Laptop", "USD", "995.50", "website"),
        (5, "d2", "202", "3", "not a date", "77dc", "Apple iPhone", "AUD", "1.00", "website"),
        (6, "d2", "203", None, None, None, None, None, None, None),
    ]
    land(spark, landing, "order_landing", 1, first, S.EXPORT_LINES)
    order_export.stream_order_export(spark, base, out, landing=landing)
    land(spark, landing, "order_landing", 2, second, S.EXPORT_LINES)
    got = order_export.stream_order_export(spark, base, out, landing=landing)

    spark.createDataFrame(first + second, S.EXPORT_LINES).write.mode("overwrite").parquet(os.path.join(base, "order_landing.parquet"))
    assert rows(got) == rows(ingest.merged_orders(spark, base))
    by_id = {r.id: r for r in got.collect()}
    assert by_id[101].usd_price == decimal.Decimal("995.50")
    assert by_id[200].customer_id == 3 and by_id[200].usd_price is None
    assert got.count() == len(ORDERS) + 1
    assert rows(order_export.quarantine(spark, out).select("line_no", "reason")) == [
        (3, "bad_id"), (5, "bad_purchase_ts"), (6, "bad_purchase_ts")
    ]


def test_status_stream_with_rocksdb_state(spark, tmp_path):
    """The state store recommended for large clusters gives the same table."""
    base = write_fixture(spark, str(tmp_path / "tables"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    land(spark, landing, "status_updates", 1, EVENTS_1 + EVENTS_2, S.STATUS_UPDATES)
    key = "spark.sql.streaming.stateStore.providerClass"
    from storelens.session import CLUSTER_SETTINGS

    old = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        got = status_feed.stream_status_updates(spark, base, str(tmp_path / "out"), landing=landing)
    finally:
        spark.conf.set(key, old)
    land(spark, base, "status_updates", 0, EVENTS_1 + EVENTS_2, S.STATUS_UPDATES)
    os.rename(os.path.join(base, "status_updates-000.parquet"), os.path.join(base, "status_updates.parquet"))
    assert rows(got) == rows(ingest.merged_status(spark, base))
