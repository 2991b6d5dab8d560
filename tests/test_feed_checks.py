"""Feed and loader checks against counts worked out by hand over rows built here."""

import datetime as dt
import os

from storelens.plans import checks
from storelens.sources import schema as S
from tests.fixture_tables import write_fixture

UTC = dt.timezone.utc


def t(day, hour=0):
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=UTC)


# Made-up milestone events: event 2 is re-sent twice, event 4 has no source.
EVENTS = [
    (1, 101, "shipped", t("2021-02-02"), t("2021-02-02", 5), "warehouse"),
    (2, 102, "shipped", t("2021-02-02"), t("2021-02-05"), "carrier"),
    (2, 102, "shipped", t("2021-02-02"), t("2021-02-05"), "carrier"),
    (2, 102, "shipped", t("2021-02-02"), t("2021-02-05"), "carrier"),
    (3, 103, "delivered", t("2021-02-08"), t("2021-02-08", 1), "carrier"),
    (4, 104, "refunded", t("2021-03-01"), t("2021-03-20"), None),
]


def test_feed_lateness_by_source(spark, tmp_path):
    base = write_fixture(spark, str(tmp_path))
    spark.createDataFrame(EVENTS, S.STATUS_UPDATES).write.parquet(os.path.join(base, "status_updates.parquet"))
    got = {r.source: tuple(r)[1:] for r in checks.feed_lateness_by_source(spark, base).collect()}
    assert got == {
        None: (1, 0, 1, 456, 456),
        "carrier": (2, 2, 1, 1, 72),
        "warehouse": (1, 0, 0, 5, 5),
    }


def test_conflicting_order_repeats_names_the_columns_that_differ(spark, tmp_path):
    from decimal import Decimal

    folder = str(tmp_path)
    day = t("2021-05-01")
    # Made-up order rows: 1 repeats identically, 2 differs in price, 3 has a null customer
    # next to a value, 4 is a single row, and a null id is never a repeat.
    rows = [
        (1, 7, day, "p1", "Apple iPhone", "USD", Decimal("10.00"), "website"),
        (1, 7, day, "p1", "Apple iPhone", "USD", Decimal("10.00"), "website"),
        (2, 8, day, "p2", "Bose Soundsport Headphones", "USD", Decimal("5.00"), "website"),
        (2, 8, day, "p2", "Bose Soundsport Headphones", "USD", Decimal("6.00"), "website"),
        (3, 9, day, "p3", "Apple Airpods Headphones", "USD", Decimal("1.00"), "mobile app"),
        (3, None, day, "p3", "Apple Airpods Headphones", "USD", Decimal("1.00"), "mobile app"),
        (4, 9, day, "p4", "Samsung Charging Cable Pack", "USD", Decimal("2.00"), "website"),
        (None, 1, day, "p5", "x", "USD", Decimal("1.00"), "website"),
        (None, 2, day, "p6", "y", "USD", Decimal("2.00"), "website"),
    ]
    spark.createDataFrame(rows, S.ORDERS).write.parquet(os.path.join(folder, "shop_orders.parquet"))
    got = [(r.id, r.rows, r.differing, r.min_usd_price, r.max_usd_price) for r in checks.conflicting_order_repeats(spark, folder).collect()]
    assert got == [
        (2, 2, ["usd_price"], Decimal("5.00"), Decimal("6.00")),
        (3, 2, ["customer_id"], Decimal("1.00"), Decimal("1.00")),
    ]
