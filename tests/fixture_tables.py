"""A small hand-checkable set of the four order tables, with the edge cases the reports must get right.

Timestamps are noon UTC on the listed dates.  The rows are made up for the tests.
"""

import datetime as dt
import decimal
import os

from storelens.sources import schema as S

UTC = dt.timezone.utc


def ts(day: str, hour: int = 12, minute: int = 0):
    if day is None:
        return None
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


def money(v):
    return None if v is None else decimal.Decimal(v)


GEO = [("US", "NA"), ("CA", "NA"), ("JP", "APAC"), ("DE", "EMEA"), ("AQ", None)]

ACCOUNTS = [
    (1, "email", "mobile", "US", 1, dt.date(2022, 1, 1)),
    (2, "affiliate", "desktop", "CA", 0, dt.date(2021, 6, 15)),
    (3, "email", "tablet", "JP", 1, dt.date(2022, 3, 31)),
    (4, None, "desktop", "AQ", 1, dt.date(2020, 2, 29)),
    (5, "direct", "mobile", "ZZ", 0, dt.date(2022, 4, 1)),
    (6, "direct", "tablet", "DE", 0, dt.date(2022, 7, 1)),
]

ORDERS = [
    (101, 1, ts("2021-01-31"), "0b11", "Macbook Air Laptop", "USD", money("1000.00"), "website"),
    (102, 1, ts("2021-02-01"), "77dc", "Apple iPhone", "USD", money("700.00"), "mobile app"),
    (103, 1, ts("2021-02-01"), "5a55", "Apple Airpods Headphones", "USD", money("150.00"), "website"),
    (104, 1, ts("2021-12-31"), "9f90", '27in"" 4k gaming monitor', "USD", money("400.00"), "website"),
    (105, 1, ts("2022-01-01"), "9f91", "27in 4K gaming monitor", "USD", money("400.00"), "website"),
    (106, 2, ts("2021-03-07"), "0b11", "Macbook Air Laptop", "EUR", money("1850.00"), "website"),
    (107, 3, ts("2022-02-10"), "3e33", "Samsung Webcam", "AUD", money("49.99"), "mobile app"),
    (108, 3, ts("2021-05-05"), "4d44", "bose headphones", "AUD", money("50.00"), "mobile app"),
    (109, 4, ts("2022-03-31"), "6b66", "ThinkPad Laptop", "AUD", money("900.00"), "website"),
    (110, 5, ts("2020-06-01"), "8e88", "Bose Speaker", "USD", None, "website"),
    (111, 99, ts("2022-01-15"), "77dc", "Apple iPhone", "EUR", money("650.00"), "website"),
]

STATUS = [
    (101, ts("2021-01-31"), ts("2021-02-02"), ts("2021-02-06"), ts("2021-02-14")),
    (102, ts("2021-02-01"), ts("2021-02-02"), ts("2021-02-05"), ts("2021-02-15")),
    (103, ts("2021-02-01"), ts("2021-02-03"), ts("2021-02-08"), ts("2021-03-01")),
    (104, ts("2021-12-31"), ts("2022-01-03"), ts("2022-01-07"), None),
    (105, ts("2022-01-01"), None, None, None),
    (106, ts("2021-03-07"), ts("2021-03-06"), ts("2021-03-12"), None),
    (107, ts("2022-02-10"), ts("2022-02-11"), ts("2022-02-20"), ts("2022-03-01")),
    (108, ts("2021-05-04"), ts("2021-05-06"), ts("2021-05-10"), None),
    (110, ts("2020-06-01"), ts("2020-06-02"), ts("2020-06-09"), None),
    (111, ts("2022-01-15"), ts("2022-01-17"), ts("2022-01-21"), None),
]


def write_fixture(spark, folder: str) -> str:
    for name, rows, schema in [
        ("geo_lookup", GEO, S.GEO_LOOKUP),
        ("accounts", ACCOUNTS, S.ACCOUNTS),
        ("shop_orders", ORDERS, S.ORDERS),
        ("order_status", STATUS, S.ORDER_STATUS),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
