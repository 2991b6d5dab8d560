"""Column functions and operators on small rows built here, against plain Python."""

import datetime as dt
import decimal
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import numeric as N
from storelens.functions import rules as RU
from storelens.operators import lifecycle as L
from storelens.operators import validate as V

UTC = dt.timezone.utc


def half_away(fr: Fraction, places: int) -> Fraction:
    p = 10**places
    q = (2 * abs(fr) * p + 1) // 2
    return (q if fr >= 0 else -q) / Fraction(p)


def test_rounded_ratio_is_exact(spark):
    rnd = random.Random(7)
    cases = [(1005, 1000), (-1005, 1000), (5, 2), (-5, 2), (0, 3), (2 * 10**6 + 1, 2 * 10**6)]
    cases += [(rnd.randint(-10**12, 10**12), rnd.randint(1, 10**6)) for _ in range(200)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = df.select("n", "d", N.as_double(N.rounded_ratio("n", "d", 2)).alias("r")).collect()
    for r in got:
        assert r.r == float(half_away(Fraction(r.n, r.d), 2)), (r.n, r.d)


def test_rounded_ratio_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (None, 4)], "n long, d long")
    assert [r.r for r in df.select(N.rounded_ratio("n", "d", 2).alias("r")).collect()] == [None, None]


def test_mean_rounded_avoids_double_rounding(spark):
    # 20001 prices whose exact mean is 0.004999750..., just under the half cent: rounds down.
    rows = [(decimal.Decimal("0.01"),)] * 10000 + [(decimal.Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "p decimal(18,2)")
    assert df.agg(N.as_double(N.mean_rounded("p", 2)).alias("m")).first().m == 0.0
    assert df.agg(N.as_double(N.mean_rounded("p", 4)).alias("m")).first().m == 0.005


def test_utc_date_ignores_session_time_zone(spark):
    instants = [dt.datetime(2021, 1, 1, 0, 30, tzinfo=UTC), dt.datetime(2020, 12, 31, 23, 59, 59, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.d for r in df.select(D.utc_date("t").alias("d")).collect()]
        in_2021 = df.where(D.ts_in_year("t", 2021)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2021, 1, 1), dt.date(2020, 12, 31)]
    assert in_2021 == 1


@pytest.mark.parametrize(
    "day, grain, week_start, start",
    [
        ("2021-02-14", "week", "sunday", "2021-02-14"),
        ("2021-02-15", "week", "sunday", "2021-02-14"),
        ("2021-02-20", "week", "sunday", "2021-02-14"),
        ("2021-02-15", "week", "monday", "2021-02-15"),
        ("2021-02-14", "week", "monday", "2021-02-08"),
        ("2021-01-02", "week", "sunday", "2020-12-27"),
        ("2021-05-31", "month", "sunday", "2021-05-01"),
        ("2021-05-31", "quarter", "sunday", "2021-04-01"),
        ("2021-05-31", "year", "sunday", "2021-01-01"),
    ],
)
def test_period_start(spark, day, grain, week_start, start):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(D.period_start("d", grain, week_start).alias("p")).first().p == dt.date.fromisoformat(start)


def test_calendar_months_between(spark):
    pairs = [("2021-01-31", "2021-02-01", 1), ("2021-01-01", "2021-12-31", 11), ("2021-12-31", "2022-01-01", 1), ("2022-03-01", "2021-03-31", -12)]
    df = spark.createDataFrame([(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b, _ in pairs], "a date, b date")
    got = [r.m for r in df.select(D.calendar_months_between("a", "b").alias("m")).collect()]
    assert got == [m for _, _, m in pairs]


def test_brand_rules(spark):
    names = ["Apple iPhone", "apple iphone", "Macbook Air Laptop", "macbook air laptop ", "Lenovo ThinkPad Laptop", "samsung webcam", "Bose Speaker", "bose headphones", None, "Nimbus Hub"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(RU.brand_any_case("n").alias("a"), RU.brand_by_prefix("n").alias("b")).collect()
    assert [r.a for r in got] == ["Apple", "Apple", "Apple", "unknown", "ThinkPad", "Samsung", "Bose", "Bose", "unknown", "unknown"]
    assert [r.b for r in got] == ["Apple", "Unknown", "Apple", "Unknown", "Unknown", "Unknown", "Unknown", "Bose", "Unknown", "Unknown"]


def test_recode_keeps_other_values(spark):
    df = spark.createDataFrame([('27in"" 4k gaming monitor',), ("27in 4k gaming monitor",), (None,)], "n string")
    got = [r.c for r in df.select(RU.recode("n", RU.PRODUCT_CLEANING).alias("c")).collect()]
    assert got == ["27in 4K gaming monitor", "27in 4k gaming monitor", None]


@pytest.mark.parametrize("counts", [[3, 1, 0], [25_001], [1, 10_000, 10_001, 20_000]])
def test_enumerate_counts_matches_brute_force(spark, counts):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k long, n long")
    got = sorted(tuple(r) for r in L.enumerate_counts(df, "k", "n", "seq", chunk=10_000).collect())
    want = sorted((i, j) for i, c in enumerate(counts) for j in range(1, c + 1))
    assert got == want


def test_latest_for_frequent_breaks_ties_by_smaller_key(spark):
    t = lambda h: dt.datetime(2022, 1, 1, h, tzinfo=UTC)
    rows = [(1, 10, t(5), "a"), (1, 11, t(5), "b"), (1, 9, t(4), "c"), (1, 8, None, "d"), (2, 20, None, "e"), (2, 21, None, "f"), (None, 30, t(9), "g")]
    df = spark.createDataFrame(rows, "c long, id long, ts timestamp, p string")
    got = sorted(tuple(r) for r in L.latest_for_frequent(df, "c", "ts", "id", ["p"], 2).collect())
    assert got == [(1, 10, t(5).replace(tzinfo=None), "a"), (2, 20, None, "e")]


def test_retention_null_customer_counts_once_and_never_stays(spark):
    rows = [(1, 2021), (1, 2022), (2, 2021), (None, 2021), (None, 2022), (3, 2022)]
    df = spark.createDataFrame(rows, "c long, y int")
    got = L.retention(df, "c", F.col("y") == 2021, F.col("y") == 2022, 4).first().retention_rate
    assert got == decimal.Decimal("33.3333")


def test_export_line_checks(spark):
    # Made-up export lines covering each rejection reason and the accepted forms.
    lines = [
        (1, "f", " 123 ", " 77 ", "2022-12-01 10:00:00", "p", "n", "USD", "10.5", "website"),
        (2, "f", "124", "", "2022-12-01T10:00:00Z", "p", "n", "USD", "", "website"),
        (3, "f", "125-X", "1", "2022-12-01 10:00:00", "p", "n", "USD", "1", "website"),
        (4, "f", "0", "1", "2022-12-01 10:00:00", "p", "n", "USD", "1", "website"),
        (5, "f", "126", "a1", "2022-12-01 10:00:00", "p", "n", "USD", "1", "website"),
        (6, "f", "127", None, "01/12/2022", "p", "n", "USD", "1", "website"),
        (7, "f", "128", None, "2022-02-30 10:00:00", "p", "n", "USD", "1", "website"),
        (8, "f", "129", None, "2022-12-01 24:00:00", "p", "n", "USD", "1", "website"),
        (9, "f", "130", None, "2022-12-01 10:00:00", "p", "n", "USD", "1,234.00", "website"),
        (10, "f", "131", None, "2022-12-01 10:00:00", "p", "n", "USD", "-5.00", "website"),
        (11, "f", "132", None, "2022-12-01 10:00:00", "p", "n", "USD", "n/a", "website"),
        (12, "f", None, None, None, None, None, None, None, None),
        (13, "f", "99999999999999999999", None, "2022-12-01 10:00:00", "p", "n", "USD", "1", "website"),
        (14, "f", "133", None, "2022-12-01 10:00:00\n", "p", "n", "USD", "1.234", "website"),
    ]
    from storelens.sources import schema as S

    df = spark.createDataFrame(lines, S.EXPORT_LINES)
    got = {r.line_no: r for r in V.check_export_lines(df).collect()}
    reasons = {k: r.reason for k, r in got.items()}
    assert reasons == {
        1: None, 2: None, 3: "bad_id", 4: "bad_id", 5: "bad_customer_id", 6: "bad_purchase_ts",
        7: "bad_purchase_ts", 8: "bad_purchase_ts", 9: "bad_usd_price", 10: "bad_usd_price",
        11: "bad_usd_price", 12: "bad_id", 13: "bad_id", 14: "bad_purchase_ts",
    }
    assert (got[1].id, got[1].customer_id, got[1].usd_price) == (123, 77, decimal.Decimal("10.50"))
    assert got[1].purchase_ts == dt.datetime(2022, 12, 1, 10, 0)
    assert (got[2].customer_id, got[2].usd_price) == (None, None)
