"""Buying over time, changes in revenue, restated months and name corrections."""

import datetime as dt
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from storelens.operators import bitmaps, lifecycle, spelling
from storelens.operators.shifts import level_runs
from storelens.plans import acquisition, buyers, changes, mart, products
from storelens.sources import schema as S
from tests.conftest import data_root, duck_over
from tests.helpers import duck_columns, spark_rows

CASES = {
    "order_sequence": (buyers.order_sequence, buyers.ORDER_SEQUENCE_SQL),
    "rolling_active_buyers": (buyers.rolling_active_buyers, buyers.ROLLING_ACTIVE_BUYERS_SQL),
    "repurchase_curve": (buyers.repurchase_curve, buyers.REPURCHASE_CURVE_SQL),
    "common_purchase_paths": (buyers.common_purchase_paths, buyers.COMMON_PURCHASE_PATHS_SQL),
    "loyalty_effect": (acquisition.loyalty_effect, acquisition.LOYALTY_EFFECT_SQL),
    "revenue_change_drivers": (changes.revenue_change_drivers, changes.REVENUE_CHANGE_DRIVERS_SQL),
    "restated_months": (mart.restated_months, mart.RESTATED_MONTHS_SQL),
    "fulfilment_as_reported": (mart.fulfilment_as_reported, mart.FULFILMENT_AS_REPORTED_SQL),
}
REPORTS = [*[report for report, _ in CASES.values()], changes.region_sales_shifts, products.product_name_corrections]


def at(day: int, month: int = 1, hour: int = 0) -> dt.datetime:
    return dt.datetime(2022, month, day, hour, tzinfo=dt.timezone.utc)


def write_store(spark, folder, orders=(), accounts=(), geo=(), status=(), events=()) -> str:
    tables = {**S.STORE_TABLES, "status_updates": S.STATUS_UPDATES}
    for rows, (table, schema) in zip((orders, accounts, geo, status, events), tables.items()):
        spark.createDataFrame(list(rows), schema).write.parquet(os.path.join(str(folder), f"{table}.parquet"))
    return str(folder)


def order(id, customer, ts, product="p", name=None, price=1):
    from decimal import Decimal

    return (id, customer, ts, product, name, "USD", Decimal(price), "website")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    report, sql = CASES[name]
    con, found = duck_over(path), report(spark, path)
    assert found.columns == duck_columns(con, sql)
    # Products and shares of many factors may differ in the last digits.
    rows = lambda all_rows: sorted(([tuple(v) if isinstance(v, list) else v for v in r] for r in all_rows), key=lambda r: repr([v for v in r if not isinstance(v, float)]))
    got, want = rows(found.collect()), rows(con.execute(sql).fetchall())
    assert len(got) == len(want) > 0
    for one, other in zip(got, want):
        assert len(one) == len(other)
        for a, b in zip(one, other):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            elif isinstance(b, dt.datetime):
                assert a.timestamp() == b.timestamp()
            else:
                assert a == b


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, report):
    assert report(spark, write_store(spark, tmp_path)).collect() == []


def test_hot_customer_is_numbered_in_many_tasks(spark):
    draw = random.Random(3)
    rows = [(None if i % 50 == 0 else 1 if i % 3 else draw.randrange(40), None if i % 7 == 0 else draw.randrange(300), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "who long, at long, id long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = lifecycle.number_events(df, "who", [F.col("at").asc_nulls_first(), F.col("id").asc()], "n")
        assert got.columns == ["who", "at", "id", "n"]
        found = {r.id: r.n for r in got.collect()}
        parts = df.repartitionByRange("who", "at", "id").where("who = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    first = lambda row: (row[1] is not None, row[1] or 0, row[2])
    expected = {}
    for who in {r[0] for r in rows}:
        for n, row in enumerate(sorted((r for r in rows if r[0] == who), key=first), 1):
            expected[row[2]] = n
    assert found == expected and parts > 3


def test_stored_bitmaps_answer_any_span(spark):
    draw = random.Random(5)
    seen = [(draw.choice([1, 2, 40_000, 7_000_001, 2**62, -3, draw.randrange(10**6)]), dt.date(2022, 1, 1) + dt.timedelta(draw.choice([0, 1, 2, 9, 30]))) for _ in range(60)]
    stored = bitmaps.daily_bitmaps(spark.createDataFrame([*seen, (None, dt.date(2023, 1, 1)), (5, None)], "who long, on date"), "who", "on")
    got = {r.day: (r.a, r.b) for r in bitmaps.distinct_over_days(stored, {"a": 3, "b": 11}).collect()}
    first, last = min(d for _, d in seen), max(d for _, d in seen)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    assert got == {d: tuple(len({w for w, on in seen if 0 <= (d - on).days < n}) for n in (3, 11)) for d in days}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3, 4])
def test_similar_texts_equal_all_pairs(spark, edits):
    draw = random.Random(edits)
    texts = {"", "a", "é", "‑‑"} | {"".join(draw.choices("abé", k=draw.randrange(12))) for _ in range(40)}
    for text in list(texts)[:25]:
        changed = list(text + "bcdefgh")
        for _ in range(3):
            changed[draw.randrange(len(changed))] = draw.choice(["", "x", "yz"])
        texts |= {text + "bcdefgh", "".join(changed)}
    got = {tuple(r) for r in spelling.similar_texts(spark.createDataFrame([(t,) for t in [*texts, None]], "t string"), "t", edits).collect()}
    assert got == {(a, b, distance(a, b)) for a, b in itertools.permutations(texts, 2) if distance(a, b) <= edits}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_corrections_equal_all_pairs(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    names = duck_over(path).execute("SELECT product_name, count(DISTINCT id) FROM shop_orders WHERE product_name IS NOT NULL GROUP BY 1").fetchall()
    plain = lambda name: "".join(c.lower() if "A" <= c <= "Z" else c for c in name.strip(" "))
    expected = set()
    for name, orders in names:
        near = [(-n, other, distance(plain(name), plain(other))) for other, n in names]
        _, best, edits = min(x for x in near if x[2] <= 3)
        expected.add((name, orders, best, edits))
    got = products.product_name_corrections(spark, path)
    assert {tuple(r) for r in got.collect()} == expected and any(n != b for n, _, b, _ in expected)


def test_repurchase_curve_by_hand(spark, tmp_path):
    # Customers 1 and 2 return after 2 and 5 days; 3 bought 4 days before the last purchase and is waiting.
    orders = [(1, at(1)), (1, at(3)), (2, at(1)), (2, at(6)), (3, at(2)), (4, at(6))]
    accounts = [(c, None, None, None, 1, None) for c in (1, 2, 3)]
    path = write_store(spark, tmp_path, [order(i, c, ts) for i, (c, ts) in enumerate(orders)] + [order(0, 1, at(1))], accounts)
    got = {(r.loyalty_program, r.days): tuple(r)[2:] for r in buyers.repurchase_curve(spark, path).collect()}
    assert got == {(1, 2): (3, 1, pytest.approx(1 / 3)), (1, 5): (1, 1, 1.0)}


def test_common_paths_equal_brute_force(spark, tmp_path):
    draw = random.Random(9)
    bought = [(i, draw.randrange(12), at(1 + draw.randrange(6)), draw.choice("abcd")) for i in range(70)]
    path = write_store(spark, tmp_path, [order(i, c, ts, p) for i, c, ts, p in bought] + [order(500 + i, 99, at(1 + i % 28), "ab"[i % 2]) for i in range(200)])
    every = bought + [(500 + i, 99, at(1 + i % 28), "ab"[i % 2]) for i in range(200)]
    followers = {}
    for who in {c for _, c, _, _ in every}:
        own = sorted({(ts, p) for _, c, ts, p in every if c == who})
        for n in (2, 3):
            for steps in itertools.combinations(own, n):
                if all(a[0] < b[0] for a, b in zip(steps, steps[1:])):
                    followers.setdefault(tuple(p for _, p in steps), set()).add(who)
    total = len({c for _, c, _, _ in every})
    expected = {p: len(w) for p, w in followers.items() if len(w) * 100 >= 30 * total}
    assert {tuple(r.path): r.customers for r in buyers.common_purchase_paths(spark, path, 30).collect()} == expected and len(expected) > 5


def squares(run) -> float:
    return sum((x - sum(run) / len(run)) ** 2 for x in run)


@pytest.mark.parametrize("seed", range(6))
def test_level_runs_are_the_cheapest_cut(seed):
    draw = random.Random(seed)
    series = [draw.randrange(100) + (400 if i > 5 else 0) * (seed % 2) for i in range(11)]
    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / 20

    def cost(cuts) -> float:
        ends = [0, *cuts, len(series)]
        return sum(squares(series[a:b]) for a, b in zip(ends, ends[1:])) + 3 * math.log(len(series)) * noise * len(cuts)

    best = min((cost(cuts), cuts) for k in range(len(series)) for cuts in itertools.combinations(range(1, len(series)), k))
    found = level_runs(series)
    assert cost([start for start, _, _ in found[1:]]) == pytest.approx(best[0])
    assert sum(n for _, n, _ in found) == len(series)


def test_level_runs_of_flat_and_stepped_series():
    assert level_runs([7] * 30) == [(0, 30, 7)] and level_runs([]) == [] and level_runs([3]) == [(0, 1, 3)]
    assert [(start, n) for start, n, _ in level_runs([10, 11] * 10 + [50, 51] * 10)] == [(0, 20), (20, 20)]


def test_region_shift_is_found(spark, tmp_path):
    orders = [order(i, 1 + i % 2, dt.datetime(2020 + m // 12, m % 12 + 1, 5, tzinfo=dt.timezone.utc), price=(90 if m > 11 and i % 2 else 10) + m % 2) for m in range(24) for i in (2 * m, 2 * m + 1)]
    accounts = [(1, None, None, "DE", None, None), (2, None, None, "US", None, None)]
    path = write_store(spark, tmp_path, orders + [order(99, 7, dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc), price=5)], accounts, [("DE", "EMEA"), ("US", "NA")])
    got = {(r.region, r.start_month): (r.months, r.mean_sales, r.change) for r in changes.region_sales_shifts(spark, path).collect()}
    assert got[("NA", dt.date(2020, 1, 1))] == (12, 10.5, None) and got[("NA", dt.date(2021, 1, 1))] == (12, 90.5, 80.0)
    assert got[("EMEA", dt.date(2020, 1, 1))] == (24, 10.5, None) and sum(n for (region, _), (n, _, _) in got.items() if region is None) == 24


def test_parts_of_each_subset_add_up_to_the_total_change(spark, sf0001):
    rows = changes.revenue_change_drivers(spark, sf0001).groupBy("dimensions").agg(F.sum("change").alias("change"), F.sum("share_of_change").alias("share")).collect()
    total = next(r.change for r in rows if r.dimensions == "")
    assert len(rows) == 32 and all(r.change == pytest.approx(total) and r.share == pytest.approx(1) for r in rows)


def test_milestones_as_known_on_a_date(spark):
    status = [(1, None, at(2), None, None), (2, None, None, None, None)]
    events = [(10, 1, "shipped", at(3), at(5), None), (11, 1, "shipped", at(4), at(9), None), (12, 2, "refunded", at(6), at(7), None)]
    history = mart.milestone_history(spark.createDataFrame(status, S.ORDER_STATUS), spark.createDataFrame(events, S.STATUS_UPDATES))
    asked = [(1, at(1)), (1, at(5)), (1, at(5, hour=1)), (1, at(9)), (1, at(20)), (2, at(7)), (2, at(8)), (3, at(8)), (None, at(8)), (1, None)]
    got = mart.with_known_milestones(spark.createDataFrame(asked, "id long, day timestamp"), history, "id", F.col("day"))
    shipped = [at(2), at(2), at(3), at(3), at(4), None, None, None, None, None]
    refunded = [None] * 6 + [at(6), None, None, None]
    expected = [(*a, s, None, r) for a, s, r in zip(asked, shipped, refunded)]
    assert spark_rows(got) == spark_rows(spark.createDataFrame(expected, got.schema))
