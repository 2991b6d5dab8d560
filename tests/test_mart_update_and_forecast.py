"""The order mart kept up to date, and the sales forecast."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators.monthly import held_months, read_months, write_months
from storelens.plans import changes, mart
from storelens.sources import schema as S
from tests.conftest import data_root, duck_over
from tests.helpers import assert_same, spark_rows


def at(month: int, day: int = 1, year: int = 2022) -> dt.datetime:
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def write_tables(spark, folder, **tables) -> str:
    schemas = {**S.STORE_TABLES, "status_updates": S.STATUS_UPDATES, "order_landing": S.EXPORT_LINES}
    for table, schema in schemas.items():
        spark.createDataFrame(tables.get(table, []), schema).write.mode("overwrite").parquet(os.path.join(str(folder), f"{table}.parquet"))
    return str(folder)


def order(id, ts, customer=None, price="1.00"):
    return (id, customer, ts, "p", "Phone", "USD", Decimal(price), "website")


def line(number, id, ts, price="1.00", customer=None):
    """An export line made up for the test."""
    fields = {"line_no": number, "source_file": "f", "id": id, "customer_id": customer, "purchase_ts": ts, "product_id": "p", "product_name": "Phone", "currency": "USD", "usd_price": price, "purchase_platform": "website"}
    return tuple(fields[c] for c in S.EXPORT_LINES.names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updated_mart_matches_sql(spark, folder, scratch_dir):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    for _ in range(2):  # the second time there is nothing to change
        assert_same(mart.update_order_mart(spark, path, scratch_dir), duck_over(path), mart.UPDATED_ORDER_MART_SQL)
        assert held_months(spark, os.path.join(scratch_dir, "order_mart"))[0] == 1


def test_only_changed_months_are_written(spark, tmp_path):
    store = {
        "shop_orders": [order(1, at(1)), order(2, at(2)), order(2, at(2)), order(3, at(3)), order(4, None)],
        "accounts": [(7, "email", "mobile", "US", 1, None)],
        "geo_lookup": [("US", "NA")],
        "order_status": [(1, None, at(1, 5), None, None), (9, None, at(5, 2), None, None)],
    }
    source, out = write_tables(spark, tmp_path / "in", **store), str(tmp_path / "out")
    before = spark_rows(mart.build_order_mart(spark, source, out))
    assert len(before) == 4 and spark_rows(mart.update_order_mart(spark, source, out)) == before
    assert held_months(spark, f"{out}/order_mart") == (0, {m and m.date(): 0 for m in (at(1), at(2), at(3), None)})

    lines = [line(1, "1", "2022-04-01 00:00:00"), line(2, "9", "2022-05-01 00:00:00", "5", "7"), line(3, "x", "2022-02-01 00:00:00")]
    events = [(1, 3, "refunded", at(3, 9), at(3, 9), None), (2, 77, "shipped", at(3), at(3), None), (3, 9, "delivered", at(5, 4), at(5, 4), None)]
    write_tables(spark, source, **store, order_landing=lines, status_updates=events)
    spark.range(5).write.parquet(f"{out}/order_mart/rows/run=1/purchase_month=2022-02-01")  # left by a run that was stopped
    got = {r.id: r for r in mart.update_order_mart(spark, source, out).collect()}
    assert sorted(got) == [1, 2, 3, 4, 9]
    assert (got[1].purchase_month, got[1].ship_ts is None, got[2].copies, got[3].refund_ts is None) == (at(4).date(), False, 2, False)
    new = got[9]
    assert (new.copies, new.region, new.marketing_channel, new.ship_ts is None, new.delivery_ts is None) == (1, "NA", "email", False, False)
    # January lost its only order; February and the orders without a month were not touched.
    assert held_months(spark, f"{out}/order_mart") == (1, {at(2).date(): 0, None: 0, at(3).date(): 1, at(4).date(): 1, at(5).date(): 1})
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(3, "f", "bad_id")]


def test_emptied_monthly_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, at(1).date()), (2, None)], "id int, month date")
    path = str(tmp_path / "table")
    write_months(rows, path, "month")
    write_months(rows.limit(0), path, "month", {None})
    assert [r.id for r in read_months(spark, path, rows.schema, "month").collect()] == [1]
    write_months(rows.limit(0), path, "month")
    assert held_months(spark, path) == (2, {}) and read_months(spark, path, rows.schema, "month").count() == 0


@pytest.mark.parametrize("folder, cutoff", [("sf0.1", dt.date(2022, 10, 1)), ("sf0.01", dt.date(2022, 10, 1)), ("sf0.1", dt.date(2022, 7, 1))])
def test_forecast_beats_last_years_month(spark, folder, cutoff):
    path = os.path.join(data_root(), folder)
    forecast = {(r.region, r.month): r.forecast for r in changes.sales_forecast(spark, path, cutoff).collect()}
    sales = {(r.region, r.month): float(r.sales) for r in changes.monthly_region_sales(spark, path).collect()}
    regions = {region for region, month in sales if month < cutoff}
    months = [dt.date(cutoff.year, cutoff.month + i, 1) for i in range(3)]
    assert forecast.keys() == {(r, m) for r in regions for m in months} and min(forecast.values()) >= 0
    error = lambda guess: sum(abs(sales.get((r, m), 0) - guess(r, m)) for r, m in forecast)
    assert error(lambda r, m: forecast[r, m]) <= error(lambda r, m: sales.get((r, m.replace(year=m.year - 1)), 0))


def test_forecast_reads_only_the_past(spark, tmp_path):
    orders = [order(i, at(1 + i % 9, 2), 7, "90.00") for i in range(9)] + [order(20, at(10), 8, "500.00")]
    source = write_tables(spark, tmp_path, shop_orders=orders, accounts=[(7, None, None, "US", 1, None), (8, None, None, "DE", 1, None)], geo_lookup=[("US", "NA"), ("DE", "EMEA")])
    got = changes.sales_forecast(spark, source).orderBy("month").collect()
    assert [(r.region, r.month.month, r.forecast) for r in got] == [("NA", 10, 90.0), ("NA", 11, 90.0), ("NA", 12, 90.0)]
    assert changes.sales_forecast(spark, source, dt.date(2020, 1, 1)).count() == 0


def test_forecast_follows_season_and_growth(spark, tmp_path):
    # Sales doubled within a year, and November sells three times as much as other months.
    rows = [order(0, at(m, 2, y), 7, str(100 * (y - 2020) * (3 if m == 11 else 1))) for y in (2021, 2022) for m in range(1, 13)]
    source = write_tables(spark, tmp_path, shop_orders=rows, accounts=[(7, None, None, "US", 1, None)], geo_lookup=[("US", "NA")])
    got = changes.sales_forecast(spark, source).orderBy("month").select(F.round("forecast", 6)).collect()
    assert [r[0] for r in got] == [200.0, 600.0, 200.0]
