"""Approximate reports against exact counts: within their error bounds, exact when small."""

import os

import pytest
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.operators import approx as A
from storelens.plans import fulfilment, sales
from storelens.sources.store import load_store
from tests.conftest import data_root


def folders():
    root = data_root()
    return [os.path.join(root, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]


def within(estimate, exact, bound):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= bound * exact


@pytest.mark.parametrize("folder", folders())
def test_region_counts_within_five_percent(spark, folder):
    approx = {r.region: r for r in sales.approx_region_customer_order_counts(spark, folder).collect()}
    exact = {r.region: r for r in sales.region_customer_order_counts(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert within(approx[k].customer_count, e.customer_count, 0.05)
        assert within(approx[k].orders_count, e.orders_count, 0.05)


@pytest.mark.parametrize("folder", folders())
def test_monthly_buyers_within_three_percent(spark, folder):
    o = load_store(spark, folder).orders.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
    month = D.period_start(D.utc_date("purchase_ts"), "month").alias("month")
    exact = {r.month: r.n for r in o.groupBy(month).agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.month: r.active_buyers for r in sales.approx_monthly_active_buyers(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(within(approx[m], exact[m], 0.03) for m in exact)


def test_small_groups_are_exact(spark):
    rows = [("small", i % 97) for i in range(5000)] + [("big", i) for i in range(20000)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.n for r in A.approx_distinct(df, ["g"], {"n": "v"}).collect()}
    assert got["small"] == 97 and got[None] == 2
    assert abs(got["big"] - 20000) <= 0.05 * 20000


@pytest.mark.parametrize("folder", folders())
def test_delivery_quantiles_are_group_values_within_rank_error(spark, folder):
    from storelens.operators import enrich as E

    store = load_store(spark, folder)
    j = E.with_status(store.orders.select("id", "purchase_ts", "purchase_platform"), store, ["delivery_ts"])
    days = j.select("purchase_platform", D.days_between("purchase_ts", "delivery_ts").alias("d")).where(F.col("d").isNotNull())
    values = {}
    for r in days.collect():
        values.setdefault(r.purchase_platform, []).append(r.d)
    got = {r.purchase_platform: r for r in fulfilment.approx_delivery_days_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for k, vals in values.items():
        n = len(vals)
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            assert v in vals
            assert sum(x <= v for x in vals) / n >= q - 0.01
            assert sum(x < v for x in vals) / n <= q + 0.01
