"""Every report runs on empty tables; global figures give one row of nulls or zeros."""

import os

import pytest

from storelens.plans import acquisition, checks, customers, fulfilment, products, refunds, sales
from storelens.sources import schema as S

REPORTS = [
    getattr(m, name)
    for m in (sales, products, fulfilment, refunds, acquisition, customers, checks)
    for name in dir(m)
    if not name.startswith("_") and callable(getattr(m, name)) and getattr(getattr(m, name), "__module__", "") == m.__name__
    and name not in {"refund_rows_per_account", "apple_leaderboard"}
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t, schema in list(S.STORE_TABLES.items()) + [("status_updates", S.STATUS_UPDATES), ("order_landing", S.EXPORT_LINES)]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_report_runs_on_empty_tables(spark, empty, report):
    report(spark, empty).collect()


def test_global_figures_on_empty_tables(spark, empty):
    assert [tuple(r) for r in sales.aov_usd_2019(spark, empty).collect()] == [(None,)]
    assert [tuple(r) for r in sales.purchase_date_range(spark, empty).collect()] == [(None, None)]
    assert [tuple(r) for r in acquisition.channel_method_customers(spark, empty).collect()] == [(0,)]
    assert [tuple(r) for r in customers.retention_2021_2022(spark, empty).collect()] == [(None,)]
    assert [tuple(r) for r in customers.retention_formatted(spark, empty).collect()] == [(None,)]
    assert refunds.most_refunds_2020(spark, empty).count() == 0
    assert {r.value for r in checks.dataset_checks(spark, empty).collect()} == {0}
