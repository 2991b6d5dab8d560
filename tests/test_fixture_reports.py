"""Reports on the hand-checkable fixture, against values worked out by hand."""

import datetime as dt

import pytest

from storelens.plans import acquisition, customers, fulfilment, refunds, sales
from tests.fixture_tables import write_fixture


@pytest.fixture(scope="module")
def fx(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


D = dt.date


def test_purchase_date_range_excludes_exactly_50(spark, fx):
    assert rows(sales.purchase_date_range(spark, fx)) == [(D(2022, 3, 31), D(2022, 3, 31))]


def test_aov_by_year_rounds_half_up_and_keeps_all_null_group(spark, fx):
    assert rows(sales.aov_by_year(spark, fx)) == sorted([(2020, None), (2021, 691.67), (2022, 500.0)], key=repr)


def test_q1_aov_merges_missing_region_into_na(spark, fx):
    assert rows(sales.q1_aov_by_region(spark, fx)) == [("APAC", 49.99), ("NA", 807.14)]


def test_region_counts_skip_orphan_customers(spark, fx):
    got = rows(sales.region_customer_order_counts(spark, fx))
    assert got == sorted([("APAC", 1, 2), ("NA", 2, 6), (None, 2, 3)], key=repr)


def test_days_to_ship_eur_keeps_negative_days(spark, fx):
    assert rows(fulfilment.avg_days_to_ship_eur(spark, fx)) == [(0.5,)]


def test_delivery_by_region_uses_status_purchase_date(spark, fx):
    got = rows(fulfilment.delivery_days_by_region(spark, fx))
    assert got == sorted([("APAC", 8.0), ("NA", 4.0), (None, 6.0)], key=repr)


def test_delivery_by_platform_uses_order_purchase_date(spark, fx):
    got = rows(fulfilment.delivery_days_by_platform(spark, fx))
    assert got == [("mobile app", 6.3333), ("website", 6.5)]


def test_delivery_by_country_keeps_orders_without_status(spark, fx):
    got = rows(fulfilment.delivery_days_by_country(spark, fx))
    assert got == sorted([("AQ", None), ("CA", 5.0), ("JP", 5.0), (None, 7.0), ("US", 7.0)], key=repr)


def test_refund_rate_by_brand_folds_case(spark, fx):
    got = rows(refunds.refund_rate_by_brand(spark, fx))
    assert got == [("Apple", 0.6), ("Bose", 0.0), ("Samsung", 1.0), ("ThinkPad", 0.0), ("unknown", 0.0)]


def test_second_refund_counts_three_refunds_once(spark, fx):
    assert rows(refunds.second_refund_2021(spark, fx)) == [(1, 2)]


def test_loyalty_members_precedence_as_written(spark, fx):
    assert rows(acquisition.loyalty_members(spark, fx)) == [(2,)]
    assert rows(acquisition.loyalty_members_2022(spark, fx)) == [(1,)]


def test_top_customers_by_region_keeps_ties(spark, fx):
    got = rows(customers.top_customers_by_region(spark, fx))
    assert got == [("NA", 1, 1850.0, 1), ("NA", 2, 1850.0, 1)]


def test_first_to_fifth_counts_month_boundaries(spark, fx):
    assert rows(customers.first_to_fifth_purchase(spark, fx)) == [(1, D(2021, 1, 31), D(2022, 1, 1), 12)]


def test_retention(spark, fx):
    assert rows(customers.retention_2021_2022(spark, fx)) == [(66.6667,)]
    assert rows(customers.retention_formatted(spark, fx)) == [("66.6667%",)]


def test_latest_order_of_frequent_customer(spark, fx):
    got = customers.latest_order_frequent_customers(spark, fx).collect()
    assert [(r.customer_id, r.id, r.product_name, r.purchase_ts.date(), r.order_ranking) for r in got] == [
        (1, 105, "27in 4K gaming monitor", D(2022, 1, 1), 1)
    ]
    assert customers.latest_order_over_four(spark, fx).count() == 1


def test_refunds_by_week_start_on_sunday(spark, fx):
    assert rows(refunds.refunds_by_week(spark, fx)) == [(D(2021, 2, 14), 2), (D(2021, 2, 28), 1)]


def test_refund_totals_agree_across_grains(spark, fx):
    total = lambda df: sum(r.refunds for r in df.collect())
    m = total(refunds.refunds_by_month(spark, fx))
    assert m == total(refunds.refunds_by_quarter(spark, fx)) == total(refunds.refunds_by_week(spark, fx)) == 3


def test_refund_sequence_numbers_each_refund(spark, fx):
    assert rows(refunds.refund_sequence_2020(spark, fx)) == []
    assert sorted(r.refund_count for r in refunds.refund_sequence_2020(spark, fx, year=2021).collect()) == [1, 2, 3]


def test_product_mix_shares_add_up(spark, fx):
    got = {r.product_clean: r for r in __import__("storelens.plans.products", fromlist=["x"]).product_mix(spark, fx).collect()}
    assert got["27in 4K gaming monitor"].order_count == 2
    assert got["27in 4K gaming monitor"].total_sales == 800.0
    assert got["Bose Speaker"].total_sales is None and got["Bose Speaker"].sales_share is None


def test_monthly_growth_compares_calendar_months(spark, fx):
    g = {r.period: r for r in sales.monthly_growth(spark, fx).collect()}
    # 2021-02 follows 2021-01: orders 2 vs 1 -> +100%; 2021-03 follows 2021-02: 1 vs 2 -> -50%.
    assert g[D(2021, 2, 1)].order_growth == 100.0
    assert g[D(2021, 3, 1)].order_growth == -50.0
    # 2021-05 has no order in 2021-04, so no growth even though a row precedes it.
    assert g[D(2021, 5, 1)].order_growth is None


def test_dataset_checks_count_null_keys_and_orphans(spark, tmp_path):
    import os

    from storelens.plans import checks
    from storelens.sources import schema as S
    from tests.fixture_tables import ACCOUNTS, GEO, ORDERS, STATUS, ts

    folder = str(tmp_path)
    write_fixture(spark, folder)
    # Made-up dirty rows: a repeated order, a status row without an order id, a repeated account.
    spark.createDataFrame(ORDERS + [ORDERS[0]], S.ORDERS).write.mode("overwrite").parquet(os.path.join(folder, "shop_orders.parquet"))
    spark.createDataFrame(STATUS + [(None, ts("2022-01-01"), None, None, None)], S.ORDER_STATUS).write.mode("overwrite").parquet(os.path.join(folder, "order_status.parquet"))
    spark.createDataFrame(ACCOUNTS + [ACCOUNTS[1]], S.ACCOUNTS).write.mode("overwrite").parquet(os.path.join(folder, "accounts.parquet"))
    got = {(r.table_name, r.check_name): r.value for r in checks.dataset_checks(spark, folder).collect()}
    assert got == {
        ("shop_orders", "rows"): 12, ("shop_orders", "null_keys"): 0, ("shop_orders", "repeated_key_rows"): 2,
        ("shop_orders", "orphan_customer"): 1, ("shop_orders", "missing_status"): 1,
        ("accounts", "rows"): 7, ("accounts", "null_keys"): 0, ("accounts", "repeated_key_rows"): 2,
        ("accounts", "orphan_country"): 1,
        ("geo_lookup", "rows"): len(GEO), ("geo_lookup", "null_keys"): 0, ("geo_lookup", "repeated_key_rows"): 0,
        ("order_status", "rows"): 11, ("order_status", "null_keys"): 1, ("order_status", "repeated_key_rows"): 0,
        ("order_status", "orphan_order"): 1,
    }
