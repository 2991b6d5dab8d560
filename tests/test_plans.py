"""Physical plan properties that matter at scale, read from explain output."""

import contextlib
import io
import re

import pytest

from storelens.plans import acquisition, checks, customers, fulfilment, products, refunds, sales

EVERY_REPORT = [
    sales.purchase_date_range, sales.aov_usd_2019, sales.aov_by_year, sales.macbook_quarterly_trend,
    sales.top_regions_macbook_sales, sales.q1_aov_by_region, sales.region_customer_order_counts,
    sales.top_channels_by_platform, sales.monthly_growth, sales.approx_region_customer_order_counts,
    sales.approx_monthly_active_buyers, products.product_names, products.top_product_by_region,
    products.top_brand_apac, products.product_mix, fulfilment.slowest_shipments, fulfilment.delivery_days_by_region,
    fulfilment.delivery_days_by_country, fulfilment.fulfilment_summary_by_month,
    fulfilment.approx_delivery_days_quantiles, refunds.refund_rate_by_brand, refunds.refund_sequence_2020,
    refunds.most_refunds_2020, refunds.refund_rate_by_region_brand, acquisition.loyalty_performance,
    customers.top_customers_by_platform, customers.top_apple_customer_products, customers.top_customers_by_region,
    customers.first_to_fifth_purchase, customers.retention_2021_2022, customers.latest_order_frequent_customers,
    customers.customer_order_summary, customers.cohort_retention_by_month, checks.dataset_checks,
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("report", EVERY_REPORT, ids=lambda f: f.__name__)
def test_no_python_evaluation_and_no_cartesian_product(spark, sf0001, report):
    text = plan(report(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_year_filter_reaches_the_scan_as_a_range(spark, sf0001):
    text = plan(sales.aov_usd_2019(spark, sf0001))
    assert "GreaterThanOrEqual(purchase_ts" in text and "LessThan(purchase_ts" in text
    assert "EqualTo(currency,USD)" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(sales.purchase_date_range(spark, sf0001))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "product_name" not in schema_line and "customer_id" not in schema_line


@pytest.mark.parametrize("report", [customers.top_customers_by_platform, products.top_product_by_region, customers.first_to_fifth_purchase, customers.top_customers_by_region])
def test_per_group_top_n_is_limited_before_the_shuffle(spark, sf0001, report):
    text = plan(report(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_order_needs_no_window(spark, sf0001):
    text = plan(customers.latest_order_frequent_customers(spark, sf0001))
    assert "Window" not in text


@pytest.mark.parametrize("report", [sales.monthly_growth, sales.yearly_growth])
def test_growth_reads_the_orders_once(spark, sf0001, report):
    text = plan(report(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "Join" not in text


def test_region_counts_need_no_expand(spark, sf0001):
    text = plan(sales.region_customer_order_counts(spark, sf0001))
    assert "Expand" not in text


def test_product_mix_reads_the_orders_once(spark, sf0001):
    text = plan(products.product_mix(spark, sf0001))
    assert "Subquery:" not in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
