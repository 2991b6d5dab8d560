"""Every report that can be stated in SQL equals its DuckDB statement over the same tables."""

import pytest

from storelens.plans import acquisition, checks, customers, fulfilment, ingest, products, refunds, sales
from tests.helpers import assert_same

CASES = {
    "dataset_checks": (checks.dataset_checks, checks.DATASET_CHECKS_SQL),
    "conflicting_order_repeats": (checks.conflicting_order_repeats, checks.CONFLICTING_ORDER_REPEATS_SQL),
    "growth_by_region": (sales.growth_by_region, sales.GROWTH_BY_REGION_SQL),
    "product_mix_by_region": (products.product_mix_by_region, products.PRODUCT_MIX_BY_REGION_SQL),
    "order_export_rejects": (ingest.order_export_rejects, ingest.ORDER_EXPORT_REJECTS_SQL),
    "purchase_date_range": (sales.purchase_date_range, sales.PURCHASE_DATE_RANGE_SQL),
    "purchase_date_range_under_50": (sales.purchase_date_range_under_50, sales.PURCHASE_DATE_RANGE_UNDER_50_SQL),
    "aov_usd_2019": (sales.aov_usd_2019, sales.AOV_USD_2019_SQL),
    "aov_usd_all_time": (sales.aov_usd_all_time, sales.AOV_USD_ALL_TIME_SQL),
    "aov_by_year": (sales.aov_by_year, sales.AOV_BY_YEAR_SQL),
    "apple_aov_like": (sales.apple_aov_like, sales.APPLE_AOV_LIKE_SQL),
    "apple_aov_in": (sales.apple_aov_in, sales.APPLE_AOV_IN_SQL),
    "apple_aov_like_with_macbook": (sales.apple_aov_like_with_macbook, sales.APPLE_AOV_LIKE_WITH_MACBOOK_SQL),
    "macbook_quarterly_averages": (sales.macbook_quarterly_averages, sales.MACBOOK_QUARTERLY_AVERAGES_SQL),
    "macbook_quarterly_trend": (sales.macbook_quarterly_trend, sales.MACBOOK_QUARTERLY_TREND_SQL),
    "top_regions_macbook_sales": (sales.top_regions_macbook_sales, sales.TOP_REGIONS_MACBOOK_SALES_SQL),
    "q1_aov_by_region": (sales.q1_aov_by_region, sales.Q1_AOV_BY_REGION_SQL),
    "region_customer_order_counts": (sales.region_customer_order_counts, sales.REGION_CUSTOMER_ORDER_COUNTS_SQL),
    "top_channels_by_platform": (sales.top_channels_by_platform, sales.TOP_CHANNELS_BY_PLATFORM_SQL),
    "sales_trend": (sales.sales_trend, sales.SALES_TREND_SQL),
    "monthly_growth": (sales.monthly_growth, sales.MONTHLY_GROWTH_SQL),
    "yearly_growth": (sales.yearly_growth, sales.YEARLY_GROWTH_SQL),
    "product_names": (products.product_names, products.PRODUCT_NAMES_SQL),
    "products_aud_mobile": (products.products_aud_mobile, products.PRODUCTS_AUD_MOBILE_SQL),
    "apple_products": (products.apple_products, products.APPLE_PRODUCTS_SQL),
    "platform_popularity": (products.platform_popularity, products.PLATFORM_POPULARITY_SQL),
    "top_product_by_region": (products.top_product_by_region, products.TOP_PRODUCT_BY_REGION_SQL),
    "top_brand_apac": (products.top_brand_apac, products.TOP_BRAND_APAC_SQL),
    "top_product_na_not_samsung": (products.top_product_na_not_samsung, products.TOP_PRODUCT_NA_NOT_SAMSUNG_SQL),
    "product_mix": (products.product_mix, products.PRODUCT_MIX_SQL),
    "product_catalog": (products.product_catalog, products.PRODUCT_CATALOG_SQL),
    "products_bought_together": (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "orders_by_ship_month": (fulfilment.orders_by_ship_month, fulfilment.ORDERS_BY_SHIP_MONTH_SQL),
    "days_to_ship": (fulfilment.days_to_ship, fulfilment.DAYS_TO_SHIP_SQL),
    "slowest_shipments": (fulfilment.slowest_shipments, fulfilment.SLOWEST_SHIPMENTS_SQL),
    "avg_days_to_ship_eur": (fulfilment.avg_days_to_ship_eur, fulfilment.AVG_DAYS_TO_SHIP_EUR_SQL),
    "delivery_days_by_region": (fulfilment.delivery_days_by_region, fulfilment.DELIVERY_DAYS_BY_REGION_SQL),
    "delivery_days_by_platform": (fulfilment.delivery_days_by_platform, fulfilment.DELIVERY_DAYS_BY_PLATFORM_SQL),
    "delivery_days_by_country": (fulfilment.delivery_days_by_country, fulfilment.DELIVERY_DAYS_BY_COUNTRY_SQL),
    "fulfilment_summary_by_month": (fulfilment.fulfilment_summary_by_month, fulfilment.FULFILMENT_SUMMARY_BY_MONTH_SQL),
    "refund_flag": (refunds.refund_flag, refunds.REFUND_FLAG_SQL),
    "refund_date_range": (refunds.refund_date_range, refunds.REFUND_DATE_RANGE_SQL),
    "refund_rate_by_brand": (refunds.refund_rate_by_brand, refunds.REFUND_RATE_BY_BRAND_SQL),
    "refund_rate_by_product": (refunds.refund_rate_by_product, refunds.REFUND_RATE_BY_PRODUCT_SQL),
    "refund_rate_by_product_4k": (refunds.refund_rate_by_product_4k, refunds.REFUND_RATE_BY_PRODUCT_4K_SQL),
    "refunds_by_month": (refunds.refunds_by_month, refunds.REFUNDS_BY_MONTH_SQL),
    "refunds_by_quarter": (refunds.refunds_by_quarter, refunds.REFUNDS_BY_QUARTER_SQL),
    "refunds_by_week": (refunds.refunds_by_week, refunds.REFUNDS_BY_WEEK_SQL),
    "refund_sequence_2020": (refunds.refund_sequence_2020, refunds.REFUND_SEQUENCE_2020_SQL),
    "second_refund_2020": (refunds.second_refund_2020, refunds.SECOND_REFUND_2020_SQL),
    "second_refund_2021": (refunds.second_refund_2021, refunds.SECOND_REFUND_2021_SQL),
    "most_refunds_2020": (refunds.most_refunds_2020, refunds.MOST_REFUNDS_2020_SQL),
    "exactly_two_refunds_2020": (refunds.exactly_two_refunds_2020, refunds.EXACTLY_TWO_REFUNDS_2020_SQL),
    "refund_rate_by_region_brand": (refunds.refund_rate_by_region_brand, refunds.REFUND_RATE_BY_REGION_BRAND_SQL),
    "refund_lag_by_brand": (refunds.refund_lag_by_brand, refunds.REFUND_LAG_BY_BRAND_SQL),
    "channel_customer_value": (acquisition.channel_customer_value, acquisition.CHANNEL_CUSTOMER_VALUE_SQL),
    "desktop_mobile_customers": (acquisition.desktop_mobile_customers, acquisition.DESKTOP_MOBILE_CUSTOMERS_SQL),
    "na_countries": (acquisition.na_countries, acquisition.NA_COUNTRIES_SQL),
    "signups_by_method": (acquisition.signups_by_method, acquisition.SIGNUPS_BY_METHOD_SQL),
    "signups_by_region": (acquisition.signups_by_region, acquisition.SIGNUPS_BY_REGION_SQL),
    "channel_method_customers": (acquisition.channel_method_customers, acquisition.CHANNEL_METHOD_CUSTOMERS_SQL),
    "earliest_signup_by_channel": (acquisition.earliest_signup_by_channel, acquisition.EARLIEST_SIGNUP_BY_CHANNEL_SQL),
    "loyalty_members": (acquisition.loyalty_members, acquisition.LOYALTY_MEMBERS_SQL),
    "loyalty_members_2022": (acquisition.loyalty_members_2022, acquisition.LOYALTY_MEMBERS_2022_SQL),
    "loyalty_rate_tablet": (acquisition.loyalty_rate_tablet, acquisition.LOYALTY_RATE_TABLET_SQL),
    "loyalty_by_channel": (acquisition.loyalty_by_channel, acquisition.LOYALTY_BY_CHANNEL_SQL),
    "loyalty_performance": (acquisition.loyalty_performance, acquisition.LOYALTY_PERFORMANCE_SQL),
    "top_customers_by_platform": (customers.top_customers_by_platform, customers.TOP_CUSTOMERS_BY_PLATFORM_SQL),
    "top_apple_customers": (customers.top_apple_customers, customers.TOP_APPLE_CUSTOMERS_SQL),
    "top_apple_customer_products": (customers.top_apple_customer_products, customers.TOP_APPLE_CUSTOMER_PRODUCTS_SQL),
    "top_customers_by_region": (customers.top_customers_by_region, customers.TOP_CUSTOMERS_BY_REGION_SQL),
    "first_to_fifth_purchase": (customers.first_to_fifth_purchase, customers.FIRST_TO_FIFTH_PURCHASE_SQL),
    "retention_2021_2022": (customers.retention_2021_2022, customers.RETENTION_2021_2022_SQL),
    "retention_formatted": (customers.retention_formatted, customers.RETENTION_FORMATTED_SQL),
    "latest_order_frequent_customers": (customers.latest_order_frequent_customers, customers.LATEST_ORDER_FREQUENT_CUSTOMERS_SQL),
    "latest_order_over_four": (customers.latest_order_over_four, customers.LATEST_ORDER_OVER_FOUR_SQL),
    "customer_order_summary": (customers.customer_order_summary, customers.CUSTOMER_ORDER_SUMMARY_SQL),
    "cohort_retention_by_month": (customers.cohort_retention_by_month, customers.COHORT_RETENTION_BY_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, duck001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_tables(spark, name):
    """The copy with nulls, repeated rows and repeated keys."""
    import os

    from tests.conftest import data_root, duck_over

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-table copy next to the scale folders")
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck_over(odd), sql)


def test_ingest_matches_sql(spark, sf001, duck001, scratch_dir):
    assert_same(ingest.ingest_order_export(spark, sf001, scratch_dir), duck001, ingest.INGEST_ORDER_EXPORT_SQL)


def test_apply_status_updates_matches_sql(spark, sf001, duck001, scratch_dir):
    assert_same(ingest.apply_status_updates(spark, sf001, scratch_dir), duck001, ingest.APPLY_STATUS_UPDATES_SQL)
