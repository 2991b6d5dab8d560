"""Reports that promise an order return their rows in it."""

import pytest

from storelens.plans import acquisition, customers, fulfilment, products, refunds, sales

ASCENDING = [
    (fulfilment.delivery_days_by_country, "country"),
    (acquisition.earliest_signup_by_channel, "earliest_created_on"),
    (products.product_names, "product_name"),
    (products.products_aud_mobile, "product_name"),
    (refunds.refunds_by_month, "month"),
    (refunds.refunds_by_quarter, "quarter"),
    (refunds.refunds_by_week, "week"),
    (customers.top_apple_customer_products, "customer_ranking"),
]
DESCENDING = [
    (fulfilment.delivery_days_by_region, "time_to_deliver"),
    (acquisition.loyalty_by_channel, "loyalty_signup_rate"),
    (sales.macbook_quarterly_trend, "quarter"),
    (fulfilment.orders_by_ship_month, "month"),
    (products.platform_popularity, "order_count"),
    (refunds.refund_rate_by_brand, "refund_rate"),
    (refunds.refund_rate_by_product, "refund_rate"),
    (refunds.refund_rate_by_product_4k, "refund_rate"),
    (refunds.refund_sequence_2020, "refund_count"),
    (acquisition.signups_by_method, "signup_count"),
    (acquisition.signups_by_region, "customer_count"),
    (fulfilment.slowest_shipments, "time_to_ship"),
]
CASES = [(*case, False) for case in ASCENDING] + [(*case, True) for case in DESCENDING]


@pytest.mark.parametrize("report, column, descending", CASES, ids=[case[0].__name__ for case in CASES])
def test_rows_are_sorted(spark, sf001, report, column, descending):
    rows = report(spark, sf001)
    values = [r[column] for r in rows.collect()]
    known = [v for v in values if v is not None]
    assert len(set(known)) > 1
    assert known == sorted(known, reverse=descending)
    top = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort [" in top, "the order must not be an accident of small data"
