"""Relations that must hold between reports, and independence from partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from storelens.plans import fulfilment, refunds, sales
from storelens.sources import schema as S
from storelens.sources.store import load_store
from tests.helpers import spark_rows


def test_region_order_counts_cover_all_orders(spark, sf001):
    counts = sales.region_customer_order_counts(spark, sf001).agg(F.sum("orders_count")).first()[0]
    distinct_ids = load_store(spark, sf001).orders.select("id").distinct().count()
    assert counts >= distinct_ids


def test_ship_month_counts_sum_to_status_orders(spark, sf001):
    total = fulfilment.orders_by_ship_month(spark, sf001).agg(F.sum("order_count")).first()[0]
    assert total == load_store(spark, sf001).status.select("order_id").distinct().count()


def test_refund_totals_agree_across_grains(spark, sf001):
    def total(df):
        return df.agg(F.sum("refunds")).first()[0]

    m = total(refunds.refunds_by_month(spark, sf001))
    assert m == total(refunds.refunds_by_quarter(spark, sf001)) == total(refunds.refunds_by_week(spark, sf001))


def test_exactly_two_is_a_subset_of_at_least_two(spark, sf001):
    two = {r.id for r in refunds.exactly_two_refunds_2020(spark, sf001).collect()}
    at_least = {r.id for r in refunds.second_refund_2020(spark, sf001).collect()}
    assert two <= at_least


def test_refund_sequence_numbers_match_counts(spark, sf001):
    seq = refunds.refund_sequence_2020(spark, sf001)
    most = refunds.most_refunds_2020(spark, sf001).first()
    assert seq.agg(F.max("refund_count")).first()[0] == most.refund_count
    per_id = seq.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("refund_count").alias("m"))
    assert per_id.where(F.col("n") != F.col("m")).count() == 0


def test_yearly_orders_cover_distinct_ids(spark, sf001):
    total = sales.sales_trend(spark, sf001, "year").agg(F.sum("order_count")).first()[0]
    assert total >= load_store(spark, sf001).orders.select("id").distinct().count()


@pytest.mark.parametrize("report", [sales.sales_trend, sales.top_channels_by_platform, refunds.refund_rate_by_brand, fulfilment.delivery_days_by_country])
def test_results_do_not_depend_on_file_layout(spark, sf001, tmp_path, report):
    """The same rows split into many files and partitions give the same report."""
    folder = str(tmp_path)
    for t in S.STORE_TABLES:
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).repartition(7).write.parquet(os.path.join(folder, f"{t}.parquet"))
    assert spark_rows(report(spark, folder)) == spark_rows(report(spark, sf001))
