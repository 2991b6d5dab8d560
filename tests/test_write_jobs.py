"""Write jobs: reruns give the same tables, a stopped dashboard refresh resumes."""

import os

import pytest

from storelens.plans import dashboard, ingest, sales
from storelens.sources import schema as S
from tests.helpers import assert_same, spark_rows


def test_ingest_rerun_gives_the_same_table(spark, sf001, scratch_dir):
    first = spark_rows(ingest.ingest_order_export(spark, sf001, scratch_dir))
    again = spark_rows(ingest.ingest_order_export(spark, sf001, scratch_dir))
    assert first == again
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert spark_rows(quarantine) == spark_rows(ingest.order_export_rejects(spark, sf001))


def test_ingest_covers_every_line_once(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "order_landing.parquet")).count()
    from storelens.operators import validate as V
    from storelens.sources.store import read_export_lines

    checked = V.check_export_lines(read_export_lines(spark, sf001))
    assert V.rejected(checked).count() + V.valid_orders(checked).count() == lines


def test_status_feed_applied_twice_changes_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path)
    for t in S.STORE_TABLES:
        spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).write.parquet(os.path.join(folder, f"{t}.parquet"))
    feed = spark.read.parquet(os.path.join(sf001, "status_updates.parquet"))
    feed.unionByName(feed).write.parquet(os.path.join(folder, "status_updates.parquet"))
    assert spark_rows(ingest.merged_status(spark, folder)) == spark_rows(ingest.merged_status(spark, sf001))


def test_dashboard_refresh_resumes_after_a_stop(spark, sf0001, scratch_dir):
    manifest = dashboard.refresh_dashboard_tables(spark, sf0001, scratch_dir, run="r1")
    assert sorted(r.table_name for r in manifest.collect()) == sorted(dashboard.DASHBOARD_TABLES)
    first = {r.table_name: r.written_at for r in manifest.collect()}
    trend = spark.read.parquet(os.path.join(scratch_dir, "r1", "sales_trend"))
    assert spark_rows(trend) == spark_rows(sales.sales_trend(spark, sf0001))

    # A run stopped before product_mix was marked done: only that table is written again.
    spark.createDataFrame([], "table_name string").write.mode("overwrite").parquet(os.path.join(scratch_dir, "r1", "_done", "product_mix"))
    again = {r.table_name: r.written_at for r in dashboard.refresh_dashboard_tables(spark, sf0001, scratch_dir, run="r1").collect()}
    assert again["product_mix"] > first["product_mix"]
    assert all(again[t] == first[t] for t in first if t != "product_mix")


@pytest.mark.parametrize("grain", ["week", "quarter", "year"])
def test_sales_trend_grains_match_sql(spark, sf001, duck001, grain):
    if grain == "week":
        period = "utc_d - CAST(dayofweek(utc_d) AS INTEGER)"
    else:
        period = f"CAST(date_trunc('{grain}', utc_d) AS DATE)"
    sql = sales.SALES_TREND_SQL.replace(
        "CAST(date_trunc('month', CAST((purchase_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE)", period
    ).replace("FROM shop_orders", "FROM (SELECT *, CAST(purchase_ts AT TIME ZONE 'UTC' AS DATE) AS utc_d FROM shop_orders) o")
    assert_same(sales.sales_trend(spark, sf001, grain), duck001, sql)
