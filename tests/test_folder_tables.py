"""Jobs over tables stored as folders of part files, and repeated runs over changed tables."""

import shutil

import pytest

from storelens.plans import dashboard, ingest, sales
from storelens.sources.store import load_store
from storelens.streaming import order_export, status_feed
from storelens.streaming import sales as stream_sales

from tests.conftest import TABLES


@pytest.fixture(scope="module")
def parted(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parted")
    for table in TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize(
    "stream, batch",
    [
        (stream_sales.stream_sales_trend, sales.sales_trend),
        (status_feed.stream_status_updates, ingest.apply_status_updates),
        (order_export.stream_order_export, ingest.ingest_order_export),
    ],
)
def test_streams_equal_their_batch_jobs(spark, parted, scratch_dir, stream, batch):
    store = load_store(spark, parted)
    expected = rows(batch(spark, store))
    assert expected
    assert rows(stream(spark, store, scratch_dir)) == expected
    assert rows(stream(spark, store, scratch_dir)) == expected


def test_refund_stream_counts_every_refunded_order(spark, parted, scratch_dir):
    orders = load_store(spark, parted).spark.read.parquet(f"{parted}/status_updates.parquet").where("milestone = 'refunded'")
    got = status_feed.stream_refunds_by_month(spark, parted, scratch_dir)
    assert sum(r.refunds for r in got.collect()) == orders.select("order_id").distinct().count()


def test_rejects_are_written_as_returned(spark, parted, scratch_dir):
    first = rows(ingest.order_export_rejects(spark, parted, scratch_dir))
    assert first and rows(spark.read.parquet(f"{scratch_dir}/quarantine")) == first
    assert rows(ingest.order_export_rejects(spark, parted, scratch_dir)) == first


def test_second_refresh_sees_new_orders(spark, parted, scratch_dir, tmp_path):
    shop = tmp_path / "shop"
    shutil.copytree(parted, shop)
    total = lambda manifest: sum(r.order_count for r in spark.read.parquet({r.table_name: r.path for r in manifest.collect()}["sales_trend"]).collect())
    before = total(dashboard.refresh_dashboard_tables(spark, str(shop), scratch_dir))
    spark.read.parquet(f"{parted}/shop_orders.parquet").selectExpr("id + 1000000000 as id", "* except (id)").write.mode("append").parquet(str(shop / "shop_orders.parquet"))
    assert total(dashboard.refresh_dashboard_tables(spark, str(shop), scratch_dir)) == 2 * before
