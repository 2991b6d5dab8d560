"""The order mart, milestone history, customer segments and repurchase scores."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import ranking as R
from storelens.plans import ingest, mart, segments
from storelens.sources import schema as S
from tests.conftest import data_root, duck_over
from tests.helpers import assert_same, spark_rows

CASES = {
    "build_order_mart": (mart.build_order_mart, mart.ORDER_MART_SQL),
    "order_status_history": (mart.order_status_history, mart.ORDER_STATUS_HISTORY_SQL),
    "customer_segments": (segments.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    "repeat_purchase_by_first_product": (segments.repeat_purchase_by_first_product, segments.REPEAT_PURCHASE_BY_FIRST_PRODUCT_SQL),
}


def at(day: int, month: int = 1) -> dt.datetime:
    return dt.datetime(2022, month, day, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    report, sql = CASES[name]
    assert_same(report(spark, path), duck_over(path), sql)


@pytest.mark.parametrize("report", [*[c[0] for c in CASES.values()], segments.repurchase_scores], ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path, report):
    for table, schema in [*S.STORE_TABLES.items(), ("status_updates", S.STATUS_UPDATES)]:
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert report(spark, str(tmp_path)).collect() == []


def test_mart_rerun_replaces_the_table(spark, sf0001, scratch_dir):
    first = spark_rows(mart.build_order_mart(spark, sf0001, scratch_dir))
    assert spark_rows(mart.build_order_mart(spark, sf0001, scratch_dir)) == first
    for run in ("run=0", "run=1"):
        assert any(f.startswith("purchase_month=2021-") for f in os.listdir(os.path.join(scratch_dir, "order_mart", "rows", run)))


def test_history_of_corrected_milestones(spark):
    status = spark.createDataFrame([(1, None, at(2), None, None), (2, None, None, None, None)], S.ORDER_STATUS)
    events = [
        (10, 1, "shipped", at(2), at(5), None),  # repeats what is known
        (11, 1, "shipped", at(3), at(6), None),
        (11, 1, "shipped", at(3), at(6), None),  # sent twice
        (13, 1, "shipped", at(4), at(7), None),
        (12, 1, "shipped", at(9), at(7), None),  # received with event 13, smaller id
        (14, 3, "refunded", at(8), at(8), None),
        (15, 3, "lost", at(8), at(8), None),
    ]
    rows = mart.milestone_history(status, spark.createDataFrame(events, S.STATUS_UPDATES))
    expected = [
        (1, "shipped", at(2), None, at(6)),
        (1, "shipped", at(3), at(6), at(7)),
        (1, "shipped", at(4), at(7), None),
        (3, "refunded", at(8), at(8), None),
    ]
    assert spark_rows(rows) == spark_rows(spark.createDataFrame(expected, rows.schema))


def test_current_history_equals_the_merged_status(spark, sf001):
    current = mart.order_status_history(spark, sf001).where("known_to IS NULL").select("order_id", "milestone", "milestone_ts")
    merged = ingest.merged_status(spark, sf001).selectExpr("order_id", "ship_ts AS shipped", "delivery_ts AS delivered", "refund_ts AS refunded")
    merged = merged.unpivot("order_id", ["shipped", "delivered", "refunded"], "milestone", "milestone_ts").where("milestone_ts IS NOT NULL")
    assert spark_rows(current) == spark_rows(merged)


@pytest.mark.parametrize("values", [[7], [1, 1, 1], [1, 2, 3, 4, 5], [-5, -5, 0, 3, 3, 3, 3, 9, 250_000, 900_000], list(range(-40, 63))])
def test_scores_follow_the_share_of_smaller_values(spark, values):
    scored = R.score_by_rank(spark.createDataFrame([(v,) for v in values], "v bigint"), ["v"], span=10).collect()
    assert sorted(tuple(r) for r in scored) == sorted((v, 1 + 5 * sum(o < v for o in values) // len(values)) for v in values)


def test_repurchase_scores_rank_buyers_first(spark, sf001):
    cutoff = "2022-10-01"
    orders = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet")).where("customer_id IS NOT NULL")
    before = orders.where(F.col("purchase_ts") < cutoff).groupBy("customer_id").agg(F.count_distinct("id").alias("orders"))
    after = orders.where((F.col("purchase_ts") >= cutoff) & (F.col("purchase_ts") < "2022-12-30")).select("customer_id", F.lit(1).alias("bought")).distinct()
    scores = segments.repurchase_scores(spark, sf001)
    table = before.join(scores, "customer_id", "full").join(after, "customer_id", "left").fillna(0, ["bought"]).toPandas()
    assert table.notna().all().all() and table.score.between(0, 1).all() and table.customer_id.is_unique

    def auc(column):
        ranks, bought = table[column].rank(), table.bought == 1
        return (ranks[bought].mean() - (bought.sum() + 1) / 2) / (~bought).sum()

    assert auc("score") >= auc("orders") - 0.02
    assert abs(table.score.mean() - table.bought.mean()) < 0.2


def test_repurchase_scores_ignore_later_orders(spark, sf0001, tmp_path):
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet")).where(F.col("purchase_ts") < "2022-10-01")
    orders.write.parquet(str(tmp_path / "shop_orders.parquet"))
    cut = {r.customer_id: r.score for r in segments.repurchase_scores(spark, str(tmp_path)).collect()}
    full = {r.customer_id: r.score for r in segments.repurchase_scores(spark, sf0001).collect()}
    assert full == pytest.approx(cut)


def test_repurchase_scores_without_earlier_customers(spark, tmp_path):
    orders = [(1, 5, at(1, 9), None, None, None, None, None), (2, 6, at(2, 9), None, None, None, None, None)]
    spark.createDataFrame(orders, S.ORDERS).write.parquet(str(tmp_path / "shop_orders.parquet"))
    assert [(r.customer_id, r.score) for r in segments.repurchase_scores(spark, str(tmp_path)).orderBy("customer_id").collect()] == [(5, 0.5), (6, 0.5)]
