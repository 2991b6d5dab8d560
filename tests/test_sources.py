"""Loading the tables: required columns, casts, and CSV input."""

import os

import pytest

from storelens.plans import ingest, products, sales
from storelens.sources import schema as S
from storelens.sources.store import load_store
from tests.fixture_tables import ACCOUNTS, GEO, ORDERS, STATUS


def test_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "id long, marketing_channel string").write.parquet(str(tmp_path / "accounts.parquet"))
    with pytest.raises(ValueError, match="account_creation_method"):
        load_store(spark, str(tmp_path)).accounts


def test_columns_are_cast_to_the_fixed_schema(spark, tmp_path):
    spark.createDataFrame([("7", "NA", "x")], "country string, region string, extra string").write.parquet(str(tmp_path / "geo_lookup.parquet"))
    geo = load_store(spark, str(tmp_path)).geo
    assert geo.schema == S.GEO_LOOKUP


def test_column_removed_between_two_reads_is_noticed(spark, tmp_path):
    path = str(tmp_path / "geo_lookup.parquet")
    spark.createDataFrame([("7", "NA")], "country string, region string").write.parquet(path)
    assert load_store(spark, str(tmp_path)).geo.collect()[0].region == "NA"
    spark.createDataFrame([("7",)], "country string").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="region"):
        load_store(spark, str(tmp_path)).geo


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "geo_lookup.csv").write_text("region,country\nEMEA,de\n")
    assert [tuple(r) for r in load_store(spark, str(tmp_path), fmt="csv").geo.collect()] == [("de", "EMEA")]
    (tmp_path / "geo_lookup.csv").write_text("country\nde\n")
    with pytest.raises(ValueError, match="region"):
        load_store(spark, str(tmp_path), fmt="csv").geo


def test_typed_store_reports_each_table_from_a_catalog(spark, sf0001):
    for table in S.STORE_TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").createOrReplaceTempView(table)
    got = {r.table_name: (r.columns, r.rows) for r in ingest.load_typed_store(spark, "catalog:").collect()}
    assert got == {t: (len(schema.fields), spark.table(t).count()) for t, schema in S.STORE_TABLES.items()}


def test_csv_tables_keep_doubled_quotes_and_na_region(spark, tmp_path):
    folder = str(tmp_path)
    for name, rows, schema in [("geo_lookup", GEO, S.GEO_LOOKUP), ("accounts", ACCOUNTS, S.ACCOUNTS), ("shop_orders", ORDERS, S.ORDERS), ("order_status", STATUS, S.ORDER_STATUS)]:
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.option("header", "true").option("escape", '"').csv(os.path.join(folder, f"{name}.csv"))
    store = load_store(spark, folder, fmt="csv")
    names = {r.product_name for r in products.product_names(spark, store).collect()}
    assert '27in"" 4k gaming monitor' in names
    assert {r.region for r in store.geo.collect()} == {"NA", "APAC", "EMEA", None}
    assert sorted(tuple(r) for r in sales.q1_aov_by_region(spark, store).collect()) == [("APAC", 49.99), ("NA", 807.14)]


def test_command_line_lists_and_runs_reports(spark, sf0001, capsys):
    from storelens.__main__ import main, reports

    assert {"sales_trend", "refund_rate_by_brand", "stream_status_updates"} <= set(reports())
    main(["refund_rate_by_brand", sf0001, "--show", "5"])
    assert "Apple" in capsys.readouterr().out
