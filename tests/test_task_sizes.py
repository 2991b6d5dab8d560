"""Large tables are dealt to tasks of bounded size."""

import pytest

from tests.helpers import spark_rows
from storelens.operators import spread as S
from storelens.plans import buyers, checks, mart
from tests.test_plans import plan


@pytest.fixture()
def small_tasks(monkeypatch):
    """Tasks of few rows, so that a small table counts as a large one."""
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)


def test_tasks_grow_in_number_not_in_size(spark, small_tasks):
    df = spark.range(20_000)
    dealt = S.spread(df, 20_000, "id")
    assert dealt.rdd.getNumPartitions() == 400
    assert max(dealt.rdd.glom().map(len).collect()) < 150
    assert S.spread(df, 100, "id") is df


def test_purchase_paths_of_large_tables(spark, sf0001, monkeypatch):
    expected = spark_rows(buyers.common_purchase_paths(spark, sf0001))
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)
    found = buyers.common_purchase_paths(spark, sf0001)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert spark_rows(found) == expected and expected


def test_data_checks_of_large_tables(spark, sf0001, monkeypatch):
    expected = spark_rows(checks.dataset_checks(spark, sf0001))
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)
    found = checks.dataset_checks(spark, sf0001)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert spark_rows(found) == expected


@pytest.mark.parametrize("report", [mart.restated_months, mart.fulfilment_as_reported])
def test_milestone_history_of_large_tables(spark, sf0001, monkeypatch, report):
    expected = spark_rows(report(spark, sf0001))
    monkeypatch.setattr(S, "ROWS_PER_TASK", 50)
    found = report(spark, sf0001)
    assert "REPARTITION_BY_NUM" in plan(found)
    assert spark_rows(found) == expected and expected
