"""Price bars, reconciliation, and the silver layer by trade date."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tradelake.operators.clean import conform
from tradelake.plans.job_sql import job_sql
from tradelake.plans.reports import price_bars, reconcile, warehouse_turnover
from tradelake.schemas import  TRADE

NAN = float("nan")


def test_bars_count_each_message_once(spark):
    def at(hour, minute):
        return datetime(2026, 3, 2, hour, minute)

    rows = [
        ("t", 0, 1, "A", "EUR", at(9, 5), 2.0, 1.0),
        ("t", 0, 1, "A", "EUR", at(9, 5), 2.0, 1.0),
        ("t", 0, 2, "A", "EUR", at(9, 0), 5.0, NAN),
        ("t", 1, 0, "A", "EUR", at(9, 5), 3.0, None),
        ("t", 1, 1, "A", "EUR", at(9, 5), NAN, 9.0),
        ("t", 1, 2, "A", "EUR", at(10, 0), 1.0, 4.0),
        ("t", 1, 3, None, "EUR", at(9, 5), 1.0, 4.0),
    ]
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset long, symbol string, currency string, "
        "timestamp timestamp, price double, quantity double")
    found = sorted(map(tuple, price_bars(df).collect()))
    assert found == [
        ("A", "EUR", at(9, 0), 5.0, 5.0, 2.0, 3.0, 1.0, 3),
        ("A", "EUR", at(10, 0), 1.0, 1.0, 1.0, 1.0, 4.0, 1),
    ]


def test_reconcile_finds_lost_and_doubled_trades(spark):
    def table(*keys):
        rows = [(k, None, NAN, "b", None, "EUR", "x", None) for k in keys]
        return spark.createDataFrame(rows, TRADE)

    found = reconcile(table(1, 1, 2, 3, None), table(1, 2, 2, 4, None)).collect()
    assert sorted((r["id"], r["silver_rows"], r["gold_rows"]) for r in found) == [
        (1, 2, 1), (2, 1, 2), (3, 1, 0), (4, 0, 1)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_turnover_matches_sql(spark, data_root, table_set):
    root = f"{data_root}/{table_set}"
    # Sums of doubles depend on the order of the rows.
    found = warehouse_turnover(spark, root).withColumn("turnover", F.round("turnover", 3))
    sql = f"SELECT * REPLACE (round(turnover, 3) AS turnover) FROM ({job_sql('warehouse_turnover')})"
    assert_same(found, root, sql)


def test_conform_tells_names_apart_by_case(spark):
    df = spark.createDataFrame([("a", "b", 1)], "Symbol string, symbol string, ID int")
    row = conform(df, TRADE).first()
    assert row["symbol"] == "b" and row["id"] is None
