"""Cleaning operators: rounding, trimming, name stripping, flattening, conforming."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake import conform, flatten_struct, round_columns, strip_column_names, trim_strings
from tradelake.schemas import TRADE


def test_round_ties_away_from_zero_on_shortest_text(spark):
    values = [40.125, 128.015, -40.125, 187.4249, 0.005, None, float("nan"), 2.675]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    out = [r.price for r in round_columns(df, {"price": 2}).collect()]
    expected = [40.13, 128.02, -40.13, 187.42, 0.01, None, None, 2.68]
    for got, want, src in zip(out, expected, values):
        if src is not None and math.isnan(src):
            assert math.isnan(got)
        else:
            assert got == want, src


def test_round_twice_equals_once(spark, sf001):
    df = spark.read.parquet(f"{sf001}/producer_trades.parquet")
    once = round_columns(df, {"price": 2})
    twice = round_columns(once, {"price": 2})
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.schema == df.schema


def test_trim_only_spaces(spark):
    rows = [("  a b  ", 1), ("\tx\n", 2), ("\u00a0y ", 3), ("   ", 4), (None, 5)]
    df = spark.createDataFrame(rows, "s string, n int")
    out = [r.s for r in trim_strings(df).orderBy("n").collect()]
    assert out == ["a b", "\tx\n", "\u00a0y", "", None]


def test_trim_keeps_other_columns_and_order(spark, sf001):
    df = spark.read.parquet(f"{sf001}/producer_trades.parquet")
    out = trim_strings(df)
    assert out.schema == df.schema
    assert trim_strings(out).exceptAll(out).count() == 0


def test_strip_names(spark):
    df = spark.createDataFrame([(1, 2.0, "b", "c")], ["id", " price ", "broker\t", "\u00a0a.b"])
    out = strip_column_names(df)
    assert out.columns == ["id", "price", "broker", "a.b"]
    assert out.first().asDict() == {"id": 1, "price": 2.0, "broker": "b", "a.b": "c"}


def test_strip_names_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["price", " price"])
    with pytest.raises(ValueError, match="price"):
        strip_column_names(df)


def test_flatten_struct(spark):
    schema = T.StructType([
        T.StructField("k", T.StringType()),
        T.StructField("s", T.StructType([T.StructField("a", T.IntegerType()),
                                         T.StructField("b.c", T.StringType())])),
    ])
    df = spark.createDataFrame([("x", (1, "p")), ("y", None)], schema)
    out = flatten_struct(df, "s")
    assert out.columns == ["k", "a", "b.c"]
    assert [tuple(r) for r in out.orderBy("k").collect()] == [("x", 1, "p"), ("y", None, None)]


def test_flatten_refuses_clash(spark):
    df = spark.createDataFrame([(1, (2,))], "a int, s struct<a:int>")
    with pytest.raises(ValueError):
        flatten_struct(df, "s")


def test_conform_drops_orders_and_fills(spark):
    df = spark.createDataFrame([("k", 3.5, 7, "V")], "key string, price double, id int, Symbol string")
    out = conform(df, TRADE)
    assert out.schema == TRADE
    row = out.first()
    assert row.id == 7 and row.price == 3.5 and row.symbol is None and row.timestamp is None


def test_conform_refined_keeps_rows(spark, sf001):
    df = spark.read.parquet(f"{sf001}/refined_trades.parquet")
    out = conform(df, TRADE)
    assert out.columns == list(TRADE.fieldNames())
    assert out.exceptAll(df.drop("key")).count() == 0 and out.count() == df.count()


def test_strip_names_refuses_blank_names(spark):
    df = spark.createDataFrame([(1, 2)], ["id", " \t"])
    with pytest.raises(ValueError, match="white space"):
        strip_column_names(df)
