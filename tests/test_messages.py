"""Encoding trades as topic records, and reading them back."""

import math

from pyspark.sql import functions as F

from tradelake import decode_messages, encode_messages
from tradelake.schemas import TRADE


def test_encode_round_trip(spark, sf001):
    trades = spark.read.parquet(f"{sf001}/producer_trades.parquet")
    records = encode_messages(trades, "symbol")
    assert records.columns == ["key", "value"]
    schema = "id bigint, symbol string, price double, broker string, quantity bigint, " \
             "currency string, exchange string, timestamp double"
    back = records.select(F.from_json(F.col("value").cast("string"), schema).alias("t"),
                          F.col("key").cast("string").alias("k")).select("k", "t.*")
    # NaN never equals itself in a set difference, so compare it apart.
    finite = back.filter(~F.isnan("price") | F.col("price").isNull())
    original = trades.filter(~F.isnan("price") | F.col("price").isNull())
    assert finite.drop("k").exceptAll(original).count() == 0
    assert original.exceptAll(finite.drop("k")).count() == 0
    assert back.filter(F.isnan("price")).count() == trades.filter(F.isnan("price")).count()
    assert back.filter(F.col("k").eqNullSafe(F.col("symbol")) == F.lit(False)).count() == 0


def test_encode_timestamps_as_epoch_seconds(spark):
    df = spark.createDataFrame([("AMD", 1)], "symbol string, id int").withColumn(
        "timestamp", F.lit("2026-05-14 11:23:07.123456").cast("timestamp"))
    rec = encode_messages(df).first()
    assert rec.key == bytearray(b"AMD")
    assert b'"timestamp":1778757787.123456' in bytes(rec.value)
    back = decode_messages(encode_messages(df), TRADE).first()
    assert str(back.timestamp) == "2026-05-14 11:23:07.123456"


def test_null_symbol_gives_null_key_and_nan_survives(spark):
    df = spark.createDataFrame([(None, float("nan"))], "symbol string, price double")
    rec = encode_messages(df).first()
    assert rec.key is None
    back = decode_messages(encode_messages(df), TRADE).first()
    assert math.isnan(back.price)
