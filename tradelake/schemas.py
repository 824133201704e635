"""Declared schemas of the three layers.

Every field is nullable: the raw feed is dirty and the layers keep every
record, so no column can promise a value.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Topic records as the topic source yields them and as bronze stores them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: Bronze read back with key and value as text. Parquet lets a binary column
#: be read as a string, and the bytes pass through unchecked.
ENVELOPE_TEXT = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name in ("key", "value") else f.dataType)
        for f in ENVELOPE.fields
    ]
)

#: One trade: the eight payload fields, typed. This is the warehouse table.
TRADE = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("broker", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

TRADE_FIELDS = tuple(f.name for f in TRADE.fields)

#: The silver layer: the message key followed by the trade.
SILVER = T.StructType([T.StructField("key", T.StringType()), *TRADE.fields])

#: The silver layer stored by the UTC date of each trade.
SILVER_BY_DATE = T.StructType([*SILVER.fields, T.StructField("trade_date", T.DateType())])

#: Lineage columns that identify a topic record.
RECORD_ID = ("topic", "partition", "offset")
