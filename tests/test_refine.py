"""The refine on hand-made payloads, in both trade-time modes."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes
from tradelake import refine
from tradelake.operators.messages import decode_messages
from tradelake.schemas import SILVER

FIELDS = SILVER.fieldNames()[1:]

# Made-up payloads for the test, many deliberately broken, with the expected
# non-NULL trade fields; the same in both time modes.
CASES = [
    ('{"price": 40.125}', {"price": 40.13}),
    ('{"price": 128.015}', {"price": 128.02}),
    ('{"price": -40.125}', {"price": -40.13}),
    ('{"price": 187.4249}', {"price": 187.42}),
    ('{"quantity": 12}', {"quantity": 12.0}),
    ('{"quantity": 12.5}', {"quantity": 12.5}),
    ('{"broker": "  Acme  Trading "}', {"broker": "Acme  Trading"}),
    ('{"symbol": "\\tAMD\\n"}', {"symbol": "\tAMD\n"}),
    ('{"symbol": "\\u00a0AMD"}', {"symbol": "\u00a0AMD"}),
    ('{"currency": "   "}', {"currency": ""}),
    ('{"id": 3000000000, "symbol": "V"}', {"symbol": "V"}),
    ('{"id": "7", "price": "1.5", "symbol": "V"}', {"symbol": "V"}),
    ('{"symbol": 12}', {"symbol": "12"}),
    ('{"symbol": true}', {"symbol": "true"}),
    ('{"id": 1, "side": "buy", "note": "' + "x" * 4000 + '"}', {"id": 1}),
    ('{"ID": 1, " price ": 2.0}', {}),
    ('{"id": 1, "id": 2}', {"id": 2}),
    ('{"id": 1.0}', {}),
    ('{"id": 1, "symbol": "V', {}),
    ("junk", {}),
    ("42", {}),
    ('[{"id": 1}]', {}),
    ("", {}),
    (None, {}),
    ('\n\n{"id": 5}\n\n', {"id": 5}),
    ('{"broker": null, "exchange": "B3"}', {"exchange": "B3"}),
    ('{"id": 1} junk', {}),
    ('{"id":1},null] junk', {}),
    ('{"id":1},{"end":true}]', {}),
    ('{"id": 1}{"id": 2}', {}),
    ('{"id": 1},{"id": 2}', {}),
    ('{"id": 1}]', {}),
    ('{"id": 1}}', {}),
    ("{'id': 1}", {}),
    ("null", {}),
    ('{"id": 1, "symbol": {"a": 1}}', {"id": 1}),
    ('{"id": 1, "symbol": ["a"], "broker": "[a"}', {"id": 1, "broker": "[a"}),
    ('{"id": 1, "broker": "{\\"a\\": 1}"}', {"id": 1, "broker": '{"a": 1}'}),
    ('{"id": 1, "price": "Infinity", "quantity": "NaN"}', {"id": 1}),
    ('{"price": Infinity}', {"price": math.inf}),
]


@pytest.mark.parametrize("mode", ["epoch_or_text", "native"])
def test_payload_cases(spark, mode):
    df = envelopes(spark, [c[0] for c in CASES], keys=["  V "] * len(CASES))
    out = refine(df, time_mode=mode).collect()
    assert len(out) == len(CASES)
    for (payload, expected), row in zip(CASES, out):
        got = {k: v for k, v in row.asDict().items() if k in FIELDS and v is not None}
        assert got == expected, payload
        assert row.key == "V"


def test_nan_price_kept(spark):
    row = refine(envelopes(spark, ['{"price": NaN}'])).first()
    assert math.isnan(row.price)


def test_null_and_padded_keys(spark):
    df = envelopes(spark, ['{"id": 1}'] * 3, keys=[None, "  KRVX ", "krvx"])
    keys = [r.key for r in refine(df).collect()]
    assert sorted(keys, key=str) == sorted([None, "KRVX", "krvx"], key=str)


def test_invalid_utf8_does_not_fail(spark):
    df = envelopes(spark, [b'{"id": 1, "broker": "Soci\xe9t\xe9"}', '{"id": 2}'])
    out = refine(df).collect()
    assert len(out) == 2


def test_decode_keeps_digits_and_spaces(spark):
    df = envelopes(spark, ['{"price": 40.1254, "symbol": "  AMD "}'], keys=[" AMD "])
    row = decode_messages(df).first()
    assert row.price == 40.1254 and row.symbol == "  AMD " and row.key == " AMD "


def test_refine_twice_is_stable(spark):
    df = envelopes(spark, [c[0] for c in CASES])
    once = refine(df)
    again = once.select(
        *[F.trim(F.col(c)).alias(c) if c in ("key", "symbol", "broker", "currency", "exchange")
          else (F.round("price", 2).alias("price") if c == "price" else F.col(c))
          for c in once.columns]
    )
    assert sorted(map(str, once.collect())) == sorted(map(str, again.collect()))


def test_rows_in_equal_rows_out(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/trade_envelopes.parquet")
    assert refine(raw).count() == raw.count()


def test_refine_with_another_payload_schema(spark):
    from pyspark.sql import types as T

    quotes = T.StructType([T.StructField("bid", T.DoubleType()), T.StructField("venue", T.StringType()),
                           T.StructField("at", T.TimestampType())])
    # A made-up quote payload for the test.
    df = envelopes(spark, ['{"bid": 10.005, "venue": " X ", "at": "2026-03-02T10:00:00Z"}'])
    row = refine(df, schema=quotes, scales={"bid": 2}).first()
    assert (row.bid, row.venue, str(row.at)) == (10.01, "X", "2026-03-02 10:00:00")
