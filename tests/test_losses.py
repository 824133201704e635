"""What the refine turned into NULL, against the plain-Python rules."""

import json

import pytest

from tests.brute_refine import Open, refine_record
from tradelake.operators.refine import refine_losses
from tradelake.schemas import TRADE_FIELDS


def losses(value):
    """The lost fields of one payload; None where the rules leave a case open."""
    try:
        sent = json.loads((value or b"").decode())
    except UnicodeDecodeError:
        return None
    except ValueError:
        return {"payload"}
    if not isinstance(sent, dict):
        return {"payload"}
    try:
        refined = dict(zip(TRADE_FIELDS, refine_record(None, value)[1:], strict=True))
    except Open:
        return None
    return {name for name, kept in refined.items() if kept is None and sent.get(name) is not None}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_losses_match_brute_force(spark, data_root, table):
    records = spark.read.parquet(f"{data_root}/{table}/trade_envelopes.parquet")
    found = {}
    for row in refine_losses(records).collect():
        message = found.setdefault((row["topic"], row["partition"], row["offset"]), {})
        assert row["field"] not in message
        message[row["field"]] = row["value"]
    lost = 0
    for row in records.collect():
        message = found.get((row["topic"], row["partition"], row["offset"]), {})
        expected = losses(row["value"])
        assert expected is None or set(message) == expected, row["value"]
        assert all(value == row["value"] for value in message.values())
        lost += len(message)
    assert lost


def test_losses_of_odd_payloads(spark):
    values = [
        '{"id":"1","price":"2","symbol":{"a":1},"timestamp":""}', '{"id":3000000000,"ID":"x"," id":[]}',
        '{"id":"x","id":1}', '{"id":true}', '{"id":null,"price":NaN}', "{}", "[]", '[{"id":1}]',
        "null", "", None, '{"id":1} {"id":2}', '{"id":1',
    ]
    records = spark.createDataFrame(
        [("t", 0, i, v, None) for i, v in enumerate(values)] * 2,
        "topic string, partition int, offset long, value string, key binary",
    ).selectExpr("topic", "partition", "offset", "CAST(value AS binary) AS value", "key")
    found = sorted((r["offset"], r["field"]) for r in refine_losses(records).collect())
    assert found == [
        (0, "id"), (0, "price"), (0, "symbol"), (0, "timestamp"), (1, "id"), (3, "id"),
        *((i, "payload") for i in range(6, 13)),
    ]
