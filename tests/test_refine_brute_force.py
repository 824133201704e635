"""The Spark refine against the plain-Python rules, record by record."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.brute_refine import Open, refine_record
from tradelake import refine


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("mode", ["epoch_or_text", "native"])
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_refine_matches_brute_force(spark, data_root, table, mode):
    raw = spark.read.parquet(f"{data_root}/{table}/trade_envelopes.parquet")
    keep = ("key", "topic", "partition", "offset")
    refined = refine(raw, keep=keep, time_mode=mode)
    # Times as epoch microseconds: a native reading may lie beyond Python's years.
    spark_rows = refined.withColumn("timestamp", F.unix_micros("timestamp")).collect()
    raw_rows = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in raw.collect()}
    checked = open_rows = 0
    mismatches = []
    for row in spark_rows:
        key, value = raw_rows[(row.topic, row.partition, row.offset)]
        try:
            expected = refine_record(None if key is None else bytes(key),
                                     None if value is None else bytes(value),
                                     native=mode == "native")
        except Open:
            open_rows += 1
            continue
        got = (row.key, row.id, row.symbol, row.price, row.broker, row.quantity, row.currency,
               row.exchange, row.timestamp)
        exp_ts = None if expected[8] is None else (expected[8] - EPOCH) // dt.timedelta(microseconds=1)
        ok = all(_same(g, e) for g, e in zip(got[:8], expected[:8])) and got[8] == exp_ts
        if not ok:
            mismatches.append((value, got, expected))
        checked += 1
    assert len(spark_rows) == raw.count()
    assert checked > 0.98 * len(spark_rows)
    assert not mismatches, mismatches[:3]
