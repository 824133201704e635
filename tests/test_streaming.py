"""Streaming layers: stream equals batch, resume, replay and start-up order."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes
from tradelake import fs, refine
from tradelake.schemas import SILVER
from tradelake.sources.layers import read_layer


def _records(spark, n, start=0):
    # Made-up trade records for the test.
    payloads = ['{"id": %d, "symbol": " V ", "price": 1.005, "timestamp": %d.5}' % (i, 1772409600 + i)
                for i in range(start, start + n)]
    df = envelopes(spark, payloads, keys=[" V"] * n)
    return df.withColumn("offset", F.col("offset") + F.lit(start))


def _multiset_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _staged_gold(spark, work, rows=40):
    silver = f"{work}/silver"
    refine(_records(spark, rows)).select(*SILVER.fieldNames()).repartition(4).write.parquet(silver)
    return silver


def _fail_after(handler, batch_to_fail):
    def run(df, batch_id):
        handler(df, batch_id)
        if batch_id == batch_to_fail:
            raise RuntimeError("made-up failure after the write, before the commit")
    return run


def test_declared_column_missing_from_files_reads_as_null(spark, work):
    from tradelake.schemas import ENVELOPE_TEXT

    _records(spark, 4).drop("timestampType").write.parquet(f"{work}/bronze")
    out = read_layer(spark, f"{work}/bronze", ENVELOPE_TEXT)
    assert out.columns == ENVELOPE_TEXT.fieldNames()
    assert out.filter(F.col("timestampType").isNotNull()).count() == 0
    assert out.filter(F.col("key") == " V").count() == 4
