"""Trade-time readings: the default and the native one."""

import pytest

from tests.helpers import envelopes
from tradelake import refine
from tradelake.operators.messages import read_trade_times

# Made-up trade-time values for the test: (JSON value of the timestamp field,
# native reading, default reading); times are UTC.
TIME_CASES = [
    ("1778757787.123456", None, "2026-05-14 11:23:07.123456"),
    ("1778757787.0", None, "2026-05-14 11:23:07"),
    ("1778757787", "2026-05-14 11:23:07", "2026-05-14 11:23:07"),
    ('"2026-05-14 11:23:07"', "2026-05-14 11:23:07", "2026-05-14 11:23:07"),
    ('"2026-05-14T11:23:07-03:00"', "2026-05-14 14:23:07", "2026-05-14 14:23:07"),
    ('"2026-05-14T11:23:07Z"', "2026-05-14 11:23:07", "2026-05-14 11:23:07"),
    ('"2026-05-14T11:23:07.25+05:30"', "2026-05-14 05:53:07.25", "2026-05-14 05:53:07.25"),
    ('"2026-05-14T11:23"', "2026-05-14 11:23:00", "2026-05-14 11:23:00"),
    ('"2026-05-14 11:23+01:00"', "2026-05-14 10:23:00", "2026-05-14 10:23:00"),
    ('"2026-05-14"', "2026-05-14 00:00:00", None),
    ('"2026-05"', "2026-05-01 00:00:00", None),
    ('"2026"', "2026-01-01 00:00:00", "1970-01-01 00:33:46"),
    ('"10:15:00"', None, None),
    ('"2026-05-14 11:23:07 Europe/Paris"', None, None),
    ('"2026-5-4 1:2:3"', None, None),
    ('"2026-02-30 10:00:00"', None, None),
    ('"1778757787,5"', None, None),
    ('"1.7787577875e9"', None, "2026-05-14 11:23:07.5"),
    ("1.7787577875e9", None, "2026-05-14 11:23:07.5"),
    ("true", None, None),
    ("NaN", None, None),
    ('{"a": 1}', None, None),
    ("[1778757787]", None, None),
    # Numbers that are very long when written out; none may take long to read.
    ("1e20000000", None, None),
    ('"1e20000000"', None, None),
    ("1e-20000000", None, "1970-01-01 00:00:00"),
    ('"1e-20000000"', None, "1970-01-01 00:00:00"),
    ('"%s"' % ("9" * 200_000), None, None),
    ('"1778757787"', None, "2026-05-14 11:23:07"),
    ('"1778757787.5"', None, "2026-05-14 11:23:07.5"),
    ('"nope"', None, None),
    ('""', None, None),
    ('"n/a"', None, None),
    ("99999999999999.0", None, None),
    ("null", None, None),
    ("-62135596801", "0000-12-31 23:59:59", None),
    ("-62135596800", "0001-01-01 00:00:00", "0001-01-01 00:00:00"),
    ("253402300799.999999", None, "9999-12-31 23:59:59.999999"),
    ("1778757787.1234567", None, "2026-05-14 11:23:07.123457"),
]


@pytest.fixture(scope="module")
def times(spark):
    payloads = ['{"id": 1, "timestamp": %s}' % c[0] for c in TIME_CASES] + ['{"id": 1}']
    df = envelopes(spark, payloads)
    out = read_trade_times(df).orderBy("offset")
    return [(r.trade_time_native, r.trade_time) for r in out.selectExpr(
        "offset", "cast(trade_time_native as string) as trade_time_native",
        "cast(trade_time as string) as trade_time").collect()]


def test_time_forms(times):
    for (value, native, default), got in zip(TIME_CASES, times):
        assert got == (native, default), value


def test_missing_field_is_null_both_ways(times):
    assert times[-1] == (None, None)


@pytest.mark.parametrize("mode,index", [("epoch_or_text", 2), ("native", 1)])
def test_refine_uses_the_mode(spark, mode, index):
    payloads = ['{"timestamp": %s}' % c[0] for c in TIME_CASES]
    out = refine(envelopes(spark, payloads), time_mode=mode).selectExpr(
        "cast(timestamp as string) as t").collect()
    assert [r.t for r in out] == [c[index] for c in TIME_CASES]


def test_time_does_not_follow_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = envelopes(spark, ['{"timestamp": "2026-05-14 11:23:07"}'])
        row = refine(df).selectExpr("unix_seconds(timestamp) as s").first()
        assert row.s == 1778757787
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
