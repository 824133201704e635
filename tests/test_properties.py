"""Properties over generated trades: decoding undoes encoding; cleaning is idempotent."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradelake import decode_messages, encode_messages, round_columns, trim_strings
from tradelake.schemas import TRADE

UTC = dt.timezone.utc
texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                  st.sampled_from(["  V ", "\tAMD\n", "\u00a0X", "   ", ""]))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
                    st.sampled_from([40.125, 128.015, -40.125, 0.005]))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31),
                                          timezones=st.just(UTC)))
trades = st.tuples(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), texts, doubles, texts, doubles,
                   texts, texts, times)
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=list(HealthCheck))


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@SETTINGS
@given(st.lists(trades, min_size=1, max_size=30))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, TRADE)
    back = decode_messages(encode_messages(df, "symbol"), TRADE)
    got = sorted((_key(r[1:]) for r in back.collect()), key=repr)
    want = sorted((_key(r) for r in df.collect()), key=repr)
    assert got == want
    keys = [r.key for r in back.collect()]
    assert sorted(keys, key=repr) == sorted((r[1] for r in rows), key=repr)


@SETTINGS
@given(st.lists(trades, min_size=1, max_size=30))
def test_cleaning_twice_equals_once(spark, rows):
    df = spark.createDataFrame(rows, TRADE)
    once = trim_strings(round_columns(df, {"price": 2}))
    twice = trim_strings(round_columns(once, {"price": 2}))
    assert sorted(map(_key, once.collect()), key=repr) == sorted(map(_key, twice.collect()), key=repr)


small_ints = st.one_of(st.none(), st.integers(0, 4))


@SETTINGS
@given(st.lists(st.tuples(small_ints, small_ints), min_size=1, max_size=60), st.integers(1, 9))
def test_numbering_matches_a_window(spark, rows, partitions):
    from tradelake.operators.sequence import number_within

    df = spark.createDataFrame(rows, "g int, t int")
    out = number_within(df, "g", ["t"], partitions=partitions).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.offset, r.t))
    for g, numbered in by_group.items():
        numbered.sort()
        assert [o for o, _ in numbered] == list(range(len(numbered)))
        order = [t for _, t in numbered]
        assert order == sorted(order, key=lambda v: (v is not None, v if v is not None else 0))
    assert sum(len(v) for v in by_group.values()) == len(rows)
