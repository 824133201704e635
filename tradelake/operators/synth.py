"""Repeatable stand-in trades for backfills and load tests.

Each field of a trade is drawn from its own 64-bit hash of
``(seed, field name, sequence number)``. A draw therefore depends only on the
seed and the tick, never on partitioning, row order or the other fields, and
the same input gives the same trades on any cluster. Value lists come from a
lookup table (``list_name``, ``position``, ``value``) joined on the drawn
position; the lookup is tiny, so Spark broadcasts it within its size
threshold and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the numeric fields, both ends included for whole numbers.
ID_RANGE = (1, 9_999_999)
QUANTITY_RANGE = (1, 1_000)
PRICE_RANGE = (40.0, 300.0)

#: The string fields and the value list each one is drawn from.
LIST_FIELDS = ("symbol", "broker", "currency", "exchange")

_UNIT = float(2**53)


def _draw(seed: int, field: str, seq: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), seq)


def _whole(seed: int, field: str, seq: Column, lo: int, hi: int) -> Column:
    return (F.pmod(_draw(seed, field, seq), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def _uniform(seed: int, field: str, seq: Column, lo: float, hi: float) -> Column:
    # The top 53 bits of the hash as a fraction in [0, 1).
    fraction = F.shiftrightunsigned(_draw(seed, field, seq), 11).cast("double") / F.lit(_UNIT)
    return F.lit(lo) + fraction * F.lit(hi - lo)


def _indexed_list(domains: DataFrame, name: str) -> DataFrame:
    """One value list, numbered 0..n-1 in the order of its stated positions."""
    order = Window.partitionBy("list_name").orderBy("position", "value")
    return (
        domains.filter(F.col("list_name") == F.lit(name))
        .select(
            (F.row_number().over(order) - 1).alias(f"__{name}_pos"),
            F.col("value").alias(name),
        )
    )


def synthesize_trades(
    ticks: DataFrame,
    domains: DataFrame,
    seed: int,
    *,
    seq_col: str = "seq",
    time_col: str = "tick_time",
) -> DataFrame:
    """One stand-in trade per tick.

    ``seq`` is copied and ``timestamp`` is the tick time. ``id`` is a whole
    number in 1..9,999,999, ``quantity`` in 1..1,000, ``price`` a double in
    [40, 300), and each string field a value of its list in ``domains``.
    """
    seq = F.col(seq_col)
    out = ticks.select(
        seq.alias("seq"),
        _whole(seed, "id", seq, *ID_RANGE).alias("id"),
        _uniform(seed, "price", seq, *PRICE_RANGE).alias("price"),
        _whole(seed, "quantity", seq, *QUANTITY_RANGE).alias("quantity"),
        F.col(time_col).alias("timestamp"),
        *[_draw(seed, name, seq).alias(f"__{name}_draw") for name in LIST_FIELDS],
    )
    for name in LIST_FIELDS:
        values = _indexed_list(domains, name)
        size = domains.filter(F.col("list_name") == F.lit(name)).select(F.count("*")).scalar()
        # A list missing from the lookup gives NULL rather than a division by zero.
        position = F.when(size > 0, F.pmod(F.col(f"__{name}_draw"), size))
        out = out.withColumn(f"__{name}_pos", position).join(values, f"__{name}_pos", "left")
    return out.select(
        "seq", "id", "symbol", "price", "broker", "quantity", "currency", "exchange", "timestamp"
    )
