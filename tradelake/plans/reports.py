"""Reports over the layers: price bars, turnover, and what a warehouse load lost or doubled."""

from __future__ import annotations

import logging
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.repeats import repeated_runs
from tradelake.schemas import RECORD_ID, TRADE_FIELDS
from tradelake.session import checkpoint_root, load_table

log = logging.getLogger(__name__)


def price_bars(trades: DataFrame, seconds: int = 3600) -> DataFrame:
    """Open, high, low, close, volume and number of trades per symbol, currency and bar.

    ``trades`` are refined rows with their topic, partition and offset; a message
    delivered again counts once. Bars are ``seconds`` long and start at multiples of
    that since 1970 UTC, whatever the session's time zone. ``trades`` may be a stream. A trade without a symbol,
    currency, time or price is left out; a missing quantity adds nothing.
    """
    valid = F.col("price").isNotNull() & ~F.isnan("price")
    for name in ("symbol", "currency", "timestamp"):
        valid &= F.col(name).isNotNull()
    order = F.struct("timestamp", "partition", "offset")
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / seconds) * seconds)
    return (
        trades.filter(valid)
        .dropDuplicates(list(RECORD_ID))
        .groupBy("symbol", "currency", start.alias("bar_start"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce(F.nanvl("quantity", F.lit(0.0)), F.lit(0.0))).alias("volume"),
            F.count("*").alias("trades"),
        )
    )


def turnover(trades: DataFrame) -> DataFrame:
    """Traded value and number of trades by day, broker and venue, with all subtotals.

    Each currency is split in all eight ways; ``by_date``, ``by_broker`` and
    ``by_exchange`` tell a subtotal from a group of missing values. Days are UTC. A trade
    whose price or quantity is missing or NaN is left out. Trades are summed to the
    finest groups first, so only those are repeated for the eight ways.
    """
    splits = {"by_date": "trade_date", "by_broker": "broker", "by_exchange": "exchange"}
    names = list(splits.values())
    valid = F.lit(True)
    for name in ("price", "quantity"):
        valid &= F.col(name).isNotNull() & ~F.isnan(name)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    finest = (
        trades.filter(valid)
        .groupBy("currency", day.alias("trade_date"), "broker", "exchange")
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("turnover"), F.count("*").alias("trades"))
    )
    ways = [["currency", *way] for n in range(len(names) + 1) for way in combinations(names, n)]
    return (
        finest.groupingSets(ways, "currency", *names)
        .agg(
            *((F.grouping(name) == 0).alias(flag) for flag, name in splits.items()),
            F.sum("turnover").alias("turnover"), F.sum("trades").alias("trades"),
        )
        .select("currency", *splits, *names, "turnover", "trades")
    )


def warehouse_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Turnover of the warehouse trades."""
    return turnover(load_table(spark, root, "warehouse_trades"))


def reconcile(silver: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Trades that ``silver`` and ``warehouse`` do not hold equally often.

    A trade is its eight columns together; nulls equal nulls. ``silver_rows`` and
    ``gold_rows`` say how often each table holds it. Both tables are counted in one
    aggregation, which combines repeats before the shuffle.
    """
    sides = [
        table.select(*TRADE_FIELDS, F.lit(a).alias("silver"), F.lit(b).alias("gold"))
        for table, a, b in ((silver, 1, 0), (warehouse, 0, 1))
    ]
    return (
        sides[0].union(sides[1])
        .groupBy(*TRADE_FIELDS)
        .agg(F.sum("silver").alias("silver_rows"), F.sum("gold").alias("gold_rows"))
        .filter("silver_rows != gold_rows")
    )


def reconciled_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Trades that the logged warehouse load lost or doubled, against the silver layer."""
    return reconcile(load_table(spark, root, "refined_trades"), load_table(spark, root, "warehouse_log"))


def replayed_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of consecutive warehouse rows that replayed loads appended again.

    How many rows that doubled in all, each counted once, goes to the log.
    """
    checkpoint_root(spark)
    blocks = repeated_runs(load_table(spark, root, "warehouse_log"), "append_no", TRADE_FIELDS)
    blocks = blocks.checkpoint()
    log.info("rows in blocks appended again: %s", blocks.agg(F.sum("fresh_rows")).first()[0] or 0)
    return blocks.drop("fresh_rows")
