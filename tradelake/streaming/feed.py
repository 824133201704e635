"""Streaming publish: a stream of rows, or of ticks made into stand-in trades, to a topic.

Each micro-batch is published with ``publish`` inside ``foreachBatch``, so a
key's records keep their order within a batch and batches follow one another.
A batch replayed after a failure is published again: like any producer that
retries, the feed is at least once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.synth import synthesize_trades
from tradelake.schemas import TRADE
from tradelake.sinks.layers import DEFAULT_TRIGGER, write_batches
from tradelake.sinks.publish import publish
from tradelake.sources.topic import FileTopic, KafkaTopic


def start_publish(
    df: DataFrame,
    topic: KafkaTopic | FileTopic,
    checkpoint: str,
    *,
    key_col: str = "symbol",
    fields: Sequence[str] | None = None,
    order_by: str | None = None,
    trigger: str | None = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish every row of the streaming frame ``df`` to ``topic``, keyed by ``key_col``."""

    # Next free offset per partition, carried from batch to batch so that a
    # file topic's offsets are read once per run rather than once per batch.
    state: dict[str, dict[int, int] | None] = {"next": None}

    def handler(batch: DataFrame, batch_id: int) -> None:
        state["next"] = publish(
            batch, topic, key_col=key_col, fields=fields, order_by=order_by,
            next_offsets=state["next"], report_next_offsets=True,
        )

    return write_batches(df, handler, checkpoint, trigger=trigger)


def start_feed(
    ticks: DataFrame,
    domains: DataFrame,
    topic: KafkaTopic | FileTopic,
    checkpoint: str,
    *,
    seed: int,
    trigger: str | None = DEFAULT_TRIGGER,
    seq_col: str = "seq",
    time_col: str = "tick_time",
) -> StreamingQuery:
    """Feed ``topic`` with one stand-in trade per tick, keyed by ticker, in tick-time order.

    ``ticks`` may be any stream with a sequence number and a time, for
    instance Spark's ``rate-micro-batch`` source for a load test.
    """
    trades = synthesize_trades(ticks, domains, seed, seq_col=seq_col, time_col=time_col)
    return start_publish(
        trades, topic, checkpoint, fields=TRADE.fieldNames(), order_by="timestamp", trigger=trigger
    )
