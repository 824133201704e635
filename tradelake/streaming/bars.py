"""Price bars that follow the trade stream.

A trade may come days late and still changes its bar, so no bar is ever closed. Each
micro-batch appends the bars that it changed, as a new version, and a reader takes the last
version of each. The state holds every message's identity, to count a message that is
delivered again once, and the running bars. Keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.refine import refine
from tradelake.plans.reports import price_bars
from tradelake.schemas import ENVELOPE, RECORD_ID
from tradelake.sinks.layers import DEFAULT_TRIGGER, write_batches
from tradelake.sinks.tables import Target, read_table
from tradelake.sources.layers import read_layer
from tradelake.streaming.layers import gold_batch_writer, guard_gold_checkpoint, wait_for_path

_BAR = ("symbol", "currency", "bar_start")
_VALUES = ("open", "high", "low", "close", "volume", "trades")

#: What ``start_bars`` appends: each bar as it was after a micro-batch.
BAR_VERSIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("bar_start", T.TimestampType()),
    *(T.StructField(name, T.DoubleType()) for name in ("open", "high", "low", "close", "volume")),
    T.StructField("trades", T.LongType()),
    T.StructField("version", T.LongType()),
])


def start_bars(
    spark: SparkSession,
    bronze: str,
    target: Target,
    checkpoint: str,
    *,
    seconds: int = 3600,
    trigger: str | None = DEFAULT_TRIGGER,
    wait: float | None = None,
    **source_options: str,
) -> StreamingQuery:
    """Keep price bars of ``seconds`` of all records in the bronze layer.

    ``target`` takes the changed bars of each micro-batch; it should be replay-safe and
    belongs to this query, since versions count from 0 under a new checkpoint.
    """
    wait_for_path(spark, bronze, wait)
    guard_gold_checkpoint(spark, target, checkpoint)
    records = read_layer(spark, bronze, ENVELOPE, streaming=True, **source_options)
    bars = price_bars(refine(records, keep=RECORD_ID), seconds)
    append = gold_batch_writer(target, checkpoint)

    def write(changed: DataFrame, batch_id: int) -> None:
        append(changed.withColumn("version", F.lit(batch_id).cast("long")), batch_id)

    return write_batches(bars, write, checkpoint, trigger=trigger, output_mode="update")


def current_bars(spark: SparkSession, target: Target) -> DataFrame:
    """The bars as the last micro-batch left them."""
    last = F.max_by(F.struct(*_VALUES), "version").alias("last")
    versions = read_table(spark, target, BAR_VERSIONS)
    return versions.groupBy(*_BAR).agg(last).select(*_BAR, "last.*")
