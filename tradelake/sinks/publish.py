"""Publishing trades to a topic, keyed by ticker.

A keyed topic keeps one key's records in one partition, and a partition is
a log read in offset order. Publishing therefore has two duties: place all
of a key's records in one partition and, when an order column is given,
give them rising offsets in that order.

* Kafka: the broker assigns partitions (by key hash) and offsets (in send
  order). Spark's Kafka sink sends each task's rows in task order, so the
  records are hash-partitioned by key and sorted within partitions before
  the write; each key is then sent by one task, in order.
* File topic: partitions and offsets are computed here. The partition is a
  hash of the key; offsets are numbered exactly and in parallel
  (``number_within``), continuing after the records the topic already
  holds, so a hot key does not become a single task.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import fs
from tradelake.operators.messages import encode_messages
from tradelake.operators.sequence import number_within
from tradelake.schemas import ENVELOPE
from tradelake.sources.topic import FileTopic, KafkaTopic

#: Partitions of a new file topic, as the trade topic has.
DEFAULT_PARTITIONS = 9

#: A file topic's description, beside its records; readers skip ``_`` files.
TOPIC_FILE = "_topic.json"

_ORDER = "__order"


def kafka_sink_options(topic: KafkaTopic) -> dict[str, str]:
    """The options Spark's Kafka sink is given for ``topic``."""
    return {"kafka.bootstrap.servers": topic.servers, "topic": topic.name, **topic.options}


def key_partition(key, partitions: int):
    """The topic partition of a key: a stable hash, modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def kafka_records(records: DataFrame, *, ordered: bool) -> DataFrame:
    """Records laid out for Spark's Kafka sink.

    Ordered: hash-partitioned by key and sorted by key and order within each
    task, so each key is sent by one task, in order. Records without a key have no
    order to keep; they are spread over all tasks.
    """
    if ordered:
        spread = F.when(F.col("key").isNull(), F.xxhash64("value", _ORDER))
        records = records.repartition(F.col("key"), spread).sortWithinPartitions("key", _ORDER)
    return records.select("key", "value")


def file_topic_partitions(spark, topic: FileTopic, default: int) -> int:
    """The partition count of a file topic: as recorded, as held, or ``default`` if new.

    A key's partition depends on the count, so it never changes once a topic
    exists: a new topic records it in ``_topic.json``; a topic written
    elsewhere without that file keeps the partitions its records use.
    """
    text = fs.read_text(spark, f"{topic.path.rstrip('/')}/{TOPIC_FILE}")
    if text is not None:
        return int(json.loads(text)["partitions"])
    if fs.has_data(spark, topic.path):
        held = spark.read.schema(ENVELOPE).parquet(topic.path).agg(F.max("partition")).first()[0]
        if held is not None:
            return int(held) + 1
    return default


def topic_next_offsets(spark, topic: FileTopic) -> dict[int, int]:
    """Each partition's next free offset in a file topic (empty for a new topic).

    Reads only ``partition`` and ``offset``, aggregated map-side to one row
    per partition.
    """
    if not fs.has_data(spark, topic.path):
        return {}
    ends = (
        spark.read.schema(ENVELOPE)
        .parquet(topic.path)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("next"))
        .collect()
    )
    return {int(r["partition"]): int(r["next"]) for r in ends if r["partition"] is not None}


def _record_topic(spark, topic: FileTopic, name: str, partitions: int) -> None:
    path = f"{topic.path.rstrip('/')}/{TOPIC_FILE}"
    if not fs.exists(spark, path):
        fs.write_text(spark, path, json.dumps({"name": name, "partitions": partitions}))


def _records(df: DataFrame, key_col: str, fields: Sequence[str] | None, order_by: str | None):
    keep = [_ORDER] if order_by else []
    source = df.withColumn(_ORDER, F.col(order_by)) if order_by else df
    names = list(fields) if fields is not None else list(df.columns)
    return encode_messages(source, key_col, names, keep=keep)


def publish(
    df: DataFrame,
    topic: KafkaTopic | FileTopic,
    *,
    key_col: str = "symbol",
    fields: Sequence[str] | None = None,
    order_by: str | None = None,
    topic_name: str = "trades",
    partitions: int = DEFAULT_PARTITIONS,
    next_offsets: Mapping[int, int] | None = None,
    report_next_offsets: bool = False,
) -> dict[int, int] | None:
    """Send every row of ``df`` to ``topic`` as one record keyed by ``key_col``.

    With ``order_by``, each key's records reach the topic in that column's
    order (ties in any order). For a file topic, ``topic_name`` and
    ``partitions`` describe the topic when it is new; an existing topic keeps
    its own partition count.

    With ``report_next_offsets``, a file topic's publish returns each
    partition's next free offset (one entry per partition); it costs one
    aggregation over the rows just published. Passing that back as
    ``next_offsets`` on the next call, as a streaming publisher does batch
    after batch, saves reading the topic's offsets again; without it they are
    read from the topic.
    """
    records = _records(df, key_col, fields, order_by)
    if isinstance(topic, KafkaTopic):
        (
            kafka_records(records, ordered=bool(order_by))
            .write.format("kafka")
            .options(**kafka_sink_options(topic))
            .save()
        )
        return
    spark = df.sparkSession
    partitions = file_topic_partitions(spark, topic, partitions)
    records = records.withColumn("partition", key_partition(F.col("key"), partitions))
    order = [F.col(_ORDER)] if order_by else []
    if next_offsets is None:
        next_offsets = topic_next_offsets(spark, topic)
    start = None
    if next_offsets:
        # Continue each partition after its last offset: one row per partition.
        ends = spark.createDataFrame(
            [(int(p), int(o)) for p, o in next_offsets.items()], "partition int, __next long"
        )
        records = records.join(F.broadcast(ends), "partition", "left")
        start = F.coalesce(F.col("__next"), F.lit(0))
    numbered = number_within(records, "partition", order, start=start)
    out = numbered.select(
        "key",
        "value",
        F.lit(topic_name).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    # The description comes first: a stop between the two must not change where keys go.
    _record_topic(spark, topic, topic_name, partitions)
    out.write.mode("append").parquet(topic.path)
    if not report_next_offsets:
        return None
    # The numbered rows are materialised, so this reads a checkpoint, not the input.
    written = numbered.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()
    return {**next_offsets, **{int(r["partition"]): int(r["next"]) for r in written}}
