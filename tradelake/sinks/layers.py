"""Streaming writers: Parquet layers and per-batch handlers.

A file-sink directory and its checkpoint are a pair. The sink's
``_spark_metadata`` log names the files of every committed batch and the
checkpoint records how far the source was read. Given a new checkpoint over
an old sink directory, Spark would replay batch ids the sink already holds
and silently skip them, so ``write_layer`` refuses that combination.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradelake import fs

#: The layers' default: a micro-batch every 30 seconds.
DEFAULT_TRIGGER = "30 seconds"

#: Trigger for bounded runs: take everything available, in as many batches
#: as the source's rate limits ask for, then stop.
AVAILABLE_NOW = "available_now"

#: Triggers under which a query stops by itself once its input is taken.
BOUNDED_TRIGGERS = (AVAILABLE_NOW, "once")


class CheckpointMismatch(RuntimeError):
    """A fresh checkpoint was given for an output that already holds batches."""


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``"30 seconds"`` style intervals, ``"available_now"``, ``"once"`` or None."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def checkpoint_started(spark, checkpoint: str) -> bool:
    """Whether a query has already started on ``checkpoint``."""
    return fs.exists(spark, f"{checkpoint.rstrip('/')}/metadata")


def sink_has_batches(spark, path: str) -> bool:
    """Whether a file-sink directory holds committed batches or data files."""
    # The sink's log is small: one file per batch, compacted every few batches.
    log = f"{path.rstrip('/')}/_spark_metadata"
    if any(not n.startswith(".") for n in fs.list_names(spark, log)):
        return True
    return fs.any_visible(spark, path)


def guard_checkpoint(spark, path: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint over an output that already holds batches."""
    if not checkpoint_started(spark, checkpoint) and sink_has_batches(spark, path):
        raise CheckpointMismatch(
            f"{path} already holds committed batches but checkpoint {checkpoint} is new; "
            "resume with the layer's own checkpoint or write to a new directory"
        )


def write_layer(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str | None = DEFAULT_TRIGGER,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append a streaming frame to the Parquet layer at ``path``.

    Exactly once: the sink commits each batch's files to its log together
    with the checkpoint, so a restart neither loses nor repeats a batch.
    """
    guard_checkpoint(df.sparkSession, path, checkpoint)
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start(path)


def write_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    trigger: str | None = None,
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Hand every micro-batch and its id to ``handler(batch_df, batch_id)``.

    Batch ids start at 0 under a new checkpoint and rise by one per batch; a
    restart replays an uncommitted batch with the same id and the same rows.
    The handler runs on the driver, while the batch's rows stay on the
    executors. ``output_mode`` is ``"update"`` for a stream of changing aggregates.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return apply_trigger(writer, trigger).start()
