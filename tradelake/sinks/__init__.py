"""Sinks: Parquet layers, per-batch handlers, warehouse tables and topics."""

from tradelake.sinks.layers import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    CheckpointMismatch,
    write_batches,
    write_layer,
)
from tradelake.sinks.publish import kafka_sink_options, publish

__all__ = [
    "AVAILABLE_NOW",
    "DEFAULT_TRIGGER",
    "CheckpointMismatch",
    "kafka_sink_options",
    "publish",
    "write_batches",
    "write_layer",
]
