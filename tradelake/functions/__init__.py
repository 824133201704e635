"""Column expressions shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from tradelake.functions.text import UNICODE_WHITE_SPACE, quote_name, strip_white_space, trim_spaces
from tradelake.functions.time import (
    EPOCH_DECIMAL,
    EPOCH_SECONDS_MAX,
    EPOCH_SECONDS_MIN,
    epoch_micros_to_seconds,
    epoch_seconds_time,
    iso_date_time_text,
    native_trade_time,
    trade_time,
    variant_seconds,
)

__all__ = [
    "EPOCH_DECIMAL",
    "EPOCH_SECONDS_MAX",
    "EPOCH_SECONDS_MIN",
    "UNICODE_WHITE_SPACE",
    "epoch_micros_to_seconds",
    "epoch_seconds_time",
    "iso_date_time_text",
    "native_trade_time",
    "quote_name",
    "strip_white_space",
    "trade_time",
    "variant_seconds",
    "trim_spaces",
]
