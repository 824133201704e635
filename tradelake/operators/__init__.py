"""DataFrame operators: decoding, cleaning, refining, synthesis, numbering, repeats."""

from tradelake.operators.clean import (
    conform,
    flatten_struct,
    round_columns,
    strip_column_names,
    trim_strings,
)
from tradelake.operators.messages import decode_messages, encode_messages, read_trade_times
from tradelake.operators.refine import refine
from tradelake.operators.repeats import repeated_runs
from tradelake.operators.sequence import number_within
from tradelake.operators.synth import synthesize_trades

__all__ = [
    "conform",
    "flatten_struct",
    "number_within",
    "read_trade_times",
    "refine",
    "repeated_runs",
    "round_columns",
    "strip_column_names",
]
