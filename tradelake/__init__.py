"""tradelake: turn streams of keyed JSON trade messages into clean tables.

Raw topic records land unchanged in a bronze Parquet layer, are parsed and
cleaned into a silver layer, and are appended to a warehouse (gold) table.
Every transform is a DataFrame function built from native Spark expressions,
so one definition serves batch backfills and Structured Streaming.
"""

from tradelake.operators.clean import (
    conform,
    flatten_struct,
    round_columns,
    strip_column_names,
    trim_strings,
)
from tradelake.operators.messages import decode_messages, encode_messages
from tradelake.operators.refine import refine
from tradelake.schemas import ENVELOPE, ENVELOPE_TEXT, SILVER, TRADE

__all__ = [
    "ENVELOPE",
    "ENVELOPE_TEXT",
    "SILVER",
    "TRADE",
    "conform",
    "flatten_struct",
    "refine",
    "round_columns",
    "strip_column_names",
]
