"""The silver refine: raw topic records to clean, typed trades.

decode (bytes to text, JSON parse, trade-time conversion, flatten) ->
round price to 2 decimals -> strip column names -> trim string values.
Every step is a projection, so the whole refine is one narrow stage with a
single JSON parse, on batch and streaming frames alike. Rows in equal rows
out: nothing is filtered or deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.text import quote_name
from tradelake.operators.clean import round_columns, strip_column_names, trim_strings
from tradelake.operators.messages import decode_messages, payload_values
from tradelake.schemas import RECORD_ID, TRADE

PRICE_SCALE = {"price": 2}


def refine(
    df: DataFrame,
    *,
    time_mode: str = "epoch_or_text",
    keep: Sequence[str] = ("key",),
    schema: T.StructType = TRADE,
    scales: Mapping[str, int] | None = None,
) -> DataFrame:
    """Clean rows from topic records (``key``, ``value`` and any ``keep``).

    ``schema`` is the payload's declared schema (trades by default) and
    ``scales`` the columns to round (price to 2 decimals by default; columns
    the schema lacks are skipped). String columns, the key included, lose
    their outer spaces. Lineage columns (topic, partition, offset) are
    carried unchanged.
    """
    decoded = decode_messages(df, schema, time_mode=time_mode, keep=keep)
    wanted = PRICE_SCALE if scales is None else scales
    rounded = round_columns(decoded, {c: n for c, n in wanted.items() if c in decoded.columns})
    named = strip_column_names(rounded)
    return trim_strings(named, exclude=RECORD_ID)


def refine_losses(
    df: DataFrame, *, time_mode: str = "epoch_or_text", schema: T.StructType = TRADE
) -> DataFrame:
    """What ``refine`` turns into NULL: (topic, partition, offset, field, value) of each loss.

    ``field`` is ``payload`` if the value is not one JSON object, else a field that the
    object holds with something that does not fit. A field that is missing or null there
    is no loss. ``value`` is the payload as sent. A message delivered again counts once.
    Only lost rows are moved to find those.
    """
    refined = refine(df, time_mode=time_mode, keep=(*RECORD_ID, "value"), schema=schema)
    held = refined.withColumn("__held", payload_values(F.col("value"), schema))

    def lost(name: str) -> Column:
        sent = F.schema_of_variant(F.col("__held").getField(name))
        return F.when(F.col(quote_name(name)).isNull() & (sent != "VOID"), F.lit(name))

    fields = F.array_compact(F.array(*(lost(name) for name in schema.fieldNames())))
    every = F.when(F.col("__held").isNull(), F.array(F.lit("payload"))).otherwise(fields)
    return (
        held.select(*RECORD_ID, F.explode(every).alias("field"), "value")
        .dropDuplicates([*RECORD_ID, "field"])
    )
