"""Topic records to typed rows and back.

``decode_messages`` reads a payload as one JSON object, white space around it allowed:

* exact, case-sensitive field names; unknown fields are skipped;
* the last of a repeated field wins;
* a mistyped field alone becomes NULL (an integer field needs a JSON integer
  in range, a double field a JSON number or a bare NaN or Infinity; a string
  field takes the text of any other scalar, so ``12`` gives ``"12"``);
* a NULL, empty, truncated or non-object payload, or one with anything after
  the object, gives NULL in every field.

``encode_messages`` is the inverse: the UTF-8 bytes of a key column and a
UTF-8 JSON object, with timestamps written as decimal epoch seconds.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.text import quote_name
from tradelake.functions.time import (
    epoch_micros_to_seconds,
    native_trade_time,
    trade_time,
    variant_seconds,
)
from tradelake.schemas import TRADE

#: Readings of a time field: ``epoch_or_text`` accepts epoch numbers, numeric text and
#: ISO date-time text; under ``native``, fractional epoch seconds are NULL.
TIME_MODES = ("epoch_or_text", "native")

_TEXT, _PARSED, _PAYLOAD, _AGAIN = "__text", "__parsed", "__payload", "__again"

#: Field of the end mark; no sender can know it.
_END = f"end_{uuid.uuid4().hex}"


def _parse(text: Column, schema: T.StructType) -> Column:
    """The JSON values in ``text`` and an end mark after them, as an array of ``schema``.

    The parser ignores what follows a complete value, so the text is read inside an
    array: anything after the object then breaks the array, or keeps the mark from being
    its second element.
    """
    marked = T.StructType([*schema.fields, T.StructField(_END, T.BooleanType())])
    inside = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    return F.from_json(inside, T.ArrayType(marked), {"allowSingleQuotes": "false"})


def _only_object(parsed: Column) -> Column:
    ended = (F.size(parsed) == 2) & F.get(parsed, 1).getField(_END)
    return F.when(ended, F.get(parsed, 0))


def _is_doubtful(field: T.StructField, value: Column) -> Column | None:
    """Whether ``value`` may come from a JSON value of a type that the field refuses.

    The parser gives objects and arrays as text to string fields, and reads quoted
    names of special numbers in double fields.
    """
    if isinstance(field.dataType, T.StringType):
        return value.startswith("{") | value.startswith("[")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.isnan(value) | (F.abs(value) == float("inf"))
    return None


def _parse_payloads(
    df: DataFrame, keep: Sequence[Column], text: Column, schema: T.StructType
) -> DataFrame:
    """``keep`` and the payload struct of each row, time fields as variants.

    A payload is parsed once. Only one with a doubtful value (see ``_is_doubtful``) is
    parsed again for the types of its values. Each step is a projection of its own, so
    that no parse is repeated for each reference to it.
    """
    variants = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields])
    wire = T.StructType([
        variants[f.name] if isinstance(f.dataType, T.TimestampType) else f for f in schema.fields
    ])
    payload = F.col(_PAYLOAD)
    doubts = {f.name: _is_doubtful(f, payload.getField(f.name)) for f in schema.fields}
    doubts = {name: doubt for name, doubt in doubts.items() if doubt is not None}
    parsed = df.select(*keep, text.alias(_TEXT)).select("*", _parse(F.col(_TEXT), wire).alias(_PARSED))
    parsed = parsed.select("*", _only_object(F.col(_PARSED)).alias(_PAYLOAD)).drop(_PARSED)
    if doubts:
        again = F.get(_parse(F.col(_TEXT), variants), 0)
        any_doubt = F.greatest(*doubts.values(), F.lit(False))
        parsed = parsed.select("*", F.when(any_doubt, again).alias(_AGAIN))

    def checked(field: T.StructField) -> Column:
        value = payload.getField(field.name)
        if field.name not in doubts:
            return value
        is_text = F.schema_of_variant(F.col(_AGAIN).getField(field.name)) == "STRING"
        fits = is_text if isinstance(field.dataType, T.StringType) else ~is_text
        return F.when(~F.coalesce(doubts[field.name], F.lit(False)) | fits, value)

    fields = F.struct(*(checked(f).alias(f.name) for f in schema.fields))
    return parsed.withColumn(_PAYLOAD, fields).drop(_TEXT, _AGAIN)


def payload_values(value: Column, schema: T.StructType = TRADE) -> Column:
    """What the payload ``value`` (bytes) holds in each field of ``schema``, as variants.

    NULL if it is not one JSON object. This is for looking into payloads; it reads them
    by the same rules as ``decode_messages`` but refuses no type.
    """
    variants = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields])
    return _only_object(_parse(F.make_valid_utf8(value.cast("string")), variants))


def _with_time_parts(df: DataFrame, times: Sequence[str], *, seconds: bool) -> DataFrame:
    """Add what the readings of each time field refer to several times."""
    fields = {name: F.col(_PAYLOAD).getField(name) for name in times}

    def part(name: str, what: str) -> Column:
        return F.col(quote_name(f"__{name}_{what}"))

    df = df.select("*", *(F.schema_of_variant(v).alias(f"__{n}_kind") for n, v in fields.items()))
    df = df.select("*", *(
        F.when(part(n, "kind") == "STRING", F.try_variant_get(v, "$", "string")).alias(f"__{n}_text")
        for n, v in fields.items()
    ))
    if not seconds:
        return df
    return df.select("*", *(
        variant_seconds(v, part(n, "kind"), part(n, "text")).alias(f"__{n}_seconds")
        for n, v in fields.items()
    ))


def _read_time(name: str, time_mode: str) -> Column:
    kind, text, seconds = (
        F.col(quote_name(f"__{name}_{part}")) for part in ("kind", "text", "seconds")
    )
    if time_mode == "native":
        return native_trade_time(F.col(_PAYLOAD).getField(name), kind, text)
    return trade_time(seconds, text)


def decode_messages(
    df: DataFrame,
    schema: T.StructType = TRADE,
    *,
    time_mode: str = "epoch_or_text",
    keep: Sequence[str] = ("key",),
    value_col: str = "value",
) -> DataFrame:
    """Decode topic records into typed fields, one row per record.

    ``keep`` names envelope columns to carry before the payload fields;
    ``key`` is read as UTF-8 text. Nothing is trimmed or rounded here.
    """
    if time_mode not in TIME_MODES:
        raise ValueError(f"time_mode must be one of {TIME_MODES}, not {time_mode!r}")
    # Envelope columns may share names with payload fields, so they travel under others.
    kept = [f"__keep_{i}" for i in range(len(keep))]
    carried = [F.col(quote_name(c)).alias(k) for c, k in zip(keep, kept, strict=True)]
    text = F.make_valid_utf8(F.col(quote_name(value_col)).cast("string"))
    times = [f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType)]
    parsed = _with_time_parts(
        _parse_payloads(df, carried, text, schema), times, seconds=time_mode != "native"
    )
    return parsed.select(
        *[
            (F.col(k).cast("string") if c == "key" else F.col(k)).alias(c)
            for c, k in zip(keep, kept, strict=True)
        ],
        *[
            (_read_time(f.name, time_mode) if f.name in times else F.col(_PAYLOAD).getField(f.name))
            .alias(f.name)
            for f in schema.fields
        ],
    )


def _add_members(text: Column, members: Sequence[Column]) -> Column:
    """The JSON object ``text`` with those of ``members`` that are not NULL added."""
    if not members:
        return text
    fields = F.regexp_replace(text, r"^[{]|[}]$", "")
    added = F.concat(
        F.lit("{"), F.concat_ws(",", F.when(fields != "", fields), *members), F.lit("}")
    )
    return F.when(F.coalesce(*members).isNull(), text).otherwise(added)


def encode_messages(
    df: DataFrame,
    key_col: str = "symbol",
    fields: Sequence[str] | None = None,
    *,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode rows as topic records: ``key`` and ``value`` as UTF-8 bytes.

    ``key`` is the text of ``key_col`` exactly as stored; ``value`` is a JSON
    object of ``fields`` (all columns by default). Timestamps become decimal
    epoch seconds with microseconds; NULL fields are left out. NaN and
    infinities are written bare, at the end of the object. ``keep`` carries
    further columns through, for ordering or partitioning.
    """
    names = list(fields) if fields is not None else [c for c in df.columns if c not in keep]
    types = {f.name: f.dataType for f in df.schema.fields}
    members, special = [], []
    for name in names:
        c = F.col(quote_name(name))
        if isinstance(types[name], (T.TimestampType, T.TimestampNTZType)):
            c = epoch_micros_to_seconds(c)
        elif isinstance(types[name], (T.DoubleType, T.FloatType)):
            # The JSON writer would quote these, and a quoted number reads as NULL.
            is_special = F.isnan(c) | (F.abs(c) == float("inf"))
            label = F.lit(f"{json.dumps(name, ensure_ascii=False)}:")
            special.append(F.when(is_special, F.concat(label, c.cast("string"))))
            c = F.when(~is_special, c)
        members.append(c.alias(name))
    return df.select(
        F.col(quote_name(key_col)).cast("string").cast("binary").alias("key"),
        _add_members(F.to_json(F.struct(*members)), special).cast("binary").alias("value"),
        *[F.col(quote_name(c)) for c in keep],
    )


def read_trade_times(
    df: DataFrame,
    *,
    keep: Sequence[str] = ("topic", "partition", "offset"),
    value_col: str = "value",
    time_field: str = "timestamp",
) -> DataFrame:
    """Each record's trade time read both ways, beside the ``keep`` columns.

    ``trade_time`` is the default reading (epoch numbers, numeric text and
    ISO date-time text); ``trade_time_native`` the one under which fractional
    epoch seconds are NULL. Both come from one parse.
    """
    schema = T.StructType([T.StructField(time_field, T.TimestampType())])
    carried = [F.col(quote_name(c)) for c in keep]
    text = F.make_valid_utf8(F.col(quote_name(value_col)).cast("string"))
    parsed = _parse_payloads(df, carried, text, schema)
    parsed = _with_time_parts(parsed, [time_field], seconds=True)
    return parsed.select(
        *carried,
        _read_time(time_field, "epoch_or_text").alias("trade_time"),
        _read_time(time_field, "native").alias("trade_time_native"),
    )
