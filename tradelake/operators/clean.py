"""Cleaning and shaping operators: flatten, strip names, trim, round, conform.

Each is a ``DataFrame -> DataFrame`` function built from one ``select`` over
native expressions, so it works the same on batch and streaming frames and
adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.text import quote_name, strip_white_space, trim_spaces


def _col(name: str):
    return F.col(quote_name(name))


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns, in order.

    The fields take the struct's place among the columns. A NULL struct gives
    NULL in every field. Field names are used as they are, dots included.
    """
    field = df.schema[column]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"column {column!r} is {field.dataType.simpleString()}, not a struct")
    inner = [f.name for f in field.dataType.fields]
    others = [c for c in df.columns if c != column]
    clash = sorted(set(inner) & set(others))
    if clash:
        raise ValueError(f"struct fields {clash} collide with existing columns")
    out = []
    for c in df.columns:
        if c == column:
            out.extend(_col(column).getField(name).alias(name) for name in inner)
        else:
            out.append(_col(c))
    return df.select(*out)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every column name.

    Values, types and order are kept. Names that become equal once stripped
    are refused before any work is done, since the result would be ambiguous.
    """
    stripped = [strip_white_space(c) for c in df.columns]
    empty = [c for c, new in zip(df.columns, stripped) if not new]
    if empty:
        raise ValueError(f"column names {empty!r} are only white space")
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, stripped):
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both become {new!r} once stripped"
            )
        seen[new] = original
    if stripped == df.columns:
        return df
    return df.toDF(*stripped)


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Remove leading and trailing spaces from every top-level string column.

    Only U+0020 is removed; other white space stays, and an all-space value
    becomes ``""``. Names, order and non-string columns are unchanged.
    Columns named in ``exclude`` are left as they are.
    """
    skip = set(exclude)
    out = [
        trim_spaces(_col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in skip
        else _col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*out)


def round_columns(df: DataFrame, scales: Mapping[str, int]) -> DataFrame:
    """Round the named columns in place, half away from zero.

    Spark rounds a double on its shortest decimal text, so 128.015 gives
    128.02. NULL and NaN pass through and the type is kept.
    """
    missing = [c for c in scales if c not in df.columns]
    if missing:
        raise ValueError(f"columns to round are missing: {missing}")
    out = [
        F.round(_col(c), scales[c]).alias(c) if c in scales else _col(c) for c in df.columns
    ]
    return df.select(*out)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape ``df`` to ``schema``: declared columns in declared order and type.

    Names match exactly, case included. Undeclared columns are dropped and a
    declared column that ``df`` lacks comes out NULL in every row. A column
    of another type is cast to the declared one.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    # Spark looks names up without regard to case, so columns are numbered first.
    place = {name: f"c{i}" for i, name in enumerate(df.columns)}
    df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    out = []
    for f in schema.fields:
        if f.name not in present:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            out.append(F.col(place[f.name]).alias(f.name))
        else:
            out.append(F.col(place[f.name]).cast(f.dataType).alias(f.name))
    return df.select(*out)
