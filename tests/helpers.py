from pyspark.sql import types as T

from tradelake.schemas import ENVELOPE


def envelopes(spark, payloads, keys=None):
    """Topic records with the given payload texts (None for a NULL value)."""
    keys = keys or ["V"] * len(payloads)
    rows = [
        (
            None if k is None else bytearray(k.encode()),
            None if p is None else bytearray(p.encode() if isinstance(p, str) else p),
            "trades",
            0,
            i,
            None,
            0,
        )
        for i, (k, p) in enumerate(zip(keys, payloads))
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def rows_as_dicts(df, order="offset"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def as_text_times(df):
    return df.select(*[
        df[c].cast("string").alias(c) if isinstance(f.dataType, T.TimestampType) else df[c]
        for c, f in zip(df.columns, df.schema.fields)
    ])
