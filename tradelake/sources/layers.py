"""Reading a Parquet layer, as a batch or as a stream, with a declared schema.

The schema is applied on read: no inference, so a declared column missing
from the files reads as NULL and a binary column may be read as text. A
directory written by a streaming file sink is read through its
``_spark_metadata`` commit log, so files a failed batch left behind are
never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_layer(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """The layer at ``path`` with ``schema``; a streaming frame if ``streaming``.

    ``options`` pass through to the reader, e.g. ``maxFilesPerTrigger`` or
    ``maxBytesPerTrigger`` to bound a micro-batch, or ``pathGlobFilter``.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema).options(**options).parquet(path)
