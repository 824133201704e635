"""Small file-system checks through Hadoop's FileSystem API.

Paths may be any Hadoop-compatible URI (local, HDFS, object stores), so
existence checks and tiny marker files go through the JVM's file system
rather than Python's ``os`` module. Only metadata and small files are
touched here; data always moves through Spark readers and writers.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Files renamed at once.
_MOVES = 32


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def move_all(spark: SparkSession, source: str, target: str, names: dict[str, str]) -> None:
    """Rename files of the folder ``source`` into ``target``, under the names given.

    Many renames run at once, since an object store copies a file to rename it. All are
    tried; the first that failed raises.
    """

    def move(name: str) -> None:
        p, fs = _path(spark, f"{source}/{name}")
        if not fs.rename(p, _path(spark, f"{target}/{names[name]}")[0]):
            raise OSError(f"could not move {source}/{name} to {target}")

    with ThreadPoolExecutor(_MOVES) as pool:
        moves = [pool.submit(move, name) for name in names]
    for done in moves:
        done.result()


def any_visible(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` has an entry not hidden by a leading ``_`` or ``.``.

    The listing is read lazily and stops at the first such entry, so a layer
    with millions of files costs one listing page, not a full listing.
    """
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return False
    entries = fs.listStatusIterator(p)
    while entries.hasNext():
        name = str(entries.next().getPath().getName())
        if not name.startswith(("_", ".")):
            return True
    return False


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files or a streaming sink's commit log."""
    return exists(spark, f"{path.rstrip('/')}/_spark_metadata") or any_visible(spark, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it exists, so writers never race."""
    p, fs = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
