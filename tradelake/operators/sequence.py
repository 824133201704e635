"""Exact, gap-free numbering of rows within groups, without one task per group.

A window ``row_number() over (partition by g order by o)`` sends every row of
a group to one task, so a hot group (one topic partition may hold a third of
a feed) becomes one long sort. Here the rows are range-partitioned on
``(g, o, content, tie)`` instead, so a hot group is split across many tasks.
``content`` is a hash of the whole row, so rows that differ are numbered the
same way on every run; ``tie`` is a seeded random number that spreads exact
copies of one row over ranges too (copies are indistinguishable, so their
order does not matter, and the tagged rows are materialised once):

1. range-partition and sort within partitions; tag each row with its task
   (``spark_partition_id``) and its position in the task
   (``monotonically_increasing_id``);
2. materialise that with a reliable checkpoint, so both uses below see the
   same tags;
3. count each group's rows per task: at most ``tasks + groups`` small rows,
   since each task holds a contiguous key range;
4. a running sum over those counts gives each (task, group) block its first
   number; a join with the blocks adds it to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.session import checkpoint_root

_PID, _RID, _FIRST, _BASE, _N = "__pid", "__rid", "__first", "__base", "__n"


def number_within(
    df: DataFrame,
    group: str,
    order: Sequence[Column | str],
    *,
    name: str = "offset",
    start: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order. ``start``
    is an optional per-row column added to the number, for groups that
    continue from earlier rows. ``partitions`` sets the number of ranges
    (by default the shuffle partition setting).
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # the shared folder the checkpoint below is written to
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group), *[F.col(o) if isinstance(o, str) else o for o in order]]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ties = [F.col("__content"), F.col("__tie")]
    tagged = (
        df.withColumn("__content", content)
        .withColumn("__tie", F.rand(seed=17))
        .repartitionByRange(n, *keys, *ties)
        .sortWithinPartitions(*keys, *ties)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id())
        .drop("__content", "__tie")
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy(_PID, group).agg(
        F.min(_RID).alias(_FIRST), F.count(F.lit(1)).alias(_N)
    )
    running = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select(
        _PID, group, _FIRST, (F.sum(_N).over(running) - F.col(_N)).alias(_BASE)
    )
    # Spark broadcasts the blocks if they are small. The group is matched null-safely,
    # so a NULL group is numbered too.
    blocks = blocks.withColumnRenamed(_PID, "__bpid").withColumnRenamed(group, "__bgroup")
    on = (F.col(_PID) == F.col("__bpid")) & F.col(group).eqNullSafe(F.col("__bgroup"))
    numbered = tagged.join(blocks, on, "inner").drop("__bpid", "__bgroup")
    value = F.col(_BASE) + F.col(_RID) - F.col(_FIRST)
    if start is not None:
        value = value + start
    return numbered.withColumn(name, value.cast("long")).drop(_PID, _RID, _FIRST, _BASE)
