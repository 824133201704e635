"""Stretches of rows that occur again later in a long ordered table.

A stretch that repeats is found by its two ends, never by the rows between. Two places
where the same two filled rows follow each other belong to one repeat. It begins where
the rows before them differ, and ends where those after them differ. So a block that was
appended again costs a few rows, however long it is.

Rows without any value are alike everywhere. They are not matched with each other, but
count as the distance between filled rows, and stretches are extended over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.sequence import number_within


def _numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    return number_within(df.withColumn("all", F.lit(0)), "all", [order], name=name).drop("all")


def _neighbours(filled: DataFrame, total: int) -> DataFrame:
    """Each two filled rows in a row: what they are, and what stands on either side.

    ``filled`` has (n, at, code): number among the filled rows, number among all, content.
    """
    sides = {"before": -1, "one": 0, "two": 1, "after": 2}
    near = filled.select(
        F.explode(F.array(*map(F.lit, sides.values()))).alias("side"),
        "n", F.struct("at", "code").alias("row"),
    ).groupBy((F.col("n") - F.col("side")).alias("n")).agg(
        *(F.max(F.when(F.col("side") == k, F.col("row"))).alias(name) for name, k in sides.items())
    ).filter("one is not null and two is not null")
    left = F.col("one.at") - F.coalesce("before.at", F.lit(-1)) - 1
    right = F.coalesce("after.at", F.lit(total)) - F.col("two.at") - 1
    return near.select(
        F.struct("one.code", F.col("two.at") - F.col("one.at"), "two.code").alias("pair"),
        F.col("one.at").alias("at"),
        F.col("two.at").alias("last"),
        # The row on each side, and how many empty rows lie between.
        F.struct(left.alias("empty"), F.col("before.code").alias("code")).alias("left"),
        F.struct(right.alias("empty"), F.col("after.code").alias("code")).alias("right"),
    )


def _ends(pairs: DataFrame, side: str) -> DataFrame:
    """Two equal pairs of rows each, an earlier and a later one, that differ on ``side``."""
    several = pairs.groupBy("pair").agg(F.min(side).alias("low"), F.max(side).alias("high"))
    several = several.filter("low != high or low.code is null").select("pair")
    edges = pairs.join(several, "pair").select("pair", "at", "last", F.col(side).alias("next"))
    a, b = edges.alias("a"), edges.alias("b")
    differ = ~F.col("a.next").eqNullSafe(F.col("b.next")) | F.col("a.next.code").isNull()
    same = (F.col("a.pair") == F.col("b.pair")) & (F.col("a.at") < F.col("b.at"))
    return a.join(b, same & differ).select(
        (F.col("b.at") - F.col("a.at")).alias("lag"),
        F.col("b.at").alias("at"),
        F.col("b.last").alias("last"),
        F.least("a.next.empty", "b.next.empty").alias("empty"),
    )


def _foremost(runs: DataFrame) -> DataFrame:
    """``runs`` (start, stop, lag) not within a longer one, the smallest lag of equal ones.

    Adds ``fresh``, the rows of each that lie in none before it. A run lies in another if one
    that starts earlier reaches as far; how far runs reach is carried from task to task.
    """
    best = F.max(F.struct("stop", (-F.col("lag")).alias("near"))).alias("best")
    runs = runs.groupBy("start").agg(best).select("start", "best.stop", (-F.col("best.near")).alias("lag"))
    runs = runs.repartitionByRange("start").withColumn("task", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    tasks = runs.groupBy("task").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    tasks = tasks.select("task", F.max("stop").over(before).alias("earlier"))  # a row for each task
    within = Window.partitionBy("task").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.greatest(F.max("stop").over(within), "earlier"), F.lit(-1))
    fresh = F.col("stop") - F.greatest("reach", F.col("start") - 1)
    return (
        runs.join(F.broadcast(tasks), "task").withColumn("reach", reach).filter("stop > reach")
        .select("start", "stop", "lag", fresh.alias("fresh"))
    )


def _content(columns: Sequence[str]) -> Column:
    """A hash that tells nulls in different columns apart."""
    return F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))


def repeated_runs(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Stretches of consecutive rows, in the order of ``order``, that occur again later.

    Rows match if all ``columns`` do; nulls match nulls, NaN matches NaN. Both stretches are
    as long as can be, may overlap, and hold at least two rows with a value. Of stretches
    that occur again within a longer one only the longer is given, and of several earlier
    places the last. Returns ``first_from``, ``again_from`` and ``again_to`` (values of
    ``order``, a unique column), ``row_count``, and ``fresh_rows``: rows that no stretch
    before it had again, so that their sum counts each row once.

    The work grows with the table and with the places where repeats begin or end. Two rows
    that follow each other at many places, each time between others, meet in pairs.
    """
    filled = F.lit(False)
    for c in columns:
        filled |= F.col(c).isNotNull()
    rows = df.select(F.col(order).alias("key"), filled.alias("filled"), _content(columns).alias("code"))
    rows = _numbered(rows, "key", "at").checkpoint()
    pairs = _neighbours(
        _numbered(rows.filter("filled").select("at", "code"), "at", "n"), rows.count()
    ).checkpoint()
    start, stop = F.col("at") - F.col("empty"), F.col("last") + F.col("empty")
    starts = _ends(pairs, "left").select("lag", "at", F.lit(0).alias("kind"), start.alias("edge"))
    stops = _ends(pairs, "right").select("lag", "at", F.lit(1).alias("kind"), stop.alias("edge"))
    # At one distance, starts and stops take turns.
    turns = Window.partitionBy("lag").orderBy("at", "kind")
    runs = starts.union(stops).withColumn("stop", F.lead("edge").over(turns)).filter("kind = 0")
    found = _foremost(runs.select(F.col("edge").alias("start"), "stop", "lag"))

    found = found.select(
        (F.col("start") - F.col("lag")).alias("first_from_at"), F.col("start").alias("again_from_at"),
        F.col("stop").alias("again_to_at"), (F.col("stop") - F.col("start") + 1).alias("row_count"),
        F.col("fresh").alias("fresh_rows"),
    )
    for name in ("first_from", "again_from", "again_to"):
        found = found.join(
            rows.select(F.col("at").alias(f"{name}_at"), F.col("key").alias(name)), f"{name}_at"
        )
    return found.select("first_from", "again_from", "again_to", "row_count", "fresh_rows")
