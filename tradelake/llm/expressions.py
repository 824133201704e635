"""Building blocks for long column expressions over texts and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Values summed at a time by ``running_sums``.
_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used.

    Spark may copy an expression into every place that refers to it, even into a
    function applied to each element of an array. A lambda's argument it does not.
    """
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """For each element of an array of longs, the sum up to and including it.

    Appending copies an array, so sums are built in blocks and then shifted, which
    keeps the work near linear on arrays of many thousand elements.
    """
    zero = F.array(F.lit(0).cast("long"))

    def sums(part: Column) -> Column:
        return F.aggregate(
            part, zero, lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
        )

    def of_blocks(blocks: Column) -> Column:
        bases = sums(F.transform(blocks, lambda block: F.element_at(block, -1)))
        shifted = let(bases, lambda base: F.transform(
            blocks, lambda block, i: F.transform(F.slice(block, 2, _BLOCK), lambda x: x + base[i])
        ))
        return F.flatten(shifted)

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: sums(F.slice(values, at, _BLOCK)))
    return F.when(F.size(values) > 0, let(blocks, of_blocks)).otherwise(
        F.array().cast("array<long>")
    )


def text_length(text: Column) -> Column:
    """Code points in ``text``."""
    return F.length(text).cast("long")
