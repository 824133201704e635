"""Conversations as one training text each, with a mask of what a model learns.

A text is a row of blocks, ``<turn>ROLE<says>TEXT</turn>``. Adjacent turns of the
same role share a block, with ``<next>`` between their texts. A backslash keeps
these marks apart from the same strings in roles and texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.expressions import let

OPEN, SAYS, NEXT, CLOSE = "<turn>", "<says>", "<next>", "</turn>"


def escape(text: Column) -> Column:
    """``text`` without any mark in it; a null is empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, SAYS, NEXT, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(f"<\\{mark[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    ``segments`` are the pieces of its text in order, each with ``learned``: whether
    the loss covers it. Only the texts of the ``learned`` roles are covered, not the
    marks around them. ``formatted`` is all pieces end to end. Rows are ordered by
    turn; rows of the same turn by role and then text, and repeated rows all stay.
    Nulls come first, and a null role or text is empty. An empty table gives none.
    """
    in_order = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))

    def pieces(all_turns: Column) -> Column:
        def of_turn(turn: Column, i: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(""))
            previous = F.when(i > 0, F.coalesce(F.get(all_turns, i - 1)["role"], F.lit("")))
            opening = F.concat(F.lit(OPEN), escape(role), F.lit(SAYS))
            mark = (
                F.when(previous.isNull(), opening)
                .when(previous == role, F.lit(NEXT))
                .otherwise(F.concat(F.lit(CLOSE), opening))
            )
            return F.array(
                F.struct(mark.alias("text"), F.lit(False).alias("learned")),
                F.struct(escape(turn["text"]).alias("text"), role.isin(*learned).alias("learned")),
            )

        end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("learned")))
        return F.concat(F.flatten(F.transform(all_turns, of_turn)), end)

    return (
        turns.groupBy("conv_id")
        .agg(in_order.alias("turns"))
        .select("conv_id", let(F.col("turns"), pieces).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, one for each turn."""

    def of_block(block: Column) -> Column:
        parts = F.split(block, SAYS, 2)
        role = unescape(F.substring(parts[0], len(OPEN) + 1, 2**31 - 1))
        return F.transform(
            F.split(parts[1], NEXT, -1),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.split(formatted, CLOSE, -1)
    return let(blocks, lambda b: F.flatten(
        F.transform(F.slice(b, 1, F.size(b) - 1), of_block)
    ))


def learned_text(segments: Column) -> Column:
    """All text that the loss covers, end to end, as it was before escaping."""
    covered = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(covered, lambda s: unescape(s["text"])), "")
