"""Exact duplicates among long texts, found by the chunks that they are made of.

A text is cut where its content says so, so equal passages give equal chunks wherever
they stand. The distinct chunks are compared once, to prove that no two share a number.
A text is then its recipe, the list of its chunks' numbers, and only recipes, a small
part of the texts' size, are moved and compared from then on.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.expressions import text_length
from tradelake.session import scratch_dir

#: Ignored when texts are compared.
SPACES = " \t\n\x0b\f\r"

#: A chunk of 400 to 4096 characters ends after the first sentence whose successor begins
#: with one of a few letters. One without such an end, or the rest of a text, is cut off.
CHUNK = r"(?s).{400,4096}?(?:[.!?](?=[A-F0-3])|\z)|.{1,4096}"

#: A group of equal texts is spread over so many parts.
PARTS = 64


def visible(text: Column) -> Column:
    """``text`` without white space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def chunks(text: Column) -> Column:
    """``text`` cut at places that its content sets; an empty text has no chunk."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def number(chunk: Column, salt: int) -> Column:
    """The 128 bits that stand for a chunk, as two longs."""
    return F.array(F.xxhash64(F.lit(salt), chunk), F.xxhash64(F.lit(~salt), chunk))


def verified_salt(texts: DataFrame) -> int:
    """A salt under which all different chunks of ``texts`` (text) have different numbers.

    Equal chunks are combined before they are moved. The first salt holds unless two
    chunks out of some 10^19 agree in 128 bits.
    """
    parts = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).distinct()
    for salt in count():
        numbers = parts.select(number(F.col("chunk"), salt).alias("number"))
        if numbers.groupBy("number").count().filter("count > 1").isEmpty():
            return salt


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for each row of ``documents``.

    Rows (doc_id, text) are equal if their texts are, white space aside; null counts as
    empty. Of equal rows the one with the most characters, white space included, stays,
    then the one with the smallest id. Rows with the same id count one by one, and one
    without an id stays only if no other equal row as long has one. ``text_sha256`` is
    that of the text without white space. An empty table gives none.

    Recipes are written to the session's checkpoint folder.
    """
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", text_length(F.coalesce("text", F.lit(""))).alias("characters"),
        visible(F.col("text")).alias("text"),
    )
    salt = verified_salt(texts)
    at = scratch_dir(spark, "recipes")
    texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id", "characters",
        F.sha2("text", 256).alias("text_sha256"),
        F.flatten(F.transform(chunks(F.col("text")), lambda c: number(c, salt))).alias("recipe"),
    ).write.parquet(at)
    rows = spark.read.parquet(at).withColumn("part", F.col("row") % PARTS)
    order = F.struct(-F.col("characters"), F.col("doc_id").isNull(), "doc_id", "row")
    # A third of all rows may be equal: count them by part, and look them up by part.
    parts = rows.groupBy("recipe", "part").agg(
        F.count("*").alias("size"), F.min(order).alias("first")
    )
    groups = parts.groupBy("recipe").agg(
        F.sum("size").alias("group_size"), F.min("first").alias("first")
    )
    found = parts.select("recipe", "part").join(groups, "recipe")
    return rows.join(found, ["recipe", "part"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
