"""Every text operator on rows with nulls, repeats, clashing columns and huge texts.

All texts are made up for the tests.
"""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tradelake.llm.archives import convert_arc, read_warc
from tradelake.llm.chat import format_conversations

#: Names that operators use inside or return.
CLASHING = (
    "secrets", "features", "kept", "lang_pred", "score", "n_words", "name", "size", "block",
    "component_id", "rep", "a", "b", "start", "ids", "passage", "distance", "item_id", "node",
)


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(count))


LONG_TEXT = words(1, 60_000)
ROWS = [
    (None, words(2, 50), "en"), (None, None, None), (None, words(3, 50), None),
    (1, words(4, 50), "en"), (1, words(4, 50), "en"), (1, words(5, 50), None),
    (2, None, "en"), (3, "", None), (4, LONG_TEXT, "de"), (5, LONG_TEXT + " end", "de"),
    (6, "x" * 300_000, "en"), (7, words(2, 50), "en"),
]
ROWS_BY_TEXT = [(i, t if t is None else hashlib.md5(t.encode()).hexdigest()) for i, t, _ in ROWS]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return df.select("*", *(F.lit("clash").alias(name) for name in CLASHING)).repartition(3).cache()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_conversations(spark):
    turns = [(None, None, None, None), (None, 1, "user", "x"), (1, 1, "assistant", None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    df = df.select("*", F.lit(1).alias("turns"), F.lit(1).alias("segments"), F.lit(1).alias("formatted"))
    assert sorted(r["conv_id"] or 0 for r in format_conversations(df).collect()) == [0, 1]


def test_archives(spark, work):
    df = spark.createDataFrame([(None, None), ("empty.arc", b"")], "path string, content binary")
    convert_arc(df, f"{work}/odd")
    convert_arc(df.limit(0), f"{work}/none")
    assert read_warc(spark, f"{work}/odd").count() == read_warc(spark, f"{work}/none").count() == 0
