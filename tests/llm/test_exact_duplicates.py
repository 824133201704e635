"""Groups of equal texts against grouping by the texts themselves. All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tradelake.llm import exact_duplicates as ed


def made_text(rng, sentences):
    words = "Ab be cu Da en fi".split()
    return " ".join(" ".join(rng.choices(words, k=9)) + "." for _ in range(sentences))


def rows():
    rng = random.Random(2)
    texts = [None, "", " \t", "é 中", "é中", "x" * 200_000, "x" * 199_999 + "y"]
    texts += [made_text(rng, rng.randint(1, 400)) for _ in range(20)]
    longest = texts[-1] + made_text(rng, 900)
    texts += [longest, longest.replace(" ", "\n\n", 5), longest[:-1] + "!", texts[8], texts[8]]
    found = [(i, text) for i, text in enumerate(texts)]
    return found + [(30, texts[9]), (30, texts[9]), (None, texts[9]), (None, "alone"), (None, "alone")]


def test_groups_equal_those_of_whole_texts(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string")
    docs = docs.select("*", *(F.lit("clash").alias(c) for c in ("row", "part", "recipe", "size"))).repartition(3)
    groups = {}
    for doc_id, text in rows():
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = []
    for key, members in groups.items():
        members.sort()
        name = hashlib.sha256(key.encode()).hexdigest()
        expected += [
            (str(None if none else i), str(None if members[0][1] else members[0][2]), len(members), at == 0, name)
            for at, (_, none, i) in enumerate(members)
        ]
    found = [(str(r[0]), str(r[1]), *r[2:]) for r in ed.duplicate_groups(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert ed.duplicate_groups(docs.limit(0)).count() == 0


def test_chunks_follow_the_content(spark):
    text = made_text(random.Random(4), 3000)
    pair = spark.createDataFrame([(0, text), (1, "New words. " + text), (2, "")], "doc_id long, text string")
    cut = {r[0]: r[1] for r in pair.select("doc_id", ed.chunks(ed.visible(F.col("text")))).collect()}
    assert "".join(cut[0]) == text.replace(" ", "") and cut[2] == []
    assert len(set(cut[0]) & set(cut[1])) > 0.8 * len(cut[0])


def test_shared_numbers_lead_to_another_salt(spark, monkeypatch):
    texts = spark.createDataFrame([("a",), ("b",), ("b",)], "text string")
    assert ed.verified_salt(texts) == 0
    number = ed.number
    monkeypatch.setattr(
        ed, "number", lambda chunk, salt: number(chunk if salt else F.length(chunk), salt))
    assert ed.verified_salt(texts) == 1
