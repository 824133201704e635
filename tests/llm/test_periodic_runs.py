"""Periodic runs of words against a scan of every lag. All texts are made up."""

import random

import numpy as np

from tradelake.llm.jobs import described_runs
from tradelake.llm.periodic_runs import LEAST, find_runs, word_runs


def runs_by_scan(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i - start + lag >= max(LEAST, 2 * lag):
                found.setdefault((start, i - start + lag), lag)
            i += 1
    return sorted((start, lag, length) for (start, length), lag in found.items())


def made_words(rng):
    words = [rng.randrange(rng.randint(1, 5)) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randint(1, 20)
        words[at:] = [words[at + (i % period) % (len(words) - at)] for i in range(len(words) - at)]
    return words


def test_runs_equal_a_scan_of_every_lag():
    rng, found = random.Random(5), 0
    for _ in range(800):
        texts = [made_words(rng) for _ in range(3)]
        words = np.array(sum(texts, []), np.int64)
        owner = np.repeat(np.arange(3), list(map(len, texts)))
        expected, before = [], 0
        for text in texts:
            expected += [(s + before, q, n) for s, q, n in runs_by_scan(text)]
            before += len(text)
        assert [(s, q, n) for s, n, q in word_runs(words, owner).tolist()] == expected
        found += len(expected)
    assert found > 500


def test_texts_are_collapsed(spark):
    long = " ".join(f"w{i % 5000}" for i in range(60_000))
    texts = [None, "", " \n", "a " * 11, "a\t" * 12, "x " + "b c d " * 4 + "b y", long, long]
    rows = [(i // 2, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = sorted(find_runs(docs).collect(), key=lambda r: (str(r["doc_id"]), r["n_words"], r["collapsed"]))
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]]) for r in found] == [
        (0, 0, []), (0, 0, []), (1, 0, []), (1, 11, []), (2, 12, [(0, 12, 1)]), (2, 15, [(1, 13, 3)]),
        (3, 60_000, [(0, 60_000, 5000)]), (3, 60_000, [(0, 60_000, 5000)]), (None, 2, [])]
    assert [r["collapsed"] for r in found][3:6] == ["a " * 10 + "a", "a", "x b c d y"]
    assert len(found[6]["collapsed"].split()) == 5000
    about = {r["doc_id"]: r for r in described_runs(docs.filter("text like 'x%'")).collect()}
    assert about[2][1:6] == (1, 1, 13, 3, 4333)
    assert find_runs(docs.limit(0)).count() == 0
