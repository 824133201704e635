"""Repeated stretches of rows against a comparison of every pair of places."""

import random

from tradelake.operators.repeats import repeated_runs


def all_repeats(values):
    found = {}
    for i in range(len(values)):
        for a in range(i + 1, len(values)):
            if values[i] != values[a] or (i and values[i - 1] == values[a - 1]):
                continue
            length = 0
            while a + length < len(values) and values[i + length] == values[a + length]:
                length += 1
            if sum(x is not None for x in values[a : a + length]) >= 2:
                found[a, a + length - 1] = max(found.get((a, a + length - 1), -1), i)
    return sorted(
        (i, a, b, b - a + 1) for (a, b), i in found.items()
        if not any(x <= a and b <= y and y - x > b - a for x, y in found)
    )


def check(spark, values):
    rows = [(3 * i, None, v) for i, v in enumerate(values)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, a string, b double")
    found = sorted(map(tuple, repeated_runs(df, "seq", ["a", "b"]).collect()))
    expected = all_repeats([str(v) if v is not None else None for v in values])
    assert [r[:4] for r in found] == [(3 * i, 3 * a, 3 * b, n) for i, a, b, n in expected]
    again = {x for _, a, b, _ in expected for x in range(a, b + 1)}
    assert sum(r[4] for r in found) == len(again)
    return len(expected)


def test_repeats_equal_a_comparison_of_all_places(spark):
    rng = random.Random(8)
    values = [None if rng.random() < 0.3 else float(rng.randrange(12)) for _ in range(60)]
    for _ in range(4):  # blocks appended again, some within others
        at, to = rng.randrange(50), rng.randrange(len(values))
        values[to:to] = values[at : at + rng.randint(3, 15)]
    assert check(spark, values) > 5


def test_overlapping_repeats_and_nan(spark):
    nan = float("nan")
    assert check(spark, [1.0, nan, None] * 5 + [7.0, 7.0, 7.0, 7.0]) == 2
    assert check(spark, [None] * 9 + [1.0, None, 1.0]) == 0
    assert check(spark, []) == 0
