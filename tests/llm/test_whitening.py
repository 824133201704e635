"""Whitening against covariances computed in one place. All vectors are made up."""

import numpy as np
import pytest

from tradelake.llm.whitening import fit_whitening, whiten


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string, length string")
    return df.repartition(3)


@pytest.mark.parametrize("scale", [1, 10**7])
def test_whitened_vectors_are_independent(spark, scale):
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(np.int64) * scale + 10**6
    vectors = table(spark, [(i % 290, v, "x", "x") for i, v in enumerate(values.tolist())])
    model = fit_whitening(vectors, 4)[6]
    assert model.count == 300 and list(model.sums) == values.sum(axis=0).tolist()
    variance = np.linalg.eigvalsh(np.cov(values.T, bias=True))[::-1]
    assert np.allclose(model.explained, variance[:4] / variance.sum(), rtol=1e-9)
    assert model.identity_error < 1e-9
    found = whiten(vectors, {6: model}).collect()
    white = np.array([r["whitened"] for r in found])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    off = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(v, values.sum(axis=0))) for v in values]
    assert sorted(r["deviation"] or 0 for r in found) == sorted(x if x < 2**63 else 0 for x in off)


def test_odd_vectors(spark):
    rows = [(None, [1, 2], "x", "x"), (1, [3, 2], "x", "x"), (1, [3, 2], "x", "x"), (2, [7], "x", "x"),
            (3, [], "x", "x")]
    vectors = table(spark, rows)
    learned = fit_whitening(vectors)
    assert {length: m.axes.shape for length, m in learned.items()} == {2: (2, 1), 1: (1, 0), 0: (0, 0)}
    found = {(r["vec_id"], r["length"]): r["whitened"] for r in whiten(vectors, learned).collect()}
    assert len(found) == 4 and found[2, 1] == [] and abs(abs(found[None, 2][0]) - 2**0.5) < 1e-12
    assert {r["whitened"] is None for r in whiten(vectors, {}).collect()} == {True}
    assert fit_whitening(vectors.limit(0)) == {}
    assert whiten(vectors.limit(0), learned).count() == 0
