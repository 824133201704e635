"""Whitening of embedding vectors, fitted on exact integer covariances.

The variance of a sum of two dimensions is that of each plus twice their covariance.
So squares are all that is ever summed: those of every dimension and of every sum of
two, centred first. Sums are exact integers, and all covariances follow from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors computed on at a time.
_STEP = 2048

#: Squares summed in 64 bits stay below this; larger ones are summed as Python integers.
_SAFE = 2**62


@dataclass(frozen=True)
class Whitening:
    """What was learned of the vectors of one length."""

    count: int
    sums: tuple[int, ...]
    #: A column for each component: its unit vector over its standard deviation.
    axes: np.ndarray
    #: The part of the whole variance that each component has.
    explained: tuple[float, ...]
    #: Largest entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``column`` and their vectors as a matrix, apart for each length."""
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), _STEP):
            part = rows[at : at + _STEP]
            values = column.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(len(part), length)


def _sum(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of integers."""
    if len(values) * max(int(values.max(initial=0)), -int(values.min(initial=0))) >= _SAFE:
        values = values.astype(object)
    return values.sum(axis=0)


def _squares(values: np.ndarray) -> np.ndarray:
    """Exact sums of the squares of each dimension, then of each sum of two."""
    most = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    if 4 * len(values) * most**2 >= _SAFE:
        values = values.astype(object)
    found = [(values**2).sum(axis=0)]
    for i in range(values.shape[1] - 1):
        found.append(((values[:, i + 1 :] + values[:, i : i + 1]) ** 2).sum(axis=0))
    return np.concatenate(found)


def _totals(
    vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]
) -> dict[int, list[int]]:
    """``measure`` summed over all vectors, for each length of vectors.

    A task sends one row for each value; how many there are depends on the length of
    the vectors only. A sum may have 38 digits.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, values in _blocks(batch.column(0)):
                length = values.shape[1]
                found = np.concatenate([[len(values)], measure(values)]).astype(object)
                sums[length] = sums.get(length, 0) + found
        for length, found in sums.items():
            text = pa.array([str(x) for x in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), length)), pa.array(np.arange(len(found))), text],
                ["length", "place", "total"],
            )

    rows = (
        vectors.select("vector").mapInArrow(partial, "length long, place long, total string")
        .groupBy("length", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .orderBy("length", "place").collect()
    )
    found: dict[int, list[int]] = {}
    for row in rows:
        found.setdefault(row["length"], []).append(int(row["total"]))
    return found


def _centres(sums: list[int]) -> np.ndarray:
    """The whole numbers next to the means; ``sums`` begins with the number of vectors."""
    return np.array([(2 * s + sums[0]) // (2 * sums[0]) for s in sums[1:]], np.int64)


def _covariance(count: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariances from sums of centred values and of their squares.

    ``rest`` is what the centred values of each dimension still add up to.
    """
    length, squares = len(rest), iter(squares)
    spread = [count * next(squares) - r * r for r in rest]
    found = np.zeros((length, length))
    for i in range(length):
        found[i, i] = Fraction(spread[i], count**2)
        for j in range(i + 1, length):
            both = count * next(squares) - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = Fraction(both - spread[i] - spread[j], 2 * count**2)
    return found


def fit_whitening(vectors: DataFrame, components: int = 32) -> dict[int, Whitening]:
    """Learn to whiten ``vectors`` (a column ``vector``, arrays of long), without nulls.

    Vectors of different lengths are learned apart; the result has an entry for each
    length. Components come in order of falling variance. There are fewer than
    ``components`` if the vectors vary in fewer directions: none for a single vector.
    An empty table gives no entry.
    """
    sums = _totals(vectors, _sum)
    centres = {length: _centres(found) for length, found in sums.items()}
    squares = _totals(vectors, lambda values: _squares(values - centres[values.shape[1]]))
    found = {}
    for length, (count, *totals) in sums.items():
        rest = [s - count * int(m) for s, m in zip(totals, centres[length], strict=True)]
        covariance = _covariance(count, rest, squares[length][1:])
        variance, axes = np.linalg.eigh(covariance)
        variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
        real = variance > length * np.finfo(float).eps * variance.max(initial=0)
        axes = axes[:, real] / np.sqrt(variance[real])
        error = np.abs(axes.T @ covariance @ axes - np.eye(axes.shape[1])).max(initial=0)
        explained = variance[real] / np.trace(covariance)
        found[length] = Whitening(count, tuple(totals), axes, tuple(explained.tolist()), float(error))
    return found


def _deviation(values: np.ndarray, count: int, rest: np.ndarray) -> list[int | None]:
    """Of each vector, the squared distance from the mean times ``count`` squared."""
    most = count * max(int(values.max(initial=0)), -int(values.min(initial=0)))
    most += max(map(abs, rest.tolist()), default=0)
    if values.shape[1] * most**2 >= _SAFE:
        values, rest = values.astype(object), rest.astype(object)
    found = ((count * values - rest) ** 2).sum(axis=1)
    return [int(x) if x < 2**63 else None for x in found]


def whiten(vectors: DataFrame, learned: dict[int, Whitening]) -> DataFrame:
    """(vec_id, length, deviation, whitened) for each row of ``vectors`` (vec_id, vector).

    ``whitened`` has a value for each component; over the vectors learned from, each
    has variance 1 and none depends on another. ``deviation`` is the exact sum of
    (n * x - S)^2 over the dimensions, n vectors adding up to S; null if it is beyond
    a long. Rows with the same vec_id, or without one, are each whitened. A vector of a
    length that was not learned gets nulls.
    """
    centres = {length: _centres([w.count, *w.sums]) for length, w in learned.items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _blocks(batch.column(1)):
                model = learned.get(values.shape[1])
                deviation = whitened = pa.nulls(len(rows))
                if model:
                    centre = centres[values.shape[1]]
                    rest = np.array(
                        [s - model.count * int(m) for s, m in zip(model.sums, centre, strict=True)],
                        np.int64,
                    )
                    values = values - centre
                    deviation = pa.array(_deviation(values, model.count, rest), pa.int64())
                    flat = ((values - rest / model.count) @ model.axes).ravel()
                    starts = np.arange(len(rows) + 1, dtype=np.int32) * model.axes.shape[1]
                    whitened = pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(np.full(len(rows), values.shape[1])),
                        deviation.cast(pa.int64()),
                        whitened.cast(pa.list_(pa.float64())),
                    ],
                    ["vec_id", "length", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        project, f"vec_id {kind}, length long, deviation long, whitened array<double>"
    )
