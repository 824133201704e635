"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of signs. A group of three letters is bound by
rolling the first letter's vector twice, the second's once, and multiplying the
three. A text's profile bundles (adds) the vectors of its groups, a language's
prototype those of its training texts, and the closest prototype by cosine wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
DIMENSIONS = 1024

#: Training texts for each language, as expected; all are used if there are fewer.
TRAINING_TEXTS = 3000

#: Letter groups bound at a time, texts profiled at a time.
_GROUPS, _STEP = 8192, 128


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.int64)
    known = np.fromiter((chr(i).isalpha() for i in range(len(codes))), bool, len(codes))
    return np.where(known, codes, 0)


@cache
def _letter_vector(code: int) -> np.ndarray:
    """A letter's signs; 0, the end of a word, has signs of its own."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _bind(groups: np.ndarray) -> np.ndarray:
    """A row of signs for each packed group of three letters."""
    bound = np.ones((len(groups), DIMENSIONS), np.int8)
    for shift, roll in ((42, 2), (21, 1), (0, 0)):
        codes, of = np.unique((groups >> shift) & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(c)), roll) for c in codes])[of]
    return bound.astype(np.float32)


def _profiles(texts: list[str | None]) -> np.ndarray:
    """The bundled group vectors of each text, a row of zeros if it has no letters."""
    groups, owners = [], []
    for i, text in enumerate(texts):
        raw = (text or "").lower().encode("utf-32-le", "replace")
        codes = _letters()[np.frombuffer(raw, np.uint32)]
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        found = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
        groups.append(found)
        owners.append(np.full(len(found), i))
    distinct, of = np.unique(np.concatenate(groups), return_inverse=True)
    key, counts = np.unique(of * len(texts) + np.concatenate(owners), return_counts=True)
    profiles = np.zeros((len(texts), DIMENSIONS), np.float32)
    group, owner = np.divmod(key, len(texts))
    for at in range(0, len(distinct), _GROUPS):
        here = slice(*np.searchsorted(group, [at, at + _GROUPS]))
        weights = np.zeros((len(texts), min(_GROUPS, len(distinct) - at)), np.float32)
        weights[owner[here], group[here] - at] = counts[here]
        profiles += weights @ _bind(distinct[at : at + _GROUPS])
    return profiles


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for each value of ``lang`` in ``labelled`` (text, lang).

    About ``TRAINING_TEXTS`` texts of each language are drawn by a hash of the text,
    so that a rare language has as many as a common one. Rows with a null language
    or text are left out. The result, one vector for each language, is the model.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.lit(1.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, TRAINING_TEXTS / count).otherwise(share)
    drawn = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), _STEP):
                langs = batch.column(0).slice(at, _STEP).to_pylist()
                rows = _unit(_profiles(batch.column(1).slice(at, _STEP).to_pylist()))
                for lang in set(langs):
                    own = rows[[x == lang for x in langs]].sum(axis=0, dtype=np.float64)
                    total[lang] = total.get(lang, 0) + own
        for lang, vector in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)), pa.array(vector)],
                ["lang", "at", "value"],
            )

    sums = (
        drawn.select("lang", "text")
        .mapInArrow(bundle, "lang string, at long, value double")
        .groupBy("lang", "at").agg(F.sum("value").alias("value"))
    )
    prototypes = {lang: np.zeros(DIMENSIONS) for lang in sorted(counts)}
    for row in sums.collect():
        prototypes[row["lang"]][row["at"]] = row["value"]
    return prototypes


def predict_language(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` (doc_id, text) with lang_pred and score, the cosine (0 to 1).

    Each row is predicted by itself from its whole text. A text that is null or has
    no letters gives ``und`` and 0, and so does every text if there are no
    prototypes. Ties go to the first language by name.
    """
    names = sorted(prototypes)
    model = np.stack([prototypes[n] for n in names]) if names else np.zeros((1, DIMENSIONS))
    # What all languages share says nothing about which one a text is in.
    model = _unit(model).astype(np.float32)
    shared = model.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS, np.float32)
    apart = _unit(model - shared).astype(np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _STEP):
                part = batch.slice(at, _STEP)
                rows = _unit(_profiles(part.column(1).to_pylist()))
                best = np.argmax(rows @ apart.T, axis=1)
                score = np.clip(np.einsum("ij,ij->i", rows, model[best]), 0, 1).astype(float)
                found = rows.any(axis=1) & bool(names)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([names[b] if ok else "und" for b, ok in zip(best, found)]),
                        pa.array(np.where(found, score, 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of ids, by their checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
