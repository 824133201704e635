"""Runs of words that repeat with a period, and texts with such runs collapsed.

Each word of a run comes again within it. So a word that is alone in its segment of the
text, at first the whole text, lies in no run and splits the segment. The parts are split
in turn until nothing changes, which leaves little of ordinary prose. What survives is
scanned at each lag for stretches of words that equal those a lag further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The fewest words in a run; it also holds its period twice.
LEAST = 12

#: Bytes of text handled at a time (one longer text is handled as a whole), and pairs of
#: blocks compared at a time.
_BYTES = 4_000_000
_PAIRS = 1_000_000


def segments(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The segment of each word that may lie in a run, -1 for the others.

    ``words`` are numbers of words and ``text`` those of their texts, in order.
    """
    found = np.full(len(words), -1)
    place, segment = np.arange(len(words)), text
    while len(place):
        key = segment * np.int64(words.max() + 1) + words[place]
        _, of, often = np.unique(key, return_inverse=True, return_counts=True)
        again = often[of] > 1
        kept, segment = place[again], segment[again]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(segment) != 0)
        sizes = np.diff(np.append(np.flatnonzero(new), len(kept)))
        long = np.repeat(sizes >= LEAST, sizes)
        segment = (np.cumsum(new) - 1)[long]
        stable = len(kept) == len(place) and long.all()
        place = kept[long]
        if stable:
            found[place] = segment
            break
    return found


def _block_names(words: np.ndarray, size: int) -> list[np.ndarray]:
    """Numbers of the blocks of 1, 2, 4, ... words, up to ``size``, that begin at each word.

    Equal blocks, and no others, have equal numbers.
    """
    names, length = [words], 1
    while 2 * length <= size:
        last = names[-1]
        pair = last[:-length] * np.int64(last.max() + 1) + last[length:]
        names.append(np.unique(pair, return_inverse=True)[1])
        length *= 2
    return names


def _same(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the blocks of ``size`` words at ``a`` and at ``b`` are equal."""
    level = np.frexp(size)[1] - 1
    equal = np.zeros(len(a), bool)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        over = size[at] - (1 << int(k))
        equal[at] = (names[k][a[at]] == names[k][b[at]]) & (
            names[k][a[at] + over] == names[k][b[at] + over]
        )
    return equal


def _reach(names: list[np.ndarray], a: np.ndarray, lag: np.ndarray, step: int) -> np.ndarray:
    """Where the words from ``a`` on, in the direction ``step``, stop to equal those a lag
    further; less than a block of the last size away."""
    a = a.copy()
    for k in reversed(range(len(names))):
        at = a if step > 0 else a - (1 << k)
        there = np.flatnonzero((at >= 0) & (at + lag < len(names[k])))
        at = at[there]
        equal = names[k][at] == names[k][at + lag[there]]
        a[there[equal]] += step * (1 << k)
    return a


def lag_scan(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, length, period) of each run of ``words``, segments of these ``sizes``.

    Segments come longest first, each ends with a word of its own that no other equals.
    A run of period q has at least q words, and enough for ``LEAST``, that equal those q
    further on. Such a stretch holds a whole block of half its length that begins at a
    multiple of that. So only blocks are compared, about n log n in all.
    """
    ends = np.cumsum(sizes)
    lags = np.arange(1, (int(sizes[0]) - 1) // 2 + 1)
    block = (np.maximum(lags, LEAST - lags) + 1) // 2
    # Only segments that hold a period twice; the sizes fall.
    held = np.searchsorted(-(sizes - 1), -2 * lags, side="right")
    blocks = np.maximum((ends[held - 1] - lags) // block, 0)
    names = _block_names(words, int(block.max()))
    found, done = [], np.concatenate([[0], np.cumsum(blocks)])
    first = 0
    while first < len(lags):
        last = max(int(np.searchsorted(done, done[first] + _PAIRS, side="right")) - 1, first + 1)
        many = blocks[first:last]
        lag = np.repeat(lags[first:last], many)
        size = np.repeat(block[first:last], many)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(many) - many, many)) * size
        equal = np.flatnonzero(_same(names, at, at + lag, size))
        lag, size, at = lag[equal], size[equal], at[equal]
        # Neighbouring blocks are one stretch: extend the first back, the last ahead.
        new = np.ones(len(lag), bool)
        new[1:] = (lag[1:] != lag[:-1]) | (at[1:] != at[:-1] + size[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(lag))[: len(begin)] - 1
        start = _reach(names, at[begin], lag[begin], -1)
        stop = _reach(names, at[end] + size[end], lag[begin], 1) + lag[begin]
        found.append(np.stack([start, stop - start, lag[begin]], axis=1))
        first = last
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(LEAST, 2 * runs[:, 2])]
    # A run also repeats at multiples of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def word_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(start, length, period) of each run, by start and then period.

    ``words`` are numbers of words, 0 or more, and ``text`` those of their texts, in order.
    """
    segment = segments(words, text)
    place = np.flatnonzero(segment >= 0)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    _, begin, sizes = np.unique(segment[place], return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = place[begin[order]], sizes[order] + 1
    # Each segment and, after it, a word that occurs once.
    starts = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(starts, sizes)
    origin = np.minimum(np.repeat(begin, sizes) + within, len(words) - 1)
    joined = words[origin]
    joined[starts + sizes - 1] = words.max() + 1 + np.arange(len(sizes))
    runs = lag_scan(joined, sizes)
    runs[:, 0] = origin[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, words: int) -> np.ndarray:
    """Which of so many words some run holds after its first period."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _find(batch: pa.RecordBatch) -> pa.RecordBatch:
    split = pc.split_pattern_regex(batch.column(1).fill_null(""), "[ \t-\r]+")
    split, text = split.flatten(), pc.list_parent_indices(split)
    filled = pc.not_equal(split, "")
    split, text = split.filter(filled), text.filter(filled).to_numpy().astype(np.int64)
    words = split.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    count = np.bincount(text, minlength=len(batch))
    runs = word_runs(words, text)
    kept = ~repeated_words(runs, len(words))
    left = _lists(split.filter(pa.array(kept)), np.bincount(text[kept], minlength=len(batch)))
    owner = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(count) - count)[owner]
    parts = pa.StructArray.from_arrays(list(map(pa.array, runs.T)), ["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0), pa.array(count),
            _lists(parts, np.bincount(owner, minlength=len(batch))),
            pc.binary_join(left, " "),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of ``batches`` with at most ``_BYTES`` of text, or one row."""
    for batch in batches:
        size = pc.binary_length(batch.column(1)).fill_null(0).to_numpy()
        first, total = 0, 0
        for i, more in enumerate(size):
            if total + more > _BYTES and i > first:
                yield batch.slice(first, i - first)
                first, total = i, 0
            total += more
        if first < len(batch):
            yield batch.slice(first)


def find_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``documents`` (doc_id, text).

    A run is a stretch of words with the smallest period ``period``, at least two periods
    and ``LEAST`` words long, that no neighbouring word continues. ``runs`` has the start
    (0 for the first word), length and period of each, in this order. ``collapsed`` is the
    text without the words that a run repeats, one space between words. Words are what
    white space separates. A null or empty text has none. Rows with the same id, or without
    one, each give a row; an empty table gives none.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: map(_find, _steps(batches)),
        f"doc_id {kind}, n_words long, runs {runs}, collapsed string",
    )
