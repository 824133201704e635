"""Token counts of texts under a unigram vocabulary, without writing the tokens.

A word's best split is a path of pieces with the highest sum of scores. The best sum up
to a character depends only on what stands before it, so words that begin alike share
that work: they form a trie, and each of its nodes is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: What stands for the space before a word in the vocabulary's pieces.
WORD_START = "▁"

#: Characters by which the pieces that end at a place are looked up.
_END = 4

#: About what a remembered word or ending takes, besides its characters.
_ENTRY_BYTES = 250

#: Characters of text whose words are inserted together, or one longer text.
_STEP_CHARACTERS = 4_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece file, in its order.

    The files at hand give pieces by rank and not by frequency; Zipf's law, a share of
    about 1 / rank, turns one into the other. Control and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts the tokens of words; remembers about ``most_bytes`` of words.

    New words are inserted in order, which walks their trie depth first. So of the trie
    only the path to the last word is held: for each character the best score up to it
    and minus the number of pieces that gives it. Of equal scores the fewest pieces win.
    A character that no piece holds counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], most_bytes: int = 150_000_000):
        self.scores = scores
        self.worst = min(scores.values(), default=0.0) - 10
        self.most_bytes = most_bytes
        #: For the last characters of pieces that are longer than those, their lengths.
        self.longer: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > _END:
                self.longer.setdefault(piece[-_END:], set()).add(len(piece))
        self.forget()

    def forget(self) -> None:
        self.held = 0
        self.known: dict[str, int] = {}
        self.endings: dict[str, tuple] = {}

    def ending(self, end: str) -> tuple[list[tuple[int, float]], tuple[int, ...], float, int]:
        """What may end with ``end``, the last characters up to some place in a word.

        That is the pieces within it, the lengths of longer ones, and the score and size
        of the last character by its bytes.
        """
        size = len(end[-1].encode("utf-8", "replace"))
        short = [(k, self.scores[end[-k:]]) for k in range(1, len(end) + 1) if end[-k:] in self.scores]
        found = short, tuple(self.longer.get(end, ())), self.worst * size, size
        self.endings[end] = found
        self.held += _ENTRY_BYTES
        return found

    def insert(self, word: str, shared: int, best: list[tuple[float, int]]) -> None:
        """Turn ``best`` from a word with the same first ``shared`` characters to ``word``."""
        del best[shared + 1 :]
        endings, scores = self.endings, self.scores
        for end in range(shared + 1, len(word) + 1):
            last = word[end - _END if end > _END else 0 : end]
            short, longer, spelled, size = endings.get(last) or self.ending(last)
            top, fewest = best[-1]
            top, fewest = top + spelled, fewest - size
            for length, more in short:
                score, tokens = best[end - length]
                score += more
                if score > top or (score == top and tokens > fewest + 1):
                    top, fewest = score, tokens - 1
            for length in longer:
                more = scores.get(word[end - length : end]) if length <= end else None
                if more is not None:
                    score, tokens = best[end - length]
                    score += more
                    if score > top or (score == top and tokens > fewest + 1):
                        top, fewest = score, tokens - 1
            best.append((top, fewest))

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        if self.held > self.most_bytes:
            self.forget()
        cut = [(text or "").split() for text in texts]
        known, before, best = self.known, "", [(0.0, 0)]
        for new in sorted(set().union(*cut).difference(known)):
            word, shared = WORD_START + new, 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            self.insert(word, shared, best)
            known[new], before = -best[-1][1], word
            self.held += _ENTRY_BYTES + 4 * len(new)
        return [(len(words), sum(map(known.__getitem__, words))) for words in cut]


_counters: dict[str, TokenCounter] = {}


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) of each row of ``documents`` (doc_id, text).

    ``vocabulary`` is a sentencepiece file. Words are what white space separates. A
    null or empty text has none; repeated ids are counted row by row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters[vocabulary] = TokenCounter(piece_scores(vocabulary))
        counter = _counters[vocabulary]
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch.column(1):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > _STEP_CHARACTERS:
                    found += counter.count(texts)
                    texts, size = [], 0
            found += counter.count(texts)
            words, tokens = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )
