"""Jobs over whole tables against plain statements of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer
from tradelake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {doc_id: text or "" for doc_id, text in rows}


def ids_of(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, end] for i, t in texts.items()}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_secrets_in_known_formats(spark, root, texts):
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {
        "assign": (re.compile(assigned, re.I | re.A), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    for row in jobs.document_secrets(spark, root).collect():
        spans = sorted(
            (m.start(), rank, m.end(), kind) for rank, (kind, (pattern, counts)) in enumerate(kinds.items())
            for m in pattern.finditer(texts[row["doc_id"]]) if counts(m)
        )
        described = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(described.encode()).hexdigest()
        count = Counter(span[3] for span in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(count[kind] for kind in kinds)


def test_token_files_hold_every_id(spark, root, texts):
    ids, start = ids_of("byte_bpe_50k.json", texts, 0), 0
    for row in sorted(jobs.document_token_files(spark, root).collect()):
        own = ids.pop(row["doc_id"])
        assert tuple(row)[1:] == (start, len(own), checksum(own))
        start += len(own)
    assert not ids


def test_packed_pieces_make_up_every_document(spark, root, texts):
    ids = ids_of("word_bpe_49k.json", texts, 1)
    reached, filled = Counter(), {}
    for row in sorted(jobs.packed_documents(spark, root).collect()):
        own = ids[row["doc_id"]]
        assert row["start"] == reached[row["doc_id"]] and row["doc_tokens"] == len(own)
        assert row["ids_crc32"] == checksum(own[row["start"] : row["start"] + row["length"]])
        reached[row["doc_id"]] += row["length"]
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert reached == {i: len(own) for i, own in ids.items()}
    for pieces in filled.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048


def test_near_duplicates_are_linked_by_their_shingles(spark, root, texts):
    sets, component = {}, {}
    for i in sorted(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[i]))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        component[i] = i
        for j in component:
            shared = len(sets[i] & sets[j])
            if j != i and shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.document_duplicates(spark, root).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}
