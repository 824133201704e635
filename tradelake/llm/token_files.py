"""Flat token files for training: unsigned integer ids with 64-bit document offsets.

Each part is a pair of files that numpy can memory-map. ``NAME.ids`` holds the
ids of its documents end to end; ``NAME.docs`` holds their document ids and then
their offsets, one more than documents, as signed 64-bit integers. ``index.json``
lists the parts in document order with the ids that stand before each.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.token_ids import encoder

#: Texts encoded, or documents returned, at a time.
_STEP = 128

#: Stands for a missing document id in the files; it sorts first, as nulls do.
NO_ID = -(2**63)


def mounted(folder: str) -> str:
    """The file-system path of ``folder``, which every executor must mount."""
    url = urlsplit(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped; {folder} is not a mounted folder")
    return unquote(url.path) if url.scheme else folder


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, *,
    wide: bool = False, special_ids: bool = False,
) -> None:
    """Write the ids of ``documents`` (doc_id, text) to ``folder`` in doc_id order.

    ``end_id`` follows each document, so a null or empty text has that one id.
    Ids take 16 bits, or 32 if ``wide``; one that does not fit is an error. With
    ``special_ids``, a special token's string in a text gives that token's id. Documents are range-partitioned by id and
    each task writes one part; documents with the same id stay in one part, next to
    each other, and those without an id come first. Only the index, one entry for each
    part, passes through the driver.
    A task that runs again writes new files, and the index lists those of the run
    that succeeded. An empty table gives an index without parts.
    """
    target, kind = mounted(folder), np.dtype("<u4" if wide else "<u2")
    most = np.iinfo(kind).max
    if end_id > most:
        raise ValueError(f"the end id {end_id} does not fit in {kind}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, name = encoder(tokenizer, special_ids).encode, uuid.uuid4().hex
        end = np.array([end_id], kind).tobytes()
        docs: list[np.ndarray] = []
        sizes: list[int] = []
        os.makedirs(target, exist_ok=True)
        with open(f"{target}/{name}.ids", "wb") as out:
            for batch in batches:
                docs.append(batch.column(0).fill_null(NO_ID).to_numpy())
                for at in range(0, len(batch), _STEP):
                    for ids in encode(batch.column(1).slice(at, _STEP).to_pylist()):
                        found = np.frombuffer(ids, "<u4")
                        if found.max(initial=0) > most:
                            raise ValueError(f"ids of {tokenizer} do not fit in {kind}")
                        found = found.astype(kind)
                        out.write(found.tobytes())
                        out.write(end)
                        sizes.append(len(found) + 1)
        if not sizes:
            os.remove(f"{target}/{name}.ids")
            return
        all_docs, offsets = np.concatenate(docs), np.cumsum([0, *sizes], dtype=np.int64)
        with open(f"{target}/{name}.docs", "wb") as out:
            out.write(all_docs.astype("<i8").tobytes() + offsets.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "name": name, "first": int(all_docs[0]), "docs": len(sizes), "ids": int(offsets[-1])
        }])

    parts = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "name string, first long, docs long, ids long")
        .collect()
    )
    parts = sorted((row.asDict() for row in parts), key=lambda part: part["first"])
    bases = accumulate((part["ids"] for part in parts), initial=0)
    index = [part | {"base": base} for part, base in zip(parts, bases, strict=False)]
    os.makedirs(target, exist_ok=True)
    with open(f"{target}/index.json", "w") as out:
        json.dump({"dtype": kind.str, "parts": index}, out)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``, a task for each part, from memory-mapped files.

    Columns: doc_id; start, the ids of all documents before it; n_tokens; and ids,
    little-endian unsigned 32-bit integers with the end id.
    """
    target = mounted(folder)
    with open(f"{target}/index.json") as found:
        index = json.load(found)
    parts, kind = index["parts"], index["dtype"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i] for batch in batches for i in batch.column(0).to_pylist()):
            ids = np.memmap(f"{target}/{part['name']}.ids", kind, "r")
            about = np.memmap(f"{target}/{part['name']}.docs", "<i8", "r")
            docs, offsets = about[: part["docs"]], about[part["docs"] :]
            for at in range(0, part["docs"], _STEP):
                cuts = offsets[at : at + _STEP + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs[at : at + _STEP], mask=docs[at : at + _STEP] == NO_ID),
                        pa.array(cuts[:-1] + part["base"]),
                        pa.array(np.diff(cuts)),
                        pa.array(
                            [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])],
                            pa.binary(),
                        ),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
