"""Convert legacy ARC web archives to WARC, and read WARC records back.

An ARC file opens with a version block whose last line names the fields of every
record's header line; version 1 has five, version 2 ten. The last field is the length
of what follows. The converter turns each record into a WARC record with a derived
identifier, time, type and digests, and stores a repeated payload once.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import scratch_dir

#: Field names where an ARC file's version block does not list them.
ARC_FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset "
    "Filename Archive-length",
}

#: Between two WARC records.
RECORD_END = "\r\n\r\n"

#: Payloads shorter than this are stored each time: a revisit record saves nothing.
LEAST_SHARED = 1000

_ABOUT = "record_id string, uri string, ip string, date string, digest string, length long"
_CONTENT = "http binary, payload binary"
_BATCH_BYTES = 4_000_000


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file after its version block.

    ``digest`` is the payload's SHA-1 in base 32, ``http`` the HTTP header before the
    payload. Blank lines between records are skipped. A header line without a
    length, or a length beyond the file's end, raises an error.
    """
    at, fields = 0, ARC_FIELDS["1"].split()
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip()
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        version_block = line.startswith("filedesc://")
        # An address may hold spaces; the other fields do not.
        values = line.rsplit(" ", len(fields) - 1)
        size = int(values[-1])
        body = content[end + 1 : end + 1 + size]
        if end < 0 or size < 0 or len(body) < size:
            raise ValueError(f"{path}: the record at byte {at} ends beyond the file")
        if version_block:
            lines = body.decode("ascii", "replace").splitlines()
            version = lines[0].split(" ")[0]
            fields = (lines[1:2] or [ARC_FIELDS[version]])[0].split()
        else:
            named = dict(zip(fields, values, strict=True))
            head, gap, payload = body.partition(b"\r\n\r\n")
            if not (gap and head.startswith(b"HTTP/")):
                head, gap, payload = b"", b"", body
            day = named["Archive-date"]
            yield {
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>",
                "uri": named["URL"],
                "ip": named["IP-address"],
                "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
                "digest": "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
                "length": len(payload),
                "http": head + gap,
                "payload": payload,
            }
        at = end + 1 + size


def read_arc(archives: DataFrame, *, content: bool = True) -> DataFrame:
    """The records of ARC files given as (path, content) rows, as Spark's binary-file
    source returns them; without ``content``, only what describes each record."""
    schema = f"{_ABOUT}, {_CONTENT}" if content else _ABOUT
    names = [part.split()[0] for part in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(*(batch.column(i) for i in (0, 1)), strict=True):
                rows, size = [], 0
                for record in arc_records(path.as_py(), data.as_py() or b""):
                    rows.append({name: record[name] for name in names})
                    size += 300 + (record["length"] if content else 0)
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return archives.select("path", "content").mapInArrow(parse, schema)


def convert_arc(archives: DataFrame, folder: str, *, records_per_file: int = 2000) -> None:
    """Write the records of ``archives`` (path, content) as WARC files in ``folder``.

    Of records with the same payload of at least ``LEAST_SHARED`` bytes, the latest
    (then the last by address) becomes the response and the others revisit it; all
    others are responses. Files are gzip streams of records; a WARC record ends in
    two line ends, which is what Spark's text writer puts after each row.

    Archives are parsed twice, first for digests alone, so that no shuffle carries a
    payload to find the repeats. Which records revisit is written to the session's
    checkpoint folder, and Spark joins it by broadcast only if that is small.
    Null or empty content has no records; an empty table gives an archive without any.
    """
    spark = archives.sparkSession
    about = read_arc(archives, content=False).filter(F.col("length") >= LEAST_SHARED)
    latest = about.groupBy("digest", "length").agg(
        F.max(F.struct("date", "uri", "record_id")).alias("first"), F.count("*").alias("n")
    )
    repeats = (
        about.select("record_id", "digest", "length")
        .join(latest.filter("n > 1"), ["digest", "length"])
        .filter(F.col("record_id") != F.col("first.record_id"))
        .select("record_id", "first")
    )
    at = scratch_dir(spark, "revisits")
    repeats.write.parquet(at)

    revisit = F.col("first").isNotNull()
    block_length = F.length("http") + F.when(revisit, 0).otherwise(F.length("payload"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Refers-To": F.col("first.record_id"),
        "WARC-Refers-To-Target-URI": F.col("first.uri"),
        "WARC-Refers-To-Date": F.col("first.date"),
        "WARC-Profile": F.when(
            revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        ),
        "X-Payload-Length": F.col("length").cast("string"),
        "Content-Type": F.when(F.length("http") > 0, "application/http;msgtype=response")
        .otherwise("application/octet-stream"),
        "Content-Length": block_length.cast("string"),
    }
    # concat_ws leaves out the fields that are null, such as those of revisits.
    header = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *(
            F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
        )),
        F.lit("\r\n\r\n"),
    )
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    (
        read_arc(archives)
        .join(spark.read.schema(repeats.schema).parquet(at), "record_id", "left")
        .select(F.concat(header.cast("binary"), "http", payload).cast("string").alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of a WARC file, one at a time."""
    while file.readline():  # the version
        fields = {}
        while line := file.readline().decode("utf-8", "replace").rstrip("\r\n"):
            name, value = line.split(": ", 1)
            fields[name] = value
        yield fields, file.read(int(fields["Content-Length"]))
        file.read(len(RECORD_END))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the gzipped WARC files in ``folder``.

    uri, type, refers_to (the address that a revisit repeats), and length and SHA-1 of
    the full payload, taken from the payload itself where the record has it.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block in warc_records(gzip.open(BytesIO(data.as_py()))):
                    head, gap, payload = block.partition(b"\r\n\r\n")
                    payload = payload if gap and head.startswith(b"HTTP/") else block
                    stored = fields["WARC-Type"] != "revisit"
                    digest = b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((
                        fields["WARC-Target-URI"],
                        fields["WARC-Type"],
                        fields.get("WARC-Refers-To-Target-URI"),
                        len(payload) if stored else int(fields["X-Payload-Length"]),
                        hashlib.sha1(payload).hexdigest() if stored else digest,
                    ))
                if rows:
                    kinds = [pa.string()] * 3 + [pa.int64(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)],
                        ["uri", "type", "refers_to", "length", "sha1"],
                    )

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(
        parse, "uri string, type string, refers_to string, length long, sha1 string"
    )
