"""Web archives (WARC 1.1): write pages as records, and read records back.

Each record is a gzip member of its own.  Pages with the same payload are
stored once: later ones become ``revisit`` records that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barnacle.llm.columns import utf8_bytes, with_python_columns, write_binary_files

CHUNK = 1 << 16
RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An empty gzip member; readers skip it.  It ends in a zero byte.
PADDING = gzip.compress(b"", mtime=0)

RECORDS = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string"


def make_record(key: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member, followed by padding where it would not end in a zero byte."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else "".join(uri.split()),
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    member = gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)
    return member if member[-1] == 0 else member + PADDING


def first_copies(pages: DataFrame, key: str, digest: str, size: Column, min_bytes: int) -> DataFrame:
    """Per digest that several keys share, for payloads of at least ``min_bytes``: the smallest key."""
    groups = pages.filter(size >= min_bytes).groupBy(digest)
    return groups.agg(F.min(key).alias("_first"), F.max(key).alias("_last")).filter("_first < _last").select(digest, "_first")


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    records_per_file: int = 5000,
) -> None:
    """Writes one record per page to gzipped WARC files in ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest key holds the payload.  A null payload counts as empty, a
    null address is left out, and rows repeated under one key are all written.
    ``date`` is the capture time, which the pages do not carry.
    """
    body = F.coalesce(payload, F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.col(uri).cast("string").alias("_uri"), body.alias("_body"), F.sha2(body, 256).alias("_digest"))
    # Only keys and digests are shuffled to find copies, and only copies are joined to the payloads.
    small = rows.select("_key", "_digest", F.octet_length("_body").alias("_size"))
    copies = small.join(first_copies(small, "_key", "_digest", F.col("_size"), min_revisit_bytes), "_digest")
    copies = copies.filter("_key > _first").select("_key", "_digest", "_first").distinct()
    rows = rows.join(copies, ["_key", "_digest"], "left")

    def records(keys: pa.Array, uris: pa.Array, bodies: pa.Array, firsts: pa.Array) -> dict:
        each = zip(keys.to_pylist(), uris.to_pylist(), utf8_bytes(bodies), firsts.to_pylist(), strict=True)
        return {"record": [make_record(k, u, b, f, date) for k, u, b, f in each]}

    text = [F.coalesce(F.col("_key").cast("string"), F.lit("")), "_uri", "_body", F.col("_first").cast("string")]
    write_binary_files(with_python_columns(rows, records, "record binary", *text), "record", folder, records_per_file)


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``stream``, each as an iterator over its decompressed chunks."""
    rest = b""

    def inflate() -> Iterator[bytes]:
        nonlocal rest
        unzip = zlib.decompressobj(wbits=31)
        while not unzip.eof:
            rest = rest or stream.read(CHUNK)
            if not rest:
                raise ValueError("the archive ends within a record")
            chunk = unzip.decompress(rest, CHUNK)
            rest = unzip.unused_data if unzip.eof else unzip.unconsumed_tail
            yield chunk

    while rest or (rest := stream.read(CHUNK)):
        yield (chunks := inflate())
        for _ in chunks:  # whatever the caller left unread
            pass


def read_head(chunks: Iterator[bytes], data: bytes, what: str) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name up to the empty line, and the bytes read beyond it."""
    while (end := data.find(b"\r\n\r\n")) < 0:
        more = next(chunks, None)
        if more is None:
            raise ValueError(f"{what} has no end")
        data += more
    lines = data[:end].decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, data[end + 4 :]


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive in order, each checked against its length and digests.

    Memory stays at one chunk, however long a record is.  A record that is cut
    short, longer than it says, or of another digest raises ``ValueError``.
    """
    for chunks in members(stream):
        start = next((x for x in chunks if x), None)
        if start is None:  # an empty member is padding
            continue
        fields, data = read_head(chunks, start, "a record's header")
        name, length = fields["warc-record-id"], int(fields["content-length"])
        block, payload = hashlib.sha256(), hashlib.sha256()
        http, body = b"", None
        left, n_payload = length, 0
        while True:
            part, data = data[:left], data[left:]
            left -= len(part)
            block.update(part)
            if body is None:
                http += part
                if b"\r\n\r\n" in http:
                    body, part = read_head(iter(()), http, "an HTTP header")
            if body is not None:
                payload.update(part)
                n_payload += len(part)
            if not left:
                break
            data = next(chunks, None)
            if data is None:
                raise ValueError(f"record {name} is shorter than its content length")
        if (tail := data + b"".join(chunks)) != b"\r\n\r\n":
            raise ValueError(f"record {name} goes on for {len(tail)} bytes after its content length")
        if fields["warc-block-digest"] != f"sha256:{block.hexdigest()}":
            raise ValueError(f"the block of record {name} does not match its digest")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and (fields["warc-payload-digest"] != f"sha256:{payload.hexdigest()}" or n_payload != int(body["content-length"])):
            raise ValueError(f"the payload of record {name} does not match its digest or length")
        yield {
            "record_id": name.strip("<>"),
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "payload_bytes": int(body["content-length"]),
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
        }


def read_archives(spark: SparkSession, folder: str, rows_per_batch: int = 5000) -> DataFrame:
    """One row per record of all archives in ``folder``; for revisits, length and digest are those of the full payload."""
    names = [x.split()[0] for x in RECORDS.split(", ")]
    types = [pa.int64() if "long" in x else pa.string() for x in RECORDS.split(", ")]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in read_records(io.BytesIO(memoryview(content.as_buffer()))):
                    rows.append(record)
                    if len(rows) == rows_per_batch:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORDS)
