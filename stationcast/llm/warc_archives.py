"""WARC archives of web pages, written and read back one record at a time.

Every record is a gzip member of its own, so an archive can be read from the start as a
stream: the reader inflates piece by piece, takes each record's length from its header
and checks the payload against the digest that the header states.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.graph import checkpointed, parquet_table
from stationcast.sources.files import work_dir

REVISIT_BYTES = 100
"""Payloads shorter than this are stored each time."""
ARCHIVE_BYTES = 64 << 20
"""A new archive is begun once one has grown to this size."""
READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"


@dataclass(frozen=True)
class Record:
    """One record: header fields by lower-case name, the HTTP header and the payload."""

    fields: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def _named(name: str) -> str:
    return f"<urn:page:{name}>"


def _number(urn: str | None) -> int | None:
    return None if urn is None else int(urn.rsplit(":", 1)[1].rstrip(">"))


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response
    which has it. Both state length and digest of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_named(str(page_id))}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URL_SAFE)}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_named(str(refers_to))}", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member in turn. Each has to be used up before the next."""
    rest = stream.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            yield inflate.decompress(rest)
            rest = inflate.unused_data or (b"" if inflate.eof and inflate.unused_data else stream.read(READ_BYTES))

    while rest:
        yield pieces()


def _header(text: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in text.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order. A record that is cut short, has another length
    than stated or a payload that does not match its digest raises ValueError."""
    for member in _members(stream):
        data = bytearray()
        for piece in member:
            data += piece
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        fields = _header(head)
        size = int(fields["content-length"])
        block, end = rest[:size], rest[size:]
        if not head.startswith(b"WARC/") or len(block) < size or end != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is not framed as its header says")
        http, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise ValueError(f"the payload of record {fields['warc-record-id']} does not match its digest")
        yield Record(fields, _header(http), payload)


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of each page whose payload, of at least REVISIT_BYTES, a page
    with a smaller id has too; refers_to is the smallest such id."""
    html = F.coalesce("html", F.lit(""))
    seen = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    seen = seen.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest")
    first = seen.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return seen.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives into ``folder``, which driver and
    executors must share, and return their paths and record counts.

    Every attempt of a task writes archives of its own; only those of the attempts that
    counted are in the returned table, which is stored before it is returned.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, out, count = "", None, 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record_bytes(page_id, url, (html or "").encode(), refers_to))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})
        if out is not None:
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    rows = pages.select("page_id", "url", "html").join(repeated_payloads(pages), "page_id", "left")
    return checkpointed(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives in column path: page_id, url, record_type, payload_bytes and
    payload_digest (both of the full payload, for revisits too), refers_to, and with
    ``payloads`` the payload (null for revisits)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = pafs.FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    found, held = [], 0
                    for record in read_records(stream):
                        found.append(record)
                        held += len(record.payload)
                        if held > 16 << 20 or len(found) == 5000:
                            yield _table(found, payloads)
                            found, held = [], 0
                    yield _table(found, payloads)

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    spread = archives.select("path").repartition(max(archives.count(), 1), "path")
    return spread.mapInArrow(rows, schema + ", payload binary" * payloads)


def _table(found: list[Record], payloads: bool) -> pa.RecordBatch:
    columns = {
        "page_id": pa.array([_number(x.fields["warc-record-id"]) for x in found], pa.int64()),
        "url": pa.array([x.fields["warc-target-uri"] for x in found], pa.string()),
        "record_type": pa.array([x.fields["warc-type"] for x in found], pa.string()),
        "payload_bytes": pa.array([int(x.http["content-length"]) for x in found], pa.int64()),
        "payload_digest": pa.array([x.fields["warc-payload-digest"].removeprefix("sha256:") for x in found], pa.string()),
        "refers_to": pa.array([_number(x.fields.get("warc-refers-to")) for x in found], pa.int64()),
    }
    if payloads:
        columns["payload"] = pa.array([x.payload if x.fields["warc-type"] == "response" else None for x in found], pa.binary())
    return pa.record_batch(columns)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` to WARC archives under the session's checkpoint folder and read them back."""
    archives = write_archives(parquet_table(spark, folder, "pages"), work_dir(spark, "warc", uuid.uuid4().hex))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
