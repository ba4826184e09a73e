"""Write web pages as WARC archives and read them back.

Every record is a gzip member of its own. A page whose payload was archived
already becomes a revisit record that points to the first one. Archives go to a
shared folder through pyarrow's file systems, so any executor can read them.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import store

REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
MOST_TASKS = 10_000
READ_BYTES = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """One WARC record: its header fields, the HTTP header fields of its block, and the payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_bytes(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without payload if `refers_to` names an earlier page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}",
              f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        fields += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive from start to end, one gzip member at a time.

    Raises ValueError where a record's length or a digest does not fit, or the
    archive ends inside a record.
    """
    waiting = archive.read(READ_BYTES)
    while waiting:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data if member.eof else archive.read(READ_BYTES)
        waiting = waiting or archive.read(READ_BYTES)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        block = rest[:size]
        if len(block) != size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} does not have the length it states")
        if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"record {fields['warc-record-id']} does not match its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != digest:
            raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
        yield Record(fields, _fields(http), payload)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below `folder`; returns the path and record count of each archive.

    `pages` has page_id, url and html. Of pages with equal payloads of at least
    `REVISIT_BYTES` bytes, the one with the smallest id is the response, and so
    are rows that repeat its id; the others are revisits. A null html is an
    empty payload. A task that runs twice leaves an archive that is not listed.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.col("page_id").alias("id"))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = firsts.where("first <> last").select("digest", "first")
    linked = rows.join(repeated, "digest", "left").select(
        "page", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"))

    def write(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, path, size, records, written = None, "", 0, 0, []
        for batch in stream:
            for row in range(batch.num_rows):
                if archive is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    system, local = _open(path)
                    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
                    archive, size, records = system.open_output_stream(local, compression=None), 0, 0
                page, url, payload, digest, refers_to = (batch.column(k)[row].as_py() for k in range(5))
                size += archive.write(record_bytes(page or "", url, payload, digest, refers_to)) or 0
                records += 1
                if archive.tell() >= ARCHIVE_BYTES:
                    archive.close()
                    written.append((path, records))
                    archive = None
        if archive is not None:
            archive.close()
            written.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in written], pa.string()),
                                          pa.array([n for _, n in written], pa.int64())], names=["path", "records"])

    return store(linked.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record of the listed archives, checking lengths and digests.

    Returns page_id and refers_to as strings (null if the page had no id),
    url, record_type, payload_bytes and payload_digest of the full payload, and
    the payload itself, which is null for a revisit.
    """

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in stream:
            for path in batch.column(0).to_pylist():
                system, local = _open(path)
                with system.open_input_stream(local, compression=None) as archive:
                    rows, size = [], 0
                    for fields, http, payload in read_records(archive):
                        response = fields["warc-type"] == "response"
                        rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"],
                                     int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:"),
                                     _page(fields.get("warc-refers-to", "")), payload if response else None))
                        size += len(payload)
                        if size > READ_BYTES or len(rows) >= 1000:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    # With a stated number, adaptive execution does not merge the short list of paths into one task.
    tasks = max(min(archives.count(), MOST_TASKS), 1)
    return archives.select("path").repartition(tasks, "path").mapInArrow(
        read, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")


def _page(identifier: str) -> str | None:
    return identifier.removeprefix("<urn:page:").removesuffix(">") or None
