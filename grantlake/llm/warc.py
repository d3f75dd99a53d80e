"""Web archives: write pages as WARC records, and read archives sequentially.

A record is a gzip member of its own. The reader inflates members piece by
piece, takes each record's length from its header, and checks the digest of
what it read, so that it needs memory for one record only and a damaged
file is noticed where it is damaged.

Pages with equal payloads are stored once: one of them is the response, the
others are revisits that refer to it.

Archives lie in the shared folder, one per task. A table of the finished ones
is written beside them; what a lost or repeated task left behind is not in it
and is never read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.batches import only, shared_files, steps
from grantlake.sources.storage import job_dir
from grantlake.sources.tables import read_table

#: Payloads below this many bytes are always stored in full.
LEAST_SHARED_BYTES = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = headers | {"WARC-Block-Digest": f"sha1:{digest}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order. Raises ``ValueError`` where it is cut off or damaged."""
    packed = b""

    def inflated() -> Iterator[bytes]:
        nonlocal packed
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            packed = packed or stream.read(READ_BYTES)
            if not packed:
                raise ValueError("the archive ends inside a record")
            try:
                out = member.decompress(packed, READ_BYTES)
            except zlib.error as e:
                raise ValueError(f"damaged record: {e}") from e
            packed = member.unused_data if member.eof else member.unconsumed_tail
            yield out

    while packed or (packed := stream.read(READ_BYTES)):
        parts = inflated()
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = next(parts, None)
            if more is None:
                raise ValueError("a record without a complete header")
            data += more
        lines = data[:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        for more in parts:
            data += more
        block, tail = bytes(data[end + 4 : -4]), data[-4:]
        if not lines[0].startswith("WARC/") or len(block) != int(headers["Content-Length"]) or tail != b"\r\n\r\n":
            raise ValueError("a record's length differs from its header")
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        if headers.get("WARC-Block-Digest", f"sha1:{digest}") != f"sha1:{digest}":
            raise ValueError("a record's digest differs from its header")
        yield Record(headers, block)


def page_record(page_id: int | None, url: str | None, html: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A page as a response, or as a revisit to another page's response."""
    payload = b"" if refers_to is not None else (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:x-page:{refers_to}>"}
    return record_bytes(headers, http.encode() + payload)


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with payload size and digest, and the page that a revisit refers to.

    Of equal payloads the largest ``page_id`` is the response. Only digests
    that occur twice or more are joined back.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = only(pages, "page_id", "url", "html").withColumns({"size": F.octet_length(payload).cast("long"), "digest": F.sha1(payload)})
    shared = (
        pages.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    pages = pages.join(shared.drop("n"), "digest", "left")
    return pages.withColumn("refers_to", F.when(F.col("page_id") != F.col("original"), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives below ``folder``.

    Returns their table: ``path``, ``n_records``. A null html is an empty
    payload, a null url is left out of the header. Repeated rows are records
    of their own; those with one ``page_id`` don't refer to each other.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_files(folder)
        out, path, n = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for step in steps(batches, "html"):
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(path, compression=None)
            for row in step.to_pylist():
                out.write(page_record(**row, date=date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])

    columns = ["page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to"]
    table = f"{folder}/finished"
    with_originals(pages).select(columns).mapInArrow(run, "path string, n_records long").write.parquet(table)
    return pages.sparkSession.read.parquet(table)


PAGE = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_pages(archives: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """All page records of ``archives`` (``path``, in the file system of ``folder``), an archive per task.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) are those
    of the full payload, which only responses hold. The digest of a
    response's payload is checked.
    """
    names = [part.split()[0] for part in PAGE.split(", ")]

    def page(record: Record) -> tuple:
        headers, (http, body) = record.headers, record.block.split(b"\r\n\r\n", 1)
        number = lambda key: int(headers[key][12:-1]) if headers.get(key, "<urn:x-page:>")[12:-1] else None
        digest = base64.b32decode(headers["WARC-Payload-Digest"][5:])
        if headers["WARC-Type"] == "response" and hashlib.sha1(body).digest() != digest:
            raise ValueError("a payload's digest differs from its header")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        kept = body if payload and headers["WARC-Type"] == "response" else None
        return number("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], number("WARC-Refers-To"), size, digest.hex(), kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = shared_files(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for given in batches:
            for path in given.column("path").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(page(record))
                        held += len(record.block) if payload else 1000
                        if held > 4_000_000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, PAGE)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as archives and read back, without their payloads."""
    folder = job_dir(spark, "warc")
    found = read_pages(write_archives(read_table(spark, data_dir, "pages"), folder), folder, payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
