"""Writing pages to WARC archives and reading archives in splits.

An archive is a series of gzip members, one record each. A reading task gets a byte range: it
looks for the gzip magic number, accepts a place where decoding yields a WARC header, and from
there reads member after member. It owns the records that start inside its range and reads the
last one to its end, so ranges of any size give each record exactly once.

Archives are opened with pyarrow's file systems (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import saved
from shoplake.session import new_work_dir
from shoplake.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
READ, PIECE, HEADER = 1 << 18, 1 << 14, 1 << 12
SPLIT = 64 << 20
BATCH = 8 << 20
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def member(record: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the HTTP headers of its page, not the payload."""
    payload = (record["html"] or "").encode()
    revisit = record["refers_to"] is not None
    page = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {page(record['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(record['url'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines[3:3] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {page(record['refers_to'])}",
        ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record and return the archives: path, length.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    becomes a response and the others revisit it; smaller payloads are all responses. Null html
    is an empty payload, rows that repeat the response's page_id are responses too, and pages
    without an id never stand for others that have one. A task that runs again writes files of
    its own; only files of finished tasks are returned.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    shared = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy("digest")
    first = shared.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    big = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    records = pages.join(first, "digest", "left").select("page_id", "url", "html", F.when(big, refers).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    out.write(member(row, date))
            length = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([length])], ["path", "length"])

    return saved(records.mapInArrow(write, "path string, length long").where("length > 0"), "archives")


class Reader:
    """Reads an archive forward from a given byte."""

    def __init__(self, file, start: int, length: int):
        self.file, self.at, self.length, self.held = file, start, length, b""

    def fill(self) -> bool:
        """Read on; False at the end of the file."""
        place = self.at + len(self.held)
        more = self.file.read_at(min(READ, self.length - place), place) if place < self.length else b""
        self.held += more
        return bool(more)

    def skip(self, n: int) -> None:
        self.held, self.at = self.held[n:], self.at + n

    def begins(self) -> bool:
        """Whether a WARC record starts here."""
        while len(self.held) < HEADER and self.fill():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.held[:HEADER], 7) == b"WARC/1."
        except zlib.error:
            return False

    def find(self, end: int) -> bool:
        """Go to the first record that starts before ``end``."""
        while self.at < end:
            place = self.held.find(MAGIC)
            if place < 0:
                self.skip(max(len(self.held) - 2, 0))
                if not self.fill():
                    return False
                continue
            self.skip(place)
            if self.at < end and self.begins():
                return True
            self.skip(1)
        return False

    def record(self) -> bytes:
        """The unpacked record that starts here; the reader then stands behind it."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not self.held and not self.fill():
                raise ValueError("the archive ends within a record")
            piece = self.held[:PIECE]
            parts.append(unpacker.decompress(piece))
            self.skip(len(piece) - len(unpacker.unused_data))
        return b"".join(parts)


def parsed(content: bytes) -> tuple:
    """The fields of ``RECORD`` from an unpacked record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    declared = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    size = int(declared[1]) if declared else len(payload)
    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    kind = fields["WARC-Type"]
    body = payload if kind == "response" else None
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), digest, size, body


def read_archives(archives: DataFrame, split_bytes: int = SPLIT) -> DataFrame:
    """The records of ``archives`` (path, length), read in ranges of ``split_bytes``; see ``RECORD``.

    For a revisit, digest and size are those of the full payload, and the payload is null.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = archives.where("length > 0").select("path", "length", starts.alias("start"))
    splits = splits.repartition(splits.count() or 1)  # one task a split, however small its row is
    names = [column.split()[0] for column in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                uri = split["path"]
                store, path = fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")
                with store.open_input_file(path) as file:
                    reader, end = Reader(file, split["start"], split["length"]), split["start"] + split_bytes
                    rows, size = [], 0
                    while reader.find(end):
                        content = reader.record()
                        rows.append(parsed(content))
                        size += len(content)
                        if size > BATCH:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds)), names)

    return splits.mapInArrow(read, RECORD)


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per record."""
    archives = write_archives(read_table(spark, root, "pages"), new_work_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
