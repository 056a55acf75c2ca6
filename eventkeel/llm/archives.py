"""Web archives (WARC): write pages as records, index them, read selected records back.

Every task writes one archive of individually compressed records and returns the
index of what it wrote: file, offset, length, URL and digest.  Only the index of
successful attempts is kept, so a repeated or lost task leaves no wrong entries.
Reading starts from the index: selected records are sorted by place, neighbouring
byte ranges are fetched in one read, and no archive is scanned.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventkeel import session
from eventkeel.llm.tables import materialise, read

LEAST_REVISIT_BYTES = 100
READ_GAP, READ_BYTES, TASK_BYTES = 1 << 16, 1 << 23, 1 << 25
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP header but not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = int(fields["WARC-Record-ID"][10:-1])
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page, "revisit", int(fields["WARC-Refers-To"][10:-1]), size, fields["WARC-Payload-Digest"][7:], None
    return page, "response", None, len(payload), hashlib.sha256(payload).hexdigest(), payload


def write(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder`` and return their index.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    page_id is stored in full; the others become revisit records that refer to
    it.  A null html is an empty payload, a null URL is replaced by the page's
    own identifier.  Rows without a page_id cannot be addressed and raise an error.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url"), F.coalesce("html", F.lit("")).alias("html"))
    marks = materialise(pages.select("page_id", F.sha2("html", 256).alias("digest"),
                                     F.octet_length("html").alias("size")), "digests")
    marks = marks.filter(F.col("size") >= LEAST_REVISIT_BYTES)
    stored = (marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .filter("refers_to <> last").select("digest", "refers_to"))
    revisits = marks.join(stored, "digest").filter("page_id <> refers_to").select("page_id", "refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_folder(folder)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        out, at = None, 0
        for batch in batches:
            rows = []
            for page, url, html, refers_to in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if page is None:
                    raise ValueError("a page without page_id can't be archived")
                payload = html.encode()
                digest = hashlib.sha256(payload).hexdigest()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(record(page, url, payload, digest, refers_to, date)) + packer.flush()
                out = out or place.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                rows.append((page, url, digest, name, at, len(data)))
                at += len(data)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
        if out:
            out.close()

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
                        ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    place, root = open_folder(folder)
    place.create_dir(root, recursive=True)
    return materialise(pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
                       .mapInArrow(run, INDEX), "index")


def ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Coalesce sorted (offset, length) pairs: (records, start, end) of each read."""
    count = start = end = 0
    for offset, length in places:
        if count and (offset - end > READ_GAP or offset + length - start > READ_BYTES):
            yield count, start, end
            count = 0
        if not count:
            start = offset
        count, end = count + 1, offset + length
    if count:
        yield count, start, end


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` selects (any subset of what ``write`` returned).

    Returns page_id, record_type, refers_to, payload_bytes, payload_digest and
    payload; a revisit has no payload of its own.
    """
    def fetch(place, root, rows) -> Iterator[pa.RecordBatch]:
        with place.open_input_file(f"{root}/{rows[0][0]}") as archive:
            done = 0
            for count, start, end in ranges([r[1:] for r in rows]):
                archive.seek(start)
                data = archive.read(end - start)
                found = [parse(zlib.decompress(data[offset - start:offset - start + length], 31))
                         for _, offset, length in rows[done:done + count]]
                done += count
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, r if with_payload else (*r[:-1], None))) for r in found], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = open_folder(folder)
        for batch in batches:
            rows: list[tuple[str, int, int]] = []
            for row in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if rows and row[0] != rows[0][0]:
                    yield from fetch(place, root, rows)
                    rows = []
                rows.append(row)
            if rows:
                yield from fetch(place, root, rows)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    block = F.floor(F.col("offset") / READ_BYTES)
    # By the bytes to read: the index itself is so small that Spark would take one task for it.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return (index.select("file", "offset", "length").withColumn("block", block)
            .repartition(tasks, "file", "block").sortWithinPartitions("file", "offset")
            .select("file", "offset", "length").mapInArrow(run, RECORD))


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive the ``pages`` table and return what reading the archives back gives."""
    target = session.workspace(spark, "archives")
    index = write(read(spark, folder, "pages"), target)
    return read_records(index, target, with_payload=False).drop("payload")
