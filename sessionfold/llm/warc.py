"""Web archives (WARC): writing pages and reading archives in byte ranges.

A page becomes a response record. Of pages with equal payloads, the one with
the smallest id is stored whole; the others become revisit records that refer
to it. Every record is a gzip member of its own.

The reader cuts archives into byte ranges. Each task scans its range for gzip
magic, accepts a candidate only if it decodes to a WARC header, and owns the
records that start inside its range, reading on past the end for the last one.
So a large archive needs no index and no single reader.

Archives may lie wherever pyarrow can open files: local and mounted folders,
object stores, HDFS. A null page counts as empty. Repeated rows are written
each; pages without an id keep none when read back.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionfold.conf import new_run_dir
from sessionfold.llm.tables import read_table

RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 0
MAGIC = b"\x1f\x8b\x08"
# Spark's text writer ends each value with a separator: here an empty gzip
# member, so that a file is nothing but gzip members.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORDS = "record_type string, page_id long, refers_to long, uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, uri: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record as a gzip member; ``first`` is the page that has the payload."""
    page = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is None:
        page += payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', uri or '')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(page)}",
    ]
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + page + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write ``page_id``, ``url`` and ``html`` as archives in a new folder."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", F.sha1("payload").alias("sha1"))
    firsts = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = digests.join(firsts, "sha1").where("page_id > first").select(F.col("page_id").alias("revisit"), "sha1", "first").distinct()
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch[c] for c in ("page_id", "url", "payload", "first")])
            members = [record(*[x.as_py() for x in row], stamp) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    placed = pages.join(revisits, (F.col("page_id") == F.col("revisit")) & (F.sha1("payload") == F.col("sha1")), "left")
    members = placed.select("page_id", "url", "payload", "first").mapInArrow(records, "member binary")
    members.select(F.col("member").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder)


def parsed(data: bytes) -> dict:
    """The columns of one decompressed record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), fields["WARC-Type"]
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if kind == "response" and digest and digest != payload_digest(payload):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    page = {name: re.search(r"\d+", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")}
    return {
        "record_type": kind, "page_id": int(page["WARC-Record-ID"][0]) if page["WARC-Record-ID"] else None,
        "refers_to": int(page["WARC-Refers-To"][0]) if page["WARC-Refers-To"] else None, "uri": fields.get("WARC-Target-URI"),
        "payload_digest": digest, "payload_bytes": len(payload) if kind == "response" else int(length[1]) if length else None,
        "payload": payload if kind == "response" else None,
    }


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decompressed records whose gzip member starts in a byte range."""
    file.seek(start)
    held, at = file.read(end - start + len(MAGIC) - 1), 0
    while 0 <= (at := held.find(MAGIC, at)) < end - start:
        member, parts, fed = zlib.decompressobj(31), [], at
        try:
            while not member.eof:
                if fed == len(held):  # the record goes on past the range
                    more = file.read(READ_BYTES)
                    if not more:
                        break
                    held += more
                piece = held[fed : fed + READ_BYTES]
                fed += len(piece)
                parts.append(member.decompress(piece))
                if parts[0] and not parts[0].startswith(b"WARC/"[: len(parts[0])]):
                    break
        except zlib.error:
            parts = []
        if member.eof:
            at = fed - len(member.unused_data)
            if any(parts):
                yield b"".join(parts)
        else:
            at += 1  # magic by chance, within a record


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in a folder, one row each."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    columns = [field.split()[0] for field in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, start in zip(*[batch[c].to_pylist() for c in ("path", "length", "start")]):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(name) as file:
                    yield pa.RecordBatch.from_pylist([parsed(data) for data in records_in(file, start, min(length, start + range_bytes))], kinds)

    kinds = pa.schema([(c, pa.int64() if c in ("page_id", "refers_to", "payload_bytes") else pa.binary() if c == "payload" else pa.string()) for c in columns])
    # A stated number of tasks, because Spark would merge these few small rows into one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
