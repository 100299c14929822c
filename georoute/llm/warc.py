"""WARC archives of web pages with an index, and reading records back by byte range.

Each task writes one archive of gzip members, one member per record, and returns an index
row for each: file, offset, length, URL and payload digest. The index is stored as a table.
Readers take any part of it, sort it by place, and read neighbouring records in one go.
Of pages with equal payloads one is stored in full; the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.session import fresh_dir

#: Unused bytes that a read may span to take two records at once, and the most it takes.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Bytes of the archives that one task reads back, on average.
RANGE_BYTES = 32 << 20
WRITE_BYTES = 1 << 20
#: What a revisit has in common with the record it refers to.
SAME_PAYLOAD = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = ("page_id bigint, url string, payload_digest string, record_type string, refers_to bigint, "
          "file string, offset bigint, length bigint")
_RECORD = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(url: str) -> bytes:
    """The URL with white space and control bytes escaped, so that it fits in a header."""
    return re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], url.encode())


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: datetime) -> bytes:
    """One WARC record of an HTTP response, or of a revisit without its payload. ``date`` is in UTC."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
              b"WARC-Record-ID: <urn:page:%s>" % str(page_id).encode(),
              b"WARC-Date: " + date.strftime("%Y-%m-%dT%H:%M:%SZ").encode(),
              b"WARC-Payload-Digest: sha1:" + digest(payload).encode(),
              b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    if url is not None:
        fields.append(b"WARC-Target-URI: " + _uri(url))
    if refers_to is not None:
        fields += [b"WARC-Refers-To: <urn:page:%d>" % refers_to, b"WARC-Profile: " + SAME_PAYLOAD]
    return b"\r\n".join(fields) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of ``_RECORD`` from one record; the digest of a full payload is verified."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    block = rest[:int(fields[b"Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    name = fields[b"WARC-Payload-Digest"].removeprefix(b"sha1:").decode()
    full = fields[b"WARC-Type"] == b"response"
    if full and (len(payload) != size or digest(payload) != name):
        raise ValueError(f"damaged record {fields[b'WARC-Record-ID']!r}")
    page = fields[b"WARC-Record-ID"][10:-1]
    url = fields.get(b"WARC-Target-URI")
    return {"page_id": None if page == b"None" else int(page), "url": None if url is None else url.decode(),
            "payload_bytes": size, "payload_digest": name, "record_type": fields[b"WARC-Type"].decode(),
            "refers_to": None if full else int(fields[b"WARC-Refers-To"][10:-1]), "payload": payload if full else None}


def _arrow(ddl: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Write every page to archives in ``folder`` and return the stored index.

    The payload is ``html`` in UTF-8, empty for null. Of pages with equal payloads of at least
    ``revisit_from`` bytes the one with the smallest ``page_id`` is a response and the others
    revisit it; rows that repeat that id are responses too, and so is any page when no copy
    has an id. A task that is run again writes a new file; the index only names files of
    finished tasks. Records are dated by the start of their task. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    first = pages.groupBy("sha").agg(F.min("page_id").alias("first"))
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(archives if "://" in archives or archives.startswith("file:") else f"file://{archives}")
        store.create_dir(path, recursive=True)
        name, offset, date = f"{uuid.uuid4().hex}.warc.gz", 0, datetime.now(UTC)
        with store.open_output_stream(f"{path}/{name}", compression=None, buffer_size=WRITE_BYTES) as out:
            for batch in batches:
                rows = []
                for page, url, body, origin in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "first"))):
                    refers_to = origin if len(body) >= revisit_from and origin != page else None
                    packer = zlib.compressobj(4, wbits=31)
                    data = packer.compress(record(page, url, body, refers_to, date)) + packer.flush()
                    out.write(data)
                    rows.append((page, url, digest(body), "response" if refers_to is None else "revisit", refers_to, name, offset, len(data)))
                    offset += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(_arrow(_INDEX).names, r)) for r in rows], _arrow(_INDEX))

    index = pages.join(first, "sha").select("page_id", "url", "payload", "first").mapInArrow(write, _INDEX)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows: ``page_id, url, payload_bytes, payload_digest,
    record_type, refers_to, payload``. A revisit has the size and digest of the full payload,
    but no payload. Each task reads a run of neighbouring records."""
    archives = f"{folder}/archives"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(archives if "://" in archives or archives.startswith("file:") else f"file://{archives}")
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(places):
                name, begin, length = places[at]
                to, end = at + 1, begin + length
                while (to < len(places) and places[to][0] == name and places[to][1] <= end + GAP_BYTES
                       and places[to][1] + places[to][2] - begin <= READ_BYTES):
                    end = max(end, places[to][1] + places[to][2])
                    to += 1
                with store.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(end - begin, begin)
                rows = [parse(zlib.decompress(data[o - begin:o - begin + n], wbits=31)) for _, o, n in places[at:to]]
                yield pa.RecordBatch.from_pylist(rows, _arrow(_RECORD))
                at = to

    # The stored index is small, so Spark alone would give it to one task.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // RANGE_BYTES))
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages`` under the shared folder and read every record back."""
    folder = fresh_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_records(index, folder).drop("payload")
