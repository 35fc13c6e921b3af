"""WARC archives of web pages, and a reader that splits them at any byte.

Each record is a gzip member of its own.  A read task takes a byte range: it
looks for the gzip magic, accepts a place only if what follows decodes to a
WARC header, and then reads member after member.  It owns the records that
start inside its range, so every record is read once, whatever the ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import binary_column, default_partitions, slices, written
from millrace.llm.files import new_file, open_input
from millrace.session import run_dir
from millrace.sources.tables import read_table

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT_BYTES = 100
SALTS = 64
_READ = 1 << 18
_ID = "urn:page:"


def with_first_copy(pages: DataFrame, min_bytes: int = REVISIT_BYTES, salts: int = SALTS) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: the smallest id with an equal payload, or null for the first copy.

    Payloads under ``min_bytes`` never refer to another page.  Copies are
    counted by salted digest first, so that one page with a third of all rows
    is spread over many tasks.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(salts)).alias("salt")
    salted = rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest", salt).agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    whole = salted.groupBy("digest").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    copies = salted.select("digest", "salt").join(whole.select("digest", "first"), "digest")
    joined = rows.withColumn("salt", salt).join(copies, ["digest", "salt"], "left")
    return joined.select("page_id", "url", "payload", "digest", F.expr("CASE WHEN first <> page_id THEN first END").alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<{_ID}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n") + gzip.flush()


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``records`` of :func:`with_first_copy` and return ``path, bytes`` of each archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            size = 0
            with new_file(folder, ".warc.gz") as (uri, stream):
                while row and size < archive_bytes:
                    size += stream.write(record(*row, date))
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([size], pa.int64())], ["path", "bytes"])

    return records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "path string, bytes long")


def _next_record(stream, start: int, end: int) -> int | None:
    """The first place in [start, end) where a gzip member with a WARC header starts."""
    while start < end:
        stream.seek(start)
        window = stream.read(min(_READ, end - start) + len(GZIP_MAGIC) - 1)
        at = window.find(GZIP_MAGIC)
        while at >= 0:
            stream.seek(start + at)
            try:
                if zlib.decompressobj(31).decompress(stream.read(1024), 5) == b"WARC/":
                    return start + at
            except zlib.error:  # the magic stood inside compressed data
                pass
            at = window.find(GZIP_MAGIC, at + 1)
        start += _READ
    return None


def members(stream, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in [start, end)."""
    at = _next_record(stream, start, end)
    while at is not None and at < end:
        gzip, parts = zlib.decompressobj(31), []
        stream.seek(at)
        while not gzip.eof:
            if not (data := stream.read(_READ)):
                raise EOFError(f"the record at byte {at} is cut off")
            parts.append(gzip.decompress(data))
            at += len(data)
        at -= len(gzip.unused_data)
        yield b"".join(parts)
        if not gzip.unused_data.startswith(GZIP_MAGIC[: len(gzip.unused_data)] or b"-"):
            at = _next_record(stream, at, end)


def parse(data: bytes) -> tuple:
    """``page_id, url, record_type, payload_digest, payload_bytes, refers_to, payload`` of a decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    page, refers = (fields.get(x, "").strip("<>").removeprefix(_ID) for x in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return int(page) if page else None, fields.get("WARC-Target-URI"), kind, digest, size, int(refers) if refers else None, payload if kind == "response" else None


_RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of ``archives(path, bytes)``; revisits have a null payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            *plain, payload = zip(*rows)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([*map(pa.array, plain, kinds), binary_column(payload)], [c.split()[0] for c in _RECORD.split(", ")])

        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, size = [], 0
                with open_input(path) as stream:
                    for data in members(stream, start, end):
                        rows.append(parse(data))
                        size += len(data)
                        if size > _READ * 16:
                            yield out(rows)
                            rows, size = [], 0
                if rows:
                    yield out(rows)

    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = archives.select("path", starts.alias("start"), "bytes").select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    return ranges.repartition(default_partitions(archives.sparkSession), "path", "start").mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list what the archives hold."""
    records = with_first_copy(read_table(spark, data_dir, "pages"))
    # the list of archives is written once, so that a repeated task can't change it under the reader
    archives = written(write_archives(records, run_dir(spark, "warc")), "warc")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


#: What the archives should list, from the pages themselves.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html, octet_length(encode(coalesce(html, ''))) AS n FROM pages),
r AS (SELECT *, CASE WHEN n >= 100 THEN min(page_id) OVER (PARTITION BY html) ELSE page_id END AS first FROM p)
SELECT page_id, n AS payload_bytes, sha256(html) AS payload_digest,
       CASE WHEN first = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN first <> page_id THEN first END AS refers_to
FROM r
"""
