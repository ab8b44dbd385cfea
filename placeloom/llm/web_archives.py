"""Web archives (WARC) in which every distinct payload is stored once.

The headers are grouped by payload digest.  Of equal payloads the one with the
smallest page id is written as a response; the others become revisit records
that refer to it and repeat its HTTP headers, but not its payload.  Page bodies
are never shuffled.  Spark's text writer puts the records into gzip files with
the blank lines that end each record, on any storage that Spark can write to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.llm.joins import with_keys

END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def record(page_id: int | None, url: str | None, digest: bytes, size: int, date: str, payload: str | None, original: int | None) -> str:
    """A record without its closing blank lines; ``payload`` is None for a revisit of page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{END}"
    fields = {"WARC-Type": "response" if payload is not None else "revisit",
              "WARC-Record-ID": None if page_id is None else f"<{PAGE}{page_id}>",
              "WARC-Date": date,
              "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
              "WARC-Profile": SAME_PAYLOAD if payload is None else None,
              "WARC-Refers-To": f"<{PAGE}{original}>" if payload is None else None,
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + (size if payload is not None else 0)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n{http}{payload or ''}"


def _records(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*batch.columns):
                page_id, url, digest, n, payload, original = (v.as_py() for v in row)
                out.append(record(page_id, url, digest, n, date, payload, original))
                size += len(out[-1])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(out)], ["record"])
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out)], ["record"])
    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, written: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to the new folder ``folder``.

    A null html is an empty payload.  Payloads under ``min_bytes`` are all stored
    in full.  So are pages without an id, and all rows of the page id that the
    revisits refer to.  A null url gives no target field.
    """
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.select("page_id", "url", F.unhex(F.sha1(F.col("payload").cast("binary"))).alias("digest"), F.octet_length("payload").cast("bigint").alias("size"), "payload")
    heads = pages.drop("payload").filter((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    originals = heads.groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = heads.join(originals, "digest").filter("page_id != original")
    responses = with_keys(pages, revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
    columns = "page_id", "url", "digest", "size", "payload", "original"
    rows = (responses.withColumn("original", F.lit(None).cast("bigint")).select(*columns)
            .unionByName(revisits.withColumn("payload", F.lit(None).cast("string")).select(*columns)))
    rows.mapInArrow(_records(date), "record string").write.option("lineSep", END).option("compression", "gzip").text(folder)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(fields, length of the full payload, payload) of every record of an unpacked archive."""
    at, end = 0, END.encode()
    while at < len(data):
        stop = data.index(end, at)
        fields = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
        at = stop + len(end)
        block = data[at:at + int(fields["Content-Length"])]
        http, _, payload = block.partition(end)
        yield fields, int(re.search(rb"\r\nContent-Length: (\d+)", http)[1]), payload
        at += len(block) + len(end)


def _page(name: str | None) -> int | None:
    return int(name[len(PAGE) + 1:-1]) if name else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for fields, full, payload in parse(zlib.decompress(content.as_buffer(), 31)):
                digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
                if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"the payload of {fields.get('WARC-Record-ID')} doesn't have its digest")
                rows.append((_page(fields.get("WARC-Record-ID")), fields.get("WARC-Target-URI"), kind, digest, full, _page(fields.get("WARC-Refers-To")),
                             payload if kind == "response" else None))
                size += len(payload)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record; ``payload`` is null for revisits, the other columns are those of the full payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        _read, "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, payload binary")
