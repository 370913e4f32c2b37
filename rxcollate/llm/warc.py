"""Deduplicated WARC archives: write pages, storing equal payloads once.

Payload digests travel without the payloads: headers are grouped by digest to
find each payload's original, and pages are joined to these few originals.
Every later capture is then written as a ``revisit`` record with fresh headers
that refer to the original response. Spark's text writer stores the archives
(gzipped WARC 1.1, the record end being the line separator), so writing goes
through the committer and survives lost tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
EPOCH = "1970-01-01T00:00:00Z"


def resolve_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest``, ``payload_bytes``, ``record_type`` and ``refers_to`` to pages
    (page_id, url, payload).

    Of pages with equal payloads of at least ``min_bytes``, the largest page_id is
    the response and the others revisit it. A row repeating that page_id stays a
    response. Pages without a page_id revisit an original that has one.
    """
    pages = pages.withColumns(
        {"digest": F.sha1(F.col("payload").cast("binary")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    originals = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 AND original IS NOT NULL").select("digest", "original")
    )
    revisits = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    return (
        pages.join(originals, "digest", "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisits, F.col("original")))
        .drop("original")
    )


def _record_id(page_id, digest) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def warc_records(resolved: DataFrame, date: str = EPOCH) -> DataFrame:
    """One string column ``value``: each page as a WARC record without its end marks."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes"), F.lit(RECORD_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    # Line breaks and blanks cannot stand in a header.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\s\p{Cntrl}]", "%20")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id"), F.col("digest")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("refers_to"), F.col("digest")),
        )).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("_block"),
        F.lit(RECORD_END),
    )
    return resolved.withColumn("_block", block).select(F.concat(head, F.col("_block")).alias("value"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, records_per_file: int = 5000) -> None:
    """Write pages (page_id, url, payload) as deduplicated ``.txt.gz`` WARC files.

    NULL payloads are written as empty ones. A file holds at most
    ``records_per_file`` records, which bounds what a reader has to hold.
    """
    pages = pages.withColumn("payload", F.coalesce(F.col("payload").cast("string"), F.lit("")))
    (
        warc_records(resolve_revisits(pages, min_bytes))
        .write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file).text(path)
    )


def _field(head: bytes, name: bytes) -> bytes | None:
    found = re.search(rb"\r\n" + name + rb": ([^\r]*)", head)
    return found[1] if found else None


def parse_records(content: bytes):
    """(headers, block) of every record of one gzipped archive, by Content-Length."""
    with gzip.open(io.BytesIO(content)) as stream:
        while True:
            lines = []
            while (line := stream.readline()) not in (b"", b"\r\n"):
                lines.append(line)
            if not lines:
                return
            head = b"\r\n" + b"".join(lines)
            block = stream.read(int(_field(head, b"Content-Length")))
            if stream.read(4) != RECORD_END.encode():
                raise ValueError("a WARC record does not end where its Content-Length says")
            yield head, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in a folder: page_id, url, record_type, payload_bytes,
    payload_digest and refers_to. The payload of a response is hashed again and must
    match its header."""

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in parse_records(content):
                    kind = _field(head, b"WARC-Type").decode()
                    digest = _field(head, b"WARC-Payload-Digest").decode().removeprefix("sha1:")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {_field(head, b'WARC-Record-ID')}")
                    page, refers = (
                        x and (x.split(b":")[2].decode() or None)
                        for x in (_field(head, b"WARC-Record-ID"), _field(head, b"WARC-Refers-To"))
                    )
                    rows.append((page, _field(head, b"WARC-Target-URI").decode(), kind,
                                 int(_field(http + b"\r\n", b"Content-Length")), digest, refers))
                yield pd.DataFrame(
                    rows, columns=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(
        run,
        "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string",
    ).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
