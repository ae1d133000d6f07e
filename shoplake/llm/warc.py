"""Web archives (WARC 1.1) that store equal payloads once."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.text import whole
from shoplake.sinks import rename_files

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BREAK = "\r\n"
RECORD_END = BREAK * 2
GZIP_LEVEL = 6
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id long, record_type string, refers_to long, url string, payload_digest string, "
                 "payload_bytes long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(payload)
    letters = []
    for group in range(8):  # 5 hexadecimal digits are 4 digits in base 32
        bits = F.conv(F.substring(digest, group * 5 + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            letters.append(F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*letters)


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Decide which records keep their payload and which refer to another.

    ``headers`` has ``page_id``, ``payload_digest`` and ``payload_bytes``; no
    payload is shuffled here. Of the records that share a digest and have at
    least ``min_bytes``, the one with the largest ``page_id`` is the response
    and the others revisit it. Adds ``record_type`` and ``refers_to``.
    """
    # Stored, so that the join shuffles both sides and Spark can split a payload with very many records.
    originals = stored(headers.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.max("page_id").alias("original")), "originals")
    revisit = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") < F.col("original"))
    return headers.join(originals, F.col("payload_digest") == F.col("digest")).select(
        *headers.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"))


def _header(name: str, value: Column) -> Column:
    """One header line; nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))


def _files(records: Iterator[bytes], file_bytes: int) -> Iterator[bytes]:
    """Whole archives of about ``file_bytes`` bytes, each record a gzip member of its own.

    A member ends with the size of its record, whose last byte is zero below
    16 MB. An empty member follows a larger record, so every file ends in a zero.
    """
    file = bytearray()
    for record in records:
        file += gzip.compress(record, GZIP_LEVEL, mtime=0)
        if len(file) >= file_bytes:
            yield bytes(file + gzip.compress(b"", mtime=0) if file[-1] else file)
            file.clear()
    if file:
        yield bytes(file + gzip.compress(b"", mtime=0) if file[-1] else file)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str | None = None,
                   file_bytes: int = 32 << 20) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) as WARC files.

    Records are compressed one by one, as readers of web archives expect, so each
    can be read from its own offset. A file is closed once it has ``file_bytes``.

    The payload is the page's HTML in UTF-8, behind a minimal HTTP header; a
    revisit has the header only and names the record that holds its payload.
    Null HTML is an empty payload. A null ``url`` leaves its header out, and
    white space in it is percent-encoded. Rows that repeat a ``page_id`` are
    written each; an empty table gives no archive. Other columns are ignored.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = whole(F.col("html"))
    headers = pages.select("page_id", base32_sha1(payload).alias("payload_digest"),
                           F.octet_length(payload).alias("payload_bytes"))
    resolved = resolve_revisits(headers, min_bytes).select(
        F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "record_type", "refers_to").distinct()
    # Rows may repeat a page_id with another payload, so the digest is part of the key.
    records = pages.select("page_id", "url", payload.alias("html")).withColumn(
        "payload_digest", base32_sha1(F.col("html"))).join(
        resolved, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest")))
    response = F.col("record_type") == "response"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(RECORD_END))
    block = F.concat(http, F.when(response, F.col("html")).otherwise(""))
    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), whole(F.col("page_id").cast("string")), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(~response, F.lit(SAME_PAYLOAD))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")), F.lit(BREAK), block)
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _files((record.as_buffer() for batch in batches for record in batch.column(0)), file_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([file[:-1]], pa.binary())], names=["value"])

    # Each row is a whole file; the text writer ends it with the zero byte that was cut off.
    whole_record = F.concat(record, F.lit(RECORD_END)).cast("binary")
    records.select(whole_record.alias("value")).mapInArrow(packed, "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)
    rename_files(pages.sparkSession, folder, ".txt", ".warc.gz")


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def _page(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                rows.append({
                    "page_id": _page(headers["warc-record-id"]), "record_type": headers["warc-type"],
                    "refers_to": _page(headers.get("warc-refers-to")), "url": headers.get("warc-target-uri"),
                    "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
                    "payload_bytes": len(block) - block.index(RECORD_END.encode()) - len(RECORD_END)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``, one row each.

    A revisit stores no payload; its ``payload_bytes`` are those of the
    response with the same digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("content")
    records = files.mapInArrow(_read_files, RECORD_FIELDS)
    stored_sizes = records.filter("record_type = 'response'").groupBy(
        F.col("payload_digest").alias("digest")).agg(F.max("payload_bytes").alias("stored_bytes"))
    return records.join(stored_sizes, F.col("payload_digest") == F.col("digest")).select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url")
