"""Build WARC 1.1 (ISO 28500) records from pages, and read and write WARC files."""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.archive import RECORD_END, Archive, payload_digest
from tillroll.llm.columns import encode_utf8
from tillroll.llm.steps import steps
from tillroll.operators.combine import join_aggregate

# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 2**23


def archive_pages(
    pages: DataFrame,
    archive: Archive,
    fetched_at: datetime | None = None,
    revisit_from: int = 0,
) -> None:
    """Archive one record per page, with ``html`` as the payload, dated ``fetched_at`` or now.

    Payloads of at least ``revisit_from`` bytes are deduplicated: the page with the smallest
    ``page_id`` becomes the response record and the others become revisit records that refer to it.
    Smaller payloads always produce response records. Payloads are deduplicated within each task and
    then shuffled once.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and line breaks in URLs
    are escaped. Null page IDs sort last. Rows with the same ID, URL and html produce one record.
    Other columns are ignored, and an empty input adds no records.
    """
    payload = encode_utf8("html")
    digest = F.col("digest")
    page_metadata = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload_digest(payload).alias("digest"),
        base32_sha1(payload).alias("sha1"),
        F.length(payload).alias("n_bytes"),
    )
    with steps(pages.sparkSession) as store:
        records = store(
            page_metadata.distinct().withColumn(
                "id", _record_id("page_id", "url", digest)
            )
        )
        sort_key = F.struct(F.col("page_id").isNull(), "page_id", "id")
        originals = records.groupBy(digest).agg(F.min(sort_key).alias("original"))
        is_revisit = (F.col("id") != F.col("original.id")) & (
            F.col("n_bytes") >= revisit_from
        )
        headers = join_aggregate(records, originals, "digest").select(
            _build_page_header(
                is_revisit, fetched_at or datetime.now(timezone.utc)
            ).alias("head"),
            digest,
            (~is_revisit).alias("holds_payload"),
        )
        archive.add(headers, pages.select(payload.alias("payload")))


def read_archived_pages(archive: Archive) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``."""
    return archive.records().select(
        header_field("X-Page-ID").cast("long").alias("page_id"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Type").alias("record_type"),
        header_field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
        "payload",
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from plain or gzipped files of up to 2 GB each.

    ``head`` includes any HTTP headers. Files are not split across tasks, and a malformed file fails
    the job.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_split_warc_files, "head binary, payload binary")


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column as WARC files, one per task. ``path`` must not already exist."""
    # The text writer does not validate bytes, and appends the line separator to each row.
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )


def header_field(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if it is missing or empty."""
    header = F.substring_index(F.col("head").cast("string"), RECORD_END.decode(), 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), F.lit("")
    )


def base32_sha1(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    chunks = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0),
        lambda hex_digits: F.lpad(F.conv(hex_digits, 16, 32), 8, "0"),
    )
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        F.concat_ws("", chunks), digits, string.ascii_uppercase + "234567"
    )


def _record_id(*cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = F.md5(F.to_json(F.struct(*cols)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_page_header(is_revisit: Column, fetched_at: datetime) -> Column:
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("n_bytes"),
        },
    )
    target_uri = F.coalesce("url", F.lit("about:blank"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.regexp_replace(
            F.regexp_replace(target_uri, "\r", "%0D"), "\n", "%0A"
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "X-Page-ID": F.col("page_id"),
        "X-Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("n_bytes")),
    }
    return F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    field_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *field_lines, F.lit("\r\n"))


def _split_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = io.BytesIO(content)
        for headers, payload in _iter_records(
            gzip.open(stream) if content[:2] == _GZIP_MAGIC else stream
        ):
            buffer.append({"head": headers, "payload": payload})
            n_bytes += len(headers) + len(payload)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while warc_header := stream.readline():
        while not warc_header.endswith(RECORD_END) and (line := stream.readline()):
            warc_header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            warc_header.startswith(b"WARC/")
            and length_match
            and stream.read(4) == RECORD_END
        ):
            raise ValueError(
                f"Malformed or truncated WARC record: {warc_header[:200]!r}"
            )
        http_header, blank_line, payload = block.partition(RECORD_END)
        headers = warc_header + http_header + blank_line
        yield (
            (headers, payload)
            if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
            else (warc_header, block)
        )
