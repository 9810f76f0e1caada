import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset
from tests.llm.corpora import table, with_conflicting_columns
from tillroll.llm import queries, warc
from tillroll.llm.archive import Archive, payload_digest

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "head binary, payload binary"

# Synthetic pages and records, some with content that mimics WARC syntax.
PAGES = [
    (7, "http://a.test/", "<p>é😀</p>"),
    (3, "http://b.test/\r\nWARC-Type: revisit", "<p>é😀</p>"),
    (-1, None, None),
    (4, "http://c.test/ü", ""),
    (5, "", "\r\n\r\nWARC/1.1\r\nX-Refers-To-Page-ID: 1\r\n\r\n\x00"),
    (6, "http://d.test/", "long " * 400_000),
    *((n, f"http://hot.test/{n}", "hot") for n in range(100, 160)),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Folded: a\r\n b\r\ncontent-length:2\r\n\r\n"
    b"\xff\xfe\r\n\r\n",
    b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\n"
    b"HTTP/1.0 200 \xe9K\r\n\r\n\xff\xfe\r\n\r\n",
    b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def expected_records(pages):
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    canonical_ids = {
        payloads[page_id]: page_id for page_id in sorted(payloads, reverse=True)
    }
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        yield page_id, len(payload), digest, *type_and_ref


@pytest.mark.parametrize(
    "pages", [PAGES + PAGES[:2], []], ids=["odd pages", "no pages"]
)
def test_query_returns_archived_record_metadata_per_page(spark, tmp_path, pages):
    with_conflicting_columns(table(spark, PAGE_SCHEMA, pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert to_multiset(
        queries.archived_page_records(spark, str(tmp_path))
    ) == to_multiset(expected_records(pages))


def test_query_matches_expected_records_on_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").collect()
    assert to_multiset(queries.archived_page_records(spark, data_dir)) == to_multiset(
        expected_records(pages)
    )


def test_null_page_id_sorts_last_and_small_payloads_get_no_revisit_record(
    spark, archive
):
    pages = [
        (None, "u", "large"),
        (9, "u", "large"),
        (1, "u", "tiny"),
        (2, "u", "tiny"),
    ]
    warc.archive_pages(table(spark, PAGE_SCHEMA, pages), archive, revisit_from=5)
    record_types_df = warc.read_archived_pages(archive).select(
        "page_id", "record_type", "refers_to"
    )
    assert to_multiset(record_types_df) == to_multiset(
        [(None, "revisit", 9), *((n, "response", None) for n in (9, 1, 2))]
    )
    assert archive.payloads().count() == 2


def test_export_import_round_trip_preserves_record_bytes(spark, archive, tmp_path):
    fetched_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    warc.archive_pages(table(spark, PAGE_SCHEMA, PAGES), archive, fetched_at)
    warc.write_warc_files(archive.records(), str(tmp_path / "files"))
    imported = Archive(spark, str(tmp_path / "copy"))
    imported.add_records(warc.read_warc_files(spark, str(tmp_path / "files")))

    assert to_multiset(imported.records().select("record")) == to_multiset(
        archive.records().select("record")
    )
    dates = imported.heads().select(warc.header_field("WARC-Date"))
    assert to_multiset(dates) == {("2024-05-06T07:08:09Z",): len(PAGES)}


def test_preserves_third_party_headers_and_deduplicates_payloads(
    spark, archive, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    for name in ("plain.warc", "members.warc.gz"):
        archive.add_records(warc.read_warc_files(spark, str(tmp_path / name)))

    assert sorted(row.record for row in archive.records().collect()) == sorted(
        THIRD_PARTY_RECORDS * 2
    )
    assert sorted(row.payload for row in archive.payloads().collect()) == [
        b"",
        b"\xff\xfe",
    ]


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[1][:-6])
    with pytest.raises(Exception, match="truncated WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupt_payload_on_read_and_write(spark, archive, tmp_path):
    records = table(spark, RECORD_SCHEMA, [(b"head", b"sound")])
    # Store a deliberately corrupted payload under the valid payload's digest.
    digest = hashlib.sha256(b"sound").digest()
    corrupted = {"digest": [digest], "checksum": [0], "payload": [b"s0und"]}
    pq.write_table(pa.table(corrupted), tmp_path / "archive/payloads/damaged.parquet")
    headers = records.withColumns(
        {"digest": payload_digest("payload"), "holds_payload": F.lit(True)}
    )
    archive.add(headers, records.limit(0))

    with pytest.raises(Exception, match="Missing or damaged payload"):
        archive.records().collect()
    with pytest.raises(ValueError, match="Different payloads"):
        archive.add_records(records)
