"""Test lossless WARC round trips and capture index lookups against the input pages."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from spendgrid.llm import queries
from spendgrid.llm.capture_index import CaptureIndex, url_key
from spendgrid.llm.warc import ARCHIVES_DIR, read_records, scan_archives, write_archives
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.sources.output import Output
from tests.llm.support import collect_multiset, make_pages_df, generate_text

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

# Synthetic pages, including payloads and URLs that mimic WARC headers.
PAGES = [
    (1, "http://example.org/a", "same"),
    (9, "https://www.example.org/a#top", "same"),
    (None, "http://example.org/a/b", "same"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.net/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (5, "http://sub.example.org/é 梦", "é梦🙂\x00"),
    (6, "http://example-shop.org/", generate_text(6, 50_000)),
    (7, "http://example.net/twice", "a repeated row"),
    (7, "http://example.net/twice", "a repeated row"),
    *[(100 + i, "http://example.com/hot", f"version {i % 7}") for i in range(40)],
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    records = Counter()
    for page_id, payload in payloads:
        canonical_id = max(
            other_id or 0
            for other_id, other_payload in payloads
            if other_payload == payload
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        records[page_id, len(payload), digest, *type_and_ref] += 1
    return records


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    writer = Output(spark, str(tmp_path_factory.mktemp("crawl") / "a folder"))
    captures_df = write_archives(
        make_pages_df(spark, PAGES), writer, max_archive_bytes=2_000
    )
    CaptureIndex.build(captures_df, writer, captures_per_block=3)
    return writer


def found(archive, urls, match="exact"):
    urls_df = create_small_dataframe(
        archive.spark, [(url,) for url in urls], {"url": "string"}
    )
    return read_records(
        CaptureIndex.load(archive).look_up(urls_df, match), archive.path(ARCHIVES_DIR)
    )


def test_query_round_trips_every_page(spark, sample_tables):
    pages = spark.read.parquet(f"{sample_tables}/pages.parquet").collect()
    assert collect_multiset(
        queries.archive_round_trip(spark, sample_tables)
    ) == expected_records(pages)


def test_edge_case_pages_round_trip_through_index(archive):
    records = found(archive, [url for _, url, _ in PAGES]).collect()
    assert Counter(map(itemgetter(*COLUMNS), records)) == expected_records(PAGES)
    payloads_by_id = {
        row.page_id: row.payload for row in records if row.record_type == "response"
    }
    restored_html = {
        row.page_id: payloads_by_id[row.refers_to or row.page_id].decode()
        for row in records
    }
    assert restored_html == {page_id: html or "" for page_id, _, html in PAGES}


def test_full_scan_matches_written_records_and_offsets(spark, archive):
    scanned_df = scan_archives(spark, archive.path(ARCHIVES_DIR))
    captures_df = archive.read_table("captures")
    assert collect_multiset(scanned_df, *COLUMNS) == expected_records(PAGES)
    assert collect_multiset(scanned_df, *captures_df.columns) == collect_multiset(
        captures_df
    )
    for file in Path(archive.path(ARCHIVES_DIR)).iterdir():
        content = gzip.decompress(file.read_bytes())
        assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")


@pytest.mark.parametrize(
    ("urls", "match", "page_ids"),
    [
        (["https://EXAMPLE.org:443/a", "example.org/a"], "exact", [1, 9]),
        (["http://example.com/hot"], "exact", range(100, 140)),
        (["http://a.aa/", "http://example.org/", "http://zz.zz/"], "exact", []),
        (["example.org/a", "example.org/a/"], "prefix", [1, 9, None]),
        (["example.org", "sub.example.org"], "domain", [1, 9, None, 5]),
    ],
)
def test_index_lookup_returns_matching_pages(archive, urls, match, page_ids):
    assert collect_multiset(found(archive, urls, match), "page_id") == Counter(
        (i,) for i in page_ids
    )


def test_url_key_reverses_host(spark):
    key = url_key(lit("https://me@www.Blog.Example.org:8080?q=A#part"))
    assert spark.range(1).select(key).first()[0] == "org,example,blog)/?q=A"


def test_small_payloads_are_not_deduplicated_and_writes_are_idempotent(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    captured_at = datetime(2026, 1, 1, tzinfo=UTC)
    pages_df = make_pages_df(spark, PAGES).coalesce(1)
    for _ in range(2):
        write_archives(pages_df, writer, min_revisit_bytes=5, captured_at=captured_at)
    assert collect_multiset(
        scan_archives(spark, writer.path(ARCHIVES_DIR)), *COLUMNS
    ) == expected_records(PAGES, 5)


def test_truncated_archive_raises(spark, archive, tmp_path):
    archive_bytes = next(Path(archive.path(ARCHIVES_DIR)).iterdir()).read_bytes()
    (tmp_path / "cut.warc.gz").write_bytes(archive_bytes[:-9])
    with pytest.raises(PythonException, match="cut off"):
        scan_archives(spark, str(tmp_path)).collect()


def test_empty_table_produces_empty_index(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    CaptureIndex.build(write_archives(make_pages_df(spark, []), writer), writer)
    assert found(writer, ["http://example.org/"]).count() == 0
