"""Write pages to WARC archives and read records back by full scan or by byte range.

Each record is a separate gzip member. Tasks write the files directly, so the folder must be on a
file system that Arrow supports. The captures table is the manifest of a completed write.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendgrid.llm.batches import (
    SLICE_ROWS,
    SLICE_SIZE,
    Batches,
    map_batches,
    slice_batches,
)
from spendgrid.llm.expressions import text_or_empty
from spendgrid.llm.warc_records import (
    Record,
    base32_sha1,
    parse_header_fields,
    open_file,
    read_member,
    scan_members,
    write_members,
)
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.files import qualify_path
from spendgrid.runtime.scratch import scratch_scope, stage
from spendgrid.sources.output import Output

ARCHIVES_DIR = "archives"
MAX_ARCHIVE_BYTES = 2**28

# Target URI for pages with a null or empty URL.
PLACEHOLDER_URI = "about:invalid"

CAPTURE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **dict(zip(CAPTURE_SCHEMA.names, CAPTURE_SCHEMA.types, strict=True)),
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Captures that start in the same byte range of this size are read by one task, in offset order.
_BYTES_PER_RANGE = 2**18


def write_archives(
    pages_df: DataFrame,
    writer: Output,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to ``archives``, then write and return ``captures.parquet``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes a response
    record and the others become revisit records. Rows tied for that ID are all responses, and null
    IDs sort lowest. Spaces and control characters in URLs are percent-encoded. An archive rolls
    over after the record that brings its uncompressed size to ``max_archive_bytes`` or more.
    """
    folder = qualify_path(writer.spark, writer.claim(ARCHIVES_DIR))
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        target_uri(col("url")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for first_page in pages:
            yield _write_archive(
                folder, chain([first_page], pages), date, max_archive_bytes
            )

    with scratch_scope(writer.spark):
        duplicates_df = (
            payloads_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(struct("page_id", "url")).alias("response"),
                count("*").alias("n_rows"),
            )
            .where("n_rows > 1")
        )
        duplicates_df = stage(duplicates_df, "repeated-payloads")
        joined_df = join_lookup(
            payloads_df, duplicates_df, ["content"], key_counts=duplicates_df
        )
        return writer.write_table(
            "captures",
            map_batches(joined_df, write_partition, from_arrow_schema(CAPTURE_SCHEMA)),
        )


def read_records(captures_df: DataFrame, folder: str) -> DataFrame:
    """Read the record at each capture's ``archive``, ``offset`` and ``length``.

    The result follows ``RECORD_SCHEMA``. A response's size and digest are computed from the bytes
    read. A revisit has a null ``payload`` and reports the size and digest of the original payload.
    """
    folder = qualify_path(captures_df.sparkSession, folder)

    def read_partition(batches: Batches) -> Iterator[dict]:
        captures = (capture for batch in batches for capture in batch.to_pylist())
        for archive, archive_captures in groupby(captures, itemgetter("archive")):
            with open_file(folder, archive) as file:
                for offset, length in map(
                    itemgetter("offset", "length"), archive_captures
                ):
                    yield _parse_record(
                        archive, offset, length, read_member(file, offset, length)
                    )

    ranges_df = (
        captures_df.select("archive", "offset", "length")
        .repartition(
            _n_tasks(captures_df), "archive", floor(col("offset") / _BYTES_PER_RANGE)
        )
        .sortWithinPartitions("archive", "offset")
    )
    return map_batches(
        ranges_df,
        lambda batches: _batch_records(read_partition(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files in ``folder``, including third-party archives.

    Each file is streamed by one task. The result follows ``RECORD_SCHEMA`` and can be indexed like
    a captures table.
    """
    folder = qualify_path(spark, folder)

    def scan_partition(batches: Batches) -> Iterator[dict]:
        for archive in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with open_file(folder, archive) as file:
                yield from (
                    _parse_record(archive, *member) for member in scan_members(file)
                )

    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    names_df = files_df.select("_metadata.file_name")
    return map_batches(
        names_df,
        lambda batches: _batch_records(scan_partition(batches)),
        from_arrow_schema(RECORD_SCHEMA),
    )


def target_uri(url: Column) -> Column:
    """Sanitize a URL for use in the ``WARC-Target-URI`` header."""

    def percent_encode(character: Column) -> Column:
        encoded = concat(lit("%"), F.hex(character))
        return when(character <= " ", encoded).otherwise(character)

    encoded_url = concat_ws("", transform(split(url, ""), percent_encode))
    url = when(url.rlike(r"[\x00-\x20]"), encoded_url).otherwise(url)
    return coalesce(nullif(make_valid_utf8(url), lit("")), lit(PLACEHOLDER_URI))


def _n_tasks(captures_df: DataFrame) -> int:
    """Return an explicit partition count so that AQE does not coalesce the partitions.

    Capture rows are small, but the reads they trigger are I/O-heavy.
    """
    return int(captures_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _write_archive(
    folder: str, pages: Iterator[dict], date: str, max_bytes: int
) -> pa.RecordBatch:
    """Write pages until the archive reaches ``max_bytes`` uncompressed; return their captures."""
    urls = []

    def serialize_records() -> Iterator[bytes]:
        n_bytes = 0
        while n_bytes < max_bytes and (page := next(pages, None)):
            record = _build_record(page, date).format()
            n_bytes += len(record)
            urls.append(page["url"])
            yield record

    file_name, offsets = write_members(folder, ".warc.gz", serialize_records())
    lengths = [end - start for start, end in zip(offsets, offsets[1:])]
    return pa.record_batch(
        [urls, [file_name] * len(urls), offsets[:-1], lengths], schema=CAPTURE_SCHEMA
    )


def _build_record(page: dict, date: str) -> Record:
    def build_record_id(capture: dict) -> str:
        name = f"{capture['url']} {date} {capture['page_id']} {page['content']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    response = page["response"] or page
    is_revisit = response["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(response),
            "WARC-Refers-To-Target-URI": response["url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": response["page_id"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}"
    )
    return Record(fields, http_header.encode(), b"" if is_revisit else payload)


def _parse_record(archive: str, offset: int, length: int, content: bytes) -> dict:
    fields, http_header, payload = Record.parse(content)
    if fields["warc-type"] == "revisit":
        n_bytes = _parse_optional_int(
            parse_header_fields(http_header).get("content-length")
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        n_bytes = len(payload)
        digest = base32_sha1(payload)
    return {
        "url": fields.get("warc-target-uri"),
        "archive": archive,
        "offset": offset,
        "length": length,
        "page_id": _parse_optional_int(fields.get("page-id")),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "captured_at": fields.get("warc-date"),
        "payload_bytes": n_bytes,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += len(record["payload"] or b"")
        if n_bytes >= SLICE_SIZE or len(buffer) == SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
