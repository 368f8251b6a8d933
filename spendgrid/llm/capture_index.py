"""A two-level index from URLs to web archive records.

Captures are sorted by a reversed-host key, so a page, a site or a domain maps to one contiguous key
range. They are stored in compressed blocks, and a sparse directory holds only the first and last
key of each block. A lookup is a binary search of the directory, a range read of a block, and a
binary search of that block. The index is range-partitioned into parts, each with its own directory;
only the list of parts, whose length is capped, is broadcast.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, pairwise
from operator import attrgetter, itemgetter
from typing import Literal, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendgrid.llm.batches import SLICE_ROWS, Batches, map_batches
from spendgrid.llm.warc import CAPTURE_SCHEMA, target_uri
from spendgrid.llm.warc_records import open_file, read_member, write_members
from spendgrid.runtime.files import Folder, qualify_path

CAPTURES_PER_BLOCK = 2_000
CAPTURES_PER_PART = 1_000_000
MAX_PARTS = 50_000

_URL_PATTERN = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_MAX_KEY_SENTINEL = "\U0010ffff"

_ROUTE_SCHEMA = pa.schema({"part": pa.int32(), "low": pa.string(), "high": pa.string()})


class Extent(NamedTuple):
    """The key range and byte range of a compressed member in an index file."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """Convert a URL to a SURT-style sort key, preserving the case of the path.

    For example, ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``.
    """
    host = regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), r"^www\d*\.|\.?(:\d*)?$", ""
    )
    path = regexp_replace(regexp_extract(url, _URL_PATTERN, 2), "^/?", "/")
    return concat(array_join(reverse(split(host, r"\.")), ","), lit(")"), path)


@dataclass(frozen=True)
class CaptureIndex:
    """A stored index: its location and the extent of each part's block directory, in key order."""

    location: str
    parts: tuple[Extent, ...]

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: Folder,
        captures_per_block: int = CAPTURES_PER_BLOCK,
    ) -> Self:
        """Index all captures under ``index``. ``index.json`` is written last to commit the index.

        Captures of the same URL can span any number of blocks and parts.
        """
        location = qualify_path(folder.spark, folder.claim("index"))
        n_parts = math.ceil(captures.count() / CAPTURES_PER_PART)
        n_parts = min(
            max(n_parts, folder.spark.sparkContext.defaultParallelism), MAX_PARTS
        )
        sort_columns = ["key", "archive", "offset"]
        entries = (
            captures.select(
                url_key(target_uri(col("url"))).alias("key"), *CAPTURE_SCHEMA.names
            )
            .repartitionByRange(n_parts, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        part_extents = map_batches(
            entries,
            lambda batches: _write_part(location, batches, captures_per_block),
            "first string, last string, file string, offset long, length long",
        )
        folder.write_json("index", sorted(part_extents.collect()))
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load the index that ``build`` wrote to ``folder``."""
        parts = tuple(Extent(*part) for part in folder.read_json("index"))
        return cls(qualify_path(folder.spark, folder.path("index")), parts)

    def look_up(
        self, urls: DataFrame, match: Literal["exact", "prefix", "domain"] = "exact"
    ) -> DataFrame:
        """Return the captures whose key matches that of any ``url``, without duplicates.

        ``prefix`` also matches longer paths, and ``domain`` matches the entire host and its
        subdomains. A null URL matches pages that were archived without one.
        """
        key = url_key(target_uri(col("url")))
        host = substring_index(key, ")", 1)
        low, high = {
            "exact": (key, concat(key, lit("\x00"))),
            "prefix": (key, concat(key, lit(_MAX_KEY_SENTINEL))),
            "domain": (
                concat(host, lit(")")),
                concat(host, lit("," + _MAX_KEY_SENTINEL)),
            ),
        }[match]
        key_ranges = urls.select(low.alias("low"), high.alias("high")).distinct()
        location = self.location
        parts = urls.sparkSession.sparkContext.broadcast(self.parts)

        def route_to_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
            routes = (
                (part_id, *key_range)
                for key_range in _batches_to_rows(batches)
                for part_id in _find_overlapping_extents(parts.value, *key_range)
            )
            return _rows_to_batches(routes, _ROUTE_SCHEMA)

        def search_parts(batches: Batches) -> Iterator[pa.RecordBatch]:
            return _rows_to_batches(
                _search_ranges(location, parts.value, _batches_to_rows(batches)),
                CAPTURE_SCHEMA,
            )

        routed = map_batches(
            key_ranges, route_to_parts, from_arrow_schema(_ROUTE_SCHEMA)
        )
        sorted_routes = routed.repartition("part").sortWithinPartitions("part", "low")
        return map_batches(
            sorted_routes, search_parts, from_arrow_schema(CAPTURE_SCHEMA)
        )


def _write_part(
    location: str, batches: Batches, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Write sorted entries to a block file and a directory, and yield the directory's extent."""
    blocks = batched(_batches_to_rows(batches), block_size)
    key_ranges = []
    if not (first_block := next(blocks, None)):
        return

    def serialize_blocks() -> Iterator[bytes]:
        for block in chain([first_block], blocks):
            key_ranges.append((block[0][0], block[-1][0]))
            yield json.dumps(block).encode()

    filename, offsets = write_members(location, ".blocks.gz", serialize_blocks())
    directory = [
        Extent(*key_range, filename, start, end - start)
        for key_range, (start, end) in zip(key_ranges, pairwise(offsets), strict=True)
    ]
    filename, (_, length) = write_members(
        location, ".directory.gz", [json.dumps(directory).encode()]
    )
    part = Extent(directory[0].first, directory[-1].last, filename, 0, length)
    yield pa.RecordBatch.from_pylist([part._asdict()])


def _find_overlapping_extents(extents: Sequence[Extent], low: str, high: str) -> range:
    """Return the indices of the extents that overlap the half-open key range ``[low, high)``."""
    start = bisect_left(extents, low, key=attrgetter("last"))
    return range(start, bisect_left(extents, high, key=attrgetter("first")))


def _search_ranges(
    location: str, parts: Sequence[Extent], routes: Iterator[tuple]
) -> Iterator[list]:
    """Yield the captures in each key range. Ranges must be sorted, so no block is read twice."""

    @lru_cache(maxsize=1)
    def read_extent(extent: Extent) -> list[list]:
        with open_file(location, extent.file) as file:
            return json.loads(read_member(file, extent.offset, extent.length))

    current_part_id = None
    directory = []
    scanned_up_to = ""
    for part_id, low, high in routes:
        if part_id != current_part_id:
            current_part_id = part_id
            directory = [Extent(*e) for e in read_extent(parts[part_id])]
            scanned_up_to = ""
        low, scanned_up_to = max(low, scanned_up_to), max(high, scanned_up_to)
        for block_id in (
            _find_overlapping_extents(directory, low, high) if low < high else ()
        ):
            entries = read_extent(directory[block_id])
            match_slice = slice(
                *[bisect_left(entries, key, key=itemgetter(0)) for key in (low, high)]
            )
            yield from (entry[1:] for entry in entries[match_slice])


def _batches_to_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _rows_to_batches(
    rows: Iterator[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, SLICE_ROWS):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)], schema=schema
        )
