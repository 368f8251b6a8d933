"""Utilities for processing text with NumPy in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StringType, StructType

from spendgrid.runtime.scratch import ship_package

# Soft limit on bytes or list elements per slice; the row that crosses it is still included.
SLICE_SIZE = 2**21
SLICE_ROWS = 2**12

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run a function from this package via ``mapInArrow``, then release unused worker memory.

    Sets the Arrow batch size limit to twice ``SLICE_SIZE`` unless the session already sets one.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_SIZE)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Replace ``column`` with the columns produced by applying ``func`` to each slice of it.

    ``result_ddl`` is the schema of the new columns. Invalid UTF-8 in a string column is replaced
    with U+FFFD before ``func`` is called.
    """
    if isinstance(df.schema[column].dataType, StringType):
        df = df.withColumn(column, make_valid_utf8(column))
    passthrough_schema = df.drop(column).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])

    def transform_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, column):
            arrays = [
                *batch.select(passthrough_schema.names).columns,
                *func(batch[column]),
            ]
            yield pa.record_batch(arrays, names=schema.names)

    return map_batches(df, transform_batches, schema)


def slice_batches(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Split batches into slices, bounded by the size of the string or list ``column``."""
    for batch in batches:
        offsets = get_offsets(batch[column]).astype(np.int64)
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + SLICE_SIZE),
                start + SLICE_ROWS,
            )
            yield batch[start:stop]
            start = stop


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list plus the final end offset, rebased to 0."""
    offsets = _raw_offsets(values)
    return offsets - offsets[0]


def get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of ``strings``."""
    offsets = _raw_offsets(strings)
    return np.frombuffer(strings.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment delimited by ``offsets``, as a double."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(offsets) - 1)
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def build_list_array(
    offsets: np.ndarray, values: np.ndarray, mask: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array, optionally keeping only the elements where ``mask`` is true."""
    if mask is not None:
        indices = np.flatnonzero(mask)
        offsets = np.searchsorted(indices, offsets)
        values = values[indices]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_words(
    texts: pa.Array, trim_chars: str = "", stem_length: int = 0
) -> tuple[np.ndarray, ...]:
    """Return per-text offsets and a 64-bit hash of each word.

    Texts are ASCII-lowercased and split on ASCII whitespace, and ``trim_chars`` are stripped from
    each word. Each distinct word is hashed once. If ``stem_length`` is set, a third array holds the
    hash of the first ``stem_length`` characters of each word.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    vocabs = [pc.ascii_trim(words.dictionary, trim_chars)]
    if stem_length:
        vocabs.append(pc.utf8_slice_codeunits(vocabs[0], 0, stem_length))
    word_ids = words.indices.to_numpy()
    nonempty = np.flatnonzero((np.diff(get_offsets(words.dictionary)) > 0)[word_ids])
    return np.searchsorted(nonempty, get_offsets(word_lists)), *[
        _hash_strings(vocab)[word_ids[nonempty]] for vocab in vocabs
    ]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values using the SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def _raw_offsets(values: pa.Array) -> np.ndarray:
    is_large = values.type in (pa.large_string(), pa.large_binary())
    if not len(values):
        return np.zeros(1, np.int32)
    n_offsets = values.offset + len(values) + 1
    offsets = np.frombuffer(
        values.buffers()[1], np.int64 if is_large else np.int32, n_offsets
    )
    return offsets[values.offset :]
