"""Size-bounded document sharding using extendible hashing (Fagin et al., 1979).

A shard holds the documents whose key hash starts with its prefix. Only buckets over the size
limit are split on the next bit, so other shards stay stable as the corpus grows. The directory
mapping hash prefixes to shards is a table built from aggregated sizes, without shuffling any text.
It is stored in pages of a few bits each, so one deep bucket does not double the whole directory.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from spendgrid.llm.expressions import text_or_empty
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import scratch_scope, stage
from spendgrid.sources.output import Output

MAX_SHARD_BYTES = 32 * 2**20

_HASH_BITS = 62
_BITS_PER_PAGE = 8

_ROW_COLUMNS = ("n_bytes", "document")


class DirectoryPage(NamedTuple):
    """A directory level that maps each slot (the leading ``bits`` hash bits) to a ``bucket``."""

    bits: int
    slots: DataFrame


@dataclass(frozen=True)
class ShardDirectory:
    """Directory pages ordered by increasing depth, and the key columns hashed to index them."""

    pages: tuple[DirectoryPage, ...]
    keys: tuple[str, ...]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        max_bytes: int = MAX_SHARD_BYTES,
        keys: Sequence[str] = ("doc_id",),
    ) -> Self:
        """Split buckets until each holds at most ``max_bytes`` of ``docs``.

        A row's size is the UTF-8 length of its text (0 if null) plus one byte of overhead.
        """
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        pending = stage(docs.select(_hash(keys), _row_bytes()), "sizes")
        total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
        min_depth = 0
        bits = math.ceil(math.log2(1 + total_bytes / max_bytes)) + 1
        pages = []
        while True:
            page = DirectoryPage(
                bits,
                stage(_assign_slots(pending, min_depth, bits, max_bytes), "directory"),
            )
            pages.append(page)
            oversized = page.slots.filter(col("bucket").isNull())
            if oversized.isEmpty():
                return cls(tuple(pages), tuple(keys))
            pending = pending.withColumn("slot", _slot(bits)).join(
                oversized, "slot", "left_semi"
            )
            pending = stage(pending.drop("slot"), "sizes")
            min_depth = bits + 1
            bits = min(bits + _BITS_PER_PAGE, _HASH_BITS)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return ``shard``, ``n_bytes`` and the full row as ``document`` for each row of ``docs``.

        ``docs`` must be the rows the directory was built from. A shard's name is ``h`` followed by
        its binary prefix. Rows with the same key, including null, cannot be split by hash; if they
        exceed the limit they are assigned arbitrarily to numbered overflow shards. A single row
        over the limit gets its own shard.
        """
        rows = docs.select(
            _hash(self.keys), _row_bytes(), struct("*").alias("document")
        )
        for index, page in enumerate(self.pages):
            buckets = page.slots.select("slot", col("bucket").alias(f"bucket_{index}"))
            with_slot = rows.withColumn("slot", _slot(page.bits))
            rows = join_lookup(with_slot, buckets, ["slot"], key_counts=page.slots)
        bucket = coalesce(*[f"bucket_{index}" for index in range(len(self.pages))])
        is_overflow = bucket.rows_per_overflow.isNotNull()
        regular_rows = rows.filter(~is_overflow).select(
            bucket.prefix.alias("shard"), *_ROW_COLUMNS
        )
        if all(
            page.slots.filter("bucket.rows_per_overflow > 0").isEmpty()
            for page in self.pages
        ):
            return regular_rows
        # The generated ids can change when a task is retried, so materialize the result before use.
        overflow_rows = rows.filter(is_overflow).withColumn(
            "serial", monotonically_increasing_id()
        )
        index = call_function("div", "serial", bucket.rows_per_overflow)
        shard = concat_ws("-", bucket.prefix, index)
        return regular_rows.union(
            stage(overflow_rows.select(shard.alias("shard"), *_ROW_COLUMNS), "overflow")
        )


def write_shards(
    docs: DataFrame,
    out: Output,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write every row of ``docs`` once into ``shards.parquet``, a file per shard, and scan that.

    ``manifest.parquet`` lists the rows and bytes that were written to each shard.
    """
    path = out.claim("shards.parquet")
    with scratch_scope(out.spark):
        assigned = ShardDirectory.build(docs, max_bytes, keys).assign(docs)
        writer = (
            assigned.repartition("shard").write.mode("overwrite").partitionBy("shard")
        )
        writer.parquet(path, compression="zstd")
    shards = out.spark.read.schema(assigned.schema).parquet(path)
    totals = count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    out.write_table("manifest", shards.groupBy("shard").agg(*totals))
    return shards


def _hash(keys: Sequence[str]) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - _HASH_BITS).alias("hash")


def _row_bytes() -> Column:
    return (octet_length(text_or_empty()).cast("long") + 1).alias("n_bytes")


def _slot(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _assign_slots(
    row_sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty slot to its shortest prefix that needs no split, or null if none does."""
    slot_stats = row_sizes.groupBy(_slot(bits).alias("slot")).agg(
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    full_prefix = concat(lit("h"), lpad(F.bin("slot"), bits, "0"))
    prefixes = [
        substring(full_prefix, 1, 1 + depth) for depth in range(min_depth, bits + 1)
    ]
    candidates = slot_stats.withColumn("prefix", explode(array(*prefixes)))

    fits_in_shard = (F.sum("n_bytes") <= max_bytes) | (F.sum("n_rows") == 1)
    rows_per_overflow = greatest(floor(max_bytes / F.max("largest")), lit(1))
    buckets = candidates.groupBy("prefix").agg(
        (fits_in_shard | (F.min("low") == F.max("high"))).alias("is_final"),
        when(~fits_in_shard, rows_per_overflow).alias("rows_per_overflow"),
    )
    bucket = when(col("is_final"), struct("prefix", "rows_per_overflow"))
    joined = candidates.join(buckets, "prefix")
    return joined.groupBy("slot", "n_rows").agg(F.min(bucket).alias("bucket"))
