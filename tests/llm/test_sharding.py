"""Test sharding against a reference implementation that splits hash buckets recursively."""

from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from spendgrid.llm import queries
from spendgrid.llm.sharding import ShardDirectory, write_shards
from spendgrid.sources.output import Output
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)


def split(rows, max_bytes, prefix=""):
    """Return the expected shard for each ``(doc_id, hash_bits, n_bytes)`` row, keyed by ``doc_id``."""
    if len(rows) <= 1 or sum(n_bytes for *_, n_bytes in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, *_ in rows}
    buckets = [[row for row in rows if row[1][len(prefix)] == bit] for bit in "01"]
    return split(buckets[0], max_bytes, prefix + "0") | split(
        buckets[1], max_bytes, prefix + "1"
    )


def collect_shard_assignments(docs_df, max_bytes):
    assigned_df = ShardDirectory.build(docs_df, max_bytes).assign(docs_df)
    return dict(assigned_df.select("document.doc_id", "shard").collect())


def test_splits_only_oversized_buckets(documents):
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0")
    rows = documents.select("doc_id", hash_bits, octet_length("text") + 1).collect()
    assert collect_shard_assignments(documents, 20_000) == split(rows, 20_000)


def test_adding_documents_only_subdivides_existing_shards(documents):
    before, after = (
        collect_shard_assignments(documents.filter(f"doc_id < {n}"), 150_000)
        for n in (900, 1_000)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values())


def test_edge_case_rows_and_hot_keys_are_written_once_within_size_limit(
    spark, tmp_path
):
    hot_key_rows = [(7, "the same row again")] * 150 + [
        (None, generate_text(i, 5)) for i in range(60)
    ]
    docs_df = make_docs_df(
        spark,
        [
            *make_edge_case_rows(),
            *hot_key_rows,
            *[(i, generate_text(i, 9)) for i in range(10, 200)],
        ],
    )
    writer = Output(spark, str(tmp_path))
    written_df = write_shards(docs_df, writer, max_bytes=1_000)
    assert collect_multiset(written_df, "document.*") == collect_multiset(docs_df)

    sizes_by_shard = defaultdict(list)
    for shard, text in written_df.select("shard", "document.text").collect():
        sizes_by_shard[shard].append(len((text or "").encode()) + 1)
    assert all(
        sum(sizes) <= 1_000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert collect_multiset(writer.read_table("manifest")) == Counter(
        (s, len(sizes), sum(sizes)) for s, sizes in sizes_by_shard.items()
    )
    assert len(list(Path(writer.path("shards.parquet")).glob("*/*.parquet"))) == len(
        sizes_by_shard
    )


def test_empty_table_has_no_shards(spark, tmp_path):
    assert (
        write_shards(make_docs_df(spark, []), Output(spark, str(tmp_path))).count() == 0
    )


def test_query_assigns_every_document_to_a_shard(spark, sample_tables, sample_texts):
    expected = Counter(
        (doc_id, len(text.encode()) + 1) for doc_id, text in sample_texts.items()
    )
    assert (
        collect_multiset(queries.shards(spark, sample_tables), "doc_id", "n_bytes")
        == expected
    )
