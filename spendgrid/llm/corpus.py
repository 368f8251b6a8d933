"""Helpers for reading corpus tables, sampling training data and filtering documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from spendgrid.llm.expressions import text_or_empty
from spendgrid.operators.joins import join_null_safe
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.sizing import fits_broadcast, repartition_if_small


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_columns``.

    Small inputs are repartitioned across the available cores.
    """
    return repartition_if_small(
        docs.select("doc_id", text_or_empty().alias("text"), *extra_columns),
        round_robin=True,
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that have a null or duplicate ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged table if its file size is below the configured threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, with ``doc_id``, ``text`` and the 0/1 ``label_columns``.

    The ids with the smallest hashes are selected, so the sample does not depend on partitioning.
    Conflicting labels are treated as null. If several texts share an id, only one is kept.
    """
    label_aggs = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in label_columns
    ]
    sampled_labels = (
        labels.select("doc_id", *[col(name).cast("int") for name in label_columns])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*label_aggs)
        .dropna(how="all", subset=list(label_columns))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", *label_columns)
        .agg(F.max("text").alias("text"))
    )


def anti_join_null_safe(
    docs: DataFrame, rejected: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return rows of ``docs`` with no match in ``rejected``, using a null-safe join on ``keys``."""
    keyed_docs = docs.select(*keys, struct("*").alias("document"))
    join_keys = keyed_docs.columns[:-1]
    rejected_keys = broadcast_if_small(
        stage(rejected.select(*join_keys).distinct(), "rejected")
    )
    return join_null_safe(keyed_docs, rejected_keys, join_keys, "left_anti").select(
        "document.*"
    )
