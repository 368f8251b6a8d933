"""Queries that run each corpus operator with production settings on a full table in ``folder``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from spendgrid.llm.capture_index import CaptureIndex
from spendgrid.llm.corpus import read_corpus_table
from spendgrid.llm.decontamination import find_contamination
from spendgrid.llm.html_extraction import extract_main_text
from spendgrid.llm.language_id import LanguageModel
from spendgrid.llm.license_templates import BASE_PHRASES
from spendgrid.llm.licenses import LicenseIndex
from spendgrid.llm.near_duplicates import ChosenPathConfig, find_near_duplicates
from spendgrid.llm.quality_classifier import QualityClassifier
from spendgrid.llm.quality_rules import QualityRules
from spendgrid.llm.sentence_pieces import PieceTokenizer
from spendgrid.llm.sharding import write_shards
from spendgrid.llm.warc import ARCHIVES_DIR, read_records, write_archives
from spendgrid.sources.output import job_output


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and apply quality rules learned from ``labels``."""
    docs = read_corpus_table(spark, folder, "documents")
    return QualityRules.fit(docs, read_corpus_table(spark, folder, "labels")).judge(
        docs
    )


def sentence_pieces(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Tokenize each document with the SentencePiece ``model`` and check that it round-trips."""
    return PieceTokenizer.load(model).encode(
        read_corpus_table(spark, folder, "documents")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def shards(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write documents to shards of at most 32 MiB of text and read back their shard assignments."""
    with job_output(spark, output) as out:
        sharded_docs = write_shards(read_corpus_table(spark, folder, "documents"), out)
    return sharded_docs.select("document.doc_id", "shard", "n_bytes")


def archive_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive and index the pages, then look up each one by URL and read its WARC record."""
    pages = read_corpus_table(spark, folder, "pages")
    with job_output(spark, output) as out:
        index = CaptureIndex.build(write_archives(pages, out), out)
    records = read_records(index.look_up(pages), out.path(ARCHIVES_DIR))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and non-toxicity probabilities, and whether it is kept."""
    docs = read_corpus_table(spark, folder, "documents")
    return QualityClassifier.fit(
        docs, read_corpus_table(spark, folder, "labels")
    ).judge(docs)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, ChosenPathConfig(shingle_words=2))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by ``benchmark`` 10-grams, and the items matched.

    ``items_sha256`` is the hash of the item ids, sorted as strings and joined by commas.
    """
    docs = read_corpus_table(spark, folder, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and its highest notice score, or 0 if none.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover base phrase matches only.
    """
    docs = read_corpus_table(spark, folder, "documents")
    notices = col("notices")
    base_notices = F.filter(notices, lambda notice: notice.template < len(BASE_PHRASES))
    scanned = LicenseIndex.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices.start).cast("long").alias("first_word"),
        array_max(base_notices.start).cast("long").alias("last_word"),
        _concat_sorted_distinct(base_notices.label).alias("base_labels"),
        _concat_sorted_distinct(notices.label).alias("labels"),
        coalesce(array_max(notices.score), lit(0.0)).alias("score"),
    )


def _concat_sorted_distinct(strings: Column) -> Column:
    return concat_ws(",", sort_array(array_distinct(strings)))
