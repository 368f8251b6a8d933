"""Corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last returns a subset of its input rows, unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from spendgrid.llm.corpus import read_corpus_table
from spendgrid.llm.decontamination import decontaminate
from spendgrid.llm.near_duplicates import drop_near_duplicates
from spendgrid.llm.quality_classifier import QualityClassifier
from spendgrid.llm.quality_rules import QualityRules
from spendgrid.llm.sentence_pieces import PieceTokenizer
from spendgrid.runtime.files import fingerprint_files, is_finished, mark_finished
from spendgrid.runtime.scratch import scratch_scope
from spendgrid.sources.output import Output, job_output

INPUT_TABLES = ("documents", "labels", "benchmark")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including null and empty texts."""
    return QualityRules.fit(*_read_training_tables(spark, sf_dir)).filter(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as junk or toxic by text and source, and those with no words."""
    return QualityClassifier.fit(*_read_training_tables(spark, sf_dir)).filter(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping each cluster's smallest id.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, verified by decoding. Null or empty text yields no tokens."""
    return PieceTokenizer.load().encode(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes ``<name>.parquet`` for the next to read.

    Rerunning with the same ``output`` resumes from the first incomplete stage. Raises an error if
    ``output`` was created from different input tables.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    resuming = output is not None
    with job_output(spark, output) as writer:
        if resuming:
            _validate_inputs_unchanged(sf_dir, writer)
        for name, stage_fn in STAGES:
            table_path = writer.path(f"{name}.parquet")
            resuming = resuming and is_finished(spark, table_path)
            if resuming:
                docs = writer.read_table(name)
                continue
            with scratch_scope(spark):
                docs = writer.write_table(name, stage_fn(spark, docs, sf_dir))
            mark_finished(spark, table_path)
    return docs


def _validate_inputs_unchanged(folder: str, writer: Output) -> None:
    """Record input file fingerprints on the first run, and raise if they differ on a later run."""
    fingerprints = {
        name: fingerprint_files(writer.spark, f"{folder}/{name}.parquet")
        for name in INPUT_TABLES
    }
    manifest = writer.once(
        "pipeline_inputs", lambda dest: dest.write_json("tables", fingerprints)
    )
    if manifest.read_json("tables") != fingerprints:
        raise ValueError(
            f"{writer.location} was begun with other input; choose another output folder"
        )


def _read_training_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the unfiltered documents and labels, as filtered output lacks low-quality examples."""
    return read_corpus_table(spark, folder, "documents"), read_corpus_table(
        spark, folder, "labels"
    )
