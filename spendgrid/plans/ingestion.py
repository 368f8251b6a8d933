"""CSV ingestion jobs. ``extract_lines`` may be a table of lines or a directory of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators.cleaning import clean_items
from spendgrid.operators.lines import (
    get_accepted_records,
    audit_files,
    infer_file_types,
    parse_lines,
    rejected_lines,
    clear_accepted_text,
)
from spendgrid.runtime.scratch import frees_scratch, stage
from spendgrid.runtime.session import run_concurrently
from spendgrid.runtime.sizing import repartition_if_small
from spendgrid.schema import LABELLED_ITEM_COLUMNS, TABLES
from spendgrid.sources.csv import read_csv
from spendgrid.sources.output import job_output
from spendgrid.sources.tables import Source, read_table


def read_extract_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse every valid CSV line into a typed record, without deduplicating.

    Writes ``records.parquet``. Malformed lines are dropped, never repaired.
    """
    with job_output(spark, output) as writer:
        parsed_df = parse_lines(_read_extract_lines(spark, source))
        return writer.write_table("records", get_accepted_records(parsed_df))


def quarantine_bad_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return rejected lines with their location and reason, so they can be fixed upstream.

    Writes ``rejected_lines.parquet``, which also includes each line's ``line_number`` in its file.
    """
    with job_output(spark, output) as writer:
        parsed_df = parse_lines(_read_extract_lines(spark, source))
        return writer.write_table("rejected_lines", rejected_lines(parsed_df)).drop(
            "line_number"
        )


@frees_scratch
def infer_csv_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each CSV file to detect schema mismatches."""
    return infer_file_types(_read_extract_lines(spark, source))


@frees_scratch
def file_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the line counts of each CSV file and flag duplicate files."""
    return audit_files(_read_extract_lines(spark, source))


def clean_csv_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean all CSV files together, keeping the first record per item in file and line order.

    Writes ``clean_items.csv``, the same rows as ``clean_items.parquet``, ``rejected_lines.parquet``
    and ``quality_report.parquet``. Returns the Parquet copy, because CSV cannot distinguish an
    empty string from null.
    """
    with job_output(spark, output) as writer:
        lines_df = _read_extract_lines(spark, source)
        parsed_df = stage(clear_accepted_text(parse_lines(lines_df)), "parsed-lines")
        cleaning_result = clean_items(
            get_accepted_records(parsed_df), order_by=["file_name", "line_id"]
        )
        items_df = cleaning_result.items().select(*LABELLED_ITEM_COLUMNS)
        write_tasks = [
            lambda: writer.write_table("clean_items", items_df),
            lambda: writer.write_csv("clean_items", items_df),
            lambda: writer.write_table("rejected_lines", rejected_lines(parsed_df)),
            lambda: writer.write_table("quality_report", cleaning_result.report()),
        ]
        return run_concurrently(spark, write_tasks)[0]


def csv_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the raw extract to ``export.csv`` and read it back."""
    with job_output(spark, output) as writer:
        path = writer.write_csv(
            "export", repartition_if_small(read_table(spark, source, "raw_extract"))
        )
    return read_csv(spark, path, TABLES["raw_extract"])


def _read_extract_lines(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_if_small(read_table(spark, source, "extract_lines"))
