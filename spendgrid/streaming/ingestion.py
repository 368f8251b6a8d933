"""Streaming ingestion of exports and extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spendgrid.operators.duplicates import keep_first_counted
from spendgrid.operators.lines import (
    RECORD_TYPES,
    REJECT_TYPES,
    get_accepted_records,
    parse_lines,
    rejected_lines,
    clear_accepted_text,
)
from spendgrid.runtime.files import is_folder
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import LABELLED_ITEM_COLUMNS, LABELLED_ITEM_TYPES
from spendgrid.sources.csv import with_file_metadata, with_line_numbers
from spendgrid.sources.incremental import CompactingLog, BatchLog, KeyedTable
from spendgrid.sources.output import job_output
from spendgrid.sources.tables import Source, is_csv_path, get_table_path
from spendgrid.streaming.feed import (
    default_files_per_batch,
    read_table_stream,
    run_stream,
)


def stream_ingest_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each incoming CSV line exactly once to the typed table or the quarantine table.

    ``extract_lines`` is a table of lines or a landing folder for CSV files. Maintains ``records``
    and ``rejected_lines``, and returns their union with each line's ``status``.
    """
    path = get_table_path(spark, source, "extract_lines")
    is_csv_folder = is_csv_path(spark, path) and is_folder(spark, path)
    with job_output(spark, output) as out:
        records_log = CompactingLog(spark, out.claim("records"), RECORD_TYPES)
        rejects_log = CompactingLog(spark, out.claim("rejected_lines"), REJECT_TYPES)
        totals_log = BatchLog(spark, out.claim("lines_loaded"), {"n_lines": "bigint"})

        def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines_df = (
                _number_batch_lines(batch_df, batch_id, totals_log)
                if is_csv_folder
                else batch_df
            )
            parsed_df = stage(
                clear_accepted_text(parse_lines(lines_df)), "parsed-lines", spark
            )
            write_tasks = [
                lambda: records_log.append(batch_id, get_accepted_records(parsed_df)),
                lambda: rejects_log.append(batch_id, rejected_lines(parsed_df)),
            ]
            run_concurrently(spark, write_tasks)

        if is_csv_folder:
            max_files = files_per_batch or default_files_per_batch(spark, path)
            stream_df = with_file_metadata(
                spark.readStream.option("maxFilesPerTrigger", max_files).text(path)
            )
        else:
            stream_df = read_table_stream(source, "extract_lines", out, files_per_batch)
        run_stream(stream_df, out, "append", ingest_batch)

    accepted_df = records_log.read().withColumn("status", lit("accepted"))
    rejected_df = rejects_log.read().withColumnRenamed("reason", "status")
    combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return combined_df.select("line_id", "file_name", "status", *LABELLED_ITEM_COLUMNS)


def stream_first_seen_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each item's earliest row and row count as extracts arrive.

    Maintains ``first_seen_items``; each batch upserts only the items it contains.
    """
    types = {**LABELLED_ITEM_TYPES, "row_id": "bigint", "n_copies": "bigint"}
    with job_output(spark, output) as out:
        table = KeyedTable(spark, out.claim("first_seen_items"), "item_id", types)
        raw_df = read_table_stream(source, "raw_extract", out, files_per_batch)
        first_seen_df = keep_first_counted(raw_df, ["item_id"], ["row_id"])
        run_stream(
            first_seen_df, out, "update", lambda batch_df, _: table.upsert(batch_df)
        )
    return table.read()


def _number_batch_lines(
    batch_df: DataFrame, batch_id: int, totals_log: BatchLog
) -> DataFrame:
    """Assign line IDs that continue from the previous batch. IDs are stable across replays."""
    (offset,) = totals_log.latest(before=batch_id).first() or [0]
    lines_df = with_line_numbers(batch_df, offset)
    totals_log.append(batch_id, lines_df.agg((count("*") + offset).alias("n_lines")))
    return lines_df
