"""CSV I/O: lossless export, typed import, and raw line reads for loads that must not fail."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
)

from spendgrid.functions.csv_fields import decimal_number
from spendgrid.functions.text import MISSING_TOKENS
from spendgrid.operators.joins import join_lookup
from spendgrid.operators.lines import infer_types
from spendgrid.operators.ranking import number_blocks, with_running_count
from spendgrid.runtime.files import find_first_data_file
from spendgrid.runtime.scratch import stage
from spendgrid.schema import to_ddl, quote_identifier, require_columns

# Quotes are doubled rather than backslash-escaped, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
MAX_RECORDS_PER_FILE = 1_000_000

# Set to false if no value contains a line break, so large files can be split across tasks.
MULTI_LINE_SETTING = "spark.spendgrid.csv.multiLine"

_NUMBER_TYPES = ("int", "bigint", "double")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    order_as: str | None = None,
    own_export: bool = False,
) -> DataFrame:
    """Read well-formed CSV with a header, converting common missing-value tokens to null.

    Without ``types``, each column's type is inferred from all of its values, at the cost of a scan.
    A value that cannot be cast to its declared type fails the read. If the ``order_as`` column is
    missing, it is generated by numbering the records in file order.

    Set ``own_export`` if ``write_csv`` wrote the files from a table with exactly these ``types``.
    Numbers then have a canonical format and are parsed directly by the CSV reader.
    """
    reader = spark.read.options(**_get_read_options(spark))
    if own_export and types:
        schema = {
            name: dtype if dtype in _NUMBER_TYPES else "string"
            for name, dtype in types.items()
        }
        reader = reader.schema(to_ddl(schema))
    raw_df = reader.csv(path)
    if order_as and order_as not in raw_df.columns:
        raw_df = _with_record_numbers(raw_df, order_as)
    df = _nullify_missing_tokens(raw_df)
    return _cast_columns(df, _infer_column_types(df) if types is None else types, path)


def read_csv_stream(
    spark: SparkSession, input_dir: str, types: Mapping[str, str], files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_csv`` for a directory of files that share the same header.

    Files can arrive in any order, so they must contain every column, including any row number.
    """
    options = _get_read_options(spark)
    has_files = find_first_data_file(spark, input_dir) is not None
    header = (
        spark.read.options(**options).csv(input_dir).columns if has_files else types
    )
    reader = spark.readStream.schema(to_ddl(dict.fromkeys(header, "string")))
    raw_df = reader.options(**options, maxFilesPerTrigger=files_per_batch).csv(
        input_dir
    )
    return _cast_columns(
        _nullify_missing_tokens(raw_df), types, f"the feed in {input_dir}"
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as numbered lines; large files are split across tasks."""
    return with_line_numbers(with_file_metadata(spark.read.text(input_dir)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name and split offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        # The file name is URI-encoded, so a plus sign is literal and must not decode to a space.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS _block",
        "value AS line_text",
    )


def with_line_numbers(lines_df: DataFrame, line_id_offset: int = 0) -> DataFrame:
    """Add line numbers to the output of ``with_file_metadata``, which must still be in scan order.

    ``line_number`` starts at 1 in each file. ``line_id`` runs across all files in file name order,
    starting at ``line_id_offset + 1``.
    """
    blocks_df = lines_df.withColumn("_serial", monotonically_increasing_id())
    numbered_df = number_blocks(blocks_df, "line_number", by=["file_name"])
    line_counts_df = numbered_df.groupBy("file_name").agg(count("*").alias("n_rows"))
    files_df = stage(with_running_count(line_counts_df, "file_name"), "files")
    line_id_expr = f"{line_id_offset} + n_through - n_rows + line_number AS line_id"
    joined_df = join_lookup(numbered_df, files_df, ["file_name"], key_counts=files_df)
    return joined_df.selectExpr(line_id_expr, "file_name", "line_text", "line_number")


def _get_read_options(spark: SparkSession) -> dict:
    multi_line = spark.conf.get(MULTI_LINE_SETTING, "true")
    return {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def _with_record_numbers(scan_df: DataFrame, name: str) -> DataFrame:
    block = "format_string('%s %020d', _metadata.file_path, _metadata.file_block_start) AS _block"
    blocks_df = scan_df.selectExpr(
        "*", block, "monotonically_increasing_id() AS _serial"
    )
    return number_blocks(blocks_df, name).withColumn(name, col(name).cast("string"))


def _nullify_missing_tokens(df: DataFrame) -> DataFrame:
    def build_expr(name: str, data_type: str) -> str:
        if data_type == "string":
            return f"if({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}"
        return (
            f"if(isnan({name}), NULL, {name}) AS {name}"
            if data_type == "double"
            else name
        )

    return df.selectExpr(
        *[build_expr(quote_identifier(name), dtype) for name, dtype in df.dtypes]
    )


def _cast_columns(
    df: DataFrame, types: Mapping[str, str], source_name: str
) -> DataFrame:
    require_columns(df, types, source_name)
    parsed_cols = {name for name, dtype in df.dtypes if dtype != "string"}
    return df.select(
        [
            _cast_or_raise(name, dtype, name in parsed_cols).alias(name)
            for name, dtype in types.items()
        ]
    )


def _infer_column_types(df: DataFrame) -> dict[str, str]:
    types_df = infer_types(df.unpivot([], None, "name", "field"), ["name"])
    inferred_types = dict(types_df.select("name", "inferred_type").collect())
    return {name: inferred_types.get(name, "string") for name in df.columns}


def _cast_or_raise(name: str, data_type: str, is_parsed: bool) -> Column:
    field = col(quote_identifier(name))
    if data_type == "double":
        value = (
            when(F.abs(field) < math.inf, field) if is_parsed else decimal_number(field)
        )
    elif data_type == "string" or is_parsed:
        return field
    elif data_type in ("int", "bigint"):
        integer_text = regexp_replace(field, r"\.0* *\z", "")
        value = (
            when(field.contains("."), integer_text).otherwise(field).try_cast(data_type)
        )
    else:
        value = field.try_cast(data_type)
    error_message = concat(
        lit(f"column {name} holds a value that is no {data_type}: "), field
    )
    return coalesce(value, when(field.isNotNull(), raise_error(error_message)))
