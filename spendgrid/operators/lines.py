"""Parse CSV export lines into typed records, report rejected lines and audit source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    get,
    lit,
    posexplode_outer,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

from spendgrid.functions.csv_fields import (
    decimal_number,
    is_skipped,
    split_fields,
    parse_bigint,
)
from spendgrid.operators.ranking import number_rows
from spendgrid.runtime.scratch import stage, stage_summary
from spendgrid.schema import LABELLED_ITEM_COLUMNS, MEASURES

# All measures are read as doubles because fractional counts still contribute to the medians.
RECORD_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    **{
        name: "double" if name in MEASURES else "string"
        for name in LABELLED_ITEM_COLUMNS
    },
}
REJECT_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "reason": "string",
    "bad_column": "string",
    "line_text": "string",
    "line_number": "bigint",
}

_FIRST_MEASURE_INDEX = LABELLED_ITEM_COLUMNS.index(MEASURES[0])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the record columns, ``bad_column`` and ``status``.

    The status is ``skipped`` for blank lines and headers, ``bad_shape`` for malformed quoting or a
    wrong field count, ``bad_number`` if the measure named by ``bad_column`` is neither missing nor
    a finite decimal number, and ``accepted`` otherwise.
    """
    measures_sql = f"slice(_fields, {_FIRST_MEASURE_INDEX + 1}, {len(MEASURES)})"
    invalid_flags_sql = f"zip_with({measures_sql}, _numbers, (text, x) -> text IS NOT NULL AND x IS NULL)"
    # Passing the result through a generator makes Spark parse each line once. A plain projection
    # would be inlined into every downstream filter on the status.
    parsed = (
        _with_fields(lines)
        .withColumn("_numbers", transform(expr(measures_sql), decimal_number))
        .selectExpr(
            *lines.columns,
            f"inline(array((_fields, _numbers, int(array_position({invalid_flags_sql}, true)) AS _bad)))",
        )
    )
    record_exprs = [
        (
            f"_numbers[{i - _FIRST_MEASURE_INDEX}]"
            if name in MEASURES
            else f"_fields[{i}]"
        )
        + f" AS {name}"
        for i, name in enumerate(LABELLED_ITEM_COLUMNS)
    ]
    status = (
        when(is_skipped(col("line_text")), "skipped")
        .when(col("_fields").isNull(), "bad_shape")
        .when(col("_bad") > 0, "bad_number")
        .otherwise("accepted")
    )
    return parsed.withColumn("status", status).selectExpr(
        *lines.columns,
        *record_exprs,
        f"get(array{MEASURES}, _bad - 1) AS bad_column",
        "status",
    )


def clear_accepted_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, which halves the storage size."""
    return parsed.withColumn(
        "line_text", expr("if(status = 'accepted', NULL, line_text)")
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed records."""
    return parsed.filter("status = 'accepted'").select(*RECORD_TYPES)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, rejection reason and raw text.

    ``line_number``, the position within the file, is populated only for lines read from files.
    """
    if "line_number" not in parsed.columns:
        parsed = parsed.withColumn("line_number", lit(None).cast("bigint"))
    rejected = parsed.filter("status IN ('bad_shape', 'bad_number')")
    return rejected.withColumnRenamed("status", "reason").select(*REJECT_TYPES)


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its well-formed lines."""
    # With a non-outer explode, Spark would insert a filter that splits every line two more times.
    fields = (
        _with_fields(lines.filter(~is_skipped(col("line_text"))))
        .select("file_name", posexplode_outer("_fields").alias("column_name", "field"))
        .filter("column_name IS NOT NULL")
    )
    column_name = get(lit(list(LABELLED_ITEM_COLUMNS)), "column_name")
    return infer_types(fields, ["file_name", "column_name"]).withColumn(
        "column_name", column_name
    )


def infer_types(fields: DataFrame, by: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits each group's ``field`` values.

    Integer columns with nulls are inferred as double, as in libraries without nullable integers.
    """
    field = col("field")
    counts = fields.groupBy(*by).agg(
        count("*").alias("n_fields"),
        count(field).alias("n_present"),
        count(decimal_number(field)).alias("n_numbers"),
        count(parse_bigint(field)).alias("n_whole"),
    )
    inferred_type = (
        when(col("n_present") > col("n_numbers"), "string")
        .when(col("n_whole") == col("n_fields"), "bigint")
        .otherwise("double")
    )
    return counts.select(
        *by,
        inferred_type.alias("inferred_type"),
        expr("n_fields - n_present AS n_missing"),
        "n_numbers",
        expr("n_present - n_numbers AS n_other"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by status, new item count and the file it duplicates, if any."""
    digest = unhex(sha2("line_text", 256)).alias("digest")
    digests = parse_lines(lines).select(
        "file_name", "line_id", "status", "item_id", digest
    )
    numbered = number_rows(
        stage(digests, "digests"), ["line_id"], "line_number", by=["file_name"]
    )

    # Summing hashes of (line number, text) fingerprints a file without any task having to read all
    # of its lines. The collision probability for two different files is 2^-120.
    line_hash = sha2(
        concat("digest", col("line_number").cast("string").cast("binary")), 256
    )
    hash_parts = [
        conv(substring(line_hash, start, 15), 16, 10).cast("decimal(20)")
        for start in (1, 16)
    ]
    file_stats = numbered.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(col("status") == "skipped").alias("n_skipped"),
        count_if(col("status") == "accepted").alias("n_accepted"),
        concat_ws(":", *[F.sum(part) for part in hash_parts]).alias("content"),
    )
    file_stats = stage_summary(file_stats, "files")
    original_files = file_stats.groupBy("content").agg(
        F.min("file_name").alias("original")
    )
    new_item_counts = (
        numbered.filter("status = 'accepted'")
        .groupBy("item_id")
        .agg(F.min("file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("n_new_items"))
    )
    return (
        file_stats.join(original_files, "content")
        .join(new_item_counts, "file_name", "left")
        .fillna({"n_new_items": 0})
        .selectExpr(
            "file_name",
            "n_lines",
            "n_skipped",
            "n_lines - n_skipped - n_accepted AS n_rejected",
            "n_accepted",
            "n_new_items",
            "n_accepted - n_new_items AS n_repeats",
            "nullif(original, file_name) AS duplicate_of",
        )
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, which is null for lines with malformed quoting or a wrong field count."""
    split_df = lines.withColumn("_fields", split_fields(col("line_text")))
    valid_fields = expr(
        f"if(size(_fields) = {len(LABELLED_ITEM_COLUMNS)}, _fields, NULL)"
    )
    return split_df.withColumn("_fields", valid_fields)
