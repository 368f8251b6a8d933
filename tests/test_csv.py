"""Test CSV export, typed import and line-by-line ingestion. Malformed lines are synthetic."""

import csv
import gzip
import io
from collections import defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from spendgrid.functions.csv_fields import decimal_number, split_fields
from spendgrid.functions.text import MISSING_TOKENS
from spendgrid.plans import ingestion, ingestion_sql
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.schema import LABELLED_ITEM_TYPES, SchemaError
from spendgrid.sources.csv import MULTI_LINE_SETTING, read_csv, read_lines, write_csv
from spendgrid.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    column,
    evaluate_column_function,
    make_item_records,
    read_rows,
    setting,
)

EDGE_CASE_TEXT = st.text("a ,\"\\\t\r\n#'é工😀\0\N{BOM}\N{LINE SEPARATOR}", max_size=8)


def nullify_missing_token(text):
    return None if text in MISSING_TOKENS else text


def round_trip(spark, directory, rows, schema):
    write_csv(create_small_dataframe(spark, rows, schema), str(directory))
    return sorted(map(tuple, read_csv(spark, str(directory), schema).collect()))


@settings(max_examples=6, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=100, max_size=100))
def test_text_round_trips(spark, tmp_path_factory, texts):
    texts = [*texts, " x ", "a\r\nb", '""', "ends with \\", "NA", " NA", "x" * 100_000]
    schema = {"row_id": "bigint", "middle": "string", "last": "string"}
    rows = [(i, text, text) for i, text in enumerate(texts)]
    expected = [
        (i, nullify_missing_token(text), nullify_missing_token(text))
        for i, text in enumerate(texts)
    ]
    assert (
        round_trip(spark, tmp_path_factory.mktemp("csv") / "t", rows, schema)
        == expected
    )


def test_numbers_round_trip(spark, tmp_path):
    rows = [
        (-(2**63), 0.1 + 0.2),
        (0, None),
        (2**53 + 1, 5e-324),
        (2**63 - 1, -1.7e308),
    ]
    assert (
        round_trip(spark, tmp_path / "t", rows, {"n": "bigint", "x": "double"}) == rows
    )


def test_empty_table_round_trips(spark, tmp_path):
    assert round_trip(spark, tmp_path / "t", [], {"n": "bigint", "x": "double"}) == []


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_types_are_inferred(spark, tmp_path, line_end):
    lines = ["n,gaps,unit.price,text,empty", "1,2,58.0,12 days,", "+2,NA,3,4,"]
    (tmp_path / "t.csv").write_bytes(
        "".join(line + line_end for line in lines).encode()
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]
    assert sorted(df.collect()) == [
        (1, 2, 58, "12 days", None),
        (2, None, 3, "4", None),
    ]


def test_declared_schema_is_enforced(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("whole,broken\n58.0,2.5\n")
    assert read_csv(spark, str(path), {"whole": "bigint"}).collect() == [(58,)]
    with pytest.raises(
        PySparkException, match="broken holds a value that is no bigint: 2.5"
    ):
        read_csv(spark, str(path), {"broken": "bigint"}).collect()
    with pytest.raises(SchemaError, match="absent"):
        read_csv(spark, str(path), {"absent": "bigint"})


def test_missing_row_ids_are_assigned_in_file_order(spark, tmp_path):
    for name, ids in {
        "b.csv": ["third", "fourth"],
        "a.csv": ["first", "second"],
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, LABELLED_ITEM_TYPES, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(make_item_records(item_id=ids))
    extract_df = read_table(spark, {"raw_extract": str(tmp_path)}, "raw_extract")
    assert column(extract_df, "item_id") == ["first", "second", "third", "fourth"]


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.lists(EDGE_CASE_TEXT, min_size=2, max_size=4), min_size=40, max_size=40)
)
def test_split_fields_parses_csv_writer_output(spark, records):
    lines = []
    for i, record in enumerate(records):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [
        [nullify_missing_token(field) for field in record] for record in records
    ]
    assert evaluate_column_function(spark, split_fields, lines) == expected


def test_malformed_quoting_returns_null(spark):
    assert (
        evaluate_column_function(
            spark, split_fields, ['"open,a', '"a"b,c', 'a"b,c', ' "a",b']
        )
        == [None] * 4
    )


def test_long_quoted_field_is_not_truncated(spark):
    assert evaluate_column_function(
        spark, split_fields, ['"' + 'a""' * 50_000 + '",b']
    ) == [['a"' * 50_000, "b"]]


def test_parses_only_finite_decimal_numbers(spark):
    valid = {"58.0": 58, "+7": 7, "1.2e3": 1200, " -.5 ": -0.5, "3.": 3}
    invalid = [
        "1,450.00",
        "12 days",
        "1e999",
        "Infinity",
        "NAN",
        "0x1p3",
        "1f",
        "1\n",
        "-",
        ".",
    ]
    assert evaluate_column_function(spark, decimal_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "large.csv").write_text("".join(f"line {i}\n" for i in range(1, 3001)))
    (tmp_path / "windows file.csv").write_bytes("line 1\r\nline 2".encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"line 1\nline 2\n"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 3004
    assert {line.file_name for line in lines} == {
        "large.csv",
        "windows file.csv",
        "packed.csv.gz",
    }
    assert all(line.line_text == f"line {line.line_number}" for line in lines)
    sorted_lines = sorted(lines, key=lambda line: (line.file_name, line.line_number))
    assert [line.line_id for line in sorted_lines] == list(range(1, 3005))


def test_file_is_read_in_parallel_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n\n" + "".join(f"{i}\n" for i in range(1, 3001))
    )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        setting(spark, MULTI_LINE_SETTING, "false"),
    ):
        partition_ids_df = read_csv(spark, str(tmp_path), {"n": "int"}).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 10
        df = read_csv(
            spark, str(tmp_path), {"n": "int", "place": "int"}, order_as="place"
        )
        assert sorted(df.collect()) == [(i, i) for i in range(1, 3001)]


@pytest.fixture(scope="module")
def exports(spark, awkward_tables, tmp_path_factory):
    """Write the ``extract_lines`` table out as CSV files and return the input path mapping."""
    directory = tmp_path_factory.mktemp("exports")
    file_contents = defaultdict(str)
    for line in sorted(read_rows(spark, awkward_tables, "extract_lines")):
        file_contents[line.file_name] += line.line_text + "\n"
    for name, text in file_contents.items():
        (directory / name).write_text(text, encoding="utf-8")
    return {"extract_lines": str(directory)}


def test_file_load_audit_matches_sql_on_lines_table(spark, awkward_tables, exports):
    audit_df = ingestion.file_load_audit(spark, exports)
    assert_matches_sql(audit_df, ingestion_sql.FILE_RECONCILIATION, awkward_tables)


def test_line_ids_are_unique_across_files(spark, exports, tmp_path):
    accepted = ingestion.read_extract_csv(spark, exports).collect()
    rejected = ingestion.quarantine_bad_lines(spark, exports, str(tmp_path)).collect()
    assert len({row.file_name for row in accepted}) > 1
    assert len({row.line_id for row in accepted + rejected}) == len(accepted + rejected)
    for row in read_rows(spark, tmp_path, "rejected_lines"):
        lines = (
            Path(exports["extract_lines"], row.file_name).read_text("utf-8").split("\n")
        )
        assert lines[row.line_number - 1] == row.line_text


def test_clean_csv_files_end_to_end(spark, awkward_tables, exports, tmp_path):
    items_df = ingestion.clean_csv_files(spark, exports, str(tmp_path))
    assert_matches_sql(items_df, ingestion_sql.CLEAN_CSV_ITEMS, awkward_tables)
    written_df = read_csv(spark, str(tmp_path / "clean_items.csv"), LABELLED_ITEM_TYPES)
    assert column(written_df, "item_id", "item_id") == column(
        items_df, "item_id", "item_id"
    )
    reasons = {row.reason for row in read_rows(spark, tmp_path, "rejected_lines")}
    assert reasons == {"bad_shape", "bad_number"}
    assert ("final_rows", "*", items_df.count()) in read_rows(
        spark, tmp_path, "quality_report"
    )


def test_own_export_matches_default_read_without_using_regex(spark, tmp_path):
    schema = {"id": "bigint", "a `b`.c ": "int", "amount": "double", "text": "string"}
    amounts = [0.1 + 0.2, 1e-300, -1.5e22, float("nan"), None]
    texts = ["NA", ' a,"b" ', "two\nlines", "", None]
    rows = zip(
        range(2**62, 2**62 + 5), [0, 1, None, -7, 1], amounts, texts, strict=True
    )
    write_csv(create_small_dataframe(spark, rows, schema), str(tmp_path))
    df = read_csv(spark, str(tmp_path), schema, own_export=True)
    assert df.dtypes == list(schema.items())
    assert sorted(df.collect()) == sorted(
        read_csv(spark, str(tmp_path), schema).collect()
    )
    assert [row.amount for row in sorted(df.collect())] == [*amounts[:3], None, None]
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "rlike" not in plan and "regexp" not in plan


def test_own_export_rejects_infinite_values(spark, tmp_path):
    schema = {"amount": "double"}
    write_csv(create_small_dataframe(spark, [[float("inf")]], schema), str(tmp_path))
    with pytest.raises(PySparkException, match="no double: Infinity"):
        read_csv(spark, str(tmp_path), schema, own_export=True).collect()
