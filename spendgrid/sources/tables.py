"""Locate and read the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendgrid.runtime.files import exists, find_first_data_file
from spendgrid.schema import TABLES, check_schema
from spendgrid.sources.csv import read_csv, read_lines

# A folder containing <table>.parquet or <table>.csv, or a mapping from table names to paths.
Source = str | Mapping[str, str]


def find_table_paths(
    spark: SparkSession, folder: str, names: Iterable[str] = TABLES
) -> dict[str, str]:
    """Return the paths of the named tables found in ``folder``, preferring Parquet over CSV."""
    candidates = [
        (name, f"{folder}/{name}.{ext}") for name in names for ext in ("csv", "parquet")
    ]
    return {name: path for name, path in candidates if exists(spark, path)}


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether ``source`` contains the table ``name``."""
    return name in _resolve_table_paths(spark, source, name)


def get_table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path of the table ``name`` in ``source``."""
    path = _resolve_table_paths(spark, source, name).get(name)
    if path is None or not exists(spark, path):
        raise FileNotFoundError(f"found no table {name} in {source}")
    return path


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder holds CSV (possibly compressed) rather than Parquet."""
    if path.endswith((".parquet", ".csv")):
        return path.endswith(".csv")
    return ".csv" in (find_first_data_file(spark, path) or "").lower()


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one of ``schema.TABLES``, validating its schema and converting NaN to null."""
    path = get_table_path(spark, source, name)
    types = TABLES[name]
    if not is_csv_path(spark, path):
        return conform_to_schema(spark.read.parquet(path), name)
    if name == "extract_lines":
        return read_lines(spark, path)
    return read_csv(
        spark, path, types, order_as="row_id" if "row_id" in types else None
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate and select the declared columns of table ``name``.

    NaN is converted to null because Spark treats it as greater than any other number.
    """
    types = TABLES[name]
    check_schema(df, types, name)
    return df.selectExpr(
        *[
            f"nanvl({column}, NULL) AS {column}" if data_type == "double" else column
            for column, data_type in types.items()
        ]
    )


def _resolve_table_paths(
    spark: SparkSession, source: Source, name: str
) -> Mapping[str, str]:
    return (
        source
        if isinstance(source, Mapping)
        else find_table_paths(spark, source, [name])
    )
