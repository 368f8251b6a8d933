"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spendgrid.runtime.session import create_small_dataframe
from spendgrid.runtime.sizing import BROADCAST_SETTING
from spendgrid.schema import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_ITEM = {
    "item_name": "Bolt",
    "category": "Packaging",
    "supplier_name": "Acme",
    "region": "Europe",
    "contract_type": "Spot",
    "annual_spend_usd": 100.0,
    "num_qualified_suppliers": 4,
    "avg_lead_time_days": 10.0,
    "single_source_flag": 0,
    "geopolitical_risk_index": 20.0,
    "market_volatility_index": 30.0,
    "quality_defect_rate_pct": 1.0,
    "pct_of_total_category_spend": 0.1,
    "switching_cost_score": 2,
    "quadrant": "Leverage",
}


def make_item_records(**columns):
    """Build records with sequential IDs from ``DEFAULT_ITEM``, overriding the given columns."""
    rows = zip(*columns.values(), strict=True)
    row_overrides = [dict(zip(columns, values, strict=True)) for values in rows]
    return [
        {"row_id": i, "item_id": f"ITM-{i}", **DEFAULT_ITEM, **overrides}
        for i, overrides in enumerate(row_overrides)
    ]


def items(spark, **columns):
    """Build a DataFrame with the ``raw_extract`` schema from ``make_item_records``."""
    schema = TABLES["raw_extract"]
    rows = [
        [record[name] for name in schema] for record in make_item_records(**columns)
    ]
    return create_small_dataframe(spark, rows, schema)


def make_arrow_table(name, records):
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()]
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(directory, **tables):
    """Write each list of records to Parquet with its declared schema and return the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), f"{directory}/{name}.parquet")
    return str(directory)


def column(df, name, order_by="row_id"):
    return [row[name] for row in df.orderBy(order_by).collect()]


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), {"row_id": "int", "value": data_type}
    )
    return column(df.withColumn("value", function(df.value)), "value")


def read_rows(spark, directory, name):
    return spark.read.parquet(f"{directory}/{name}.parquet").collect()


def read_document(directory, name):
    return json.loads((Path(directory) / f"{name}.json").read_text(encoding="utf-8"))


def run_sql(sql, directory):
    """Run a DuckDB query on the Parquet tables in ``directory`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(result_df, sql, directory):
    actual = result_df.toArrow()
    expected = run_sql(sql, directory)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same rows in any order, with 1e-9 float tolerance."""
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
        if previous_value is not None:
            spark.conf.set(key, previous_value)


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable size-based broadcast joins in both spendgrid and Spark."""
    with (
        setting(spark, BROADCAST_SETTING, "-1"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner, name, when=lambda *args: True):
    """Patch ``name`` on ``owner`` to raise ``SimulatedJobFailure`` if ``when(*args)`` is true."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise SimulatedJobFailure(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure):
        yield


def _sorted_rows(table):
    key_mask = [
        not pa.types.is_floating(t) and not pa.types.is_list(t)
        for t in table.schema.types
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            repr(v) for v, is_key in zip(row, key_mask, strict=True) if is_key
        ],
    )


def _values_match(a, b):
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b
