"""Column names, their roles, and the declared schema of every input table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

SPEND = "annual_spend_usd"
LABEL = "quadrant"

CATEGORICALS = ("category", "supplier_name", "region", "contract_type")

MEASURE_TYPES = {
    "annual_spend_usd": "double",
    "num_qualified_suppliers": "bigint",
    "avg_lead_time_days": "double",
    "single_source_flag": "bigint",
    "geopolitical_risk_index": "double",
    "market_volatility_index": "double",
    "quality_defect_rate_pct": "double",
    "pct_of_total_category_spend": "double",
    "switching_cost_score": "bigint",
}
MEASURES = tuple(MEASURE_TYPES)

ITEM_TYPES = {
    **dict.fromkeys(("item_id", "item_name", *CATEGORICALS), "string"),
    **MEASURE_TYPES,
}
ITEM_COLUMNS = tuple(ITEM_TYPES)

LABELLED_ITEM_TYPES = {**ITEM_TYPES, LABEL: "string"}
LABELLED_ITEM_COLUMNS = tuple(LABELLED_ITEM_TYPES)

TABLES = {
    "raw_extract": {"row_id": "bigint", **LABELLED_ITEM_TYPES},
    "extract_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "item_master": LABELLED_ITEM_TYPES,
    "item_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "extracted_at": "timestamp_ntz",
        **ITEM_TYPES,
    },
    "holdout_predictions": {
        "prediction_id": "bigint",
        "model_name": "string",
        "item_id": "string",
        "target": "int",
        "prediction": "int",
        "scored_at": "timestamp_ntz",
    },
    "fold_predictions": {
        "candidate_id": "bigint",
        "fold": "int",
        "item_id": "string",
        "target": "int",
        "prediction": "int",
    },
    "grid_candidates": {
        "candidate_id": "bigint",
        "n_estimators": "int",
        "max_depth": "int",
        "min_samples_split": "int",
        "min_samples_leaf": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL; names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: Mapping[str, str]) -> str:
    """Render column types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
    )


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a ``SchemaError`` listing any ``columns`` missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise SchemaError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def check_schema(df: DataFrame, types: Mapping[str, str], source_name: str) -> None:
    """Raise a ``SchemaError`` unless ``df`` has every declared column with its declared type."""
    require_columns(df, types, source_name)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}, expected {expected}"
        for name, expected in types.items()
        if actual[name] != expected
    ]
    if mismatches:
        raise SchemaError(
            f"{source_name} has columns of the wrong type: {'; '.join(mismatches)}"
        )
