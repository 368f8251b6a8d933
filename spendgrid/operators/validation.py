"""Validation rules for item errors that cleaning cannot repair and must be fixed at the source."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendgrid.functions.quadrants import QUADRANTS
from spendgrid.schema import LABEL, MEASURES


class ValidationRule(NamedTuple):
    """A named SQL predicate that is true when a column's value is invalid."""

    name: str
    column: str
    broken_if: str


# Allowed values for each measure.
VALID_RANGES = {
    "annual_spend_usd": "> 0",
    "num_qualified_suppliers": ">= 1",
    "avg_lead_time_days": ">= 1",
    "single_source_flag": "IN (0, 1)",
    "geopolitical_risk_index": "BETWEEN 0 AND 100",
    "market_volatility_index": "BETWEEN 0 AND 100",
    "quality_defect_rate_pct": "BETWEEN 0 AND 15",
    "pct_of_total_category_spend": "BETWEEN 0.001D AND 1",
    "switching_cost_score": "BETWEEN 1 AND 10",
}

# Required columns that cannot be imputed.
MANDATORY_COLUMNS = ("item_id", "single_source_flag", LABEL)

ITEM_RULES = (
    *[ValidationRule("missing", name, f"{name} IS NULL") for name in MANDATORY_COLUMNS],
    ValidationRule("unknown_label", LABEL, f"{LABEL} NOT IN {QUADRANTS}"),
    *[
        ValidationRule("out_of_range", name, f"NOT ({name} {constraint})")
        for name, constraint in VALID_RANGES.items()
    ],
)


def validate(
    df: DataFrame, rules: Sequence[ValidationRule] = ITEM_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding a ``violations`` array to the invalid ones.

    Each violation contains ``column_name``, ``rule`` and, for measures, the invalid ``value``.
    """
    is_invalid = expr(" OR ".join(f"({rule.broken_if}) IS TRUE" for rule in rules))
    violations_sql = ", ".join(
        f"if({rule.broken_if}, struct('{rule.column}' AS column_name, '{rule.name}' AS rule,"
        f" double({rule.column if rule.column in MEASURES else 'NULL'}) AS value), NULL)"
        for rule in rules
    )
    violations = expr(f"array_compact(array({violations_sql}))")
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "violations", violations
    )
