"""DuckDB SQL equivalents of the exact profiling jobs."""

from spendgrid.plans.common_sql import (
    RAW,
    UPDATES,
    render_per_column,
    standardize_text_sql,
)
from spendgrid.schema import CATEGORICALS, LABELLED_ITEM_COLUMNS, MEASURES

ROWS_PER_CLASS = """
    SELECT quadrant, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, quadrant))::INT AS position
    FROM raw_extract WHERE quadrant NOT NULL GROUP BY quadrant"""

_NULL_COUNTS = "SELECT '@' AS column_name, count(*) - count(@) AS n_missing, count(*) AS n FROM raw"

MISSING_CELLS = f"""
    WITH raw AS {RAW}, counts AS ({render_per_column(_NULL_COUNTS, LABELLED_ITEM_COLUMNS, " UNION ALL ")})
    SELECT column_name, n_missing, n_missing / n AS missing_share FROM counts WHERE n_missing > 0
    UNION ALL SELECT '*', sum(n_missing)::BIGINT, NULL FROM counts"""

KEY_COUNTS = """
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
        n_rows - n_keys AS duplicate_rows, count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(max(n), 0) AS max_rows_per_key,
        (SELECT count(*) FROM raw_extract WHERE item_id IS NULL) AS null_key_rows
    FROM (SELECT count(*) AS n FROM raw_extract GROUP BY item_id)"""

_SPELLING_COUNTS = """
    SELECT '@' AS column_name, @ AS raw_value, count(*) AS n_rows
    FROM raw_extract WHERE @ NOT NULL GROUP BY @"""

SPELLINGS = f"""
    SELECT column_name, raw_value, clean_value, n_rows, count(*) OVER same AS n_spellings,
        (sum(n_rows) OVER same)::BIGINT AS clean_rows
    FROM (SELECT *, {standardize_text_sql("raw_value")} AS clean_value
        FROM ({render_per_column(_SPELLING_COUNTS, CATEGORICALS, " UNION ALL ")}))
    WINDOW same AS (PARTITION BY column_name, clean_value)"""

_OUT_OF_RANGE = {
    "annual_spend_usd": "@ <= 0",
    "num_qualified_suppliers": "@ < 1",
    "avg_lead_time_days": "@ < 1",
    "single_source_flag": "@ < 0 OR @ > 1",
    "geopolitical_risk_index": "@ < 0 OR @ > 100",
    "market_volatility_index": "@ < 0 OR @ > 100",
    "quality_defect_rate_pct": "@ < 0 OR @ > 15",
    "pct_of_total_category_spend": "@ < 1e-3 OR @ > 1",
    "switching_cost_score": "@ < 1 OR @ > 10",
}
_RANGE_CHECKS = " UNION ALL ".join(
    render_per_column(
        f"SELECT row_id, '@', item_id, 'out_of_range', @ FROM raw WHERE {predicate}",
        [name],
    )
    for name, predicate in _OUT_OF_RANGE.items()
)
_NULL_CHECKS = render_per_column(
    "SELECT row_id, '@', item_id, 'missing', NULL FROM raw WHERE @ IS NULL",
    ["item_id", "single_source_flag", "quadrant"],
    " UNION ALL ",
)

RULE_VIOLATIONS = f"""
    WITH raw AS {RAW}
    SELECT row_id, 'quadrant' AS column_name, item_id, 'unknown_label' AS rule,
        NULL::DOUBLE AS value
    FROM raw WHERE quadrant NOT IN ('Bottleneck', 'Leverage', 'Non-Critical', 'Strategic')
    UNION ALL {_NULL_CHECKS} UNION ALL {_RANGE_CHECKS}"""

_DRIFT = """
    SELECT date_trunc('week', extracted_at)::DATE AS week_start, '@' AS column_name,
        count(@) AS n_values, count(*) - count(@) AS n_missing, avg(@) AS week_mean,
        median(@::DOUBLE) AS week_median,
        (avg(@) - (SELECT avg(@) FROM item_master)) / (SELECT stddev(@) + 1e-9 FROM item_master)
            AS mean_shift
    FROM updates GROUP BY week_start"""

WEEKLY_DRIFT = (
    f"WITH updates AS {UPDATES} {render_per_column(_DRIFT, MEASURES, ' UNION ALL ')}"
)
