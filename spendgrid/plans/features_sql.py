"""DuckDB SQL equivalents of the exact feature engineering jobs."""

from spendgrid.plans.common_sql import CLEAN, CLEAN_UPDATES, render_per_column
from spendgrid.schema import MEASURES

_ONE_HOT_PREFIXES = {
    "category": "cat",
    "region": "region",
    "contract_type": "contract",
    "bucket": "leadtime",
}
_NUMERIC_FEATURES = [
    *MEASURES,
    "spend_per_supplier",
    "log_annual_spend",
    "supplier_scarcity_score",
    "risk_exposure_index",
    "high_value_category_flag",
]
_LEVELS = "coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ NOT NULL), []) AS all_@"
_INDICATORS = "[(level IS NOT DISTINCT FROM @)::INT FOR level IN all_@]"


def _bucket_lead_time_sql(table: str) -> str:
    return f"""(SELECT *, CASE WHEN avg_lead_time_days <= 15 THEN 'Fast'
        WHEN avg_lead_time_days <= 35 THEN 'Medium' ELSE 'Slow' END AS bucket FROM {table})"""


def _features_sql(table: str, fit_table: str) -> str:
    return f"""(
        SELECT *, annual_spend_usd / nullif(num_qualified_suppliers, 0) AS spend_per_supplier,
            if(annual_spend_usd > -1, ln(1 + annual_spend_usd), NULL) AS log_annual_spend,
            1 / nullif(num_qualified_suppliers, 0) AS supplier_scarcity_score,
            0.5 * geopolitical_risk_index + 0.5 * market_volatility_index AS risk_exposure_index,
            coalesce(category IN ('Raw Materials', 'Electronics', 'It Hardware',
                'Professional Services'), false)::INT AS high_value_category_flag,
            {render_per_column(_INDICATORS, _ONE_HOT_PREFIXES, " || ")} AS indicators
        FROM {_bucket_lead_time_sql(table)},
            (SELECT {render_per_column(_LEVELS, [*_ONE_HOT_PREFIXES, "quadrant"])} FROM {_bucket_lead_time_sql(fit_table)}))"""


_MODEL_COLUMNS = f"""{", ".join(_NUMERIC_FEATURES)}, indicators,
    list_position(all_quadrant, quadrant) - 1 AS target"""

PORTFOLIO_FEATURES = f"""
    SELECT item_id, {_MODEL_COLUMNS} FROM {_features_sql("item_master", "item_master")}"""

EXTRACT_FEATURES = f"""
    WITH clean AS MATERIALIZED {CLEAN}
    SELECT row_id, item_id, {_MODEL_COLUMNS} FROM {_features_sql("clean", "clean")}"""

UPDATE_FEATURES = f"""
    SELECT update_id, item_id, [{render_per_column("@::DOUBLE", _NUMERIC_FEATURES)}] || indicators::DOUBLE[] AS features,
        {render_per_column("(NOT list_contains(all_@, @))::INT", _ONE_HOT_PREFIXES, " + ")} AS n_unseen
    FROM {_features_sql(CLEAN_UPDATES, "item_master")}"""

_INDICATOR_NAMES = " UNION ALL ".join(
    f"SELECT 'feature', {part}, '{prefix}_' || {name}, count(*) FROM items GROUP BY {name}"
    for part, (name, prefix) in enumerate(
        _ONE_HOT_PREFIXES.items(), len(_NUMERIC_FEATURES)
    )
)

VOCABULARY = f"""
    WITH items AS {_bucket_lead_time_sql("item_master")},
    entries(kind, part, name, n_items) AS (
        SELECT 'class', 0, quadrant, count(*) FROM items WHERE quadrant NOT NULL GROUP BY quadrant
        UNION ALL SELECT 'feature', unnest(range({len(_NUMERIC_FEATURES)})), unnest({_NUMERIC_FEATURES}), NULL
        UNION ALL {_INDICATOR_NAMES})
    SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY part, name) - 1)::INT AS position,
        name, n_items
    FROM entries"""

FOLDS = """
    SELECT item_id, quadrant, row_number() OVER (peers ORDER BY item_id) AS class_rank,
        (4 * (class_rank - 1) // count(*) OVER peers)::INT AS fold
    FROM item_master WHERE quadrant NOT NULL WINDOW peers AS (PARTITION BY quadrant)"""

CLASS_WEIGHTS = """
    SELECT item_id, quadrant, count(*) OVER (PARTITION BY quadrant) AS class_size,
        count(*) OVER () / (count(DISTINCT quadrant) OVER () * class_size) AS weight
    FROM item_master WHERE quadrant NOT NULL"""
