"""Shared DuckDB SQL helpers for the ``*_sql`` modules.

Weights, tokens and formulas are intentionally duplicated: the SQL shares only column names with
the Spark code it verifies. A ``table`` argument is a table name or a parenthesized subquery.
"""

from collections.abc import Iterable

from spendgrid.schema import CATEGORICALS, MEASURE_TYPES, MEASURES

DOUBLE_COLUMNS = [name for name in MEASURES if MEASURE_TYPES[name] == "double"]
COUNT_COLUMNS = [name for name in MEASURES if MEASURE_TYPES[name] == "bigint"]
IMPUTED_COLUMNS = [name for name in MEASURES if name != "single_source_flag"]

RISK_FORMULA = """0.30 * {suppliers} + 0.20 * {lead_time} + 0.20 * {single_source}
    + 0.15 * {geopolitical} + 0.15 * {volatility}"""
IMPACT_FORMULA = "0.45 * {spend} + 0.30 * {category_share} + 0.25 * {switching_cost}"

DRIVERS = {
    "suppliers": "num_qualified_suppliers",
    "lead_time": "avg_lead_time_days",
    "single_source": "single_source_flag",
    "geopolitical": "geopolitical_risk_index",
    "volatility": "market_volatility_index",
    "spend": "annual_spend_usd",
    "category_share": "pct_of_total_category_spend",
    "switching_cost": "switching_cost_score",
}
ORIENTED_DRIVERS = {**DRIVERS, "suppliers": "(-num_qualified_suppliers)"}

UPPER_FENCE = """quantile_cont(annual_spend_usd, 0.75)
    + 3 * (quantile_cont(annual_spend_usd, 0.75) - quantile_cont(annual_spend_usd, 0.25))"""


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def nan_to_null_sql(table: str) -> str:
    """Return a subquery that replaces NaN with null."""
    return f"(SELECT * REPLACE ({render_per_column('if(isnan(@), NULL, @) AS @', DOUBLE_COLUMNS)}) FROM {table})"


def strip_whitespace_sql(expr: str) -> str:
    """Return an expression that strips leading and trailing whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def standardize_text_sql(expr: str) -> str:
    """Return an expression that trims and title-cases text, mapping ``Nan`` to null."""
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({strip_whitespace_sql(expr)}, '[{cased_letters}]+|[^{cased_letters}]+')"
    title_cased = (
        f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"
    )
    return f"if({expr} IS NULL, NULL, nullif(coalesce({title_cased}, ''), 'Nan'))"


def standardize_categoricals_sql(
    table: str, columns: Iterable[str] = CATEGORICALS
) -> str:
    """Return a subquery that standardizes the categorical columns."""
    return f"(SELECT * REPLACE ({render_per_column(standardize_text_sql('@') + ' AS @', columns)}) FROM {table})"


def deduplicate_sql(table: str, order_by: str = "row_id") -> str:
    """Return a subquery that deduplicates on ``item_id``, keeping the first row by ``order_by``."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY {order_by}) = 1)"


def statistics(table: str) -> str:
    """Return a single-row subquery of cleaning statistics.

    It contains the ``fill_<column>`` values, plus ``q1``, ``q3`` and ``fence`` for imputed spend.
    """
    mode = "(SELECT @ FROM basis WHERE @ NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    return f"""(
        WITH basis AS MATERIALIZED (FROM {table}),
        fills AS (
            SELECT {render_per_column("median(@::DOUBLE) AS fill_@", IMPUTED_COLUMNS)},
                {render_per_column(mode + " AS fill_@", CATEGORICALS)}
            FROM basis),
        quartiles AS (
            SELECT quantile_cont(annual_spend_usd, 0.25) AS q1,
                quantile_cont(annual_spend_usd, 0.75) AS q3, {UPPER_FENCE} AS fence
            FROM (SELECT coalesce(annual_spend_usd, fill_annual_spend_usd) AS annual_spend_usd
                FROM basis, fills))
        FROM fills, quartiles)"""


def impute_and_cap_sql(table: str, reference_table: str) -> str:
    """Return a subquery that imputes nulls, caps spend and truncates counts to integers.

    The fill values and the cap are computed from ``reference_table``.
    """
    fill_cols = [*IMPUTED_COLUMNS, *CATEGORICALS]
    return f"""(
        SELECT * EXCLUDE ({render_per_column("fill_@", fill_cols)}, q1, q3, fence)
            REPLACE (if(annual_spend_usd > fence, fence, annual_spend_usd) AS annual_spend_usd,
                {render_per_column("trunc(@)::BIGINT AS @", COUNT_COLUMNS)})
        FROM (SELECT * REPLACE ({render_per_column("coalesce(@, fill_@) AS @", fill_cols)})
            FROM {table}, {statistics(reference_table)}))"""


def zscore(expr: str, window: str = "") -> str:
    """Return an expression for the z-score of ``expr`` over ``window``."""
    return f"(({expr} - avg({expr}) OVER ({window})) / (stddev({expr}) OVER ({window}) + 1e-9))"


def percentile_rank_sql(expr: str) -> str:
    """Return an expression for the percentile rank among non-null values, averaging ties."""
    rank = (
        f"rank() OVER (ORDER BY {expr}) + (count(*) OVER (PARTITION BY {expr}) - 1) / 2"
    )
    return f"if({expr} IS NULL, NULL, 100 * ({rank}) / count({expr}) OVER ())"


def quadrant(high_risk: str, high_impact: str) -> str:
    """Return an expression that maps two conditions to a quadrant, or null if either is null."""
    return f"""CASE WHEN {high_risk} AND {high_impact} THEN 'Strategic'
        WHEN {high_risk} AND NOT {high_impact} THEN 'Bottleneck'
        WHEN NOT {high_risk} AND {high_impact} THEN 'Leverage'
        WHEN NOT {high_risk} AND NOT {high_impact} THEN 'Non-Critical' END"""


def segment_sql(table: str, window: str = "") -> str:
    """Return a subquery that adds both scores, their medians, and the quadrant as ``placed``."""
    zscores = {name: zscore(expr, window) for name, expr in ORIENTED_DRIVERS.items()}
    return f"""(
        SELECT *, median(risk_score) OVER ({window}) AS risk_cut,
            median(impact_score) OVER ({window}) AS impact_cut,
            {quadrant("risk_score > risk_cut", "impact_score > impact_cut")} AS placed
        FROM (SELECT *, {RISK_FORMULA.format(**zscores)} AS risk_score,
            {IMPACT_FORMULA.format(**zscores)} AS impact_score FROM {table}))"""


def chart_coordinates_sql(table: str) -> str:
    """Return a subquery that adds ``risk_proxy`` and ``impact_proxy``."""
    ranks = {name: percentile_rank_sql(expr) for name, expr in ORIENTED_DRIVERS.items()}
    return f"""(SELECT *, {RISK_FORMULA.format(**ranks)} AS risk_proxy,
        {IMPACT_FORMULA.format(**ranks)} AS impact_proxy FROM {table})"""


RAW = nan_to_null_sql("raw_extract")
DEDUPLICATED = standardize_categoricals_sql(deduplicate_sql(RAW))
CLEAN = impute_and_cap_sql(DEDUPLICATED, DEDUPLICATED)
UPDATES = f"(SELECT DISTINCT * FROM {nan_to_null_sql('item_updates')})"
CLEAN_UPDATES = impute_and_cap_sql(standardize_categoricals_sql(UPDATES), "item_master")
