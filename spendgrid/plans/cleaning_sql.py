"""DuckDB reference queries for the exact (non-approximate) cleaning jobs."""

from spendgrid.plans.common_sql import (
    CLEAN,
    UPPER_FENCE,
    IMPUTED_COLUMNS,
    DEDUPLICATED,
    RAW,
    render_per_column,
    statistics,
)
from spendgrid.schema import CATEGORICALS, LABELLED_ITEM_COLUMNS, MEASURES

_UNION_ALL = " UNION ALL "
_CLEANING_CTES = f"""raw AS MATERIALIZED {RAW}, kept AS MATERIALIZED {DEDUPLICATED},
    clean AS MATERIALIZED {CLEAN}, fitted AS MATERIALIZED {statistics("kept")}"""

CLEAN_ITEMS = f"SELECT * FROM {CLEAN}"

_STANDARDIZED_COUNT = """SELECT 'standardized', '@', count(*)
    FROM kept JOIN raw USING (row_id) WHERE kept.@ IS DISTINCT FROM raw.@"""
_MISSING_COUNT = (
    "SELECT 'missing', '@', count(*) FROM kept WHERE @ IS NULL HAVING count(*) > 0"
)

QUALITY_REPORT = f"""
    WITH {_CLEANING_CTES}
    SELECT 'fence' AS metric, 'annual_spend_usd' AS column_name, fence AS value FROM fitted
    UNION ALL SELECT 'capped', 'annual_spend_usd', count(*) FROM kept, fitted
        WHERE annual_spend_usd > fence
    UNION ALL SELECT 'raw_rows', '*', count(*) FROM raw
    UNION ALL SELECT 'duplicates_removed', '*', count(*) FROM raw ANTI JOIN kept USING (row_id)
    UNION ALL SELECT 'final_rows', '*', count(*) FROM clean
    UNION ALL SELECT 'remaining_nulls', '*',
        {render_per_column("count(*) - count(@)", LABELLED_ITEM_COLUMNS, " + ")} FROM clean
    UNION ALL {render_per_column(_STANDARDIZED_COUNT, CATEGORICALS, _UNION_ALL)}
    UNION ALL {render_per_column(_MISSING_COUNT, LABELLED_ITEM_COLUMNS, _UNION_ALL)}"""

_SPEND_STATISTIC = """SELECT 'annual_spend_usd' AS column_name, '@' AS statistic, @ AS number_value,
    NULL::VARCHAR AS text_value FROM fitted"""

CLEANING_STATISTICS = f"""
    WITH fitted AS MATERIALIZED {statistics(DEDUPLICATED)}
    {render_per_column(_SPEND_STATISTIC, ["q1", "q3", "fence"], _UNION_ALL)}
    UNION ALL {render_per_column("SELECT '@', 'median', fill_@, NULL FROM fitted", IMPUTED_COLUMNS, _UNION_ALL)}
    UNION ALL {render_per_column("SELECT '@', 'mode', NULL, fill_@ FROM fitted", CATEGORICALS, _UNION_ALL)}"""

_CHANGED_TEXT = """
    SELECT row_id, '@' AS column_name,
        if(kept.@ IS NULL AND clean.@ NOT NULL, 'imputed', 'standardized') AS action,
        raw.@ AS old_text, clean.@ AS new_text,
        NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number
    FROM clean JOIN kept USING (row_id) JOIN raw USING (row_id)
    WHERE clean.@ IS DISTINCT FROM raw.@"""
_CHANGED_NUMBER = """
    SELECT row_id, '@', if(raw.@ IS NULL, 'imputed', 'capped'), NULL, NULL, raw.@, clean.@
    FROM clean JOIN raw USING (row_id) WHERE clean.@ IS DISTINCT FROM raw.@"""

CHANGED_CELLS = f"""
    WITH {_CLEANING_CTES}
    {render_per_column(_CHANGED_TEXT, CATEGORICALS, _UNION_ALL)} UNION ALL {render_per_column(_CHANGED_NUMBER, MEASURES, _UNION_ALL)}"""

_DIFFERING_COLUMNS = render_per_column(
    "if(copy.@ IS DISTINCT FROM kept.@, '@', NULL)", LABELLED_ITEM_COLUMNS[1:]
)

DISCARDED_DUPLICATES = f"""
    WITH raw AS (SELECT *, min(row_id) OVER (PARTITION BY item_id) AS kept_row_id FROM {RAW})
    SELECT copy.row_id, copy.item_id, copy.kept_row_id,
        [name FOR name IN [{_DIFFERING_COLUMNS}] IF name NOT NULL] AS differing_columns,
        len(differing_columns) = 0 AS is_exact_copy
    FROM raw AS copy JOIN raw AS kept ON copy.kept_row_id = kept.row_id
    WHERE copy.row_id != kept.row_id"""

_IMPUTED_CELLS = """
    SELECT row_id, '@' AS column_name, category, coalesce(own, overall) AS filled_value,
        if(own IS NULL, 'overall', 'category') AS source
    FROM (SELECT *, median(@::DOUBLE) OVER () AS overall,
        if(category IS NULL, NULL, median(@::DOUBLE) OVER (PARTITION BY category)) AS own FROM kept)
    WHERE @ IS NULL"""

CELLS_IMPUTED_BY_CATEGORY = f"WITH kept AS MATERIALIZED {DEDUPLICATED} {render_per_column(_IMPUTED_CELLS, IMPUTED_COLUMNS, _UNION_ALL)}"

_SPEND = f"""(SELECT row_id, item_id, category, annual_spend_usd FROM {DEDUPLICATED}
    WHERE category NOT NULL AND annual_spend_usd NOT NULL)"""

SPEND_ABOVE_CATEGORY_FENCE = f"""
    WITH spend AS MATERIALIZED {_SPEND}
    FROM spend JOIN (SELECT category, {UPPER_FENCE} AS fence FROM spend GROUP BY ALL) USING (category)
    WHERE annual_spend_usd > fence"""

_LIST_FENCE = """list_aggregate(@, 'quantile_cont', 0.75)
    + 3 * (list_aggregate(@, 'quantile_cont', 0.75) - list_aggregate(@, 'quantile_cont', 0.25))"""

CONVERGED_FENCES = f"""
    WITH RECURSIVE passes AS (
        SELECT category, 1 AS pass, spends, {render_per_column(_LIST_FENCE, ["spends"])} AS fence
        FROM (SELECT category, list(annual_spend_usd) AS spends FROM {_SPEND} GROUP BY category)
        UNION ALL
        SELECT category, pass + 1, rest, {render_per_column(_LIST_FENCE, ["rest"])}
        FROM (SELECT *, [spend FOR spend IN spends IF spend <= fence] AS rest FROM passes)
        WHERE len(rest) < len(spends))
    SELECT category, max(len(spends)) AS n_values, n_values - min(len(spends)) AS n_removed,
        max(pass) AS rounds, min_by(fence, pass) AS first_fence, max_by(fence, pass) AS final_fence
    FROM passes GROUP BY category"""
