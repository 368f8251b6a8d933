"""DuckDB SQL equivalents of the change feed jobs."""

from spendgrid.plans.common_sql import CLEAN_UPDATES, render_per_column, deduplicate_sql
from spendgrid.schema import ITEM_COLUMNS

FROZEN_CLEAN_UPDATES = (
    f"SELECT update_id, {', '.join(ITEM_COLUMNS)} FROM {CLEAN_UPDATES}"
)

MERGED_PORTFOLIO = f"""
    WITH winners AS MATERIALIZED (
        FROM {deduplicate_sql(CLEAN_UPDATES, "changed_at DESC NULLS LAST, update_id DESC")}
        WHERE item_id NOT NULL)
    SELECT {render_per_column("winners.@", ITEM_COLUMNS)}, item_master.quadrant, update_id,
        if(item_master.item_id IS NULL, 'inserted', 'updated') AS action
    FROM winners LEFT JOIN item_master ON winners.item_id = item_master.item_id
    UNION ALL SELECT *, NULL, 'kept' FROM item_master ANTI JOIN winners USING (item_id)"""

ITEM_VERSIONS = f"""
    WITH states AS (
        FROM (FROM {CLEAN_UPDATES} WHERE item_id NOT NULL UNION ALL BY NAME FROM item_master)
        QUALIFY row_number() OVER (
            PARTITION BY item_id, changed_at ORDER BY update_id DESC NULLS LAST) = 1),
    starts AS (
        FROM states WINDOW life AS (PARTITION BY item_id ORDER BY changed_at NULLS FIRST)
        QUALIFY {render_per_column("(@ IS DISTINCT FROM lag(@) OVER life)", ITEM_COLUMNS, " OR ")})
    SELECT {", ".join(ITEM_COLUMNS)}, row_number() OVER life AS version, update_id,
        changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
    FROM starts WINDOW life AS (PARTITION BY item_id ORDER BY changed_at NULLS FIRST)"""
