"""DuckDB SQL equivalents of the portfolio reports."""

from spendgrid.plans.common_sql import (
    CLEAN,
    chart_coordinates_sql,
    quadrant,
    segment_sql,
)
from spendgrid.plans.updates_sql import MERGED_PORTFOLIO

QUADRANT_TOTALS = f"""
    SELECT coalesce(placed, 'Unscored') AS quadrant, count(*) AS n_items,
        count(DISTINCT supplier_name) AS n_suppliers, sum(annual_spend_usd) AS total_spend,
        total_spend / nullif(sum(total_spend) OVER (), 0) AS spend_share,
        avg(risk_score) AS mean_risk, avg(impact_score) AS mean_impact
    FROM {segment_sql(CLEAN)} GROUP BY placed"""

SUPPLIER_EXPOSURE = f"""
    SELECT supplier_name, count(*) AS n_items,
        count(*) FILTER (placed = 'Bottleneck') AS n_bottleneck,
        count(*) FILTER (placed = 'Leverage') AS n_leverage,
        count(*) FILTER (placed = 'Non-Critical') AS n_non_critical,
        count(*) FILTER (placed = 'Strategic') AS n_strategic,
        count(*) FILTER (single_source_flag = 1) AS n_single_source,
        sum(annual_spend_usd) AS total_spend, median(annual_spend_usd) AS median_spend,
        coalesce(sum(annual_spend_usd) FILTER (placed IN ('Strategic', 'Bottleneck')), 0)
            AS high_risk_spend
    FROM {segment_sql(CLEAN)} GROUP BY supplier_name"""

LARGEST_ITEMS = f"""
    SELECT category, placed AS quadrant,
        (row_number() OVER (peers ORDER BY annual_spend_usd DESC, item_id))::INT AS position,
        item_id, supplier_name, annual_spend_usd, count(*) OVER peers AS group_items
    FROM {segment_sql("item_master")} WHERE placed NOT NULL
    WINDOW peers AS (PARTITION BY category, placed) QUALIFY position <= 15"""

QUADRANT_MIGRATION = f"""
    SELECT if(old.item_id IS NULL, 'New', coalesce(old.placed, 'Unscored')) AS from_quadrant,
        coalesce(new.placed, 'Unscored') AS to_quadrant, count(*) AS n_items,
        count(*) FILTER (new.action = 'kept') AS n_untouched,
        sum(new.annual_spend_usd) AS spend_after
    FROM {segment_sql(f"({MERGED_PORTFOLIO})")} AS new
    LEFT JOIN {segment_sql("item_master")} AS old ON old.item_id = new.item_id
    GROUP BY from_quadrant, to_quadrant"""

QUADRANT_AGREEMENT = f"""
    SELECT coalesce(quadrant, 'Unlabelled') AS analyst_quadrant, placed AS score_quadrant,
        {quadrant("round(risk_proxy, 9) > 50", "round(impact_proxy, 9) > 50")} AS chart_quadrant,
        count(*) AS n_items, sum(annual_spend_usd) AS total_spend
    FROM {chart_coordinates_sql(segment_sql("item_master"))} GROUP BY ALL"""

SPEND_CLASSES = f"""
    SELECT item_id, annual_spend_usd, placed AS quadrant, position,
        through / nullif(total, 0) AS cumulative_share,
        CASE WHEN 100 * (through - cents) < 80 * total THEN 'A'
            WHEN 100 * (through - cents) < 95 * total THEN 'B' ELSE 'C' END AS spend_class
    FROM (
        SELECT *, round(greatest(annual_spend_usd, 0) * 100)::HUGEINT AS cents,
            row_number() OVER largest AS position, sum(cents) OVER largest AS through,
            sum(cents) OVER () AS total
        FROM {segment_sql("item_master")}
        WINDOW largest AS (ORDER BY annual_spend_usd DESC, item_id))"""
