"""DuckDB SQL for the expected final results of the change feed jobs."""

from spendgrid.plans.common_sql import (
    CLEAN_UPDATES,
    IMPACT_FORMULA,
    ORIENTED_DRIVERS,
    RISK_FORMULA,
    quadrant,
    segment_sql,
)

_ZSCORES = {
    name: f"""(({value} - (SELECT avg({value}) FROM item_master))
        / (SELECT stddev({value}) + 1e-9 FROM item_master))"""
    for name, value in ORIENTED_DRIVERS.items()
}

_SCORED_UPDATES = f"""(
    SELECT update_id, item_id, changed_at, {RISK_FORMULA.format(**_ZSCORES)} AS risk_score,
        {IMPACT_FORMULA.format(**_ZSCORES)} AS impact_score, risk_cut, impact_cut
    FROM {CLEAN_UPDATES}, (
        SELECT max(risk_cut) AS risk_cut, max(impact_cut) AS impact_cut
        FROM {segment_sql("item_master")}))"""
_QUADRANT = quadrant("risk_score > risk_cut", "impact_score > impact_cut")

SEGMENTED_UPDATES = f"""
    SELECT update_id, item_id, risk_score, impact_score, {_QUADRANT} AS quadrant FROM {_SCORED_UPDATES}"""

QUADRANT_MOVES = f"""
    SELECT update_id, item_id, changed_at,
        coalesce(lag(to_quadrant) OVER history, placed, 'New') AS from_quadrant, to_quadrant
    FROM (SELECT update_id, item_id, changed_at, {_QUADRANT} AS to_quadrant FROM {_SCORED_UPDATES})
    LEFT JOIN {segment_sql("item_master")} USING (item_id)
    WHERE item_id NOT NULL AND to_quadrant NOT NULL
    WINDOW history AS (PARTITION BY item_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY from_quadrant != to_quadrant"""
