"""DuckDB SQL equivalents of the exact segmentation jobs."""

from spendgrid.plans.common_sql import (
    DRIVERS,
    ORIENTED_DRIVERS,
    RAW,
    percentile_rank_sql,
    quadrant,
    segment_sql,
    zscore,
)

SEGMENTED_ITEMS = f"""
    SELECT item_id, risk_score, impact_score, placed AS quadrant FROM {segment_sql("item_master")}"""

SEGMENTED_WITHIN_CATEGORY = f"""
    SELECT item_id, category, risk_score, impact_score, placed AS quadrant
    FROM {segment_sql("item_master", "PARTITION BY category")}"""

_SWAPPED = quadrant(
    "((risk_score > risk_cut) != near_risk)",
    "((impact_score > impact_cut) != near_impact)",
)

BORDERLINE_ITEMS = f"""
    SELECT item_id, risk_score, impact_score, placed AS quadrant,
        abs(risk_score - risk_cut) <= 2e-2 AS near_risk,
        abs(impact_score - impact_cut) <= 2e-2 AS near_impact, {_SWAPPED} AS other_quadrant
    FROM {segment_sql("item_master")} WHERE near_risk OR near_impact"""

_ZSCORES = ", ".join(f"{zscore(expr)} AS z_{name}" for name, expr in DRIVERS.items())

DRIVER_ZSCORES = f"SELECT row_id, {_ZSCORES} FROM {RAW}"

_RANKS = ", ".join(
    f"{percentile_rank_sql(expr)} AS rank_{name}"
    for name, expr in ORIENTED_DRIVERS.items()
)

DRIVER_PERCENTILE_RANKS = f"SELECT row_id, {_RANKS} FROM {RAW}"
