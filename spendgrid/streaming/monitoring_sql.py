"""DuckDB SQL for the expected final results of the daily monitoring reports."""

from spendgrid.plans.common_sql import (
    UPPER_FENCE,
    render_per_column,
    standardize_text_sql,
    nan_to_null_sql,
)
from spendgrid.plans.evaluation_sql import VALID_PREDICTION_FILTER, scores
from spendgrid.schema import CATEGORICALS, MEASURES

DAILY_QUALITY = f"""
    SELECT change_day, count(*) AS n_updates, sum(deliveries - 1)::BIGINT AS n_repeats,
        count(*) FILTER (extracted_at::DATE > change_day) AS n_late,
        count(*) FILTER (item_id IS NULL) AS n_missing_id,
        count(*) FILTER ({render_per_column("@ IS NULL", MEASURES, " OR ")}) AS n_missing_measure,
        count(*) FILTER ({render_per_column(standardize_text_sql("@") + " IS NULL", CATEGORICALS, " OR ")})
            AS n_missing_text,
        count(*) FILTER (annual_spend_usd > (SELECT {UPPER_FENCE} FROM item_master)) AS n_above_fence
    FROM (
        SELECT *, coalesce(changed_at, extracted_at)::DATE AS change_day, count(*) AS deliveries
        FROM {nan_to_null_sql("item_updates")} GROUP BY ALL)
    GROUP BY change_day"""

DAILY_MODEL_METRICS = f"""
    WITH logged AS (SELECT *, scored_at::DATE AS scored_day FROM holdout_predictions),
    days AS (
        SELECT model_name, scored_day, count(*) FILTER {VALID_PREDICTION_FILTER} AS n_scored,
            count(*) - n_scored AS n_unusable,
            count(*) FILTER ({VALID_PREDICTION_FILTER} AND target = prediction) AS n_correct
        FROM logged GROUP BY model_name, scored_day)
    SELECT model_name, scored_day, n_scored, n_unusable, accuracy, f1_macro,
        sum(n_correct) OVER so_far / nullif(sum(n_scored) OVER so_far, 0) AS running_accuracy
    FROM days LEFT JOIN {scores(f"(FROM logged WHERE {VALID_PREDICTION_FILTER})", "model_name, scored_day")}
        USING (model_name, scored_day)
    WINDOW so_far AS (PARTITION BY model_name ORDER BY scored_day)"""
