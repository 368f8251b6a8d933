"""DuckDB SQL equivalents of the model evaluation jobs that read prediction logs."""

from spendgrid.plans.common_sql import chart_coordinates_sql, render_per_column
from spendgrid.schema import CATEGORICALS

VALID_PREDICTION_FILTER = "(target BETWEEN 0 AND 3 AND prediction BETWEEN 0 AND 3)"

_CLASSES_CTE = """classes(code, name) AS (
    VALUES (0, 'Bottleneck'), (1, 'Leverage'), (2, 'Non-Critical'), (3, 'Strategic'))"""
_LATEST_PREDICTIONS = """(FROM holdout_predictions
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY model_name, item_id))"""
_VALID_PREDICTIONS = f"(FROM {_LATEST_PREDICTIONS} WHERE {VALID_PREDICTION_FILTER})"


def _class_counts_sql(table: str, group_by: str) -> str:
    return f"""(
        SELECT {group_by}, code, count(*) FILTER (target = code) AS support,
            count(*) FILTER (prediction = code) AS predicted,
            count(*) FILTER (target = prediction) AS correct,
            2 * correct / (support + predicted) AS f1
        FROM {table} JOIN range(4) AS codes(code) ON code IN (target, prediction)
        GROUP BY {group_by}, code)"""


def scores(table: str, group_by: str) -> str:
    """Build SQL for ``n``, ``accuracy`` and ``f1_macro`` per group of valid predictions."""
    return f"""(
        SELECT {group_by}, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy, avg(f1) AS f1_macro
        FROM {_class_counts_sql(table, group_by)} GROUP BY {group_by})"""


CLASSIFICATION_REPORT = f"""
    WITH {_CLASSES_CTE}, per_class AS (
        SELECT *, if(predicted = 0, 0, correct / predicted) AS p,
            if(support = 0, 0, correct / support) AS r
        FROM {_class_counts_sql(_VALID_PREDICTIONS, "model_name")} JOIN classes USING (code))
    SELECT model_name, name AS label, p AS "precision", r AS recall, f1, support FROM per_class
    UNION ALL SELECT model_name, 'accuracy', accuracy, accuracy, accuracy, n
        FROM {scores(_VALID_PREDICTIONS, "model_name")}
    UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
        FROM per_class GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted avg',
        {render_per_column("sum(@ * support) / sum(support)", ["p", "r", "f1"])}, sum(support)::BIGINT
        FROM per_class GROUP BY model_name"""

CONFUSION_MATRIX = f"""
    WITH {_CLASSES_CTE}
    SELECT model_name, a.name AS actual, p.name AS predicted,
        count(*) FILTER (target = a.code AND prediction = p.code) AS n_items
    FROM {_VALID_PREDICTIONS}, classes AS a, classes AS p GROUP BY model_name, a.name, p.name"""

_SLICE = "SELECT *, '@' AS slice_column, @ AS slice_value FROM judged"
_SLICE_KEY = "model_name, slice_column, slice_value"

SLICE_METRICS = f"""
    WITH judged AS (FROM {_VALID_PREDICTIONS} JOIN item_master USING (item_id)),
    sliced AS ({render_per_column(_SLICE, CATEGORICALS, " UNION ALL ")})
    SELECT {_SLICE_KEY}, n AS n_items, accuracy, f1_macro, coalesce(spend, 0) AS misplaced_spend
    FROM {scores("sliced", _SLICE_KEY)} LEFT JOIN (
        SELECT {_SLICE_KEY}, sum(annual_spend_usd) AS spend
        FROM sliced WHERE target != prediction GROUP BY ALL) USING ({_SLICE_KEY})"""

PAIRED_COMPARISON = f"""
    WITH counted AS (SELECT *, target = prediction AS hit FROM {_VALID_PREDICTIONS})
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_items,
        count(*) FILTER (a.hit AND b.hit) AS both_right,
        count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
        count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
        count(*) FILTER (a.prediction != b.prediction) AS n_disagree,
        100 * (only_b_right - only_a_right) / n_items AS gain_points
    FROM counted AS a JOIN counted AS b ON a.item_id = b.item_id AND a.model_name < b.model_name
    GROUP BY model_a, model_b"""

ITEM_PREDICTIONS = f"""
    WITH {_CLASSES_CTE}
    SELECT prediction_id, model_name, item_id, item_name, {", ".join(CATEGORICALS)},
        annual_spend_usd, a.name AS actual_quadrant, p.name AS predicted_quadrant,
        a.name = p.name AS is_correct
    FROM holdout_predictions JOIN item_master USING (item_id)
    LEFT JOIN classes AS a ON a.code = target LEFT JOIN classes AS p ON p.code = prediction"""

_POINTS = chart_coordinates_sql(f"""(
    WITH {_CLASSES_CTE}
    SELECT item_master.*, name AS predicted_quadrant
    FROM {_LATEST_PREDICTIONS} JOIN item_master USING (item_id) JOIN classes ON code = prediction
    WHERE model_name = 'tuned')""")

CHART_POINTS = (
    f"SELECT item_id, predicted_quadrant, risk_proxy, impact_proxy FROM {_POINTS}"
)

CHART_GRID = f"""
    SELECT ceil(round(risk_proxy, 9) / 5)::INT AS risk_cell,
        ceil(round(impact_proxy, 9) / 5)::INT AS impact_cell, predicted_quadrant,
        count(*) AS n_items, sum(annual_spend_usd) AS total_spend
    FROM {_POINTS} GROUP BY ALL"""

_VALID_FOLD_PREDICTIONS = f"(SELECT DISTINCT * FROM fold_predictions WHERE {VALID_PREDICTION_FILTER} AND fold BETWEEN 0 AND 3)"

RANKED_CANDIDATES = f"""
    SELECT *,
        (rank() OVER (ORDER BY round(mean_test_score, 12) DESC NULLS LAST))::INT AS rank_test_score
    FROM grid_candidates LEFT JOIN (
        SELECT candidate_id, {render_per_column("max(f1_macro) FILTER (fold = @) AS split@_test_score", "0123")},
            if(count(*) = 4, avg(f1_macro), NULL) AS mean_test_score,
            if(count(*) = 4, stddev_pop(f1_macro), NULL) AS std_test_score
        FROM {scores(_VALID_FOLD_PREDICTIONS, "candidate_id, fold")} GROUP BY candidate_id)
    USING (candidate_id)"""

TRAINING_SUMMARY = f"""
    WITH holdout AS (
        SELECT max(n) FILTER (model_name = 'tuned') AS n,
            max(accuracy) FILTER (model_name = 'baseline') AS baseline,
            max(accuracy) FILTER (model_name = 'tuned') AS tuned,
            max(f1_macro) FILTER (model_name = 'tuned') AS f1
        FROM {scores(_VALID_PREDICTIONS, "model_name")}),
    best AS (
        FROM ({RANKED_CANDIDATES}) WHERE rank_test_score = 1 AND mean_test_score NOT NULL
        ORDER BY candidate_id LIMIT 1)
    SELECT coalesce(n, 0) AS n_test, round(baseline, 4) AS baseline_accuracy,
        round(tuned, 4) AS tuned_accuracy, round(f1, 4) AS tuned_f1_macro,
        100 * (tuned - baseline) AS improvement_points, candidate_id AS best_candidate_id,
        round(mean_test_score, 4) AS best_cv_f1_macro,
        n_estimators, max_depth, min_samples_split, min_samples_leaf
    FROM holdout LEFT JOIN best ON true"""
