"""Training, tuning and scoring jobs for the random forest that predicts an item's quadrant.

To bound model size, every forest is trained on a seeded, stratified sample of at most
``max_training_rows`` rows. Splitting, validation and prediction still cover all rows.
"""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct

from spendgrid.functions.draws import DEFAULT_SEED, KeyedRandom
from spendgrid.functions.scores import accuracy, macro_f1
from spendgrid.learning import search
from spendgrid.learning.forest import (
    MAX_TRAINING_ROWS,
    UNTUNED,
    Examples,
    ForestSettings,
    fits_at_once,
)
from spendgrid.learning.model import QuadrantModel
from spendgrid.operators.cleaning import CleaningStatistics, standardize_text
from spendgrid.operators.duplicates import keep_first
from spendgrid.operators.features import REQUIRED_COLUMNS, Vocabulary
from spendgrid.operators.merging import latest_updates
from spendgrid.operators.metrics import in_rank_order
from spendgrid.operators.splits import N_FOLDS, with_folds, with_split
from spendgrid.plans.features import write_sides
from spendgrid.runtime.scratch import frees_scratch, stage
from spendgrid.runtime.session import run_concurrently, create_small_dataframe
from spendgrid.schema import LABEL, SPEND
from spendgrid.sources.output import Output, job_output
from spendgrid.sources.tables import Source, has_table, read_table

# A label is suspect if it differs from the prediction and its probability is below this threshold.
SUSPECT_PROBABILITY_THRESHOLD = 0.1

SUMMARY_DECIMALS = 4
SUMMARY_TYPES = {
    "n_train": "bigint",
    "n_test": "bigint",
    "baseline_accuracy": "double",
    "tuned_accuracy": "double",
    "tuned_f1_macro": "double",
    "best_cv_f1_macro": "double",
    "improvement_points": "double",
    "n_estimators": "int",
    "max_depth": "int",
    "min_samples_split": "int",
    "min_samples_leaf": "int",
}


def train_baseline_forest(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit the untuned forest on the training split and score every labelled item."""
    examples = split_portfolio(spark, source, seed, max_training_rows)
    model = QuadrantModel.fit(
        examples.filter("split = 'train'"), UNTUNED, balanced=False, seed=seed
    )
    predictions_df = model.predict_features(examples.rows)
    return predictions_df.select(
        "item_id", LABEL, "split", "predicted_quadrant", "confidence"
    )


def grid_search_forest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Rank all ``grid_candidates`` by cross-validated macro-F1 on the training split.

    Writes ``cv_results.csv``, best first, with the fit and score times of the shared forests.
    """
    candidates = read_param_grid(spark, source)
    train_set = split_portfolio(spark, source, seed, max_training_rows).filter(
        "split = 'train'"
    )
    with job_output(spark, output) as out:
        results_df = _search_and_report(train_set, candidates, out, seed)
    return results_df.drop(*search.COST_COLUMNS)


@frees_scratch
def halving_search(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Search ``grid_candidates`` by successive halving, which costs less than a grid search."""
    candidates = read_param_grid(spark, source)
    train_set = split_portfolio(spark, source, seed, max_training_rows).filter(
        "split = 'train'"
    )
    return search.halving_search(train_set, candidates, seed)


def train_and_tune(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Tune a forest on the portfolio's training split and compare it with the untuned baseline.

    Writes ``train.parquet``, ``test.parquet``, ``cv_results.csv``, the tuned ``model`` and
    ``training_summary.json``.
    """
    candidates = read_param_grid(spark, source)
    examples = split_portfolio(spark, source, seed, max_training_rows)
    with job_output(spark, output) as out:
        train_df, test_df = write_sides(examples.rows, out)
        return tune_and_evaluate(
            examples.with_rows(train_df), test_df, candidates, out, seed
        )


def top_feature_importances(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the top feature importances of a forest fitted on the training split.

    Writes ``feature_importances.csv``.
    """
    train_set = split_portfolio(spark, source, seed, max_training_rows).filter(
        "split = 'train'"
    )
    importances_df = QuadrantModel.fit(train_set, seed=seed).top_importances(spark)
    with job_output(spark, output) as out:
        out.write_csv("feature_importances", importances_df.coalesce(1))
    return importances_df


def model_save_reload(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Fit a forest on the portfolio, save and reload it, and compare the predictions per item.

    The reloaded model gets the items without labels and in reverse column order. Writes ``model``.
    """
    items_df = read_table(spark, source, "item_master")
    model = QuadrantModel.fit(
        build_labelled_examples(items_df, "item_id", max_training_rows)
    )
    with job_output(spark, output) as out:
        model.save(out.subfolder("model"))
    reloaded_model = QuadrantModel.load(out.subfolder("model"))

    before_col = struct(LABEL, "predicted_quadrant", "probabilities").alias("before")
    before_df = model.predict(
        items_df, ["item_id", LABEL, "category", "region", "contract_type"]
    )
    reordered_df = before_df.select(*reversed(REQUIRED_COLUMNS), before_col, "item_id")
    return reloaded_model.predict(reordered_df, ["item_id", "before"]).selectExpr(
        "item_id",
        f"before.{LABEL}",
        "before.predicted_quadrant AS predicted_before",
        "predicted_quadrant AS predicted_after",
        "before.predicted_quadrant = predicted_quadrant AND 1e-9 >="
        " array_max(zip_with(before.probabilities, probabilities, (a, b) -> abs(a - b))) AS same",
    )


def score_new_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict the quadrant of each item that is in the change feed but not yet in the portfolio.

    ``model`` is the directory of a saved model. If omitted, a model is first fitted on the
    portfolio and saved as ``model``. Writes ``predictions.parquet``.
    """
    items_df = read_table(spark, source, "item_master")
    latest_df = latest_updates(read_table(spark, source, "item_updates"))
    with job_output(spark, output) as out:
        if model is None:
            save_scoring_model(items_df, out.subfolder("model"), max_training_rows)
        scoring_model = QuadrantModel.load(Output(spark, model or out.path("model")))
        new_items_df = latest_df.join(items_df, "item_id", "left_anti")
        predictions_df = scoring_model.predict_raw(
            new_items_df, ["item_id", "update_id"]
        )
        columns = ["item_id", "update_id", "predicted_quadrant", "confidence"]
        return out.write_table("predictions", predictions_df.select(*columns))


@frees_scratch
def out_of_fold_label_check(
    spark: SparkSession,
    source: Source,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Flag likely mislabelled items using out-of-fold predictions."""
    items_df = read_table(spark, source, "item_master")
    examples = build_labelled_examples(items_df, "item_id", max_training_rows)
    folds = examples.with_rows(with_folds(examples.rows, ["item_id"]))

    def predict_fold(fold: int) -> DataFrame:
        train_set = folds.filter(f"fold != {fold}")
        model = QuadrantModel.fit(train_set, seed=seed)
        scored_df = model.predict_features(folds.rows.filter(f"fold = {fold}"))
        exprs = ["predicted_quadrant", "probabilities[target] AS label_probability"]
        return stage(
            scored_df.selectExpr("item_id", LABEL, "fold", *exprs), "fold-predictions"
        )

    fold_dfs = run_concurrently(
        spark, [partial(predict_fold, fold) for fold in range(N_FOLDS)]
    )
    is_mismatch = col("predicted_quadrant") != col(LABEL)
    is_suspect = is_mismatch & (
        col("label_probability") < SUSPECT_PROBABILITY_THRESHOLD
    )
    return reduce(DataFrame.union, fold_dfs).withColumn("suspect", is_suspect)


def train_without_leakage(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on a raw extract, splitting before cleaning so no test data leaks into the statistics.

    Writes ``model``, with its cleaning statistics, and ``predictions.parquet``.
    """
    passthrough_cols = ["row_id", "item_id", LABEL, "split"]
    with job_output(spark, output) as out:
        raw_df = read_table(spark, source, "raw_extract").drop("item_name")
        labelled_df = keep_first(raw_df, ["item_id"], ["row_id"]).filter(
            col(LABEL).isNotNull()
        )
        df = with_split(
            stage(standardize_text(labelled_df), "labelled"),
            KeyedRandom("row_id", seed),
        )

        statistics = CleaningStatistics.fit(df.filter("split = 'train'"))
        clean_df = statistics.repair(df)
        examples = build_labelled_examples(
            clean_df.filter("split = 'train'"), "row_id", max_training_rows
        )
        model = QuadrantModel.fit(examples, seed=seed)
        model.cleaning_with(statistics).save(out.subfolder("model"))

        report_cols = [SPEND, "geopolitical_risk_index", "region", "predicted_quadrant"]
        predictions_df = model.predict(clean_df, [*passthrough_cols, "region"])
        return out.write_table(
            "predictions", predictions_df.select(*passthrough_cols, *report_cols)
        )


def read_param_grid(spark: SparkSession, source: Source) -> search.Candidates:
    """Read the ``grid_candidates`` table, or return the standard grid if it does not exist."""
    if not has_table(spark, source, "grid_candidates"):
        return search.STANDARD_GRID
    return search.read_candidates(read_table(spark, source, "grid_candidates"))


def build_labelled_examples(
    items_df: DataFrame,
    key: str = "item_id",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Examples:
    """Fit a vocabulary on all cleaned items and encode the labelled ones as features."""
    vocabulary = Vocabulary.fit(items_df)
    labelled_df = items_df.filter(col(LABEL).isNotNull())
    return Examples(
        vocabulary.encode(labelled_df, [key, LABEL]), key, vocabulary, max_training_rows
    )


def split_portfolio(
    spark: SparkSession,
    source: Source,
    seed: int,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Examples:
    """Return the portfolio's labelled features with the same ``split`` as ``stratified_split``."""
    items_df = read_table(spark, source, "item_master")
    examples = build_labelled_examples(items_df, "item_id", max_training_rows)
    split_df = with_split(examples.rows, KeyedRandom("item_id", seed))
    return examples.with_rows(split_df.drop("class_size", "class_test_size"))


def save_scoring_model(
    items_df: DataFrame, out: Output, max_training_rows: int
) -> None:
    """Fit a model on all labelled items and save it with the statistics for cleaning raw rows."""
    model, statistics = run_concurrently(
        out.spark,
        [
            lambda: QuadrantModel.fit(
                build_labelled_examples(items_df, "item_id", max_training_rows)
            ),
            lambda: CleaningStatistics.fit(items_df),
        ],
    )
    model.cleaning_with(statistics).save(out)


def tune_and_evaluate(
    train_set: Examples,
    test_df: DataFrame,
    candidates: search.Candidates,
    out: Output,
    seed: int = DEFAULT_SEED,
    statistics: CleaningStatistics | None = None,
) -> DataFrame:
    """Grid search, refit and save the best model, and compare it with the baseline on ``test_df``.

    Returns the comparison as a one-row summary.
    """
    if not candidates:
        raise ValueError("there are no candidate settings to choose from")
    best_result = (
        _search_and_report(train_set, candidates, out, seed).filter("is_best").first()
    )
    best_params = candidates[best_result.candidate_id]
    parallelism = min(
        fits_at_once(train_set, params, n_fits=2) for params in (UNTUNED, best_params)
    )

    def fit_and_score(params: ForestSettings, is_tuned: bool) -> Row:
        model = QuadrantModel.fit(train_set, params, balanced=is_tuned, seed=seed)
        if is_tuned:
            model.cleaning_with(statistics).save(out.subfolder("model"))
        f1 = macro_f1(len(train_set.vocabulary.classes)).alias("f1")
        return (
            model.predict_features(test_df)
            .agg(accuracy().alias("accuracy"), f1)
            .first()
        )

    fits = [
        partial(fit_and_score, UNTUNED, False),
        partial(fit_and_score, best_params, True),
    ]
    baseline_metrics, tuned_metrics = run_concurrently(out.spark, fits, parallelism)
    summary = {
        "n_train": train_set.rows.count(),
        "n_test": test_df.count(),
        "baseline_accuracy": round_score(baseline_metrics.accuracy),
        "tuned_accuracy": round_score(tuned_metrics.accuracy),
        "tuned_f1_macro": round_score(tuned_metrics.f1),
        "best_cv_f1_macro": round_score(best_result.mean_test_score),
        "improvement_points": 100
        * (tuned_metrics.accuracy - baseline_metrics.accuracy),
        **asdict(best_params),
    }
    out.write_json("training_summary", summary)
    return create_small_dataframe(out.spark, [summary.values()], SUMMARY_TYPES)


def round_score(score: float | None) -> float | None:
    """Round a score to ``SUMMARY_DECIMALS`` places, passing ``None`` through."""
    return None if score is None else round(score, SUMMARY_DECIMALS)


def _search_and_report(
    train_set: Examples, candidates: search.Candidates, out: Output, seed: int
) -> DataFrame:
    results_df = search.grid_search(train_set, candidates, seed=seed)
    out.write_csv("cv_results", in_rank_order(results_df))
    return results_df
