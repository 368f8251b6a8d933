"""Registry of the jobs exposed by the CLI, in pipeline order."""

from spendgrid.plans import (
    cleaning,
    evaluation,
    features,
    ingestion,
    portfolio,
    profiling,
    promotion,
    segmentation,
    stages,
    synthesis,
    training,
    updates,
)
from spendgrid.streaming import ingestion as live_ingestion
from spendgrid.streaming import monitoring as live_monitoring
from spendgrid.streaming import portfolio as live_portfolio

JOBS = (
    ingestion.read_extract_csv,
    ingestion.quarantine_bad_lines,
    ingestion.infer_csv_types,
    ingestion.file_load_audit,
    ingestion.clean_csv_files,
    ingestion.csv_round_trip,
    profiling.class_distribution,
    profiling.null_profile,
    profiling.key_profile,
    profiling.spelling_variants,
    profiling.validate_item_rows,
    profiling.measure_drift,
    profiling.approx_distinct_profile,
    profiling.approx_measure_quartiles,
    profiling.approx_frequent_suppliers,
    cleaning.clean_extract,
    cleaning.cleaning_report,
    cleaning.approx_clean_extract,
    cleaning.fit_cleaning_statistics,
    cleaning.cleaning_audit,
    cleaning.dropped_duplicates,
    cleaning.impute_by_category,
    cleaning.category_spend_outliers,
    cleaning.iterated_spend_fence,
    updates.clean_updates_frozen,
    updates.upsert_item_master,
    updates.item_version_history,
    segmentation.segment_items,
    segmentation.approx_segment_items,
    segmentation.segment_within_category,
    segmentation.borderline_items,
    segmentation.noisy_quadrant_labels,
    segmentation.standardize_drivers,
    segmentation.percentile_ranks,
    segmentation.approx_matrix_coordinates,
    portfolio.quadrant_summary,
    portfolio.supplier_exposure,
    portfolio.top_items_per_quadrant,
    portfolio.quadrant_migration,
    portfolio.segmentation_agreement,
    portfolio.spend_pareto_classes,
    portfolio.settings_sensitivity,
    features.build_features,
    features.prepare_raw_to_features,
    features.feature_vocabulary,
    features.featurize_updates,
    features.stratified_split,
    features.stratified_folds,
    features.balanced_class_weights,
    features.export_training_files,
    training.train_baseline_forest,
    training.grid_search_forest,
    training.halving_search,
    training.train_and_tune,
    training.top_feature_importances,
    training.model_save_reload,
    training.score_new_items,
    training.out_of_fold_label_check,
    training.train_without_leakage,
    promotion.retrain_and_promote,
    evaluation.evaluate_saved_model,
    evaluation.permutation_importance,
    evaluation.classification_report,
    evaluation.confusion_matrix,
    evaluation.metrics_by_slice,
    evaluation.compare_models_paired,
    evaluation.attach_predictions,
    evaluation.matrix_coordinates,
    evaluation.matrix_density_grid,
    evaluation.cv_results,
    evaluation.training_summary,
    stages.run_all_stages,
    synthesis.make_dirty_extract,
    live_ingestion.stream_ingest_csv,
    live_ingestion.stream_first_seen_items,
    live_portfolio.stream_upsert_master,
    live_portfolio.stream_segment_updates,
    live_portfolio.stream_score_updates,
    live_portfolio.stream_quadrant_changes,
    live_monitoring.stream_daily_quality,
    live_monitoring.stream_model_metrics,
)
