"""Check every query that can be expressed in SQL against its reference SQL."""

import pytest

from coppice.queries import (
    datasets,
    datasets_sql,
    documents,
    documents_sql,
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    labels,
    labels_sql,
    releases,
    releases_sql,
    scoring,
    scoring_sql,
    storage,
    storage_sql,
    synthesis,
    synthesis_sql,
    tracking,
    tracking_sql,
)
from tests.comparing import assert_matches_sql, physical_plan

SQL_BY_QUERY = {
    storage.overwrite_roundtrip: storage_sql.OVERWRITE_ROUNDTRIP,
    storage.append_batches: storage_sql.APPEND_BATCHES,
    storage.snapshot_read: storage_sql.SNAPSHOT_READ,
    storage.snapshot_history: storage_sql.SNAPSHOT_HISTORY,
    storage.snapshot_latest: storage_sql.SNAPSHOT_LATEST,
    storage.catalog_table: storage_sql.CATALOG_TABLE,
    storage.union_batches: storage_sql.UNION_BATCHES,
    storage.preview_rows: storage_sql.PREVIEW_ROWS,
    storage.table_extent: storage_sql.TABLE_EXTENT,
    documents.json_scan: documents_sql.JSON_SCAN,
    documents.text_scan: documents_sql.TEXT_SCAN,
    documents.drift_profile_summary: documents_sql.DRIFT_PROFILE_SUMMARY,
    ingestion.stamp_arrivals: ingestion_sql.STAMP_ARRIVALS,
    ingestion.assign_row_id: ingestion_sql.ASSIGN_ROW_ID,
    ingestion.ingest_batches_job: ingestion_sql.INGESTED_ARRIVALS,
    features.scaled_features: features_sql.SCALED_FEATURES,
    features.time_range_filter: features_sql.TIME_RANGE_FILTER,
    features.feature_function: features_sql.FEATURE_FUNCTION,
    features.feature_key_violations: features_sql.FEATURE_KEY_VIOLATIONS,
    features.feature_table_create: features_sql.FEATURE_TABLE_CREATE,
    features.feature_table_upsert: features_sql.FEATURE_TABLE_UPSERT,
    features.feature_range_refresh: features_sql.FEATURE_RANGE_REFRESH,
    features.current_feature_view: features_sql.REFRESHED_FEATURES,
    features.catalog_merge_job: features_sql.FEATURES_AFTER_EACH_BATCH,
    features.feature_table_history: features_sql.FEATURE_TABLE_HISTORY,
    features.minmax_fit: features_sql.MINMAX_FIT,
    features.minmax_scale: features_sql.MINMAX_SCALE,
    labels.label_join: labels_sql.LABEL_JOIN,
    labels.history_window: labels_sql.HISTORY_WINDOW,
    labels.latest_window: labels_sql.LATEST_WINDOW,
    labels.latest_hour_window: labels_sql.LATEST_HOUR_WINDOW,
    labels.feature_lookup: labels_sql.FEATURE_LOOKUP,
    labels.training_set: labels_sql.TRAINING_SET,
    labels.label_feature_coverage: labels_sql.LABEL_FEATURE_COVERAGE,
    labels.class_counts: labels_sql.CLASS_COUNTS,
    labels.balanced_weights: labels_sql.BALANCED_WEIGHTS,
    datasets.decode_labels: datasets_sql.DECODE_LABELS,
    datasets.class_filter: datasets_sql.CLASS_FILTER,
    synthesis.class_gaussian_fit: synthesis_sql.CLASS_GAUSSIAN_FIT,
    scoring.forest_predict: scoring_sql.FOREST_PREDICT,
    scoring.score_batch: scoring_sql.SCORE_BATCH,
    scoring.score_with_version: scoring_sql.SCORED_BY_PREVIOUS_VERSION,
    scoring.version_rescoring_job: drift_sql.OLDEST_VERSION_SCORES_AND_DRIFT,
    scoring.inference_job: scoring_sql.SCORED_NEWEST_DAY,
    scoring.shadow_scoring: scoring_sql.SHADOW_SCORING,
    scoring.daily_accuracy_backtest: scoring_sql.DAILY_ACCURACY_BACKTEST,
    scoring.custom_model_scoring: scoring_sql.CUSTOM_MODEL_SCORING,
    scoring.custom_model_release: scoring_sql.CUSTOM_MODEL_RELEASE,
    scoring.custom_model_release_job: scoring_sql.GATED_RULE_SCORES,
    scoring.signature_check: scoring_sql.SIGNATURE_CHECK,
    evaluation.model_accuracy: evaluation_sql.MODEL_ACCURACY,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.confusion_normalized: evaluation_sql.CONFUSION_NORMALIZED,
    evaluation.weighted_metrics: evaluation_sql.WEIGHTED_METRICS,
    evaluation.log_loss: evaluation_sql.LOG_LOSS,
    evaluation.roc_points: evaluation_sql.ROC_POINTS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.validation_gate: evaluation_sql.VALIDATION_GATE,
    evaluation.validate_all_models: evaluation_sql.VALIDATE_ALL_MODELS,
    evaluation.validation_job: evaluation_sql.VALIDATION_MATRIX,
    evaluation.best_run_evaluation_job: evaluation_sql.BEST_RUN_MATRIX,
    drift.drift_ks: drift_sql.DRIFT_KS,
    drift.drift_summary: drift_sql.DRIFT_SUMMARY,
    drift.drift_wasserstein: drift_sql.DRIFT_WASSERSTEIN,
    drift.drift_histograms: drift_sql.DRIFT_HISTOGRAMS,
    drift.drift_report_job: drift_sql.DRIFT_REPORT,
    drift.drift_summary_by_day: drift_sql.DRIFT_SUMMARY_BY_DAY,
    drift.snapshot_drift: drift_sql.SNAPSHOT_DRIFT,
    drift.production_model_drift: drift_sql.PRODUCTION_MODEL_DRIFT,
    tracking.run_lineage: tracking_sql.RUN_LINEAGE,
    tracking.best_run: tracking_sql.BEST_RUN,
    tracking.best_qualified_run: tracking_sql.BEST_QUALIFIED_RUN,
    tracking.best_candidate: tracking_sql.BEST_CANDIDATE,
    tracking.compare_runs: tracking_sql.COMPARE_RUNS,
    tracking.register_model_versions: tracking_sql.REGISTER_MODEL_VERSIONS,
    tracking.latest_model_version: tracking_sql.LATEST_MODEL_VERSION,
    tracking.latest_version_by_stage: tracking_sql.LATEST_VERSION_BY_STAGE,
    tracking.model_data_lineage: tracking_sql.MODEL_DATA_LINEAGE,
    tracking.promotion_job: tracking_sql.STAGES_AROUND_PROMOTION,
    releases.production_release_job: releases_sql.PRODUCTION_RELEASE,
    incremental.incremental_ingest: incremental_sql.INCREMENTAL_INGEST,
    incremental.incremental_features: incremental_sql.INCREMENTAL_FEATURES,
    incremental.incremental_scoring: incremental_sql.INCREMENTAL_SCORING,
    incremental.incremental_label_join: incremental_sql.INCREMENTAL_LABEL_JOIN,
    incremental.incremental_drift: incremental_sql.INCREMENTAL_DRIFT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)
    plan = physical_plan(result)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
