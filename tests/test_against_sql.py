"""Compare every analysis that can be expressed in SQL against its DuckDB reference query, row by row."""

import pytest

from cohortloom.plans import (
    clusters,
    clusters_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    health_records,
    health_records_sql,
    merges,
    merges_sql,
    phenotypes,
    phenotypes_sql,
    prediction,
    prediction_sql,
    samples,
    samples_sql,
    statistics,
    statistics_sql,
    windows,
    windows_sql,
)
from tests.support import assert_matches_sql, session_settings

REFERENCE_QUERIES = {
    statistics.patient_utilization: statistics_sql.PATIENT_UTILIZATION,
    statistics.event_count_metrics: statistics_sql.EVENT_COUNT_METRICS,
    statistics.encounter_count_metrics: statistics_sql.ENCOUNTER_COUNT_METRICS,
    statistics.record_length_metrics: statistics_sql.RECORD_LENGTH_METRICS,
    statistics.commonest_codes: statistics_sql.COMMONEST_CODES,
    statistics.cohort_event_split: statistics_sql.COHORT_EVENT_SPLIT,
    windows.index_dates: windows_sql.INDEX_DATES,
    windows.days_to_index: windows_sql.DAYS_TO_INDEX,
    windows.observation_window_events: windows_sql.OBSERVATION_WINDOW_EVENTS,
    windows.event_attrition: windows_sql.EVENT_ATTRITION,
    windows.window_sensitivity: windows_sql.WINDOW_SENSITIVITY,
    features.event_count_features: features_sql.EVENT_COUNT_FEATURES,
    features.feature_dictionary: features_sql.FEATURE_DICTIONARY,
    features.normalized_count_features: features_sql.NORMALIZED_COUNT_FEATURES,
    features.event_value_aggregates: features_sql.EVENT_VALUE_AGGREGATES,
    features.mapped_features: features_sql.MAPPED_FEATURES,
    features.holdout_features_train_scaled: features_sql.HOLDOUT_FEATURES_TRAIN_SCALED,
    features.code_prevalence_by_cohort: features_sql.CODE_PREVALENCE_BY_COHORT,
    features.lab_mean_imputation: features_sql.LAB_MEAN_IMPUTATION,
    features.lab_minmax_features: features_sql.LAB_MINMAX_FEATURES,
    feeds.event_feed_audit: feeds_sql.EVENT_FEED_AUDIT,
    feeds.event_feed_lenient_scan: feeds_sql.EVENT_FEED_LENIENT_SCAN,
    feeds.event_feed_ingest_job: feeds_sql.INGESTED_EVENTS,
    merges.feature_map_upsert: merges_sql.FEATURE_MAP_UPSERT,
    merges.count_features_feed_merge: merges_sql.COUNT_FEATURES_FEED_MERGE,
    merges.death_notice_merge: merges_sql.DEATH_NOTICE_MERGE,
    samples.svmlight_parse: samples_sql.SVMLIGHT_PARSE,
    samples.svmlight_audit: samples_sql.SVMLIGHT_AUDIT,
    samples.train_test_split: samples_sql.TRAIN_TEST_SPLIT,
    samples.bagging_subsamples: samples_sql.BAGGING_SUBSAMPLES,
    samples.kfold_assignment: samples_sql.KFOLD_ASSIGNMENT,
    samples.repeated_holdout_splits: samples_sql.REPEATED_HOLDOUT_SPLITS,
    evaluation.saved_model_scores: evaluation_sql.SAVED_MODEL_SCORES,
    evaluation.ensemble_scores: evaluation_sql.ENSEMBLE_SCORES,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.ensemble_vs_single_auc: evaluation_sql.ENSEMBLE_VS_SINGLE_AUC,
    prediction.holdout_risk_scores: prediction_sql.HOLDOUT_RISK_SCORES,
    health_records.health_record_audit: health_records_sql.HEALTH_RECORD_AUDIT,
    health_records.diagnosis_count_features: health_records_sql.DIAGNOSIS_COUNT_FEATURES,
    health_records.medication_count_features: health_records_sql.MEDICATION_COUNT_FEATURES,
    health_records.lab_average_features: health_records_sql.LAB_AVERAGE_FEATURES,
    health_records.allow_listed_features: health_records_sql.ALLOW_LISTED_FEATURES,
    health_records.member_feature_vectors: health_records_sql.MEMBER_FEATURE_VECTORS,
    phenotypes.diabetes_phenotype_job: phenotypes_sql.DIABETES_PHENOTYPE,
    phenotypes.diabetes_case_paths: phenotypes_sql.DIABETES_CASE_PATHS,
    phenotypes.strict_controls: phenotypes_sql.STRICT_CONTROLS,
    phenotypes.phenotype_funnel: phenotypes_sql.PHENOTYPE_FUNNEL,
    phenotypes.abnormal_lab_summary: phenotypes_sql.ABNORMAL_LAB_SUMMARY,
    phenotypes.phenotype_feature_profile: phenotypes_sql.PHENOTYPE_FEATURE_PROFILE,
    phenotypes.grouping_purity: phenotypes_sql.GROUPING_PURITY,
    phenotypes.grouping_contingency: phenotypes_sql.GROUPING_CONTINGENCY,
    clusters.standardized_features: clusters_sql.STANDARDIZED_FEATURES,
    clusters.feature_correlations: clusters_sql.FEATURE_CORRELATIONS,
}

pytestmark = pytest.mark.parametrize(
    "query", REFERENCE_QUERIES, ids=lambda query: query.__name__
)


def test_generated_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_QUERIES[query], data_dir)


def test_edge_cases(spark, edge_dir, query):
    assert_matches_sql(query(spark, edge_dir), REFERENCE_QUERIES[query], edge_dir)


def test_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), REFERENCE_QUERIES[query], empty_dir)


def test_large_table_strategies_with_ansi_disabled_and_non_utc_time_zone(
    spark, small_dir, as_if_huge, query
):
    with session_settings(
        spark,
        {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "Asia/Tokyo"},
    ):
        assert_matches_sql(query(spark, small_dir), REFERENCE_QUERIES[query], small_dir)
