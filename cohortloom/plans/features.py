"""Patient features derived from the events in each observation window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import event_features, timeline
from cohortloom.operators.vectors import to_sparse_rows
from cohortloom.plans.inputs import load_feature_events
from cohortloom.sources.tables import read_table, read_tables


def event_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each diagnosis, drug and lab test per patient."""
    counts = event_features.raw_features(
        load_feature_events(spark, data_dir), "count", ["patient_id"]
    )
    return counts.withColumnRenamed("raw_value", "feature_value")


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based feature indices to all codes in observation windows, in binary sort order."""
    return event_features.index_codes(
        load_feature_events(spark, data_dir).select("event_id").distinct()
    ).frame


def normalized_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per patient and feature index, both raw and normalized by the feature's maximum count."""
    cells = event_features.build_count_features(
        load_feature_events(spark, data_dir)
    ).cells
    return cells.select(
        "patient_id", "idx", F.col("raw_value").alias("event_count"), "feature_value"
    )


def event_value_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of values per patient and feature in the supplied dictionary."""
    feature_map = read_table(spark, data_dir, "event_feature_map")
    return event_features.value_aggregates(
        load_feature_events(spark, data_dir), feature_map
    )


def mapped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each patient's labelled sparse vector using the supplied dictionary, counting labs and summing the rest."""
    feature_map = read_table(spark, data_dir, "event_feature_map")
    cells = event_features.mapped_features(
        load_feature_events(spark, data_dir), feature_map, "mixed"
    )
    return to_sparse_rows(cells, event_features.LABELLED_KEYS)


def holdout_features_train_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for unlabelled holdout patients, scaled by the training set maxima for model scoring."""
    holdout, feature_map = read_tables(
        spark, data_dir, "holdout_events", "event_feature_map"
    )
    cells = event_features.features_with_training_scale(
        timeline.filter_usable_events(holdout),
        load_feature_events(spark, data_dir),
        feature_map,
    )
    return cells.select(
        "patient_id",
        "idx",
        "raw_value",
        F.col("maximum").alias("train_max"),
        "feature_value",
    )


def code_prevalence_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's prevalence in the deceased and living cohorts to screen candidate features."""
    return event_features.prevalence(load_feature_events(spark, data_dir))


def lab_mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lab values per patient, imputing missing common tests with the mean across patients."""
    return event_features.imputed_lab_means(load_feature_events(spark, data_dir))


def lab_minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale mean lab values to [0, 1]. The minimum is subtracted as, unlike counts, they do not start at 0."""
    return event_features.minmax_lab_means(load_feature_events(spark, data_dir))
