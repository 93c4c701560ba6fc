"""Shared helpers that load common analysis inputs from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import member_features, phenotype, timeline
from cohortloom.sources.health_exports import read_export_tables
from cohortloom.sources.tables import read_table, read_tables


def read_events_and_mortality(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "patient_events", "mortality")


def load_feature_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.select_feature_events(*read_events_and_mortality(spark, data_dir))


def all_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_features.features(read_export_tables(spark, data_dir))


def allowed_member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_features.features(
        read_export_tables(spark, data_dir), read_table(spark, data_dir, "code_lists")
    )


def load_member_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return phenotype.labels(
        read_export_tables(spark, data_dir), read_table(spark, data_dir, "code_lists")
    )
