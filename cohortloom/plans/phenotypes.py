"""Type 2 diabetes phenotyping: case and control labels, rule breakdowns and class profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import member_features, phenotype, purity
from cohortloom.plans.inputs import all_member_features, load_member_labels
from cohortloom.sources.health_exports import read_export_tables
from cohortloom.sources.tables import read_table, read_tables


def diabetes_phenotype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every member with an encounter as a type 2 diabetes case (1), a control (2) or neither (3)."""
    return load_member_labels(spark, data_dir)


def diabetes_case_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the medication history and case status of each member with a type 2 and no type 1 diagnosis."""
    candidates = _load_evidence(spark, data_dir, labs=False).filter(
        phenotype.is_candidate()
    )
    case_columns = (
        phenotype.classify_medication_path().alias("path"),
        phenotype.is_case().alias("is_case"),
    )
    return candidates.select(
        "member_id", "t1_orders", "t2_orders", "first_t1", "first_t2", *case_columns
    )


def strict_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the controls who never had an abnormal glucose or HbA1c result, with their glucose result counts."""
    controls = _load_evidence(spark, data_dir, orders=False).filter(
        phenotype.is_control(strict=True)
    )
    return controls.select("member_id", "glucose_results")


def phenotype_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who pass each step of the case and control rules."""
    return phenotype.compute_funnel(_load_evidence(spark, data_dir))


def abnormal_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's glucose and HbA1c results against the thresholds for abnormal values."""
    return phenotype.summarize_abnormal_labs(read_table(spark, data_dir, "lab_results"))


def phenotype_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence and mean value of each feature among cases, controls and others."""
    return phenotype.profile_features(
        all_member_features(spark, data_dir), load_member_labels(spark, data_dir)
    )


def grouping_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purity of grouping members by their most frequent diagnosis, as a clustering baseline."""
    return purity.compute_purity(_load_diagnosis_groups(spark, data_dir))


def grouping_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate most frequent diagnosis against phenotype class, with each class's share of its group."""
    return purity.build_contingency_table(_load_diagnosis_groups(spark, data_dir))


def _load_evidence(spark: SparkSession, data_dir: str, **sources: bool) -> DataFrame:
    return phenotype.evidence(
        read_export_tables(spark, data_dir),
        read_table(spark, data_dir, "code_lists"),
        **sources,
    )


def _load_diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = member_features.get_most_frequent_diagnosis(
        *read_tables(spark, data_dir, "encounters", "encounter_dx")
    )
    return groups.join(load_member_labels(spark, data_dir), "member_id")
