"""Rule-based phenotyping for type 2 diabetes.

* A **case** has a type 2 diagnosis and no type 1 diagnosis. If the member has medication orders for both types, the
  first type 2 order must strictly precede the first type 1 order.
* A **control** has a normal glucose result and no diabetes-related diagnosis.
* All remaining members with a visit are labelled **other**.

All records are reduced to one row of *evidence* per member in a single aggregation, and each rule is an expression
on that row. Evidence is mergeable, so stored evidence can be updated incrementally with new records.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators import records
from cohortloom.operators.diabetes_criteria import (
    ABNORMAL_LAB_THRESHOLDS,
    STANDARD_CRITERIA,
)
from cohortloom.operators.frames import unpivot_columns, create_small_table, union_all
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.records import Exports
from cohortloom.scratch import SizedFrame, materialize_with_size

CASE, CONTROL, OTHER = 1, 2, 3

DIAGNOSIS_FLAGS = ("t1_dx", "t2_dx", "related_dx")
FLAG_COLUMNS = ("visited", *DIAGNOSIS_FLAGS)
COUNT_COLUMNS = (
    "t1_orders",
    "t2_orders",
    "glucose_results",
    "normal_glucose_results",
    "abnormal_results",
)
FIRST_ORDER_TIME_COLUMNS = ("first_t1", "first_t2")
EVIDENCE_SCHEMA = ", ".join(
    [
        "member_id string",
        *(f"{name} boolean" for name in FLAG_COLUMNS),
        *(f"{name} bigint" for name in COUNT_COLUMNS),
        *(f"{name} timestamp" for name in FIRST_ORDER_TIME_COLUMNS),
    ]
)


def build_criteria_table(code_lists: DataFrame) -> SizedFrame:
    """Build a lookup table with one row per code or drug ``name`` and one boolean column per criterion."""
    entries = records.normalize_code_lists(
        code_lists.filter(F.col("list_name").isin(*STANDARD_CRITERIA))
    )
    flags = (
        F.bool_or(F.col("list_name") == criterion).alias(criterion)
        for criterion in STANDARD_CRITERIA
    )
    return materialize_with_size(entries.groupBy("name").agg(*flags))


def flag_encounters(encounter_dx: DataFrame, criteria: SizedFrame) -> DataFrame:
    """Return the diagnosis flags for each encounter that has a code in the criteria table."""
    matched = lookup_join(records.parse_encounter_codes(encounter_dx), criteria, "name")
    return matched.groupBy("encounter_id").agg(
        *(F.bool_or(flag).alias(flag) for flag in DIAGNOSIS_FLAGS)
    )


def extract_visit_evidence(flagged_visits: DataFrame) -> DataFrame:
    return flagged_visits.select(
        "member_id", F.lit(True).alias("visited"), *DIAGNOSIS_FLAGS
    )


def extract_medication_evidence(
    medication_orders: DataFrame, criteria: SizedFrame
) -> DataFrame:
    return lookup_join(records.medications(medication_orders), criteria, "name").select(
        "member_id",
        F.col("t1_med").cast("long").alias("t1_orders"),
        F.col("t2_med").cast("long").alias("t2_orders"),
        F.when(F.col("t1_med"), F.col("recorded_at")).alias("first_t1"),
        F.when(F.col("t2_med"), F.col("recorded_at")).alias("first_t2"),
    )


def extract_lab_evidence(lab_results: DataFrame) -> DataFrame:
    is_glucose = F.col("name").contains("glucose")
    return (
        records.parse_lab_results(lab_results)
        .filter(is_glucose | F.col("name").isin(*ABNORMAL_LAB_THRESHOLDS))
        .select(
            "member_id",
            is_glucose.cast("long").alias("glucose_results"),
            (is_glucose & ~is_abnormal()).cast("long").alias("normal_glucose_results"),
            is_abnormal().cast("long").alias("abnormal_results"),
        )
    )


def merge_evidence(evidence_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge DataFrames containing any subset of the evidence columns into one complete row per member."""
    combined = union_all(evidence_dfs)
    return (
        union_all(
            [create_small_table(combined.sparkSession, EVIDENCE_SCHEMA), combined]
        )
        .groupBy("member_id")
        .agg(
            *(
                F.coalesce(F.bool_or(name), F.lit(False)).alias(name)
                for name in FLAG_COLUMNS
            ),
            *(or_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS),
            *(F.min(name).alias(name) for name in FIRST_ORDER_TIME_COLUMNS),
        )
    )


def evidence(
    exports: Exports, code_lists: DataFrame, orders: bool = True, labs: bool = True
) -> DataFrame:
    """Aggregate the evidence for each member with a visit. Disable ``orders`` or ``labs`` if no rule needs them."""
    criteria = build_criteria_table(code_lists)
    flags = flag_encounters(exports.encounter_dx, criteria)
    evidence_dfs = [
        extract_visit_evidence(
            lookup_join(
                records.visits(exports.encounters), flags, "encounter_id", "left"
            )
        )
    ]
    if orders:
        evidence_dfs.append(
            extract_medication_evidence(exports.medication_orders, criteria)
        )
    if labs:
        evidence_dfs.append(extract_lab_evidence(exports.lab_results))
    return merge_evidence(evidence_dfs).filter("visited")


def labels(exports: Exports, code_lists: DataFrame, strict: bool = False) -> DataFrame:
    """Label each member with a visit as 1 (case), 2 (control) or 3 (other)."""
    return evidence(exports, code_lists).select(
        "member_id", assign_label(strict).alias("label")
    )


def is_abnormal() -> Column:
    """Check whether a lab result is at or above its test's threshold. False for tests without a threshold."""
    thresholds = F.create_map(
        *(F.lit(item) for pair in ABNORMAL_LAB_THRESHOLDS.items() for item in pair)
    )
    return F.coalesce(
        F.col("value") >= F.try_element_at(thresholds, F.col("name")), F.lit(False)
    )


def is_candidate() -> Column:
    return F.col("t2_dx") & ~F.col("t1_dx")


def classify_medication_path() -> Column:
    """Classify a candidate's medication history. Tied or null first order times do not count as ``t2_first``."""
    return (
        F.when(F.col("t1_orders") == 0, "no_t1_med")
        .when(F.col("t2_orders") == 0, "no_t2_med")
        .when(F.col("first_t2") < F.col("first_t1"), "t2_first")
        .otherwise("excluded")
    )


def is_case() -> Column:
    return is_candidate() & (classify_medication_path() != "excluded")


def is_control(strict: bool = False) -> Column:
    """Check the control criteria. One normal glucose result suffices; ``strict`` also forbids any abnormal result."""
    meets_criteria = (F.col("normal_glucose_results") > 0) & ~(
        F.col("t1_dx") | F.col("t2_dx") | F.col("related_dx")
    )
    return (
        meets_criteria & (F.col("abnormal_results") == 0) if strict else meets_criteria
    )


def assign_label(strict: bool = False) -> Column:
    return F.when(is_case(), CASE).when(is_control(strict), CONTROL).otherwise(OTHER)


def compute_funnel(member_evidence: DataFrame) -> DataFrame:
    """Count the members who pass each step of the phenotyping rules."""
    candidate = is_candidate()
    medication_path = classify_medication_path()
    steps = {
        "all": F.lit(True),
        "no_t1_dx": ~F.col("t1_dx"),
        "t2_dx": candidate,
        "case_no_t1_med": candidate & (medication_path == "no_t1_med"),
        "case_no_t2_med": candidate & (medication_path == "no_t2_med"),
        "both_meds": candidate & medication_path.isin("t2_first", "excluded"),
        "case_t2_first": candidate & (medication_path == "t2_first"),
        "glucose_tested": F.col("glucose_results") > 0,
        "normal_glucose": F.col("normal_glucose_results") > 0,
        "control": is_control(),
        "other": assign_label() == OTHER,
    }
    counts = member_evidence.agg(
        *(F.count_if(condition).alias(step) for step, condition in steps.items())
    )
    return counts.select(
        unpivot_columns("step", "members", {step: F.col(step) for step in steps})
    )


def summarize_abnormal_labs(lab_results: DataFrame) -> DataFrame:
    """Summarize lab results per member and test, for tests that have a threshold.

    Returns the total and abnormal result counts, the maximum value and the time of the first abnormal result.
    """
    return (
        records.parse_lab_results(lab_results)
        .filter(F.col("name").isin(*ABNORMAL_LAB_THRESHOLDS))
        .groupBy("member_id", F.col("name").alias("test_name"))
        .agg(
            F.count("*").alias("results"),
            F.count_if(is_abnormal()).alias("abnormal_results"),
            F.max("value").alias("max_value"),
            F.min(F.when(is_abnormal(), F.col("recorded_at"))).alias("first_abnormal"),
        )
    )


def profile_features(features: DataFrame, member_labels: DataFrame) -> DataFrame:
    """Compute the member count, within-class prevalence and mean value for each label and feature."""
    sized_labels = materialize_with_size(member_labels)
    class_sizes = sized_labels.frame.groupBy("label").agg(
        F.count("*").alias("class_size")
    )
    profile = (
        lookup_join(features, sized_labels, "member_id")
        .groupBy("label", "feature")
        .agg(F.count("*").alias("members"), F.avg("feature_value").alias("mean_value"))
    )
    share = (F.col("members") / F.col("class_size")).alias("share")
    return lookup_join(profile, class_sizes, "label").select(
        "label", "feature", "members", share, "mean_value"
    )
