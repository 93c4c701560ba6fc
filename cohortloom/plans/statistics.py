"""Descriptive statistics of living and deceased patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import cohorts
from cohortloom.plans.inputs import read_events_and_mortality
from cohortloom.scratch import new_scratch_path
from cohortloom.sources.extracts import Extract
from cohortloom.sources.stored import VersionStore

COHORT_EVENTS_SCHEMA = (
    "patient_id bigint, event_id string, event_date date, cohort string"
)


def patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's cohort, event count, number of visit days and record length."""
    return cohorts.utilization(*read_events_and_mortality(spark, data_dir))


def event_count_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean number of events per patient in each cohort."""
    return cohorts.summarize_cohorts(
        cohorts.event_counts(*read_events_and_mortality(spark, data_dir)),
        ["event_count"],
    )


def encounter_count_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean number of distinct visit days per patient in each cohort."""
    return cohorts.summarize_cohorts(
        patient_utilization(spark, data_dir), ["encounter_count"]
    )


def record_length_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean number of days between a patient's first and last event in each cohort."""
    return cohorts.summarize_cohorts(
        cohorts.record_lengths(*read_events_and_mortality(spark, data_dir)),
        ["record_length"],
    )


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the per-patient metrics, which are more robust to outliers than means."""
    return cohorts.approx_quantiles(patient_utilization(spark, data_dir))


def commonest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent diagnoses, drugs and lab tests in each cohort."""
    return cohorts.most_frequent_codes(
        cohorts.with_cohort(*read_events_and_mortality(spark, data_dir))
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that account for at least 1% of a cohort's diagnoses, drugs or lab tests."""
    return cohorts.approx_frequent_codes(
        cohorts.with_cohort(*read_events_and_mortality(spark, data_dir))
    )


def approx_patients_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct patient count per cohort and code."""
    return cohorts.approx_patients_per_code(
        cohorts.with_cohort(*read_events_and_mortality(spark, data_dir))
    )


def cohort_event_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all events partitioned by cohort so each can be read separately. A rerun replaces the published version."""
    output_dir = output_dir or new_scratch_path(spark, "cohorts")
    events, mortality = read_events_and_mortality(spark, data_dir)
    cohort_events = cohorts.with_cohort(
        events.select("patient_id", "event_id", "event_date"), mortality
    )
    store = VersionStore(spark, output_dir)
    store.publish(cohort_events.write.partitionBy("cohort").parquet)
    store.discard_superseded()
    return read_cohort_events(spark, output_dir)


def read_cohort_events(
    spark: SparkSession, output_dir: str, cohort: str | None = None
) -> DataFrame:
    """Read the latest version written by ``cohort_event_split``. Passing ``cohort`` prunes the other partition."""
    stored = spark.read.schema(COHORT_EVENTS_SCHEMA).parquet(
        VersionStore(spark, output_dir).newest_path()
    )
    events = stored.select("cohort", "patient_id", "event_id", "event_date")
    return events if cohort is None else events.filter(F.col("cohort") == cohort)


def cohort_statistics(
    spark: SparkSession, input_dir: str, layout: str = "csv", quoting: str = "line"
) -> DataFrame:
    """Summarize per-patient event counts, visit days and record lengths by cohort in a single scan of an extract."""
    extract = Extract(spark, input_dir, layout, quoting)
    return cohorts.summarize_cohorts(
        cohorts.utilization(extract.read("patient_events"), extract.read("mortality"))
    )


def register_event_views(
    spark: SparkSession,
    input_dir: str,
    layout: str = "headerless",
    quoting: str = "line",
) -> None:
    """Register an extract as the views ``patient_events``, ``mortality`` and ``cohort_events``, plus one per cohort.

    The per-cohort views are ``alive_events`` and ``dead_events``. All are temporary views, so a rerun replaces them
    without modifying any files.
    """
    extract = Extract(spark, input_dir, layout, quoting)
    events = extract.read("patient_events")
    mortality = extract.read("mortality")
    events.createOrReplaceTempView("patient_events")
    mortality.createOrReplaceTempView("mortality")
    cohort_events = cohorts.with_cohort(events, mortality)
    cohort_events.createOrReplaceTempView("cohort_events")
    for cohort in cohorts.COHORTS:
        cohort_events.filter(F.col("cohort") == cohort).drop(
            "cohort"
        ).createOrReplaceTempView(f"{cohort}_events")


def statistics_report(
    spark: SparkSession,
    input_dir: str,
    layout: str = "headerless",
    quoting: str = "line",
) -> DataFrame:
    """Build the full per-cohort report: the mean, min and max of each metric, and the top five codes of each kind."""
    register_event_views(spark, input_dir, layout, quoting)
    return cohorts.report(spark.table("cohort_events"), spark.table("mortality"))
