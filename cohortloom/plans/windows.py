"""Index dates, observation windows and the resulting event attrition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import timeline
from cohortloom.plans.inputs import read_events_and_mortality
from cohortloom.sources.tables import read_table


def index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's outcome label and index date (the date the prediction is made)."""
    return timeline.index_dates(*read_events_and_mortality(spark, data_dir))


def days_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its patient's label and the days until the index date (negative for later events)."""
    indexed_events = timeline.join_index_dates(*_load_events_and_index(spark, data_dir))
    return indexed_events.select(
        "patient_id", "event_id", "value", "label", "time_difference"
    )


def observation_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in the 2000 days up to each patient's index date. This excludes the 30 days before a death."""
    window_events = timeline.filter_observation_window(
        *_load_events_and_index(spark, data_dir)
    )
    return window_events.select("patient_id", "event_id", "event_date", "value")


def event_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each cohort that become features, and the excluded events by reason."""
    indexed_events = timeline.join_index_dates(*_load_events_and_index(spark, data_dir))
    return timeline.compute_attrition(
        indexed_events, read_table(spark, data_dir, "event_feature_map")
    )


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training data retained under nine combinations of prediction and observation window."""
    events, mortality = read_events_and_mortality(spark, data_dir)
    return timeline.compute_window_sensitivity(
        events,
        mortality,
        prediction_days=(30, 90, 180),
        observation_days=(365, 1000, 2000),
    )


def _load_events_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    events, mortality = read_events_and_mortality(spark, data_dir)
    return events, timeline.build_index_table(events, mortality)
