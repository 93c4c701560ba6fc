"""Index dates and observation windows.

A patient's *index date* is the date on which mortality is predicted: a fixed number of days before death for deceased
patients, or the last event date for living patients. Features use only the *observation window* ending on that date,
which prevents leakage from the period just before death. Events in the window with a code and a finite value are kept.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.numeric import is_finite, or_zero
from cohortloom.operators.cohorts import cohort_from_label
from cohortloom.operators.frames import create_small_table, union_all
from cohortloom.operators.joins import ROWS_PER_KEY, lookup_join
from cohortloom.scratch import SizedFrame

PREDICTION_DAYS = 30
OBSERVATION_DAYS = 2000


def get_patient_outcomes(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return the ``label``, ``last_date`` on record and earliest ``death_date`` for each patient in either table."""
    visits = events.select("patient_id", F.lit(0).alias("label"), "event_date")
    deaths = mortality.select("patient_id", F.lit(1).alias("label"), "death_date")
    return (
        union_all([visits, deaths])
        .groupBy("patient_id")
        .agg(
            F.max("label").alias("label"),
            F.max("event_date").alias("last_date"),
            F.min("death_date").alias("death_date"),
            F.count("*").alias(ROWS_PER_KEY),
        )
    )


def index_dates(
    events: DataFrame, mortality: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Return each patient's ``label`` and ``index_date``. The index date is null if its source date is unknown."""
    return build_index_table(events, mortality, prediction_days).drop(ROWS_PER_KEY)


def build_index_table(
    events: DataFrame, mortality: DataFrame, prediction_days: int = PREDICTION_DAYS
) -> DataFrame:
    """Compute index dates with per-patient row counts, so that a join with the events can skip hot key detection."""
    index_date = _index_date(prediction_days).alias("index_date")
    return get_patient_outcomes(events, mortality).select(
        "patient_id", "label", index_date, ROWS_PER_KEY
    )


def join_index_dates(
    events: DataFrame, index_table: DataFrame | SizedFrame
) -> DataFrame:
    """Add ``label``, ``index_date`` and ``time_difference``, the days from the event to the index date."""
    indexed_events = lookup_join(events, index_table, "patient_id")
    return indexed_events.withColumn(
        "time_difference", F.datediff("index_date", "event_date")
    )


def filter_observation_window(
    events: DataFrame,
    index_table: DataFrame | SizedFrame,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Keep events dated 0 to ``observation_days`` (inclusive) before the patient's index date."""
    return join_index_dates(events, index_table).filter(
        F.col("time_difference").between(0, observation_days)
    )


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Keep events that are usable as features: those with a code and a finite value."""
    return events.filter(F.isnotnull("event_id") & is_finite(F.col("value")))


def select_feature_events(
    events: DataFrame,
    mortality: DataFrame,
    prediction_days: int = PREDICTION_DAYS,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Return the usable events in the observation window. Unusable events still count toward the index date."""
    return filter_observation_window(
        filter_usable_events(events),
        build_index_table(events, mortality, prediction_days),
        observation_days,
    )


def compute_attrition(
    indexed_events: DataFrame,
    feature_map: DataFrame,
    observation_days: int = OBSERVATION_DAYS,
) -> DataFrame:
    """Count events and patients per cohort by the first reason an event is excluded from feature building."""
    mapped_codes = feature_map.select(
        "event_id", F.lit(True).alias("mapped")
    ).distinct()
    days_before_index = F.col("time_difference")
    outcome = (
        F.when(days_before_index.isNull(), "no_date")
        .when(days_before_index < 0, "after_index")
        .when(days_before_index > observation_days, "before_window")
        .when(F.isnull("value") | ~is_finite(F.col("value")), "no_value")
        .when(F.isnull("mapped"), "unmapped")
        .otherwise("kept")
    )
    return (
        lookup_join(indexed_events, mapped_codes, "event_id", "left")
        .groupBy(
            cohort_from_label(F.col("label")).alias("cohort"), outcome.alias("outcome")
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn(
            "share",
            F.col("event_count")
            / F.sum("event_count").over(Window.partitionBy("cohort")),
        )
    )


def compute_window_sensitivity(
    events: DataFrame,
    mortality: DataFrame,
    prediction_days: Sequence[int],
    observation_days: Sequence[int],
) -> DataFrame:
    """Count the events, patients, codes and (patient, code) features retained per cohort and pair of window lengths.

    Each (patient, code) has one count column per setting, which avoids replicating the events for every setting.
    """
    settings = {
        f"kept_{i}": pair
        for i, pair in enumerate(itertools.product(prediction_days, observation_days))
    }
    count_exprs = (
        F.count_if(
            F.datediff(_index_date(gap_days), "event_date").between(0, window_days)
        ).alias(name)
        for name, (gap_days, window_days) in settings.items()
    )
    events_with_outcomes = lookup_join(
        filter_usable_events(events),
        get_patient_outcomes(events, mortality),
        "patient_id",
    )
    features = events_with_outcomes.groupBy("label", "patient_id", "event_id").agg(
        *count_exprs
    )
    subtotals = features.groupingSets(
        [["label", "patient_id"], ["label", "event_id"]],
        "label",
        "patient_id",
        "event_id",
    ).agg(
        *(F.sum(name).alias(name) for name in settings),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_features") for name in settings),
    )
    is_patient_row = F.isnotnull("patient_id")
    metrics = (
        F.struct(
            F.lit(gap_days).alias("prediction_days"),
            F.lit(window_days).alias("observation_days"),
            cohort_from_label(F.col("label")).alias("cohort"),
            or_zero(F.sum(F.when(is_patient_row, F.col(name)))).alias("event_count"),
            F.count_if(is_patient_row & (F.col(name) > 0)).alias("patients"),
            F.count_if(~is_patient_row & (F.col(name) > 0)).alias("codes"),
            or_zero(F.sum(F.when(is_patient_row, F.col(f"{name}_features")))).alias(
                "features"
            ),
        )
        for name, (gap_days, window_days) in settings.items()
    )
    cohort_labels = create_small_table(events.sparkSession, "label int", [0, 1])
    cohort_metrics = (
        union_all([subtotals, cohort_labels])
        .groupBy("label")
        .agg(F.array(*metrics).alias("figures"))
    )
    return cohort_metrics.select(F.inline("figures"))


def _index_date(prediction_days: int) -> Column:
    return F.when(
        F.col("label") == 1, F.date_sub("death_date", prediction_days)
    ).otherwise(F.col("last_date"))
