"""Build patient features from events: aggregation, indexing, scaling and imputation.

All features start from one row per patient and code. Partial aggregation handles skew: even a patient with a third of
all events is reduced to at most one row per code and task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.functions.numeric import or_zero
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.ordering import add_row_numbers
from cohortloom.operators.vectors import absent_indices
from cohortloom.scratch import SizedFrame, pin, materialize_with_metrics

AGGREGATION_RULES = ("count", "sum", "mixed")
LABELLED_KEYS = ("patient_id", "label")
RANGE_EPSILON = 1e-9


class IndexedFeatures(NamedTuple):
    """Feature rows (``idx``, ``raw_value``, ``maximum``, ``feature_value``) and their code-to-index dictionary."""

    cells: DataFrame
    dictionary: SizedFrame


def is_lab(event_id: Column) -> Column:
    return event_id.startswith("LAB")


def aggregate_by(rule: str) -> Column:
    """Build the aggregate for ``rule``: ``count`` events, ``sum`` values, or ``mixed`` (count labs, sum the rest)."""
    if rule not in AGGREGATION_RULES:
        raise ValueError(f"rule must be one of {AGGREGATION_RULES}, not {rule!r}")
    count, total = F.count("*"), F.sum("value")
    return {
        "count": count,
        "sum": total,
        "mixed": F.when(is_lab(F.col("event_id")), count).otherwise(total),
    }[rule]


def raw_features(
    events: DataFrame, rule: str, keys: Sequence[str] = LABELLED_KEYS
) -> DataFrame:
    """Aggregate events into one ``raw_value`` per patient and code."""
    return events.groupBy(*keys, "event_id").agg(aggregate_by(rule).alias("raw_value"))


def code_maxima(raw_df: DataFrame) -> DataFrame:
    """Return the maximum raw value per code. Codes with a ``maximum`` of 0 cannot be scaled and are dropped."""
    return (
        raw_df.groupBy("event_id")
        .agg(F.max("raw_value").alias("maximum"))
        .filter(F.col("maximum") != 0)
    )


def index_codes(codes: DataFrame, start: int = 0) -> SizedFrame:
    """Assign consecutive ``idx`` values to distinct codes in byte order."""
    return add_row_numbers(codes, ["event_id"], "idx", start)


def feature_dimension(feature_map: DataFrame) -> int:
    """Return the feature vector size for ``feature_map``."""
    return (feature_map.agg(F.max("idx")).first()[0] or 0) + 1


def scale_by_max(raw_df: DataFrame, maxima: DataFrame | SizedFrame) -> DataFrame:
    """Divide raw values by their code's maximum, dropping codes missing from ``maxima``."""
    return lookup_join(raw_df, maxima, "event_id").withColumn(
        "feature_value", F.col("raw_value") / F.col("maximum")
    )


def build_count_features(events: DataFrame) -> IndexedFeatures:
    """Build event count features scaled to (0, 1] and indexed by a dictionary of the observed codes."""
    raw_df = pin(raw_features(events, "count"))
    dictionary = index_codes(code_maxima(raw_df))
    return IndexedFeatures(scale_by_max(raw_df, dictionary), dictionary)


def mapped_maxima(raw_df: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Return the ``idx`` and ``maximum`` of each code found in ``feature_map``."""
    return code_maxima(raw_df).join(feature_map, "event_id")


def mapped_features(
    events: DataFrame,
    feature_map: DataFrame,
    rule: str,
    keys: Sequence[str] = LABELLED_KEYS,
) -> DataFrame:
    """Build features indexed by ``feature_map`` and scaled by per-code maxima computed from ``events``."""
    raw_df = pin(raw_features(events, rule, keys))
    return scale_by_max(raw_df, mapped_maxima(raw_df, feature_map))


def features_with_training_scale(
    events: DataFrame,
    training_events: DataFrame,
    feature_map: DataFrame,
    rule: str = "mixed",
) -> DataFrame:
    """Build features for new patients using the training data's aggregation rule and maxima. Values may exceed 1."""
    maxima = mapped_maxima(
        raw_features(training_events, rule, ["patient_id"]), feature_map
    )
    return scale_by_max(raw_features(events, rule, ["patient_id"]), maxima)


def value_aggregates(events: DataFrame, feature_map: DataFrame) -> DataFrame:
    """Compute the count, sum, mean, minimum and maximum value per patient for each feature in ``feature_map``."""
    return (
        lookup_join(events, feature_map, "event_id")
        .groupBy("patient_id", "idx", "event_id")
        .agg(
            F.count("*").alias("value_count"),
            F.sum("value").alias("value_sum"),
            (F.sum("value") / F.count("*")).alias("value_mean"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
        )
    )


def prevalence(events: DataFrame) -> DataFrame:
    """Compute each code's patient count and prevalence by cohort, and the dead-to-alive prevalence ratio."""
    is_total_row = F.isnull("event_id")
    patient_codes = events.select(
        "patient_id",
        "label",
        F.explode(F.array("event_id", F.lit(None))).alias("event_id"),
    )
    counts = (
        patient_codes.distinct()
        .groupBy("event_id")
        .agg(
            F.count_if(F.col("label") == 1).alias("dead_patients"),
            F.count_if(F.col("label") == 0).alias("alive_patients"),
        )
    )
    counts, cohort_sizes = materialize_with_metrics(
        counts,
        dead=or_zero(F.max(F.when(is_total_row, F.col("dead_patients")))),
        alive=or_zero(F.max(F.when(is_total_row, F.col("alive_patients")))),
    )
    shares = {
        f"{name}_share": F.try_divide(f"{name}_patients", F.lit(cohort_sizes[name]))
        for name in ("dead", "alive")
    }
    codes = counts.filter(~is_total_row).withColumns(shares)
    return codes.withColumn(
        "prevalence_ratio", F.try_divide("dead_share", "alive_share")
    )


def minmax_lab_means(events: DataFrame) -> DataFrame:
    """Return each patient's mean per lab test, both unscaled and min-max scaled to [0, 1] within each test."""
    labs = events.filter(is_lab(F.col("event_id")))
    means = pin(
        labs.groupBy("patient_id", "event_id").agg(F.avg("value").alias("mean_value"))
    )
    bounds = means.groupBy("event_id").agg(
        F.min("mean_value").alias("low"), F.max("mean_value").alias("high")
    )
    value_range = F.col("high") - F.col("low")
    scaled = F.when(value_range < RANGE_EPSILON, 0.0).otherwise(
        (F.col("mean_value") - F.col("low")) / value_range
    )
    return lookup_join(means, bounds, "event_id").select(
        *means.columns, scaled.alias("feature_value")
    )


def imputed_lab_means(events: DataFrame, rare_threshold: int = 10) -> DataFrame:
    """Return each patient's mean per lab test, imputing missing tests with the mean of the per-patient means.

    Tests taken by ``rare_threshold`` patients or fewer have too little data to generalize from and are not imputed.
    """
    lab_test = F.when(is_lab(F.col("event_id")), F.col("event_id")).alias("event_id")
    means = pin(
        events.groupBy("patient_id", lab_test).agg(
            F.avg("value").alias("feature_value")
        )
    )
    observed = means.filter(F.isnotnull("event_id"))
    lab_stats = observed.groupBy("event_id").agg(
        F.count("*").alias("patients"), F.avg("feature_value").alias("typical")
    )
    common_labs = index_codes(lab_stats.filter(F.col("patients") > rare_threshold))

    # Each patient explodes into many rows, so fix the partition count to stop AQE coalescing based on input size.
    patient_labs = lookup_join(means, common_labs, "event_id", "left").select(
        "patient_id", "idx"
    )
    by_patient = patient_labs.repartition(
        limits.shuffle_partitions(events.sparkSession), "patient_id"
    ).groupBy("patient_id")
    missing_labs = by_patient.agg(
        absent_indices(F.collect_list("idx"), common_labs.rows).alias("absent")
    )
    imputed = lookup_join(
        missing_labs.select("patient_id", F.explode("absent").alias("idx")),
        common_labs,
        "idx",
    )
    return observed.withColumn("imputed", F.lit(False)).union(
        imputed.select("patient_id", "event_id", "typical", F.lit(True))
    )
