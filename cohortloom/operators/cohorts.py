"""Cohort assignment and summary statistics for living and deceased patients.

A patient is ``dead`` if they appear in ``mortality``, regardless of duplicates or missing dates. Per-patient metrics
union the mortality rows into the same aggregation, which avoids a join and any row fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.operators.frames import unpivot_columns, union_all
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin

COHORTS = ("alive", "dead")
EVENT_KINDS = ("DIAG", "DRUG", "LAB")
METRICS = ("event_count", "encounter_count", "record_length")


def cohort_from_label(label: Column) -> Column:
    return F.when(label == 1, "dead").otherwise("alive")


def event_kind(event_id: Column) -> Column:
    """Return the code's diagnosis, drug or lab test prefix, or null for any other code."""
    return F.coalesce(
        *(F.when(event_id.startswith(kind), kind) for kind in EVENT_KINDS)
    )


def with_cohort(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Add a ``cohort`` column, keeping all rows."""
    labelled = lookup_join(
        events, _death_labels(mortality).distinct(), "patient_id", "left"
    )
    return labelled.select(
        cohort_from_label(F.col("label")).alias("cohort"), *events.columns
    )


def event_counts(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return each patient's cohort and event count. Uses one shuffle, whereas ``utilization`` needs two."""
    return _aggregate_by_patient(
        events.select("patient_id", F.lit(1).alias("events")), mortality
    )


def record_lengths(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return each patient's cohort and the number of days between their first and last events. Uses one shuffle."""
    length = F.datediff(F.max("event_date"), F.min("event_date")).alias("record_length")
    return _aggregate_by_patient(
        events.select("patient_id", "event_date", F.lit(1).alias("events")),
        mortality,
        length,
    )


def utilization(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Return each patient's cohort, event count, distinct visit days, first and last dates, and record length in days."""
    return _utilization_from_days(
        events.groupBy("patient_id", "event_date").agg(F.count("*").alias("events")),
        mortality,
    )


def summarize_cohorts(
    patients: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the count, minimum, maximum and mean of each per-patient metric by cohort, ignoring nulls."""
    metric_stats = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("patients"),
            F.min(metric).cast("long").alias("min_value"),
            F.max(metric).cast("long").alias("max_value"),
            F.avg(metric).alias("avg_value"),
        )
        for metric in metrics
    )
    cohort_stats = patients.groupBy("cohort").agg(
        F.array(*metric_stats).alias("figures")
    )
    return cohort_stats.select("cohort", F.inline("figures")).filter(
        F.col("patients") > 0
    )


def approx_quantiles(
    patients: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate each metric's percentiles by cohort using a mergeable sketch, with a relative rank error of at most 1e-4."""
    values = patients.select(
        "cohort",
        unpivot_columns("metric", "value", {m: F.col(m).cast("long") for m in METRICS}),
    )
    quantiles = (
        values.filter(F.isnotnull("value"))
        .groupBy("cohort", "metric")
        .agg(
            F.count("*").alias("patients"),
            F.percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], 10_000
            ).alias("estimates"),
        )
    )
    estimates = {
        percentile: F.col("estimates")[i] for i, percentile in enumerate(percentiles)
    }
    unpivoted_df = quantiles.select(
        "cohort",
        "metric",
        "patients",
        unpivot_columns("percentile", "estimate", estimates),
    )
    return unpivoted_df.select("cohort", "metric", "percentile", "patients", "estimate")


def most_frequent_codes(cohort_events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` codes by event count for each cohort and kind, breaking ties by code in byte order."""
    return _rank_codes(
        cohort_events.groupBy("cohort", "event_id").agg(F.count("*").alias("events")),
        top_n,
    )


def report(cohort_events: DataFrame, mortality: DataFrame, top_n: int = 5) -> DataFrame:
    """Build (cohort, section, position, item, amount) rows for every metric and event kind in a single scan."""
    by_day = ["patient_id", "event_date"]
    by_code = ["cohort", "event_id"]
    stat_names = ["avg", "min", "max"]
    counts = pin(
        cohort_events.groupingSets([by_day, by_code], *by_day, *by_code).agg(
            F.count("*").alias("events")
        )
    )
    summary = summarize_cohorts(
        _utilization_from_days(
            counts.filter(F.isnull("cohort")).drop(*by_code), mortality
        )
    )
    stat_values = F.posexplode(
        F.array(*(f"{stat}_value" for stat in stat_names))
    ).alias("slot", "amount")
    utilization_stats = summary.select(
        "cohort", F.col("metric").alias("section"), stat_values
    ).select(
        "cohort",
        "section",
        (F.col("slot") + 1).alias("position"),
        F.get(F.lit(stat_names), "slot").alias("item"),
        "amount",
    )
    return utilization_stats.union(_rank_codes(counts, top_n))


def approx_frequent_codes(
    cohort_events: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find codes with a relative frequency of at least ``min_support`` per cohort and kind, using a fixed-size sketch.

    The sketch error is well below 10% of ``min_support``, so filtering at 90% of it avoids false negatives.
    """
    num_candidates = round(2 / min_support)
    sketch = F.call_function(
        "approx_top_k",
        F.col("event_id"),
        F.lit(num_candidates),
        F.lit(50 * num_candidates),
    )
    groups = _filter_known_kinds(cohort_events).groupBy("cohort", "kind")
    codes = groups.agg(F.count("*").alias("total"), sketch.alias("top")).select(
        "*", F.inline("top")
    )
    return codes.filter(F.col("count") >= 0.9 * min_support * F.col("total")).select(
        "cohort",
        F.col("item").alias("event_id"),
        "kind",
        "total",
        F.col("count").alias("approx_count"),
    )


def approx_patients_per_code(
    cohort_events: DataFrame, relative_error: float = 0.018
) -> DataFrame:
    """Count events and estimate distinct patients per cohort and code. Shuffles sketches rather than patient IDs."""
    patient_count = F.greatest(
        F.approx_count_distinct("patient_id", relative_error), F.lit(1)
    )
    return (
        cohort_events.filter(F.isnotnull("event_id"))
        .groupBy("cohort", "event_id")
        .agg(F.count("*").alias("event_count"), patient_count.alias("approx_patients"))
    )


def _death_labels(mortality: DataFrame) -> DataFrame:
    return mortality.select("patient_id", F.lit(1).alias("label"))


def _aggregate_by_patient(
    counts: DataFrame, mortality: DataFrame, *agg_exprs: Column
) -> DataFrame:
    return (
        union_all([counts, _death_labels(mortality)])
        .groupBy("patient_id")
        .agg(
            cohort_from_label(F.max("label")).alias("cohort"),
            F.sum("events").alias("event_count"),
            *agg_exprs,
        )
        .filter(F.col("event_count") > 0)
    )


def _utilization_from_days(daily_counts: DataFrame, mortality: DataFrame) -> DataFrame:
    patients = _aggregate_by_patient(
        daily_counts,
        mortality,
        F.count("event_date").alias("encounter_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return patients.withColumn("record_length", F.datediff("last_date", "first_date"))


def _rank_codes(counts: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("cohort", "kind").orderBy(
        F.desc("events"), "event_id"
    )
    return (
        _filter_known_kinds(counts)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "cohort",
            "kind",
            "position",
            "event_id",
            F.col("events").alias("event_count"),
        )
    )


def _filter_known_kinds(df: DataFrame) -> DataFrame:
    return df.withColumn("kind", event_kind(F.col("event_id"))).filter(
        F.isnotnull("kind")
    )
