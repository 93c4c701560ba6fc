"""Merge new data into stored tables. Each job creates its store if needed and compares it with its initial version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators import scoring, timeline
from cohortloom.operators.frames import union_all
from cohortloom.plans.inputs import read_events_and_mortality
from cohortloom.scratch import pin, materialize_with_size, new_scratch_path
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import read_table, read_tables
from cohortloom.stores.cohort import CohortStore
from cohortloom.stores.count_features import CountFeatureStore
from cohortloom.stores.dictionary import DictionaryStore
from cohortloom.stores.models import ModelStore


def feature_map_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new event codes into the stored dictionary, and count the events per code."""
    events = union_all(read_tables(spark, data_dir, "patient_events", "holdout_events"))
    event_counts = pin(events.groupBy("event_id").count())
    store = DictionaryStore(spark, store_dir or new_scratch_path(spark, "dictionary"))
    store.create(read_table(spark, data_dir, "event_feature_map"))
    store.extend(event_counts)
    initial = store.entries.read(up_to=0)
    inserted = store.entries.read(after=0)
    entries = initial.withColumn("is_new", F.lit(False)).union(
        inserted.withColumn("is_new", F.lit(True))
    )
    entries_with_counts = entries.join(event_counts, "event_id", "left")
    return entries_with_counts.select(
        "event_id", "idx", "is_new", or_zero("count").alias("event_count")
    )


def count_features_feed_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the event feed into the stored count features, and return each count before and after the merge."""
    events, mortality = read_events_and_mortality(spark, data_dir)
    store = CountFeatureStore(
        spark, store_dir or new_scratch_path(spark, "count-features"), mortality
    )
    store.create(events)
    store.merge_feed(read_table(spark, data_dir, "event_feed"))

    snapshots = {
        "old_count": store.features.read(as_of=0),
        "new_count": store.features.read(),
    }
    counts = union_all(
        df.withColumnRenamed("feature_value", name) for name, df in snapshots.items()
    )
    old, new = map(F.col, snapshots)
    action = (
        F.when(old == 0, "insert")
        .when(new == 0, "delete")
        .when(old == new, "keep")
        .otherwise("update")
    )
    diff = counts.groupBy("patient_id", "event_id").agg(
        *(or_zero(F.max(name)).alias(name) for name in snapshots)
    )
    return diff.withColumn("action", action)


def death_notice_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert death notices into the stored cohort table, then count the events in each patient's observation window."""
    events, notices = read_events_and_mortality(spark, data_dir)
    store = CohortStore(spark, store_dir or new_scratch_path(spark, "cohort"))
    store.create(events)
    store.apply_notices(notices)

    before = store.patients.read(as_of=0).toDF(
        "patient_id", "old_label", "old_index_date"
    )
    after = materialize_with_size(store.patients.read())
    window_counts = (
        timeline.filter_observation_window(events, after).groupBy("patient_id").count()
    )
    action = (
        F.when(F.col("label") == 0, "keep")
        .when(F.isnull("old_label"), "insert")
        .otherwise("update")
    )
    window_events = or_zero("count").alias("window_events")
    diff = after.frame.join(before, "patient_id", "left").join(
        window_counts, "patient_id", "left"
    )
    return diff.select(
        "patient_id",
        action.alias("action"),
        "label",
        "old_index_date",
        "index_date",
        window_events,
    )


def parallel_model_store_retrain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally train the saved models in parallel on unseen samples, and return the old and new weights."""
    return _retrain(
        ModelStore(
            spark, store_dir or new_scratch_path(spark, "models"), parallel=True
        ),
        data_dir,
    )


def model_store_retrain(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Like ``parallel_model_store_retrain``, but train each model sequentially in line order."""
    return _retrain(
        ModelStore(spark, store_dir or new_scratch_path(spark, "models")), data_dir
    )


def _retrain(store: ModelStore, data_dir: str) -> DataFrame:
    spark = store.spark
    old_weights = read_table(spark, data_dir, "model_weights")
    store.create(old_weights)
    store.learn_new_lines(
        read_sample_table(spark, data_dir, "train"),
        scoring.collect_model_ids(store.weights()),
    )
    diff = store.weights().join(
        old_weights.withColumnRenamed("weight", "old_weight"),
        ["model_id", "idx"],
        "left",
    )
    return diff.select("model_id", "idx", "old_weight", "weight")
