"""Streaming count features. Events expire from the counts as each patient's observation window advances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.scratch import new_scratch_path
from cohortloom.sources.tables import read_table, stream_table
from cohortloom.stores.count_features import EVENT_COLUMNS, CountFeatureStore
from cohortloom.streaming.runner import await_termination, for_each_batch


def start(
    events: DataFrame, mortality: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that writes events, which may arrive out of order, to the ``CountFeatureStore`` in ``folder``.

    State is kept in a table because Spark's per-key state would shuffle all of a patient's events to one task.
    """
    store = CountFeatureStore(events.sparkSession, folder, mortality)
    return for_each_batch(
        events.select(*EVENT_COLUMNS), folder, store.add_batch, interval
    )


def stream_window_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the patient events and return each patient's counts within their final observation window."""
    folder = output_dir or new_scratch_path(spark, "window-features")
    mortality = read_table(spark, data_dir, "mortality")
    await_termination(
        start(stream_table(spark, data_dir, "patient_events"), mortality, folder)
    )
    return CountFeatureStore(spark, folder, mortality).features.read()
