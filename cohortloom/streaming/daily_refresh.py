"""Score incoming samples with saved models, and run distributed retraining after each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.scratch import new_scratch_path
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import UNLIMITED_FILES_PER_TRIGGER, read_table
from cohortloom.stores.daily_models import DailyModelStore
from cohortloom.streaming.runner import await_termination, for_each_batch


def start(
    samples: DataFrame,
    weights: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream parsed samples, expected in date order, into the ``DailyModelStore`` at ``output_dir``."""
    store = DailyModelStore(samples.sparkSession, output_dir)
    store.create(weights)
    return for_each_batch(samples, output_dir, store.add_batch, trigger_interval)


def stream_daily_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training and validation samples and return the predictions made before each day's retraining."""
    output_path = output_dir or new_scratch_path(spark, "daily-models")
    samples = read_sample_table(
        spark,
        data_dir,
        "train",
        "validate",
        streaming=True,
        files_per_batch=UNLIMITED_FILES_PER_TRIGGER,
    )
    await_termination(
        start(samples, read_table(spark, data_dir, "model_weights"), output_path)
    )
    store = DailyModelStore(spark, output_path)
    store.learn_running_day()
    return store.predictions()
