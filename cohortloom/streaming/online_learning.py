"""Online learning: score each incoming sample, then update the model with its true label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.functions.numeric import predict_class
from cohortloom.operators.sgd import SGDParams
from cohortloom.scratch import new_scratch_path
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import UNLIMITED_FILES_PER_TRIGGER
from cohortloom.stores.models import ModelStore
from cohortloom.streaming.runner import await_termination, for_each_batch

MODEL_ID = 1


def model_store(
    spark: SparkSession, folder: str, step: SGDParams = SGDParams()
) -> ModelStore:
    return ModelStore(spark, f"{folder}/model", step)


def start(
    samples: DataFrame,
    folder: str,
    step: SGDParams = SGDParams(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score and then train on each parsed sample in a stream.

    Results are independent of micro-batch boundaries as long as batches arrive in ``line_no`` order.
    """
    store = model_store(samples.sparkSession, folder, step)
    return for_each_batch(
        samples,
        folder,
        lambda batch_df, batch_id: store.learn_batch(batch_df, [MODEL_ID], batch_id),
        trigger_interval,
    )


def stream_predict_then_learn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training and validation samples and return the prediction made for each before training on it."""
    output_path = output_dir or new_scratch_path(spark, "online")
    samples = read_sample_table(
        spark,
        data_dir,
        "train",
        "validate",
        streaming=True,
        files_per_batch=UNLIMITED_FILES_PER_TRIGGER,
    )
    await_termination(start(samples, output_path))
    predictions = model_store(spark, output_path).predictions()
    return predictions.select(
        "line_no",
        "label",
        "probability",
        predict_class(F.col("probability")).alias("predicted"),
    )
