"""Emit an alert for each incoming sample that the saved ensemble classifies as at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators import scoring
from cohortloom.scratch import new_scratch_path
from cohortloom.sources.stored import AppendTable
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import read_table
from cohortloom.streaming.runner import await_termination, for_each_batch


def alert_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{folder}/alerts",
        "line_no bigint, observed_at timestamp, probability double",
    )


def start(
    samples: DataFrame,
    weights: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score a stream of parsed samples and append an alert for each whose mean probability exceeds 0.5."""
    alerts = alert_table(samples.sparkSession, folder)
    model_ids = scoring.collect_model_ids(weights)
    key_columns = ["line_no", "observed_at"]

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        ensemble_scores = scoring.compute_ensemble_scores(
            scoring.score_samples(batch_df, weights, key_columns, model_ids),
            key_columns,
        )
        alerts.append(ensemble_scores.filter("predicted = 1"), batch_id)

    return for_each_batch(samples, folder, write_alerts, trigger_interval)


def stream_ensemble_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training and validation samples, score them with the saved ensemble and return all alerts."""
    output_path = output_dir or new_scratch_path(spark, "alerts")
    samples = read_sample_table(spark, data_dir, "train", "validate", streaming=True)
    await_termination(
        start(samples, read_table(spark, data_dir, "model_weights"), output_path)
    )
    return alert_table(spark, output_path).read()
