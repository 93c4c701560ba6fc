"""Daily confusion matrix counts for each saved model, updated as late feedback arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.functions.numeric import predict_class
from cohortloom.functions.text import utc_day
from cohortloom.operators import metrics, scoring
from cohortloom.operators.frames import union_all
from cohortloom.scratch import new_scratch_path
from cohortloom.sources.stored import KeyedTable
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import read_table
from cohortloom.streaming.runner import await_termination, for_each_batch

KEY_COLUMNS = ["model_id", "day"]
QUALITY_SCHEMA = "model_id bigint, day date, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double"


def quality_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/quality", QUALITY_SCHEMA, KEY_COLUMNS)


def start(
    samples: DataFrame,
    weights: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each micro-batch of parsed samples and upsert cumulative counts per model and UTC observation date."""
    quality = quality_table(samples.sparkSession, folder)
    model_ids = scoring.collect_model_ids(weights)

    def upsert_daily_metrics(batch_df: DataFrame, batch_id: int) -> None:
        scores = scoring.score_samples(
            batch_df, weights, ["line_no", "label", "day"], model_ids
        )
        batch_counts = metrics.confusion_counts(
            scores.withColumn("predicted", predict_class(F.col("probability"))),
            KEY_COLUMNS,
        )
        totals = (
            union_all([batch_counts.withColumn("arrived", F.lit(True)), quality.read()])
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.bool_or("arrived").alias("revised"),
                *(F.sum(outcome).alias(outcome) for outcome in metrics.OUTCOMES),
            )
        )
        quality.upsert(metrics.with_measures(totals.filter("revised")), batch_id)

    dated_samples = samples.filter(F.isnotnull("observed_at")).withColumn(
        "day", utc_day(F.col("observed_at"))
    )
    return for_each_batch(dated_samples, folder, upsert_daily_metrics, trigger_interval)


def stream_daily_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training and validation samples and return each saved model's daily confusion counts and accuracy."""
    output_path = output_dir or new_scratch_path(spark, "quality")
    samples = read_sample_table(spark, data_dir, "train", "validate", streaming=True)
    await_termination(
        start(samples, read_table(spark, data_dir, "model_weights"), output_path)
    )
    return quality_table(spark, output_path).read()
