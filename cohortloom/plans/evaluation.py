"""Scoring and evaluation of saved logistic regression models, individually and as an ensemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import predict_class
from cohortloom.operators import metrics, scoring
from cohortloom.operators.frames import unpivot_columns, union_all
from cohortloom.sources.models import load_models
from cohortloom.sources.svmlight import read_sample_table, read_samples
from cohortloom.sources.tables import read_table, write_table


def saved_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved model's probability and prediction for each training and validation sample."""
    scores = _score_sample_files(spark, data_dir, "train", "validate")
    return scores.select(
        "line_no",
        "model_id",
        "label",
        "probability",
        predict_class(F.col("probability")).alias("predicted"),
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's mean, minimum and maximum probability and vote count across the saved models."""
    return scoring.compute_ensemble_scores(
        _score_sample_files(spark, data_dir, "train", "validate")
    ).drop("models")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix, accuracy, AUC, precision, recall and F1 on the validation set."""
    predictions = _score_sample_files(spark, data_dir, "validate").withColumn(
        "predicted", predict_class(F.col("probability"))
    )
    padded_predictions = union_all(
        [predictions, _build_model_placeholder_rows(spark, data_dir)]
    )
    return metrics.with_measures(
        metrics.confusion_counts(padded_predictions, ["model_id"])
    )


def ensemble_vs_single_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's validation AUC to the ensemble's AUC with and without that model."""
    variants = {
        "single_auc": "probability",
        "ensemble_auc": "all_models",
        "auc_without": "other_models",
    }
    unpivot_expr = unpivot_columns(
        "variant",
        "probability",
        {name: F.col(column) for name, column in variants.items()},
    )
    scores = scoring.compute_leave_one_out_scores(
        _score_sample_files(spark, data_dir, "validate")
    ).select("model_id", "label", unpivot_expr)
    aucs = union_all(
        [
            metrics.area_under_roc(scores, ["model_id", "variant"]),
            _build_model_placeholder_rows(spark, data_dir),
        ]
    )
    return aucs.groupBy("model_id").agg(
        *(
            F.max(F.when(F.col("variant") == name, F.col("auc"))).alias(name)
            for name in variants
        )
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each saved model's AUC per sample file from a score histogram, without the full ROC curve."""
    samples = read_sample_table(spark, data_dir, "train", "validate")
    scores = scoring.score_samples(
        samples,
        read_table(spark, data_dir, "model_weights"),
        ["line_no", "label", "file_name"],
    )
    return metrics.approx_area_under_roc(scores, ["model_id", "file_name"])


def model_roc(
    spark: SparkSession,
    model_path: str,
    sample_path: str,
    result_path: str,
    width: int | None = None,
) -> DataFrame:
    """Evaluate each saved model on an SVMLight file and write its ROC curve and AUC to Parquet."""
    scores = scoring.score_samples(
        read_samples(spark, sample_path, width).frame, load_models(spark, model_path)
    )
    return write_table(metrics.roc_curve(scores, ["model_id"]), result_path)


def ensemble_roc(
    spark: SparkSession,
    model_path: str,
    sample_path: str,
    result_path: str,
    width: int | None = None,
) -> DataFrame:
    """Average the probabilities of all models in a directory and write the ROC curve and AUC to Parquet."""
    scores = scoring.score_samples(
        read_samples(spark, sample_path, width).frame, load_models(spark, model_path)
    )
    return write_table(
        metrics.roc_curve(scoring.compute_ensemble_scores(scores), ["models"]).drop(
            "models"
        ),
        result_path,
    )


def _score_sample_files(
    spark: SparkSession, data_dir: str, *file_names: str
) -> DataFrame:
    return scoring.score_samples(
        read_sample_table(spark, data_dir, *file_names),
        read_table(spark, data_dir, "model_weights"),
    )


def _build_model_placeholder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder rows that keep models with no scored samples in a report without affecting the metrics."""
    return read_table(spark, data_dir, "model_weights").select("model_id")
