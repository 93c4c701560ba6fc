"""End-to-end pipelines from raw events to mortality predictions."""

from __future__ import annotations

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import (
    event_features,
    linear,
    metrics,
    scoring,
    splits,
    timeline,
    trainers,
)
from cohortloom.operators.blocks import checkpoint_rows
from cohortloom.operators.event_features import LABELLED_KEYS
from cohortloom.operators.frames import unpivot_columns, union_all
from cohortloom.operators.sgd import SGDParams
from cohortloom.operators.vectors import to_sparse_rows
from cohortloom.plans.inputs import load_feature_events
from cohortloom.scratch import pin, new_scratch_path
from cohortloom.session import run_concurrently
from cohortloom.sources import svmlight
from cohortloom.sources.delimited import write_csv
from cohortloom.sources.extracts import Extract
from cohortloom.sources.models import load_models, save_models
from cohortloom.sources.stored import VersionStore
from cohortloom.sources.tables import read_tables, write_table

SINGLE_MODEL_ID = 0


def holdout_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mortality risk of every unlabeled holdout patient from raw events, using the saved ensemble."""
    holdout, feature_map, weights = read_tables(
        spark, data_dir, "holdout_events", "event_feature_map", "model_weights"
    )
    features = event_features.features_with_training_scale(
        timeline.filter_usable_events(holdout),
        load_feature_events(spark, data_dir),
        feature_map,
    )
    scoring_input = union_all(
        [
            features.select("patient_id", "idx", "feature_value"),
            holdout.select("patient_id").distinct(),
        ]
    )
    risk_scores = scoring.compute_ensemble_scores(
        scoring.score_cells(scoring_input, weights, ["patient_id"]),
        ["patient_id", "feature_count"],
    )
    return risk_scores.select("patient_id", "feature_count", "probability", "predicted")


def mortality_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``predict_mortality`` with the training and holdout tables read from the same directory."""
    return predict_mortality(
        spark,
        data_dir,
        data_dir,
        output_dir or new_scratch_path(spark, "mortality"),
        "parquet",
    )


def predict_mortality(
    spark: SparkSession,
    training_dir: str,
    holdout_dir: str,
    output_dir: str,
    layout: str = "csv",
    quoting: str = "line",
) -> DataFrame:
    """Fit logistic regression on the training extract and write predicted holdout labels to ``predictions`` as CSV.

    Training and holdout features match ``export_mapped_features`` and ``export_holdout_features`` respectively, and
    are scaled independently. To score with the training scale instead, see ``holdout_risk_scores``.
    """
    training, holdout = (
        Extract(spark, folder, layout, quoting)
        for folder in (training_dir, holdout_dir)
    )
    feature_map = training.read("event_feature_map")

    def fit_model() -> linear.LinearModel:
        feature_events = timeline.select_feature_events(
            training.events_for_reuse(), training.read("mortality")
        )
        vectors = to_sparse_rows(
            event_features.mapped_features(feature_events, feature_map, "mixed"),
            LABELLED_KEYS,
        )
        return linear.fit_logistic(
            checkpoint_rows(vectors), event_features.feature_dimension(feature_map)
        )

    def build_holdout_features() -> DataFrame:
        events = timeline.filter_usable_events(holdout.read("holdout_events"))
        return event_features.mapped_features(
            events, feature_map, "sum", ["patient_id"]
        )

    model, holdout_features = run_concurrently(
        spark, [fit_model, build_holdout_features]
    )
    scores = linear.predict_cells(holdout_features, [model], ["patient_id"])
    predictions = pin(
        scores.select("patient_id", "probability", F.col("predicted").alias("label"))
    )
    write_csv(predictions.drop("probability"), f"{output_dir}/predictions", header=True)
    return predictions


def events_to_parallel_ensemble_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: int = splits.DEFAULT_NUM_MODELS,
    ratio: float = splits.DEFAULT_SAMPLE_RATIO,
    eta: float = 0.01,
    mu: float = 0.0,
    layout: str = "parquet",
    quoting: str = "line",
) -> DataFrame:
    """Build and split count-feature samples, train a bagged ensemble and a single model in parallel, and compare them.

    Each stage reads the previous stage's output: ``samples`` (plain SVMLight in ``training`` and ``testing``, plus the
    patient-to-line mapping in ``patients``), ``models`` (``ensemble`` and ``single``), ``scores`` and the test set
    ``roc``. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    bagging = _BaggingConfig(
        trainers.PARALLEL, models, ratio, SGDParams(eta, mu), with_single=True
    )
    return _run_stages(Extract(spark, data_dir, layout, quoting), output_dir, bagging)


def events_to_ensemble_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: str = "parquet",
    quoting: str = "line",
) -> DataFrame:
    """Like ``events_to_parallel_ensemble_job``, but train only five bagged models, each in patient order."""
    return _run_stages(
        Extract(spark, data_dir, layout, quoting),
        output_dir,
        _BaggingConfig(trainers.SEQUENTIAL),
    )


class _BaggingConfig(NamedTuple):
    method: str
    models: int = splits.DEFAULT_NUM_MODELS
    ratio: float = splits.DEFAULT_SAMPLE_RATIO
    step: SGDParams = SGDParams()
    with_single: bool = False

    def model_ids(self) -> range:
        return range(SINGLE_MODEL_ID if self.with_single else 1, self.models + 1)

    def bags(self) -> Column:
        assigned_bags = splits.assign_bags(F.col("patient_id"), self.models, self.ratio)
        return F.when(F.col("subset") == "training", assigned_bags).otherwise(F.array())

    def predictors(self) -> list[tuple[str, str, Column]]:
        """Return each predictor's name, its probability column name, and the filter that selects its models."""
        is_single = F.col("model_id") == SINGLE_MODEL_ID
        specs = [
            ("ensemble", "probability", ~is_single),
            ("single", "single_probability", is_single),
        ]
        return specs if self.with_single else specs[:1]


def _run_stages(
    extract: Extract, output_dir: str | None, bagging: _BaggingConfig
) -> DataFrame:
    spark = extract.spark
    output_dir = output_dir or new_scratch_path(spark, "ensemble")

    def run_stage(name: str, write_fn: Callable[..., None], *inputs: object) -> str:
        return VersionStore(spark, f"{output_dir}/{name}").publish_once(
            functools.partial(write_fn, *inputs)
        )

    samples = svmlight.parse_valid_samples(
        spark.read.parquet(f"{run_stage('samples', _write_samples, extract)}/patients")
    )
    models_dir = run_stage("models", _write_models, samples, bagging)
    scores = spark.read.parquet(
        run_stage("scores", _write_scores, samples, models_dir, bagging)
    )
    run_stage("roc", _write_roc, scores, bagging)
    return scores


def _write_samples(extract: Extract, folder: str) -> None:
    feature_events = timeline.select_feature_events(
        extract.events_for_reuse(), extract.read("mortality")
    )
    features, dictionary = event_features.build_count_features(feature_events)
    vectors = to_sparse_rows(features, LABELLED_KEYS, pairs=svmlight.format_pair(6))
    line = svmlight.format_line("pairs", F.col("label"))
    subset = splits.assign_subset(F.col("patient_id"))
    lines = write_table(
        vectors.select("patient_id", subset.alias("subset"), line.alias("line")),
        f"{folder}/patients",
    )
    svmlight.write_subsets(lines, folder)
    dictionary.frame.write.parquet(f"{folder}/dictionary")


def _write_models(samples: DataFrame, bagging: _BaggingConfig, folder: str) -> None:
    training = checkpoint_rows(samples.filter(F.col("subset") == "training"))
    params_by_model = dict.fromkeys(bagging.model_ids(), bagging.step)
    weights = trainers.train(
        bagging.method,
        training,
        params_by_model,
        F.array_prepend(bagging.bags(), SINGLE_MODEL_ID),
        "patient_id",
    )
    for name, _, model_filter in bagging.predictors():
        save_models(weights.filter(model_filter), f"{folder}/{name}")


def _write_scores(
    samples: DataFrame, models: str, bagging: _BaggingConfig, folder: str
) -> None:
    weights = union_all(
        load_models(samples.sparkSession, f"{models}/{name}")
        for name, *_ in bagging.predictors()
    )
    keys = [*LABELLED_KEYS, "subset"]
    means = (
        F.avg(F.when(model_filter, F.col("probability"))).alias(column)
        for _, column, model_filter in bagging.predictors()
    )
    scores = scoring.score_samples(samples, weights, keys, bagging.model_ids())
    scores.groupBy(*keys).agg(bagging.bags().alias("bags"), *means).write.parquet(
        folder
    )


def _write_roc(scores: DataFrame, bagging: _BaggingConfig, folder: str) -> None:
    probability_columns = {
        name: F.col(column) for name, column, _ in bagging.predictors()
    }
    unpivoted = unpivot_columns("predictor", "probability", probability_columns)
    test_scores = scores.filter(F.col("subset") == "testing").select("label", unpivoted)
    metrics.roc_curve(test_scores, ["predictor"]).write.parquet(folder)
