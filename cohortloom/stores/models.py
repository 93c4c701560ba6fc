"""Logistic regression models trained incrementally on newly labelled samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import implicit_descent, scoring, sgd
from cohortloom.operators.blocks import CheckpointedRows, checkpoint_rows
from cohortloom.operators.frames import create_small_table
from cohortloom.scratch import materialize_with_metrics
from cohortloom.session import run_concurrently
from cohortloom.sources.models import load_models, save_models
from cohortloom.sources.schemas import MODEL_WEIGHTS_SCHEMA
from cohortloom.sources.stored import VersionStore, read_folders, filter_unseen_lines

PREDICTIONS_SCHEMA = "model_id bigint, line_no bigint, label int, probability double"


class ModelStore:
    """Stores, per version, all model weights and the predictions made for each sample just before training on it.

    Both are committed atomically, so a failure never leaves a model partially updated, and the predictions record
    exactly which samples must not be trained on again. With ``parallel``, training on each batch is distributed across
    all tasks; otherwise each model processes the samples sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step: sgd.SGDParams = sgd.SGDParams(),
        parallel: bool = False,
    ) -> None:
        self.spark = spark
        self.step = step
        self.parallel = parallel
        self.versions = VersionStore(spark, path)

    def create(self, weights: DataFrame) -> None:
        """Write pretrained weights as version 0. No-op if the store exists."""
        self.versions.publish(
            lambda version_dir: save_models(weights, f"{version_dir}/weights"), number=0
        )

    def weights(self) -> DataFrame:
        if not self.versions.published():
            return create_small_table(self.spark, MODEL_WEIGHTS_SCHEMA)
        return load_models(self.spark, f"{self.versions.newest_path()}/weights")

    def predictions(self) -> DataFrame:
        prediction_paths = [
            f"{version.path}/predictions"
            for version in self.versions.published()
            if version.number > 0
        ]
        return read_folders(self.spark, PREDICTIONS_SCHEMA, prediction_paths)

    def learn_new_lines(self, samples: DataFrame, model_ids: Sequence[int]) -> None:
        """Train the models on ``samples``, skipping any already used for training."""
        next_batch_id = max(self.versions.last_number(), 0)
        if next_batch_id:
            lines, line_range = materialize_with_metrics(
                samples, first=F.min("line_no"), last=F.max("line_no")
            )
            samples = filter_unseen_lines(lines, self.predictions(), **line_range)
        self.learn_batch(samples, model_ids, next_batch_id)

    def learn_batch(
        self, samples: DataFrame, model_ids: Sequence[int], batch_id: int
    ) -> None:
        """Train the models on a batch, unless ``batch_id`` or a later batch is already committed."""
        if batch_id < self.versions.last_number():
            return
        training_rows = checkpoint_rows(
            samples.select("line_no", "label", "indices", "feature_values")
        )
        initial_weights = self.weights() if self.versions.published() else None

        def train_and_save(version_dir: str) -> None:
            result = self._train(training_rows, model_ids, initial_weights)
            run_concurrently(
                self.spark,
                [
                    lambda: save_models(result.weights, f"{version_dir}/weights"),
                    lambda: result.predicted.write.parquet(
                        f"{version_dir}/predictions"
                    ),
                ],
            )

        if training_rows.height:
            self.versions.publish(train_and_save, batch_id + 1, whole=False)

    def _train(
        self,
        training_rows: CheckpointedRows,
        model_ids: Sequence[int],
        initial_weights: DataFrame | None,
    ) -> sgd.TrainingResult:
        params_by_model = dict.fromkeys(model_ids, self.step)
        if not self.parallel:
            return sgd.train(training_rows, params_by_model, start=initial_weights)
        predictions = scoring.score_samples(
            training_rows.frame, self.weights(), model_ids=model_ids
        ).drop("feature_count", "margin")
        return sgd.TrainingResult(
            implicit_descent.train(
                training_rows, params_by_model, start=initial_weights
            ),
            predictions,
        )
