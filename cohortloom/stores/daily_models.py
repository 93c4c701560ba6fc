"""Logistic regression models that score samples on arrival and train on each day's samples once the day ends."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.text import utc_day
from cohortloom.operators import implicit_descent, scoring
from cohortloom.operators.blocks import checkpoint_rows
from cohortloom.operators.sgd import SGDParams
from cohortloom.scratch import temporary_table
from cohortloom.session import run_concurrently
from cohortloom.sources.models import load_models, save_models
from cohortloom.sources.stored import VersionStore, read_folders

FEEDBACK_SCHEMA = "label int, indices array<int>, feature_values array<double>"
PREDICTIONS_SCHEMA = (
    "model_id bigint, line_no bigint, day date, label int, probability double"
)
VERSIONS_PER_DAY = 10**9
NULL_DAY_ORDINAL = datetime.date.max.toordinal() + 1


class DailyModelStore:
    """Stores samples and predictions per day and batch (``scored``), and the weights trained on them (``models``).

    Both are versioned by day, then by batch. Retries skip committed versions, so no sample is scored or trained on
    twice, and all models are updated in one atomic commit. Samples with a null timestamp are grouped into a final day,
    and late-arriving samples are assigned to the day currently being processed.
    """

    def __init__(
        self, spark: SparkSession, path: str, step: SGDParams = SGDParams()
    ) -> None:
        self.spark, self.step = spark, step
        self.models = VersionStore(spark, f"{path}/models")
        self.scored = VersionStore(spark, f"{path}/scored")

    def create(self, weights: DataFrame) -> None:
        """Initialize the store with pretrained weights. No-op if the store exists."""
        self.models.publish(
            lambda version_dir: save_models(weights, version_dir), number=0
        )

    def weights(self, before_day: int = NULL_DAY_ORDINAL + 1) -> DataFrame:
        """Return the latest weights, or those used to score the day with ordinal ``before_day``."""
        prior_versions = [
            version
            for version in self.models.published()
            if version.number < before_day * VERSIONS_PER_DAY
        ]
        return load_models(self.spark, prior_versions[-1].path)

    def predictions(self) -> DataFrame:
        return read_folders(
            self.spark,
            PREDICTIONS_SCHEMA,
            [f"{version.path}/predictions" for version in self.scored.published()],
        )

    def add_batch(self, samples: DataFrame, batch_id: int) -> None:
        """Score a batch day by day. The first sample of a new day triggers training on the previous day."""
        day_ordinal = F.coalesce(
            F.datediff("day", F.lit("0001-01-01")) + 1, F.lit(NULL_DAY_ORDINAL)
        )
        dated_samples = samples.withColumn(
            "day", utc_day(F.col("observed_at"))
        ).withColumn("ordinal", day_ordinal)
        model_ids = scoring.collect_model_ids(self.weights())
        with temporary_table(dated_samples.sortWithinPartitions("ordinal")) as batch_df:
            for (day,) in sorted(batch_df.select("ordinal").distinct().collect()):
                if day > self._running_day():
                    self.learn_running_day()
                self._score(
                    batch_df.filter(F.col("ordinal") == day),
                    max(day, self._running_day()),
                    batch_id,
                    model_ids,
                )

    def learn_running_day(self) -> None:
        """Train on the current day and commit the weights, which are superseded if the day gets more samples."""
        day = self._running_day()
        latest_version = self.scored.last_number()

        def train_and_save(version_dir: str) -> None:
            feedback_paths = [
                f"{version.path}/feedback"
                for version in self.scored.published()
                if version.number // VERSIONS_PER_DAY == day
            ]
            training_rows = checkpoint_rows(
                read_folders(self.spark, FEEDBACK_SCHEMA, feedback_paths)
            )
            initial_weights = self.weights(before_day=day)
            params_by_model = dict.fromkeys(
                scoring.collect_model_ids(initial_weights), self.step
            )
            save_models(
                implicit_descent.train(
                    training_rows, params_by_model, start=initial_weights
                ),
                version_dir,
            )

        self.models.publish(train_and_save, latest_version)

    def _running_day(self) -> int:
        return self.scored.last_number() // VERSIONS_PER_DAY

    def _score(
        self, samples: DataFrame, day: int, batch_id: int, model_ids: list[int]
    ) -> None:
        def write_predictions(path: str) -> None:
            scores = scoring.score_samples(
                samples,
                self.weights(before_day=day),
                ["line_no", "day", "label"],
                model_ids,
            )
            scores.drop("feature_count", "margin").write.parquet(path)

        def write_version(version_dir: str) -> None:
            feedback_writer = samples.select("label", "indices", "feature_values").write
            write_tasks = [
                lambda: write_predictions(f"{version_dir}/predictions"),
                lambda: feedback_writer.parquet(f"{version_dir}/feedback"),
            ]
            run_concurrently(self.spark, write_tasks)

        self.scored.publish(
            write_version, day * VERSIONS_PER_DAY + batch_id, whole=False
        )
