"""Score sparse rows with linear models stored as rows of (model_id, idx, weight).

The weights are pivoted to one column per model, so each feature is looked up once regardless of the number of models.
Products are aggregated map-side, so only one narrow row of sums per sample is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import predict_class, or_zero, sigmoid
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.vectors import to_cells

MAX_MODELS = 1000

# Products are scaled by this factor before summing, so that huge values of opposite sign cancel instead of
# overflowing to NaN. Scaling by a power of two loses no precision.
OVERFLOW_GUARD_SCALE = 2.0**-64


def collect_model_ids(weights: DataFrame) -> list[int]:
    rows = weights.select("model_id").distinct().take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ValueError(f"at most {MAX_MODELS} models can be used at once")
    return sorted(row.model_id for row in rows)


def score_cells(
    cells: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    model_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Compute ``feature_count``, ``margin`` (the weighted sum) and ``probability`` for each sample and model.

    Missing weights are treated as 0. A cell with a null ``idx`` contributes nothing but keeps its sample in the
    result. ``keys`` identify a sample and may include passthrough columns.
    """
    model_ids = collect_model_ids(weights) if model_ids is None else model_ids
    weight_cols = {f"_weight_{i}": model_id for i, model_id in enumerate(model_ids)}
    weight_exprs = {
        column: F.when(F.col("model_id") == model_id, F.col("weight"))
        for column, model_id in weight_cols.items()
    }
    weights_struct = F.struct(
        *(
            (F.max(weight) * OVERFLOW_GUARD_SCALE).alias(column)
            for column, weight in weight_exprs.items()
        )
    )
    pivoted = (
        weights.groupBy("idx")
        .agg(weights_struct.alias("weights"))
        .select("idx", "weights.*")
    )
    margins = (
        F.struct(
            F.lit(model_id).cast("long"),
            or_zero(F.sum(F.col(column) * F.col("feature_value")))
            / OVERFLOW_GUARD_SCALE,
        )
        for column, model_id in weight_cols.items()
    )
    sums = (
        lookup_join(cells, pivoted, "idx", "left")
        .groupBy(*keys)
        .agg(
            F.count("idx").cast("int").alias("feature_count"),
            F.array(*margins)
            .cast("array<struct<model_id: bigint, margin: double>>")
            .alias("margins"),
        )
    )
    return sums.select(*keys, "feature_count", F.inline("margins")).withColumn(
        "probability", sigmoid(F.col("margin"))
    )


def score_samples(
    samples: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = ("line_no", "label"),
    model_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Score sparse rows with ``score_cells``. A sample with no known features gets a probability of exactly 0.5."""
    return score_cells(
        to_cells(samples, keys, keep_empty=True), weights, keys, model_ids
    )


def compute_ensemble_scores(
    scores: DataFrame, keys: Sequence[str] = ("line_no", "label")
) -> DataFrame:
    """Average the model probabilities per sample and report their range and votes, without an additional shuffle."""
    return (
        scores.groupBy(*keys)
        .agg(
            F.count("*").alias("models"),
            F.avg("probability").alias("probability"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
            F.sum(predict_class(F.col("probability"))).cast("int").alias("votes"),
        )
        .withColumn("predicted", predict_class(F.col("probability")))
    )


def compute_leave_one_out_scores(
    scores: DataFrame, keys: Sequence[str] = ("line_no", "label")
) -> DataFrame:
    """Compute leave-one-out ensemble scores for each sample and model.

    Returns the model's ``probability`` and the ensemble mean with it (``all_models``) and without (``other_models``).
    """
    sample_scores = scores.groupBy(*keys).agg(
        F.collect_list(F.struct("model_id", "probability")).alias("scores"),
        F.sum("probability").alias("total"),
    )
    num_models = F.size("scores")
    return sample_scores.select(
        *keys, "total", num_models.alias("models"), F.inline("scores")
    ).select(
        *keys,
        "model_id",
        "probability",
        (F.col("total") / F.col("models")).alias("all_models"),
        F.try_divide(F.col("total") - F.col("probability"), F.col("models") - 1).alias(
            "other_models"
        ),
    )
