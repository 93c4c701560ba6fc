"""L2-regularized linear classifiers: logistic regression and the support vector machine with squared hinge loss.

Both minimize ``c`` times the total loss plus half the squared L2 norm of the weights, using unscaled features and an
unregularized intercept. Multiple models, each trained on its own subset of rows, share every pass over the data, so
ten cross-validation fits scan the data as often as one. Preconditioning (centring the features and scaling each by
its curvature) lets logistic regression converge in a few dozen passes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import predict_class, sigmoid
from cohortloom.operators import metrics, scoring
from cohortloom.operators.blocks import SparseBlock, CachedBlocks, CheckpointedRows
from cohortloom.operators.frames import create_small_table, union_all
from cohortloom.operators.lbfgs import LbfgsOptimizer
from cohortloom.operators.vectors import to_cells
from cohortloom.sources.schemas import MODEL_WEIGHTS_SCHEMA

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

INTERCEPT_INDEX = -1
MAX_PASSES = 2000

# Computing curvature doubles the cost of a pass and it stabilizes quickly, so recompute it at increasing intervals.
CURVATURE_PASSES = (0, 3, 6, 12, 24, 48, 96)
MIN_CURVATURE = 1e-9

# With a single class the optimal intercept is infinite; this finite value gives the same predictions.
SATURATION_MARGIN = 40.0


class LinearModel(NamedTuple):
    weights: np.ndarray
    intercept: float


def logistic(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives, given each sample's margin times its label's sign."""
    loss = np.logaddexp(0, -agreement)
    derivative = np.expm1(-loss)
    return loss, derivative, -derivative * (1 + derivative)


def squared_hinge(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - agreement, 0)
    return hinge**2, -2 * hinge, 2.0 * (hinge > 0)


def fit_logistic(rows: CheckpointedRows, width: int, c: float = 1.0) -> LinearModel:
    return fit(rows, width, [F.lit(True)], logistic, c, tolerance=1e-8)[0]


def fit_svm(rows: CheckpointedRows, width: int, c: float = 1.0) -> LinearModel:
    return fit(rows, width, [F.lit(True)], squared_hinge, c, tolerance=1e-4)[0]


def fit(
    rows: CheckpointedRows,
    width: int,
    train_filters: Sequence[Column],
    loss: Loss,
    c: float,
    tolerance: float,
) -> list[LinearModel]:
    """Fit one model per condition in ``train_filters``, each on the rows matching that condition.

    A fit stops once its objective is estimated to be within relative ``tolerance`` of the minimum.
    """
    label_signs = F.array(
        *(
            F.when(condition, 2.0 * F.col("label") - 1).otherwise(0.0)
            for condition in train_filters
        )
    )
    states = [_FitState(width, tolerance) for _ in train_filters]
    with CachedBlocks.over(rows, label_signs) as blocks:
        for pass_no in range(MAX_PASSES):
            trials = {
                model_id: state.search.trial
                for model_id, state in enumerate(states)
                if state.model is None
            }
            if not trials:
                return [state.model for state in states]
            with_curvature = pass_no in CURVATURE_PASSES
            kernel = functools.partial(
                _compute_loss_and_derivatives,
                trials=trials,
                loss=loss,
                c=c,
                with_curvature=with_curvature,
            )
            shapes = (len(trials), 3), (
                len(trials),
                3 if with_curvature else 1,
                1 + width,
            )
            for model_id, totals, parameter_sums in zip(
                trials, *blocks.totals(kernel, *shapes)
            ):
                states[model_id].advance(*totals, *parameter_sums)
    raise ArithmeticError(f"the linear model did not converge in {MAX_PASSES} passes")


def get_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return (idx, weight) rows, with the intercept at ``idx`` -1."""
    indices = np.arange(INTERCEPT_INDEX, len(model.weights))
    return create_small_table(
        spark,
        "idx bigint, weight double",
        indices,
        np.append(model.intercept, model.weights),
    )


def predict_cells(
    cells: DataFrame, models: Sequence[LinearModel], keys: Sequence[str]
) -> DataFrame:
    """Return each subject's ``margin``, ``probability`` and ``predicted`` class per zero-based ``model_id``."""
    weight_matrix = np.array([model.weights for model in models])
    weights = create_small_table(
        cells.sparkSession,
        MODEL_WEIGHTS_SCHEMA,
        *np.nonzero(weight_matrix),
        weight_matrix[weight_matrix != 0],
    )
    scores = scoring.score_cells(cells, weights, keys, range(len(models)))
    model_id = F.col("model_id").cast("int")
    margin = F.col("margin") + F.get(
        F.lit([model.intercept for model in models]), model_id
    )
    margins = scores.select(
        *keys, model_id, margin.alias("margin"), sigmoid(margin).alias("probability")
    )
    return margins.withColumn("predicted", predict_class(F.col("probability")))


def cross_validate(
    rows: CheckpointedRows,
    width: int,
    key: str,
    test_filters: Sequence[Column],
    c: float = 1.0,
) -> DataFrame:
    """Evaluate logistic regression on each test set after training on all other rows.

    Each test set is a condition on ``key``. Returns one row per ``model_id``, the zero-based index in ``test_filters``.
    """
    keys = [key, "label"]
    models = fit(
        rows, width, [~is_test for is_test in test_filters], logistic, c, tolerance=1e-6
    )
    predictions = predict_cells(
        to_cells(rows.frame, keys, keep_empty=True), models, keys
    )
    held_out = predictions.filter(
        F.coalesce(
            *(
                F.when(F.col("model_id") == i, is_test)
                for i, is_test in enumerate(test_filters)
            )
        )
    )
    model_ids = create_small_table(
        rows.frame.sparkSession, "model_id int", range(len(test_filters))
    )
    test_metrics = metrics.with_measures(
        metrics.confusion_counts(union_all([held_out, model_ids]), ["model_id"])
    )
    return test_metrics.select(
        "model_id",
        metrics.sample_count().alias("test_size"),
        metrics.positive_count().alias("positives"),
        F.when(metrics.sample_count() > 0, F.col("accuracy")).alias("accuracy"),
        "auc",
    )


class _FitState:
    """Optimization state for one model. The parameter vector is the intercept followed by the weights."""

    def __init__(self, width: int, tolerance: float) -> None:
        self.search = LbfgsOptimizer(1 + width, tolerance)
        self.flatten: Callable[[np.ndarray], np.ndarray] | None = None
        self.model: LinearModel | None = None

    def advance(
        self,
        loss: float,
        num_rows: float,
        label_balance: float,
        gradient: np.ndarray,
        *curvature: np.ndarray,
    ) -> None:
        """Update the optimizer with one pass's sums for the trial parameters, and set ``model`` on convergence."""
        if abs(label_balance) == num_rows:
            self.model = LinearModel(
                np.zeros(len(gradient) - 1),
                SATURATION_MARGIN * float(np.sign(label_balance)),
            )
            return
        if not np.isfinite([gradient, *curvature]).all():
            raise ArithmeticError("feature values are too large to be squared")
        if curvature:
            self.flatten = _build_preconditioner(*curvature)
        penalized_params = np.append(0, self.search.trial[1:])
        self.search.report(
            loss + penalized_params @ penalized_params / 2,
            gradient + penalized_params,
            self.flatten,
        )
        if self.search.done:
            self.model = LinearModel(self.search.best[1:], float(self.search.best[0]))


def _compute_loss_and_derivatives(
    block: SparseBlock,
    trials: Mapping[int, np.ndarray],
    loss: Loss,
    c: float,
    with_curvature: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the loss and its derivatives over a block for each trial model.

    The first array holds the loss, row count and label balance (positives minus negatives). The second holds, per
    parameter, the gradient and optionally the curvature-weighted sums of the feature and of its square.
    """
    label_signs = block.labels.reshape(len(block.lengths), -1)[:, list(trials)]
    parameters = np.column_stack(list(trials.values()))
    train_mask = np.abs(label_signs)
    losses, derivatives, curvatures = loss(
        label_signs * (parameters[0] + block.times(parameters[1:]))
    )

    def sum_per_parameter(features: SparseBlock, row_weights: np.ndarray) -> np.ndarray:
        return (
            c
            * np.vstack(
                [
                    row_weights.sum(axis=0),
                    features.transposed_times(row_weights, len(parameters) - 1),
                ]
            ).T
        )

    sums = [sum_per_parameter(block, label_signs * derivatives)]
    if with_curvature:
        hessian_weights = train_mask * np.maximum(curvatures, MIN_CURVATURE)
        sums += [
            sum_per_parameter(block, hessian_weights),
            sum_per_parameter(block._replace(values=block.values**2), hessian_weights),
        ]
    return np.stack([c * train_mask * losses, train_mask, label_signs]).sum(
        axis=1
    ).T, np.stack(sums, axis=1)


def _build_preconditioner(
    sums: np.ndarray, sum_squares: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies the inverse Hessian, assuming the centred features are uncorrelated."""
    means = sums[1:] / sums[0]
    hessian_diagonal = 1 + np.maximum(sum_squares[1:] - sums[1:] * means, 0)

    def precondition(gradient: np.ndarray) -> np.ndarray:
        weight_step = (gradient[1:] - means * gradient[0]) / hessian_diagonal
        return np.append(gradient[0] / sums[0] - means @ weight_step, weight_step)

    return precondition
