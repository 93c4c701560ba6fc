"""Logistic regression trained with full-batch gradient descent, without an intercept or regularization."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.operators.blocks import SparseBlock, CachedBlocks, checkpoint_rows


def train(
    samples: DataFrame,
    num_features: int,
    num_iterations: int = 20,
    step_size: float = 1.0,
) -> np.ndarray:
    """Fit and return the weights. Each iteration computes the mean gradient in one parallel pass without shuffling rows."""
    rows = checkpoint_rows(samples.select("label", "indices", "feature_values"))
    weights = np.zeros(num_features)
    with CachedBlocks.over(rows, rows.frame["label"]) as blocks:
        for _ in range(num_iterations if rows.height else 0):
            weights = (
                weights
                + step_size
                * blocks.total(lambda block: _gradient(block, weights), num_features)
                / rows.height
            )
    return weights


def _gradient(block: SparseBlock, weights: np.ndarray) -> np.ndarray:
    probabilities = np.exp(-np.logaddexp(0, -block.times(weights[:, None])))
    return block.transposed_times(block.labels[:, None] - probabilities, len(weights))
