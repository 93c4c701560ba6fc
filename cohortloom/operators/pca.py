"""Principal component analysis of the standardized feature matrix.

Standardizing would densify the matrix, so the rows stay sparse and centring is applied to the matrix products instead.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.operators.blocks import SparseBlock, CachedBlocks, project
from cohortloom.operators.matrix import (
    KEY_COLUMN,
    FeatureMatrix,
    compute_standardized_gram_matrix,
)

DEFAULT_NUM_COMPONENTS = 10
MAX_COVARIANCE_WIDTH = 2500
NUM_OVERSAMPLES = 6
BLOCKS_BEFORE_RESTART = 10
MAX_PASSES = 500
RESIDUAL_TOLERANCE = 1e-10


class PCAResult(NamedTuple):
    """Each member's component scores as ``point``, explained variances in descending order, and the principal axes."""

    points: DataFrame
    variances: np.ndarray
    axes: np.ndarray


def fit_pca(
    matrix: FeatureMatrix,
    num_components: int = DEFAULT_NUM_COMPONENTS,
    covariance_width: int = MAX_COVARIANCE_WIDTH,
) -> PCAResult:
    """Project members onto the top ``num_components`` principal components, capped at the number of features.

    With up to ``covariance_width`` features, the full covariance matrix is computed in one pass. Beyond that it is
    never materialized, and the components are computed from its products with a few vectors at a time.
    """
    width = matrix.width
    k = min(num_components, matrix.width)
    means, inverse_deviations = matrix.statistics("mean", "inverse_deviation")
    degrees_of_freedom = max(matrix.height - 1, 1)

    def compute_scores(block: SparseBlock, directions: np.ndarray) -> np.ndarray:
        scaled = directions * inverse_deviations[:, None]
        return block.times(scaled) - means @ scaled

    def multiply_by_gram(block: SparseBlock, directions: np.ndarray) -> np.ndarray:
        scores = compute_scores(block, directions)
        return (
            block.transposed_times(scores, width) - np.outer(means, scores.sum(0))
        ) * inverse_deviations[:, None]

    with CachedBlocks.over(matrix.rows) as blocks:

        def multiply_by_covariance(directions: np.ndarray) -> np.ndarray:
            return (
                blocks.total(
                    lambda block: multiply_by_gram(block, directions), *directions.shape
                )
                / degrees_of_freedom
            )

        if width <= covariance_width:
            gram = blocks.total(
                lambda block: compute_standardized_gram_matrix(
                    block, means, inverse_deviations
                ),
                width,
                width,
            )
            variances, axes = _compute_top_eigenpairs_dense(
                gram / degrees_of_freedom, k
            )
        else:
            variances, axes = _compute_top_eigenpairs_krylov(
                multiply_by_covariance, width, k
            )

    axes = axes * [np.sign(axis[np.abs(axis).round(9).argmax()]) for axis in axes.T]
    points = project(
        matrix.rows.frame,
        KEY_COLUMN,
        "point",
        lambda block: compute_scores(block, axes),
    )
    return PCAResult(points, np.maximum(variances, 0), axes)


def _compute_top_eigenpairs_dense(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1][:k], eigenvectors[:, ::-1][:, :k]


def _compute_top_eigenpairs_krylov(
    matmul: Callable[[np.ndarray], np.ndarray], width: int, k: int
) -> tuple[np.ndarray, ...]:
    """Find the top ``k`` eigenpairs by restarted block Krylov iteration. Each ``matmul`` call is one pass over the data."""
    block_size = min(k + NUM_OVERSAMPLES, width)
    basis = basis_products = np.empty((width, 0))
    new_directions = np.random.default_rng(0).standard_normal((width, block_size))
    for _ in range(MAX_PASSES):
        new_directions = np.linalg.qr(np.hstack([basis, new_directions]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_directions])
        basis_products = np.hstack([basis_products, matmul(new_directions)])
        ritz_values, coefficients = _compute_top_eigenpairs_dense(
            basis.T @ basis_products, 2 * block_size
        )
        ritz_vectors = basis @ coefficients
        ritz_products = basis_products @ coefficients
        new_directions = (ritz_products - ritz_vectors * ritz_values)[:, :block_size]
        if np.linalg.norm(
            new_directions[:, :k], axis=0
        ).max() <= RESIDUAL_TOLERANCE * max(ritz_values[0], 1):
            return ritz_values[:k], ritz_vectors[:, :k]
        if basis.shape[1] >= BLOCKS_BEFORE_RESTART * block_size:
            basis = ritz_vectors
            basis_products = ritz_products
    raise ArithmeticError(
        f"the principal components did not converge in {MAX_PASSES} passes"
    )
