"""Non-negative matrix factorization, V ~= W H, by alternating least squares.

V is the feature matrix with each feature divided by its maximum and negative values clipped to 0. W has one row per
member and is never stored between passes: given the small H, each task solves for its own rows of W and returns only
W^T V and W^T W, which are used to compute the next H and the error. Solving each subproblem to convergence takes far
fewer passes over the data than multiplicative updates.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.operators.blocks import SparseBlock, CachedBlocks, project
from cohortloom.operators.matrix import KEY_COLUMN, FeatureMatrix

DEFAULT_NUM_COMPONENTS = 3
COORDINATE_DESCENT_SWEEPS = 30


class Factorization(NamedTuple):
    """NMF result: each member's row of W as ``factors``, H transposed, and half the sum of squared errors per pass."""

    members: DataFrame
    loadings: np.ndarray
    errors: list[float]


def factorize(
    matrix: FeatureMatrix,
    num_components: int = DEFAULT_NUM_COMPONENTS,
    max_passes: int = 200,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Factorization:
    """Factorize ``matrix``, stopping when the relative change in error is within ``tolerance`` or after ``max_passes``."""
    width, (maxima,) = matrix.width, matrix.statistics("maximum")
    scales = np.divide(1, maxima, out=np.zeros(width), where=maxima > 0)

    def solve_factors(
        block: SparseBlock, loadings: np.ndarray
    ) -> tuple[SparseBlock, np.ndarray]:
        scaled = block._replace(
            values=np.maximum(block.values, 0) * scales[block.indices]
        )
        initial_factors = np.zeros((len(block.lengths), num_components))
        return scaled, _solve_nnls(
            scaled.times(loadings), loadings.T @ loadings, initial_factors
        )

    def compute_block_sums(
        block: SparseBlock, loadings: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scaled, factors = solve_factors(block, loadings)
        return (
            scaled.transposed_times(factors, width),
            factors.T @ factors,
            scaled.values @ scaled.values,
        )

    rng = np.random.default_rng(seed)
    shapes = [(width, num_components), (num_components, num_components), ()]
    next_loadings = rng.random((width, num_components)) ** 4
    errors = [math.inf]
    with CachedBlocks.over(matrix.rows) as blocks:
        for _ in range(max_passes):
            loadings = _normalize_columns(next_loadings, rng)
            targets, gram, squared_norm = blocks.totals(
                lambda block: compute_block_sums(block, loadings), *shapes
            )
            squared_error = (
                squared_norm
                - 2 * np.sum(targets * loadings)
                + np.sum(gram * (loadings.T @ loadings))
            )
            errors.append(max(float(squared_error), 0.0) / 2)
            if (
                abs(errors[-2] - errors[-1])
                <= tolerance * errors[-1] + 1e-12 * squared_norm
            ):
                break
            next_loadings = _solve_nnls(targets, gram, loadings)
    members = project(
        matrix.rows.frame,
        KEY_COLUMN,
        "factors",
        lambda block: solve_factors(block, loadings)[1],
    )
    return Factorization(members, loadings, errors[1:])


def _solve_nnls(
    targets: np.ndarray, gram: np.ndarray, initial_guess: np.ndarray
) -> np.ndarray:
    """For each row t of ``targets``, minimize x^T gram x / 2 - t x subject to x >= 0, using coordinate descent."""
    solution = np.array(initial_guess, order="F")
    for _ in range(COORDINATE_DESCENT_SWEEPS):
        for j in np.flatnonzero(np.diag(gram) > 0):
            solution[:, j] = np.maximum(
                solution[:, j] + (targets[:, j] - solution @ gram[j]) / gram[j, j], 0
            )
    return solution


def _normalize_columns(loadings: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Scale components to unit norm so a member's factors are comparable, randomly reinitializing all-zero ones."""
    nonzero_loadings = np.where(
        loadings.any(axis=0), loadings, rng.random(loadings.shape)
    )
    return nonzero_loadings / np.linalg.norm(nonzero_loadings, axis=0)
