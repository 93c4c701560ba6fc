"""Single-machine reference implementations on dense arrays, used to verify the distributed algorithms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortloom.plans.inputs_sql import RECORDS_CTES, SAMPLES_CTES
from tests.support import connect_duckdb


class DenseDataset(NamedTuple):
    keys: np.ndarray
    x: np.ndarray
    y: np.ndarray


def to_dense_dataset(rows, num_features: int) -> DenseDataset:
    """Build a dense dataset from sparse (key, label, indices, values) rows."""
    x = np.zeros((len(rows), num_features))
    for row, (_, _, indices, values) in zip(x, rows):
        row[indices] = values
    return DenseDataset(
        np.array([row[0] for row in rows]), x, np.array([row[1] for row in rows])
    )


def read_sample_rows(data_dir, *file_names) -> list[tuple]:
    query = "SELECT line_no, label, indices, feature_values FROM samples WHERE file_name IN ? ORDER BY line_no"
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {SAMPLES_CTES} {query}", [list(file_names)])
        .fetchall()
    )


def samples(data_dir, *file_names) -> DenseDataset:
    return to_dense_dataset(read_sample_rows(data_dir, *file_names), 3190)


def read_member_matrix(data_dir, table: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return the member IDs, feature names and feature matrix for the ``features`` or ``allowed`` table."""
    long_df = (
        connect_duckdb(data_dir)
        .sql(
            f"WITH {RECORDS_CTES} SELECT member_id, feature, feature_value FROM {table}"
        )
        .df()
    )
    wide_df = long_df.pivot(
        index="member_id", columns="feature", values="feature_value"
    ).fillna(0)
    return list(wide_df.index), list(wide_df.columns), wide_df.to_numpy()


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def fit_sgd(x, y, eta=0.01, mu=0.0, start=None) -> tuple[np.ndarray, list[float]]:
    weights = np.zeros(x.shape[1]) if start is None else start
    predictions = []
    for features, label in zip(x, y):
        predictions.append(sigmoid(weights @ features))
        weights = (1 - 2 * eta * mu) * weights + eta * (
            label - predictions[-1]
        ) * features
    return weights, predictions


def solve_implicit_steps(x, y, eta=0.01, mu=0.0, start=None) -> np.ndarray:
    """Solve two implicit gradient steps of size 0.65 * ``eta`` exactly, using Newton's method in the dual."""
    weights = np.zeros(x.shape[1]) if start is None else start
    inverse_step = 1 / (0.65 * eta)
    penalty = inverse_step + 2 * len(y) * mu
    kernel = x @ x.T / penalty
    for _ in range(2):
        prox_centre = weights * inverse_step / penalty
        duals = np.zeros(len(y))
        for _ in range(8):
            p = sigmoid(x @ prox_centre + kernel @ duals)
            duals -= np.linalg.solve(
                np.eye(len(y)) + (p * (1 - p))[:, None] * kernel, duals + p - y
            )
        weights = prox_centre + duals @ x / penalty
    return weights


def auc(scores, y) -> float:
    return float(
        np.mean((np.sign(np.subtract.outer(scores[y == 1], scores[y == 0])) + 1) / 2)
    )


def log_loss(probabilities, y) -> float:
    clipped = np.clip(probabilities, 1e-9, 1 - 1e-9)
    return float(-np.mean(np.log(np.where(y == 1, clipped, 1 - clipped))))


def logistic_objective(x, y, weights, intercept) -> float:
    return (
        weights @ weights / 2
        + np.logaddexp(0, (1 - 2 * y) * (x @ weights + intercept)).sum()
    )


def fit_logistic(x, y) -> tuple[np.ndarray, float]:
    """Return the optimal logistic regression weights and intercept, using Newton's method in the dual."""
    kernel = x @ x.T
    duals = np.zeros(len(x))
    intercept = 0.0
    for _ in range(50):
        p = sigmoid(kernel @ duals + intercept)
        residuals = np.append(duals + p - y, duals.sum())
        if np.abs(residuals).max() < 1e-8:
            return duals @ x, intercept
        derivatives = (p * (1 - p))[:, None]
        step = np.linalg.solve(
            np.block(
                [
                    [np.eye(len(x)) + derivatives * kernel, derivatives],
                    [np.ones(len(x)), 0],
                ]
            ),
            residuals,
        )
        duals = duals - step[:-1]
        intercept = intercept - step[-1]
    raise ArithmeticError("Newton's method did not converge")


def squared_hinge_objective(x, y, weights, intercept) -> float:
    return weights @ weights / 2 + np.sum(
        np.maximum(0, 1 - (2 * y - 1) * (x @ weights + intercept)) ** 2
    )


def fit_svm(x, y) -> tuple[np.ndarray, float, float]:
    """Fit an SVM with SMO and return the weights, intercept and dual objective (a lower bound on the primal)."""
    signs = 2.0 * y - 1
    kernel = x @ x.T + np.eye(len(x)) / 2
    lower = np.where(y, 0, -np.inf)
    upper = np.where(y, np.inf, 0)
    duals, residuals = np.zeros(len(x)), signs.copy()
    while True:
        i = np.where(duals < upper, residuals, -np.inf).argmax()
        j = np.where(duals > lower, residuals, np.inf).argmin()
        violation = residuals[i] - residuals[j]
        if violation < 1e-3:
            return (
                duals @ x,
                (residuals[i] + residuals[j]) / 2,
                duals @ signs - duals @ kernel @ duals / 2,
            )
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(violation / curvature, upper[i] - duals[i], duals[j] - lower[j])
        duals[[i, j]] += step, -step
        residuals -= step * (kernel[i] - kernel[j])


def gini_decrease(y, left_mask) -> float:
    return sum(
        sign * labels.sum() * (1 - labels.mean())
        for sign, labels in ((1, y), (-1, y[left_mask]), (-1, y[~left_mask]))
    )


def find_best_split(x, y) -> tuple[float, int, float] | None:
    """Return the impurity decrease, feature index and threshold of the best split, found by exhaustive search."""
    splits = (
        (j, threshold)
        for j in np.flatnonzero(x.any(axis=0))
        for threshold in np.unique(x[:, j])[:-1]
    )
    return max(
        (
            (gini_decrease(y, x[:, j] <= threshold), j, threshold)
            for j, threshold in splits
        ),
        default=None,
    )


def tree_scores(x, y, x_test, depth=3) -> np.ndarray:
    """Fit a greedy decision tree and score each test row by the fraction of positive labels in its leaf."""
    split = find_best_split(x, y) if depth else None
    if split is None:
        return np.full(len(x_test), y.mean())
    _, j, threshold = split
    left, right = (
        tree_scores(x[mask], y[mask], x_test, depth - 1)
        for mask in (x[:, j] <= threshold, x[:, j] > threshold)
    )
    return np.where(x_test[:, j] <= threshold, left, right)


def principal_components(values, num_components=10) -> tuple[np.ndarray, np.ndarray]:
    stddevs = values.std(axis=0, ddof=1)
    standardized = (values - values.mean(axis=0)) / np.where(
        stddevs > 0, stddevs, np.inf
    )
    u, singular_values, _ = np.linalg.svd(standardized, full_matrices=False)
    return (u * singular_values)[:, :num_components], singular_values[
        :num_components
    ] ** 2 / (len(values) - 1)


def squared_distances(points, centroids) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def min_kmeans_cost(points, k, num_restarts=30) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def mixture_log_densities(points, responsibilities) -> np.ndarray:
    """Return the weighted log density of each point under each Gaussian estimated from the responsibilities."""
    log_densities = []
    for weights in responsibilities.T:
        centred = points - weights @ points / weights.sum()
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(
            points.shape[1]
        )
        sq_mahalanobis = np.sum(
            centred * np.linalg.solve(covariance, centred.T).T, axis=1
        )
        log_densities.append(
            np.log(weights.mean())
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    return np.column_stack(log_densities)


def scale_by_max(values) -> np.ndarray:
    maxima = values.max(axis=0)
    return np.maximum(values, 0) / np.where(maxima > 0, maxima, np.inf)


def factorization_error(v, w, fixed: bool, num_iterations=400) -> float:
    """Return half the squared reconstruction error after multiplicative updates of H and, unless ``fixed``, W."""
    h = np.random.default_rng(2).random((w.shape[1], v.shape[1]))
    for _ in range(num_iterations):
        h *= w.T @ v / (w.T @ w @ h + 1e-15)
        w = w if fixed else w * (v @ h.T) / (w @ (h @ h.T) + 1e-15)
    return np.sum((v - w @ h) ** 2) / 2


def min_factorization_error(v) -> float:
    return min(
        factorization_error(v, np.random.default_rng(seed).random((len(v), 3)), False)
        for seed in range(3)
    )
