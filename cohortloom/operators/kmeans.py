"""K-means for several values of k at once, with an initialization that is robust to outliers.

On heavy-tailed health data, a single random initialization can end at twice the cost of the best one. To avoid this,
``pyspark.ml`` first summarizes the points as a few dozen weighted centres, many initializations are tried on that
summary, and the best is refined on the full dataset. All values of k share the summary and every refinement pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.blocks import (
    SparseBlock,
    CachedBlocks,
    CheckpointedRows,
    project,
)
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.matrix import KEY_COLUMN
from cohortloom.operators.points import (
    DEFAULT_NUM_CLUSTERS,
    MAX_ITERATIONS,
    SEED,
    Points,
)

SUMMARY_CENTRES_PER_CLUSTER = 10
SUMMARY_ITERATIONS = 2
NUM_INITS = 30
TOLERANCE = 1e-3


def cluster(
    points: Points, k_values: Sequence[int] = (DEFAULT_NUM_CLUSTERS,)
) -> DataFrame:
    """Return each member's ``cluster`` and ``squared_distance`` to the cluster mean, for every ``k``."""
    if not points.count:
        return create_small_table(
            points.frame.sparkSession,
            f"{KEY_COLUMN} string, k int, cluster int, squared_distance double",
        )
    indices = F.lit(list(range(points.dimensions))).alias("indices")
    dense_rows = points.frame.select(
        KEY_COLUMN, indices, F.col("point").alias("feature_values")
    )
    rows = CheckpointedRows(
        dense_rows, points.count, points.count * points.dimensions, points.dimensions
    )
    summary_centres, weights = _summarize_points(
        points, SUMMARY_CENTRES_PER_CLUSTER * max(k_values)
    )
    models = _run_lloyd(
        rows, [_best_initial_centres(summary_centres, weights, k) for k in k_values]
    )

    def assign_clusters(block: SparseBlock) -> np.ndarray:
        dense, columns = _to_dense(block), []
        for centres, means in models:
            cluster_ids = _squared_distances(dense, centres).argmin(axis=1)
            columns += [cluster_ids, np.sum((dense - means[cluster_ids]) ** 2, axis=1)]
        return np.column_stack(columns)

    assignments = F.col("outcome")
    result_structs = (
        F.struct(
            F.lit(k).alias("k"),
            assignments[2 * i].cast("int").alias("cluster"),
            assignments[2 * i + 1].alias("squared_distance"),
        )
        for i, k in enumerate(k_values)
    )
    return project(rows.frame, KEY_COLUMN, "outcome", assign_clusters).select(
        KEY_COLUMN, F.inline(F.array(*result_structs))
    )


def _summarize_points(
    points: Points, num_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    model = KMeans(
        k=num_centres, maxIter=SUMMARY_ITERATIONS, initSteps=3, seed=SEED
    ).fit(points.frame)
    centres = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(centres)], np.float64)
    return centres[weights > 0], weights[weights > 0]


def _best_initial_centres(
    summary_centres: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on the weighted summary."""
    rng, runs = np.random.default_rng(SEED), []
    for _ in range(NUM_INITS):
        centres, sampling_weights = summary_centres[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(
                        summary_centres, p=sampling_weights / sampling_weights.sum()
                    ),
                ]
            )
            sampling_weights = weights * _squared_distances(
                summary_centres, centres
            ).min(axis=1)
        cost, previous_cost = np.inf, None
        while cost != previous_cost:
            sums = _cluster_sums(summary_centres, weights, centres)
            previous_cost = cost
            centres, cost = _cluster_means(sums, centres), min(cost, sums[:, 1].sum())
        runs.append((cost, centres))
    min_cost = min(cost for cost, _ in runs)
    return next(centres for cost, centres in runs if cost <= min_cost * (1 + 1e-9))


def _run_lloyd(
    rows: CheckpointedRows, initial_centres: list[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm. Per initialization, return the last centres with no empty cluster and the cluster means."""
    models, costs, active_centres = {}, {}, dict(enumerate(initial_centres))
    with CachedBlocks.over(rows) as blocks:
        for _ in range(MAX_ITERATIONS - SUMMARY_ITERATIONS):
            totals = blocks.totals(
                lambda block: [
                    _cluster_sums(_to_dense(block), 1.0, centres)
                    for centres in active_centres.values()
                ],
                *(
                    (len(centres), 2 + centres.shape[1])
                    for centres in active_centres.values()
                ),
            )
            next_centres = {}
            for (model_id, centres), sums in zip(active_centres.items(), totals):
                if sums[:, 0].all() or model_id not in models:
                    models[model_id], cost = (
                        centres,
                        _cluster_means(sums, centres),
                    ), sums[:, 1].sum()
                    if cost < (1 - TOLERANCE) * costs.get(model_id, np.inf):
                        next_centres[model_id], costs[model_id] = (
                            models[model_id][1],
                            cost,
                        )
            active_centres = next_centres
            if not active_centres:
                break
    return list(models.values())


def _to_dense(block: SparseBlock) -> np.ndarray:
    return block.values.reshape(len(block.lengths), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.sum((points - centre) ** 2, axis=1) for centre in centres]
    )


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray | float, centres: np.ndarray
) -> np.ndarray:
    """Assign points to their nearest centre and return each cluster's total weight, cost and coordinate sums."""
    distances = _squared_distances(points, centres)
    membership_weights = (
        np.arange(len(centres))[:, None] == distances.argmin(axis=1)
    ) * weights
    return membership_weights @ np.column_stack(
        [np.ones(len(points)), distances.min(axis=1), points]
    )


def _cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )
