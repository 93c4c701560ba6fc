"""Project members onto their principal components for clustering."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cohortloom import limits
from cohortloom.operators import pca
from cohortloom.operators.matrix import KEY_COLUMN, FeatureMatrix
from cohortloom.scratch import pin

DEFAULT_NUM_CLUSTERS = 3
MAX_ITERATIONS = 20
SEED = 0


class Points(NamedTuple):
    """Materialized rows of ``member_id``, ``point`` and ``features`` (the same point as an ML vector)."""

    frame: DataFrame
    count: int
    dimensions: int
    variance: float
    axes: np.ndarray


def build_pca_points(matrix: FeatureMatrix) -> Points:
    """Compute PCA scores, partitioned and sorted by member.

    The layout must be deterministic because cluster initialization samples rows by position.
    """
    pca_result = pca.fit_pca(matrix)
    dimensions = len(pca_result.variances)
    num_partitions = math.ceil(matrix.height * dimensions / limits.CELLS_PER_PARTITION)
    partitioned = pca_result.points.repartition(
        max(num_partitions, 1), KEY_COLUMN
    ).sortWithinPartitions(KEY_COLUMN)
    points = pin(partitioned.withColumn("features", array_to_vector("point")))
    return Points(
        points,
        matrix.height,
        dimensions,
        float(pca_result.variances.sum()),
        pca_result.axes,
    )
