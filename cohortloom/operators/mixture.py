"""Gaussian mixture clustering of members' principal component scores, using ``pyspark.ml``."""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import first_largest
from cohortloom.operators.matrix import KEY_COLUMN
from cohortloom.operators.points import (
    DEFAULT_NUM_CLUSTERS,
    MAX_ITERATIONS,
    SEED,
    Points,
)


def cluster(points: Points, num_clusters: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Fit a full-covariance Gaussian mixture and return each member's ``memberships`` and most likely ``cluster``."""
    if points.variance:
        model = GaussianMixture(k=num_clusters, maxIter=MAX_ITERATIONS, seed=SEED).fit(
            points.frame
        )
        members = model.transform(points.frame).select(
            KEY_COLUMN, vector_to_array("probability").alias("memberships")
        )
    else:
        members = points.frame.select(
            KEY_COLUMN, F.lit([1 / num_clusters] * num_clusters).alias("memberships")
        )
    return members.select(
        KEY_COLUMN, first_largest(F.col("memberships")).alias("cluster"), "memberships"
    )
