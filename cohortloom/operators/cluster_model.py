"""A fitted k-means model stored as two small tables, used to assign members to clusters without refitting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators import kmeans, matrix
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.matrix import KEY_COLUMN
from cohortloom.operators.points import build_pca_points


class ClusterModel(NamedTuple):
    """Per-feature ``mean``, ``inverse_deviation`` and ``loadings`` in ``features``; cluster centroids in ``centres``."""

    features: DataFrame
    centres: DataFrame


def fit(features: DataFrame) -> tuple[ClusterModel, DataFrame]:
    """Standardize (member_id, feature, feature_value) rows, run PCA and k-means, and return the model and assignments."""
    feature_matrix = matrix.build_feature_matrix(features)
    points = build_pca_points(feature_matrix)
    assignments = kmeans.cluster(points).select(KEY_COLUMN, "cluster")
    mean = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(points.dimensions))
    ).cast("array<double>")
    centres = (
        assignments.join(points.frame, KEY_COLUMN)
        .groupBy("cluster")
        .agg(mean.alias("centre"))
    )
    schema = "idx bigint, loadings array<double>"
    loadings = create_small_table(
        features.sparkSession,
        schema,
        np.arange(feature_matrix.width),
        points.axes.tolist(),
    )
    feature_params = feature_matrix.columns.frame.join(loadings, "idx").select(
        "feature", "mean", "inverse_deviation", "loadings"
    )
    return ClusterModel(feature_params, centres), assignments


def assign_clusters(features: DataFrame, model: ClusterModel) -> DataFrame:
    """Return each member's nearest ``cluster`` and ``squared_distance``, or nulls if the model has no centres.

    Ties go to the lowest cluster ID. Features that were unseen or constant during training are ignored, and missing
    features are treated as 0.
    """
    centres = model.centres.collect()
    axes = range(len(centres[0].centre) if centres else 0)

    def project(value_col: str) -> Column:
        sums = (
            F.sum(
                F.col(value_col) * F.col("inverse_deviation") * F.col("loadings")[axis]
            )
            for axis in axes
        )
        return F.array(*map(or_zero, sums)).cast("array<double>")

    # Mean-centring would densify the features, so shift the centres by the projected means instead.
    projected_mean = np.array(
        model.features.agg(project("mean")).first()[0] if centres else []
    )

    def build_candidate(cluster: int, centre: list[float]) -> Column:
        distance = sum(
            (F.col("point")[axis] - coord) ** 2
            for axis, coord in enumerate((projected_mean + centre).tolist())
        )
        return F.struct(
            distance.alias("squared_distance"), F.lit(cluster).alias("cluster")
        )

    features_with_params = lookup_join(features, model.features, "feature", "left")
    points = features_with_params.groupBy(KEY_COLUMN).agg(
        project("feature_value").alias("point")
    )
    candidates = F.array(*(build_candidate(row.cluster, row.centre) for row in centres))
    nearest = F.array_min(
        candidates.cast("array<struct<squared_distance: double, cluster: int>>")
    )
    return points.select(KEY_COLUMN, nearest.alias("nearest")).select(
        KEY_COLUMN, "nearest.cluster", "nearest.squared_distance"
    )
