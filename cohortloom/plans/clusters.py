"""Member feature scaling, dimensionality reduction, clustering, and cluster evaluation against phenotype labels."""

from __future__ import annotations

import functools
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import first_largest
from cohortloom.operators import (
    cluster_model,
    kmeans,
    matrix,
    member_features,
    mixture,
    nmf,
    pca,
    phenotype,
    purity,
    records,
)
from cohortloom.operators.frames import create_small_table, union_all
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.points import build_pca_points
from cohortloom.plans.inputs import (
    all_member_features,
    allowed_member_features,
    load_member_labels,
)
from cohortloom.scratch import pin, materialize_with_size, new_scratch_path
from cohortloom.session import run_concurrently
from cohortloom.sources.health_exports import (
    materialize_exports,
    read_export_files,
    read_export_tables,
    read_list_files,
)
from cohortloom.sources.tables import read_table

LOG = logging.getLogger(__name__)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale allow-listed member features, including implicit zeros, to mean 0 and standard deviation 1."""
    return matrix.standardize_cells(_build_allowed_matrix(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between allow-listed features to identify redundant ones."""
    return matrix.compute_correlations(_build_allowed_matrix(spark, data_dir))


def principal_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's scores on the top ten principal components of all standardized features."""
    points, variances, _ = pca.fit_pca(
        matrix.build_feature_matrix(all_member_features(spark, data_dir))
    )
    scores = points.select("member_id", F.posexplode("point").alias("slot", "score"))
    variance = F.get(F.lit(variances.tolist()).cast("array<double>"), "slot")
    return scores.select(
        "member_id",
        (F.col("slot") + 1).alias("component"),
        "score",
        variance.alias("variance"),
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=3) on PCA-reduced allow-listed features and return assignments with centroid distances."""
    return kmeans.cluster(
        build_pca_points(_build_allowed_matrix(spark, data_dir))
    ).drop("k")


def fit_clustering(
    spark: SparkSession, data_dir: str, model_dir: str, before: str | None = None
) -> DataFrame:
    """Fit and save the ``kmeans_clusters`` model, and return each member's cluster.

    If ``before`` is set, only records before that timestamp are used. Feature names, scaling parameters and PCA
    components are saved as ``features``, and centroids as ``centres``.
    """
    exports = read_export_tables(spark, data_dir)
    train_exports = (
        records.filter_recorded_before(exports, before) if before else exports
    )
    model, assignments = cluster_model.fit(
        member_features.features(
            train_exports, read_table(spark, data_dir, "code_lists")
        )
    )
    for name, table in model._asdict().items():
        table.write.parquet(f"{model_dir}/{name}")
    return assignments


def assign_to_clusters(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Assign each member with an allow-listed record to the nearest cluster of a saved model, without refitting."""
    model_tables = (
        spark.read.parquet(f"{model_dir}/{name}")
        for name in cluster_model.ClusterModel._fields
    )
    return cluster_model.assign_clusters(
        allowed_member_features(spark, data_dir),
        cluster_model.ClusterModel(*model_tables),
    )


def cluster_reassignment_job(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    before: str = "2022-01-01T00:00:00Z",
) -> DataFrame:
    """Fit and save a model on records before the cutoff, then reassign members to its clusters using all records."""
    model_dir = model_dir or new_scratch_path(spark, "clustering")
    old_assignments = fit_clustering(
        spark, data_dir, model_dir, before
    ).withColumnRenamed("cluster", "old_cluster")
    assignments = assign_to_clusters(spark, data_dir, model_dir).join(
        old_assignments, "member_id", "left"
    )
    return assignments.select("member_id", "old_cluster", "cluster", "squared_distance")


def gaussian_mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft assignments from a three-component Gaussian mixture fitted to PCA-reduced allow-listed features."""
    return mixture.cluster(build_pca_points(_build_allowed_matrix(spark, data_dir)))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, cost and phenotype counts of each k-means cluster for k from 2 to 6, to help choose k."""
    assignments, labels = run_concurrently(
        spark,
        [
            lambda: kmeans.cluster(
                build_pca_points(_build_allowed_matrix(spark, data_dir)), range(2, 7)
            ),
            lambda: materialize_with_size(load_member_labels(spark, data_dir)),
        ],
    )
    classes = {
        "cases": phenotype.CASE,
        "controls": phenotype.CONTROL,
        "others": phenotype.OTHER,
    }
    return (
        lookup_join(assignments, labels, "member_id", "left")
        .groupBy("k", "cluster")
        .agg(
            F.count("*").alias("members"),
            *(
                F.count_if(F.col("label") == label).alias(name)
                for name, label in classes.items()
            ),
            F.sum("squared_distance").alias("cost"),
        )
    )


def nmf_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-component NMF on all features and return the member weights and feature loadings."""
    features = matrix.build_feature_matrix(all_member_features(spark, data_dir))
    member_factors, loadings, errors = nmf.factorize(features)
    feature_factors = create_small_table(
        spark,
        "idx bigint, factors array<double>",
        np.arange(features.width),
        loadings.tolist(),
    )
    factor_dfs = [
        member_factors.select(
            F.lit("member").alias("side"), F.col("member_id").alias("name"), "factors"
        ),
        lookup_join(feature_factors, features.columns, "idx").select(
            F.lit("feature"), "feature", "factors"
        ),
    ]
    entries = (
        factor_dfs[0]
        .union(factor_dfs[1])
        .select("side", "name", F.posexplode("factors").alias("component", "weight"))
    )
    return entries.withColumn("error", F.lit(errors[-1]))


def nmf_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to the highest-weighted of three NMF components of the allow-listed features."""
    return _assign_nmf_clusters(_build_allowed_matrix(spark, data_dir))


def cluster_class_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate clusters against cases, controls and others for each method, using allow-listed features."""
    assignments, labels = run_concurrently(
        spark,
        [
            lambda: _cluster_with_all_methods(_build_allowed_matrix(spark, data_dir)),
            lambda: materialize_with_size(load_member_labels(spark, data_dir)),
        ],
    )
    labelled = lookup_join(assignments, labels, "member_id").withColumn(
        "cluster", F.struct("method", "cluster")
    )
    return purity.build_contingency_table(labelled).select(
        "cluster.*", "label", "members", "share"
    )


def compare_clusterings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster members by k-means, Gaussian mixture and NMF, on all and on allow-listed features, and log purity.

    ``input_dir`` contains the four CSV exports and the allow-lists ``dx_allow.txt``, ``med_allow.txt`` and
    ``lab_allow.txt``. Each phenotype criterion uses its default code list unless the directory provides an override.
    """
    exports = materialize_exports(read_export_files(spark, input_dir))
    code_lists = read_list_files(spark, input_dir, complete=True)

    def cluster_feature_set(
        feature_set: str, allow_lists: DataFrame | None
    ) -> DataFrame:
        features = matrix.build_feature_matrix(
            member_features.features(exports, allow_lists)
        )
        return _cluster_with_all_methods(features).withColumn(
            "feature_set", F.lit(feature_set)
        )

    *runs, labels = run_concurrently(
        spark,
        [
            functools.partial(cluster_feature_set, "all", None),
            functools.partial(cluster_feature_set, "filtered", code_lists),
            lambda: materialize_with_size(phenotype.labels(exports, code_lists)),
        ],
    )
    run_keys = ["feature_set", "method"]
    assignments = pin(lookup_join(union_all(runs), labels, "member_id", "left"))
    purities = materialize_with_size(
        purity.compute_purity(assignments, run_keys).select(*run_keys, "purity")
    )
    for feature_set, method, value in sorted(purities.frame.collect()):
        LOG.info("purity of %s on %s features: %.5f", method, feature_set, value)
    return lookup_join(assignments, purities, run_keys, "left").select(
        *run_keys, "member_id", "label", "cluster", "purity"
    )


def _build_allowed_matrix(spark: SparkSession, data_dir: str) -> matrix.FeatureMatrix:
    return matrix.build_feature_matrix(allowed_member_features(spark, data_dir))


def _assign_nmf_clusters(features: matrix.FeatureMatrix) -> DataFrame:
    member_factors = nmf.factorize(features).members
    return member_factors.select(
        "member_id", first_largest(F.col("factors")).alias("cluster"), "factors"
    )


def _cluster_with_all_methods(features: matrix.FeatureMatrix) -> DataFrame:
    spark = features.rows.frame.sparkSession

    def cluster_pca_points() -> list[DataFrame]:
        points = build_pca_points(features)
        return run_concurrently(
            spark, [lambda: kmeans.cluster(points), lambda: mixture.cluster(points)]
        )

    pca_results, nmf_result = run_concurrently(
        spark, [cluster_pca_points, lambda: _assign_nmf_clusters(features)]
    )
    results = zip(("kmeans", "gmm", "nmf"), [*pca_results, nmf_result])
    return union_all(
        df.select(F.lit(method).alias("method"), "member_id", "cluster")
        for method, df in results
    )
