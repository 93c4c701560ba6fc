"""Test PCA, k-means, Gaussian mixtures and NMF against dense NumPy reference implementations."""

import logging
from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohortloom import limits
from cohortloom.operators import kmeans, matrix, mixture, nmf, pca
from cohortloom.operators.blocks import SparseBlock
from cohortloom.operators.points import build_pca_points
from cohortloom.operators.records import Exports
from cohortloom.plans import clusters, phenotypes_sql
from cohortloom.plans.inputs import all_member_features, allowed_member_features
from cohortloom.plans.inputs_sql import parse_timestamp_sql
from tests import brute_force
from tests.support import (
    add_part_file,
    connect_duckdb,
    export_csv,
    collect_sorted_rows,
    session_settings,
)

FEATURES_SCHEMA = "member_id string, feature string, feature_value double"


def compute_pca_projection(data_dir, table) -> tuple[list[str], np.ndarray]:
    members, _, values = brute_force.read_member_matrix(data_dir, table)
    return members, brute_force.principal_components(values)[0]


def assert_same_up_to_sign(actual, expected):
    assert_allclose(
        actual * np.where(np.sum(actual * expected, axis=0) < 0, -1, 1),
        expected,
        atol=1e-6,
    )


def assert_kmeans_quality(points, assignments, k=3) -> np.ndarray:
    assert set(assignments) == set(range(k))
    distances = brute_force.squared_distances(
        points, np.array([points[assignments == n].mean(axis=0) for n in range(k)])
    )
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert np.mean(distances.argmin(axis=1) == assignments) > 0.95
    assert assigned_distances.sum() < 1.1 * brute_force.min_kmeans_cost(points, k)
    return assigned_distances


def assert_mixture_quality(points, responsibilities):
    log_densities = brute_force.mixture_log_densities(points, responsibilities)
    baseline_log_densities = brute_force.mixture_log_densities(
        points, np.ones((len(points), 1))
    )
    assert (
        np.logaddexp.reduce(log_densities, axis=1).sum() > baseline_log_densities.sum()
    )
    assert (
        np.mean(log_densities.argmax(axis=1) == responsibilities.argmax(axis=1)) > 0.9
    )


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_component_scores_match_pca_of_standardized_matrix(spark, request, folder):
    members, _, values = brute_force.read_member_matrix(
        request.getfixturevalue(folder), "features"
    )
    scores, variances = brute_force.principal_components(values)
    rows = collect_sorted_rows(
        clusters.principal_component_scores(spark, request.getfixturevalue(folder))
    )
    assert [row[:2] for row in rows] == [
        (member, n + 1) for member in members for n in range(min(10, values.shape[1]))
    ]
    actual = np.array([row[2:] for row in rows]).reshape(len(members), -1, 2)
    assert_same_up_to_sign(actual[:, :, 0], scores)
    assert_allclose(actual[0, :, 1], variances, atol=1e-9)


def test_pca_fits_wide_data_without_covariance_matrix(spark, small_dir):
    scores, variances = brute_force.principal_components(
        brute_force.read_member_matrix(small_dir, "features")[2]
    )
    actual = pca.fit_pca(
        matrix.build_feature_matrix(all_member_features(spark, small_dir)),
        covariance_width=0,
    )
    assert_same_up_to_sign(
        np.array([point for _, point in collect_sorted_rows(actual.points)]), scores
    )
    assert_allclose(actual.variances, variances)


def test_sparse_gram_matrix_is_numerically_stable_when_mean_far_exceeds_stddev():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 40)) * (rng.random((300, 40)) < 0.1)
    values[:, 3], values[:, 17], values[:, 20] = (
        1e9 + rng.normal(size=300),
        rng.normal(-50, size=300),
        7,
    )
    means = values.mean(axis=0)
    stddevs = values.std(axis=0, ddof=1)
    inverse_stddevs = np.divide(1, stddevs, out=np.zeros(40), where=stddevs > 0)

    def compute_block_gram(rows):
        block = SparseBlock(
            np.count_nonzero(rows, axis=1),
            np.nonzero(rows)[1],
            rows[rows != 0],
            np.empty(0),
        )
        return matrix.compute_standardized_gram_matrix(block, means, inverse_stddevs)

    standardized = (values - means) * inverse_stddevs
    assert_allclose(
        sum(map(compute_block_gram, np.split(values, [0, 1, 120]))),
        standardized.T @ standardized,
        atol=1e-10,
    )


def test_large_sums_are_aggregated_on_executors(spark, small_dir, as_if_huge):
    _, variances = brute_force.principal_components(
        brute_force.read_member_matrix(small_dir, "features")[2]
    )
    assert_allclose(
        pca.fit_pca(
            matrix.build_feature_matrix(all_member_features(spark, small_dir))
        ).variances,
        variances,
    )


def test_rejects_model_exceeding_size_limit(spark, small_dir):
    with session_settings(spark, {limits.MODEL_BYTES: "10000"}), pytest.raises(
        ValueError, match="fewer features"
    ):
        clusters.feature_correlations(spark, small_dir)


def test_kmeans_converges_near_minimum_cost(spark, data_dir):
    members, points = compute_pca_projection(data_dir, "allowed")
    ids, assignments, distances = zip(
        *collect_sorted_rows(clusters.kmeans_clusters(spark, data_dir))
    )
    assert list(ids) == members
    assert_allclose(
        distances, assert_kmeans_quality(points, np.array(assignments)), atol=1e-6
    )


def test_kmeans_is_robust_to_outliers_of_different_magnitudes(spark):
    rng = np.random.default_rng(5)
    values = np.vstack(
        [rng.normal(centroid, 1, (200, 2)) for centroid in (0, 30)]
        + [[[1e6, 0]], [[1e4, 0]]]
    )
    rows = [
        (f"m{n:03}", f"lab:{axis}", float(value))
        for (n, axis), value in np.ndenumerate(values)
    ]
    clustered = kmeans.cluster(
        build_pca_points(
            matrix.build_feature_matrix(spark.createDataFrame(rows, FEATURES_SCHEMA))
        )
    )
    assert_kmeans_quality(
        brute_force.principal_components(values)[0],
        np.array([row[2] for row in collect_sorted_rows(clustered)]),
    )


def test_clusters_do_not_depend_on_partitioning(spark, small_dir):
    for query in (
        clusters.kmeans_clusters,
        clusters.gaussian_mixture_clusters,
        clusters.nmf_clusters,
    ):
        baseline = collect_sorted_rows(
            query(spark, small_dir).select("member_id", "cluster")
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.enabled": "false",
        }
        with session_settings(spark, shuffle_settings):
            assert (
                collect_sorted_rows(
                    query(spark, small_dir).select("member_id", "cluster")
                )
                == baseline
            )


def test_cluster_count_sweep_includes_all_members_for_each_k(spark, data_dir):
    members, points = compute_pca_projection(data_dir, "allowed")
    label_by_member = dict(
        connect_duckdb(data_dir).sql(phenotypes_sql.DIABETES_PHENOTYPE).fetchall()
    )
    class_counts = Counter(map(label_by_member.get, members))
    sweep = np.array(collect_sorted_rows(clusters.cluster_count_sweep(spark, data_dir)))
    for k in range(2, 7):
        rows = sweep[sweep[:, 0] == k]
        assert list(rows[:, 1]) == list(range(k))
        assert list(rows[:, 2:6].sum(axis=0)) == [
            len(members),
            class_counts[1],
            class_counts[2],
            class_counts[3],
        ]
        assert 0.99 < rows[:, 6].sum() / brute_force.min_kmeans_cost(points, k) < 1.1


def test_gmm_is_stable_and_outperforms_single_gaussian(spark, data_dir):
    members, points = compute_pca_projection(data_dir, "allowed")
    ids, assignments, responsibilities = zip(
        *collect_sorted_rows(clusters.gaussian_mixture_clusters(spark, data_dir))
    )
    assert list(ids) == members and list(assignments) == list(
        np.argmax(responsibilities, axis=1)
    )
    assert_allclose(np.sum(responsibilities, axis=1), 1)
    assert_mixture_quality(points, np.array(responsibilities))


@pytest.mark.parametrize(
    ("members", "distinct"), [(1, 1), (2, 2), (3, 3), (300, 1), (300, 2), (300, 3)]
)
def test_clustering_handles_few_distinct_points(spark, members, distinct):
    rows = [(f"m{n}", "dx:a", float(max(distinct - n, 1)) ** 9) for n in range(members)]
    features = matrix.build_feature_matrix(spark.createDataFrame(rows, FEATURES_SCHEMA))
    points = build_pca_points(features)
    assert kmeans.cluster(points).select("cluster").distinct().count() == distinct
    assert_allclose(
        [sum(row[2]) for row in collect_sorted_rows(mixture.cluster(points))], 1
    )
    assert nmf.factorize(features).errors[-1] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("folder", ["data_dir", "edge_dir"])
def test_nmf_reconstruction_error_is_near_optimal(spark, request, folder):
    members, names, values = brute_force.read_member_matrix(
        request.getfixturevalue(folder), "features"
    )
    rows = collect_sorted_rows(
        clusters.nmf_factors(spark, request.getfixturevalue(folder))
    )
    assert [row[1:3] for row in rows] == [
        (name, component) for name in names + members for component in range(3)
    ]
    h, w = np.split(np.array([row[3] for row in rows]).reshape(-1, 3), [len(names)])
    v = brute_force.scale_by_max(values)
    assert w.min() >= 0 and h.min() >= 0
    assert rows[0][4] == pytest.approx(np.sum((v - w @ h.T) ** 2) / 2)
    assert rows[0][4] < 1.04 * brute_force.min_factorization_error(v)


def test_nmf_error_is_non_increasing_and_passes_are_capped(spark, small_dir):
    errors = nmf.factorize(
        matrix.build_feature_matrix(all_member_features(spark, small_dir)),
        max_passes=8,
        tolerance=0,
    ).errors
    assert len(errors) == 8 and errors == sorted(errors, reverse=True)


def test_nmf_assigns_members_to_highest_weight_component(spark, data_dir):
    members, _, values = brute_force.read_member_matrix(data_dir, "allowed")
    ids, assignments, factors = zip(
        *collect_sorted_rows(clusters.nmf_clusters(spark, data_dir))
    )
    assert list(ids) == members and list(assignments) == list(
        np.argmax(factors, axis=1)
    )
    v = brute_force.scale_by_max(values)
    assert brute_force.factorization_error(
        v, np.array(factors), True
    ) < 1.04 * brute_force.min_factorization_error(v)


def test_cluster_phenotype_contingency_table_for_each_method(spark, small_dir):
    label_by_member = dict(
        connect_duckdb(small_dir).sql(phenotypes_sql.DIABETES_PHENOTYPE).fetchall()
    )
    methods = {
        "gmm": clusters.gaussian_mixture_clusters,
        "kmeans": clusters.kmeans_clusters,
        "nmf": clusters.nmf_clusters,
    }
    expected = []
    for method, query in methods.items():
        pairs = [
            (row[1], label_by_member[row[0]])
            for row in collect_sorted_rows(query(spark, small_dir))
            if row[0] in label_by_member
        ]
        for cluster, size in sorted(Counter(cluster for cluster, _ in pairs).items()):
            label_counts = (
                (label, pairs.count((cluster, label))) for label in (1, 2, 3)
            )
            expected += [
                (method, cluster, label, count, count / size)
                for label, count in label_counts
            ]
    assert (
        collect_sorted_rows(clusters.cluster_class_contingency(spark, small_dir))
        == expected
    )


def test_reports_purity_for_six_clusterings_of_raw_exports(
    spark, data_dir, tmp_path, caplog
):
    connection = connect_duckdb(data_dir)
    for name in Exports._fields:
        export_csv(data_dir, name, tmp_path / f"{name}_INPUT.csv")
    allow_lists_sql = "SELECT list_name, list(entry) FROM code_lists WHERE list_name LIKE '%allow' GROUP BY ALL"
    for name, entries in connection.sql(allow_lists_sql).fetchall():
        (tmp_path / f"{name}.txt").write_text("\n".join(entries))
    label_by_member = dict(connection.sql(phenotypes_sql.DIABETES_PHENOTYPE).fetchall())

    with caplog.at_level(logging.INFO, logger="cohortloom"):
        rows = collect_sorted_rows(clusters.compare_clusterings(spark, str(tmp_path)))
    assert sum("purity of" in message for message in caplog.messages) == 6
    for feature_set, table in (("all", "features"), ("filtered", "allowed")):
        members, points = compute_pca_projection(data_dir, table)
        assignments_by_method = {}
        for method in ("kmeans", "gmm", "nmf"):
            ids, labels, assignments, purities = zip(
                *(row[2:] for row in rows if row[:2] == (feature_set, method))
            )
            assert list(ids) == members and list(labels) == [
                label_by_member.get(member) for member in members
            ]
            contingency = Counter(pair for pair in zip(assignments, labels) if pair[1])
            majority_count = sum(
                max(contingency[cluster, label] for label in (1, 2, 3))
                for cluster in range(3)
            )
            assert set(purities) == {majority_count / contingency.total()}
            assignments_by_method[method] = np.array(assignments)
        assert_kmeans_quality(points, assignments_by_method["kmeans"])
        assert_mixture_quality(points, np.eye(3)[assignments_by_method["gmm"]])
        features = (
            all_member_features if table == "features" else allowed_member_features
        )(spark, data_dir)
        factors = np.array(
            [
                row[1]
                for row in collect_sorted_rows(
                    nmf.factorize(matrix.build_feature_matrix(features)).members
                )
            ]
        )
        scaled = brute_force.scale_by_max(
            brute_force.read_member_matrix(data_dir, table)[2]
        )
        assert np.mean(assignments_by_method["nmf"] == factors.argmax(axis=1)) > 0.99
        min_error = brute_force.min_factorization_error(scaled)
        assert (
            brute_force.factorization_error(scaled, factors, fixed=True)
            < 1.05 * min_error
        )


def test_reassignment_uses_saved_model_fitted_only_on_earlier_records(
    spark, data_dir, tmp_path
):
    connection = connect_duckdb(data_dir)
    time_columns = {
        name: column
        for name in Exports._fields
        for column in connection.table(name).columns
        if "time" in column
    }
    for name in (*Exports._fields, "code_lists"):
        cutoff_filter = (
            f"{parse_timestamp_sql(time_columns[name])} < '2022-01-01'"
            if name in time_columns
            else "true"
        )
        add_part_file(
            tmp_path / "earlier",
            name,
            connection.sql(f"FROM {name} WHERE {cutoff_filter}").to_arrow_table(),
        )
    train_members, train_names, train_values = brute_force.read_member_matrix(
        tmp_path / "earlier", "allowed"
    )
    members, names, current_values = brute_force.read_member_matrix(data_dir, "allowed")

    scale = np.where(
        train_values.std(axis=0) > 0, train_values.std(axis=0, ddof=1), np.inf
    )
    components = np.linalg.svd(
        (train_values - train_values.mean(axis=0)) / scale, full_matrices=False
    )[2][:10].T
    aligned_values = current_values[:, [names.index(name) for name in train_names]]
    train_points, points = (
        ((values - train_values.mean(axis=0)) / scale) @ components
        for values in (train_values, aligned_values)
    )

    reassignments = clusters.cluster_reassignment_job(
        spark, data_dir, f"{tmp_path}/model"
    )
    ids, old_clusters, new_clusters, distances = zip(
        *collect_sorted_rows(reassignments)
    )
    assert (
        list(ids) == members
        and [
            member_id
            for member_id, cluster in zip(ids, old_clusters)
            if cluster is not None
        ]
        == train_members
    )
    assignments = np.array([cluster for cluster in old_clusters if cluster is not None])
    assert_kmeans_quality(train_points, assignments)
    centroids = np.array(
        [train_points[assignments == n].mean(axis=0) for n in range(3)]
    )
    expected = brute_force.squared_distances(points, centroids)
    assert list(new_clusters) == expected.argmin(axis=1).tolist()
    assert_allclose(distances, expected.min(axis=1), rtol=1e-6)


def test_reassignment_returns_null_clusters_without_earlier_records(spark, small_dir):
    reassignments = clusters.cluster_reassignment_job(
        spark, small_dir, before="1900-01-01T00:00:00Z"
    )
    assert {row[1:] for row in collect_sorted_rows(reassignments)} == {
        (None, None, None)
    }
