"""Test stochastic and full-batch gradient descent against a reference loop over dense rows."""

import logging
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.operators import sgd
from cohortloom.plans import feature_etl_sql, merges, prediction, samples
from cohortloom.sources.stored import VersionStore
from cohortloom.sources.svmlight import DEFAULT_WIDTH, read_sample_table
from tests import brute_force
from tests.support import connect_duckdb, collect_sorted_rows, session_settings


def to_dense_vector(weights_df, width=DEFAULT_WIDTH, column="weight") -> np.ndarray:
    table = weights_df.toArrow()
    dense = np.zeros(width)
    dense[table["idx"].to_numpy()] = table[column].fill_null(0.0).to_numpy()
    return dense


def filter_by_model(df, model_id):
    return df.filter(F.col("model_id") == model_id)


@pytest.fixture(params=["data_dir", "edge_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "step",
    [sgd.SGDParams(0.1, 0.05), sgd.SGDParams(0.5, 0.999), sgd.SGDParams(0.5, 1.0)],
)
def test_segmented_training_matches_single_pass(spark, small_dir, step):
    keys, x, y = brute_force.samples(small_dir, "train")
    with session_settings(
        spark, {limits.TASK_ENTRIES: str(800 // sgd.TASKS_PER_SEGMENT)}
    ):
        trained = sgd.train(read_sample_table(spark, small_dir, "train"), {7: step})
    expected_weights, expected_probs = brute_force.fit_sgd(x, y, *step)
    assert len({Path(file).parent for file in trained.predicted.inputFiles()}) > 2
    assert_allclose(to_dense_vector(trained.weights), expected_weights, atol=1e-12)
    assert_allclose(
        collect_sorted_rows(trained.predicted.select("line_no", "probability")),
        np.c_[keys, expected_probs],
        atol=1e-12,
    )


def test_segment_training_buffers_at_most_one_batch(spark, monkeypatch):
    def run_monitored_segment(steps, batches, run_segment=sgd._run_leg):
        buffer_deltas = []

        def monitor_batches():
            for batch in batches:
                buffer_deltas.append(batch.num_rows - batch["position"].null_count)
                if sum(buffer_deltas) > 7:
                    raise MemoryError("more than a batch of samples is held")
                yield batch

        for result in run_segment(steps, monitor_batches()):
            buffer_deltas.append(result["position"].null_count - result.num_rows)
            yield result

    rows = [
        (n, n % 3 % 2, [n % 5, 5 + n // 4][: n % 7], [1.0, n / 50][: n % 7])
        for n in range(100)
    ]
    schema = "line_no long, label int, indices array<int>, feature_values array<double>"
    weight_rows = [
        (model_id, idx, idx / 40 * model_id)
        for model_id in (1, 2, 3)
        for idx in range(0, 40, 2)
    ]
    initial_weights_df = spark.createDataFrame(
        weight_rows, "model_id long, idx long, weight double"
    )
    monkeypatch.setattr(sgd, "_run_leg", run_monitored_segment)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        samples_df = spark.createDataFrame(rows[::-1], schema)
        params_by_model = dict.fromkeys((1, 2, 3), sgd.SGDParams())
        trained = sgd.train(
            samples_df, params_by_model, bags=F.lit([1, 2]), start=initial_weights_df
        )
    _, x, y = brute_force.to_dense_dataset(rows, 40)
    for model_id in params_by_model:
        expected = to_dense_vector(filter_by_model(initial_weights_df, model_id), 40)
        for features, label in zip(x, y) if model_id < 3 else ():
            expected += (
                0.01 * (label - brute_force.sigmoid(features @ expected)) * features
            )
        assert_allclose(
            to_dense_vector(filter_by_model(trained.weights, model_id), 40),
            expected,
            atol=1e-12,
        )
    assert trained.predicted.count() == 200


def test_train_averaged_weights_shards_by_size(spark, small_dir):
    keys, x, y = brute_force.samples(small_dir, "train")
    samples_df = read_sample_table(spark, small_dir, "train")
    shard_by_key = dict(
        collect_sorted_rows(
            samples_df.select(
                "line_no", F.pmod(F.xxhash64("line_no"), F.lit(-(-len(y) // 20)))
            )
        )
    )
    shards, expected = np.array([shard_by_key[key] for key in keys]), np.zeros(
        DEFAULT_WIDTH
    )
    for _ in range(3):
        shard_masks = (shards == shard for shard in np.unique(shards))
        expected = sum(
            mask.mean() * brute_force.fit_sgd(x[mask], y[mask], start=expected)[0]
            for mask in shard_masks
        )
    assert_allclose(
        sgd.train_averaged(samples_df, DEFAULT_WIDTH, epochs=3, shard_size=20),
        expected,
        atol=1e-12,
    )


def test_retrain_warm_starts_from_saved_weights_and_is_idempotent(
    spark, tables, tmp_path
):
    _, x, y = brute_force.samples(tables, "train")
    train_indices = {
        idx for row in brute_force.read_sample_rows(tables, "train") for idx in row[2]
    }
    saved_models = (
        connect_duckdb(tables)
        .sql("SELECT model_id, list(idx), list(weight) FROM model_weights GROUP BY ALL")
        .fetchall()
    )
    merges.model_store_retrain(spark, tables, str(tmp_path))
    retrained_df = merges.model_store_retrain(spark, tables, str(tmp_path))
    for model_id, indices, weights in saved_models:
        initial_weights = brute_force.to_dense_dataset(
            [(0, 0, indices, weights)], DEFAULT_WIDTH
        ).x[0]
        model_df = filter_by_model(retrained_df, model_id)
        assert collect_sorted_rows(model_df.select("idx", F.isnull("old_weight"))) == [
            (idx, idx not in indices) for idx in sorted(train_indices.union(indices))
        ]
        assert_allclose(
            to_dense_vector(model_df, column="old_weight"), initial_weights, rtol=0
        )
        assert_allclose(
            to_dense_vector(model_df),
            brute_force.fit_sgd(x, y, start=initial_weights)[0],
            atol=1e-12,
        )


def test_ensemble_job_scores_and_test_auc_match_reference(spark, tables, tmp_path):
    sample_rows = (
        connect_duckdb(tables)
        .sql(feature_etl_sql.COUNT_SAMPLES)
        .order("patient_id")
        .fetchall()
    )
    feature_pairs = [
        np.array([pair.split(":") for pair in line.split()[1:]], float)
        for _, _, line, _ in sample_rows
    ]
    width = int(max(pairs[-1, 0] for pairs in feature_pairs)) + 1
    sparse_rows = [
        (*sample[:2], pairs[:, 0].astype(int), pairs[:, 1])
        for sample, pairs in zip(sample_rows, feature_pairs)
    ]
    _, x, y = brute_force.to_dense_dataset(sparse_rows, width)

    scored_rows = collect_sorted_rows(
        prediction.events_to_ensemble_job(spark, tables, str(tmp_path))
    )
    assert [row[:3] for row in scored_rows] == [
        (patient_id, label, subset) for patient_id, label, _, subset in sample_rows
    ]
    assert all(
        bags == [] for _, _, subset, bags, _ in scored_rows if subset == "testing"
    )
    bag_masks = (
        np.array([model_id in row[3] for row in scored_rows])
        for model_id in range(1, 6)
    )
    expected = np.mean(
        [
            brute_force.sigmoid(x @ brute_force.fit_sgd(x[mask], y[mask])[0])
            for mask in bag_masks
        ],
        axis=0,
    )
    assert_allclose([row[4] for row in scored_rows], expected, atol=1e-12)

    test_mask = np.array([row[2] == "testing" for row in scored_rows])
    auc = (
        spark.read.parquet(VersionStore(spark, f"{tmp_path}/roc").newest_path())
        .agg(F.max("auc"))
        .first()[0]
    )
    has_both_labels = len(set(y[test_mask])) == 2
    assert auc == (
        pytest.approx(brute_force.auc(expected[test_mask].round(9), y[test_mask]))
        if has_both_labels
        else None
    )


def test_ensemble_job_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def fail_after_partial_write(weights, path):
        weights.limit(1).write.parquet(path)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(prediction, "save_models", fail_after_partial_write)
        prediction.events_to_ensemble_job(spark, small_dir, str(tmp_path))
    resumed_df = prediction.events_to_ensemble_job(
        spark, f"{tmp_path}/the events are not read again", str(tmp_path)
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        prediction.events_to_ensemble_job(spark, small_dir)
    )
