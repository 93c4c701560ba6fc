"""Test parallel training against its exact optimum and a single sequential pass."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from cohortloom.operators.blocks import checkpoint_rows
from cohortloom.operators.sgd import SGDParams
from cohortloom.plans import feature_etl, merges
from cohortloom.sources.svmlight import (
    WIDE_FILE_WIDTH,
    DEFAULT_WIDTH,
    read_sample_table,
    read_samples,
)
from cohortloom.stores.daily_models import DailyModelStore
from cohortloom.streaming import daily_refresh
from tests import brute_force
from tests.brute_force import auc, solve_implicit_steps, log_loss, sigmoid
from tests.support import (
    add_part_file,
    connect_duckdb,
    failing_publication,
    collect_sorted_rows,
)
from tests.test_gradient_descent import filter_by_model, to_dense_vector


def log_loss_reduction(probabilities, y) -> float:
    return np.log(2) - log_loss(probabilities, y)


def read_model_weights(data_dir) -> dict[int, np.ndarray]:
    rows = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT model_id, 0, list(idx), list(weight) FROM model_weights GROUP BY 1"
        )
        .fetchall()
    )
    return {
        row[0]: brute_force.to_dense_dataset([row], DEFAULT_WIDTH).x[0] for row in rows
    }


def test_reads_all_exported_samples_when_wider_than_default(spark, data_dir, tmp_path):
    exported_df = feature_etl.export_count_features(
        spark, data_dir, str(tmp_path), layout="parquet"
    )
    loaded_samples = read_samples(spark, f"{tmp_path}/samples")
    assert (
        loaded_samples.height == exported_df.count()
        and loaded_samples.width > DEFAULT_WIDTH
    )


def test_parallel_retrain_warm_starts_from_saved_weights_and_is_idempotent(
    spark, small_dir, tmp_path
):
    _, x, y = brute_force.samples(small_dir, "train")
    merges.parallel_model_store_retrain(spark, small_dir, str(tmp_path))
    retrained_df = merges.parallel_model_store_retrain(spark, small_dir, str(tmp_path))
    for model_id, initial_weights in read_model_weights(small_dir).items():
        assert_allclose(
            to_dense_vector(filter_by_model(retrained_df, model_id)),
            solve_implicit_steps(x, y, start=initial_weights),
            atol=1e-3,
        )


def test_daily_refresh_scores_before_training_across_batches_and_failures(
    spark, data_dir, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    job = daily_refresh.stream_daily_model_refresh
    add_part_file(
        input_dir, "model_weights", pq.read_table(f"{data_dir}/model_weights.parquet")
    )
    timestamp_sql = "if(line_no % 3 < 2, TIMESTAMPTZ '2024-01-01 23:30:00+00' + INTERVAL (line_no % 3) HOUR, NULL)"
    lines = connect_duckdb(data_dir).sql(
        f"SELECT * REPLACE ({timestamp_sql} AS observed_at) FROM sample_lines ORDER BY line_no % 3"
    )
    table = lines.to_arrow_table()
    add_part_file(input_dir, "sample_lines", table[: len(table) // 2])
    job(spark, input_dir, output_dir)
    add_part_file(input_dir, "sample_lines", table[len(table) // 2 :])
    for failure_point in ("after", "before", "after"):
        with failing_publication(failure_point), pytest.raises(StreamingQueryException):
            job(spark, input_dir, output_dir)
    result_df = job(spark, input_dir, output_dir)

    keys, x, y = brute_force.samples(data_dir, "train", "validate")
    for model_id, weights in read_model_weights(data_dir).items():
        (expected, baseline), sequential_weights = np.zeros((2, len(y))), weights
        for day_mask in (keys % 3 == day for day in range(3)):
            expected[day_mask], baseline[day_mask] = sigmoid(
                x[day_mask] @ weights
            ), sigmoid(x[day_mask] @ sequential_weights)
            weights = solve_implicit_steps(x[day_mask], y[day_mask], start=weights)
            sequential_weights, _ = brute_force.fit_sgd(
                x[day_mask], y[day_mask], start=sequential_weights
            )
        _, line_nos, days, _, actual = map(
            np.array, zip(*collect_sorted_rows(filter_by_model(result_df, model_id)))
        )
        assert (line_nos == keys).all() and [day and day.day for day in days] == [
            (1, 2, None)[key % 3] for key in keys
        ]
        assert_allclose(actual, expected, atol=1e-3)
        assert_allclose(
            to_dense_vector(
                filter_by_model(DailyModelStore(spark, output_dir).weights(), model_id)
            ),
            weights,
            atol=2e-3,
        )
        assert (
            log_loss(actual, y) <= log_loss(baseline, y) + 0.01
            and auc(actual, y) >= auc(baseline, y) - 0.01
        )
