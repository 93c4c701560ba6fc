"""Streaming jobs must match the batch result across multiple input files, failures and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortloom import limits
from cohortloom.operators.records import Exports
from cohortloom.plans.inputs_sql import FEED_LINES_CTES
from cohortloom.sources.tables import read_table, stream_table
from cohortloom.stores.count_features import CountFeatureStore
from cohortloom.streaming import (
    alerts,
    model_quality,
    online_learning,
    patient_summary,
    phenotype_labels,
    window_features,
)
from cohortloom.streaming import final_results_sql as stated
from tests import brute_force
from tests.support import (
    add_part_file,
    arrow_table,
    assert_matches_sql,
    day,
    failing_publication,
    collect_sorted_rows,
    session_settings,
    write_tables,
)

# Maps each job to its reference SQL, streaming tables and static tables.
STREAMING_JOBS = {
    alerts.stream_ensemble_alerts: (
        stated.ENSEMBLE_ALERTS,
        ["sample_lines"],
        ["model_weights"],
    ),
    model_quality.stream_daily_model_quality: (
        stated.DAILY_MODEL_QUALITY,
        ["sample_lines"],
        ["model_weights"],
    ),
    patient_summary.stream_feed_patient_summary: (
        stated.FEED_PATIENT_SUMMARY,
        ["event_feed"],
        ["mortality"],
    ),
    window_features.stream_window_features: (
        stated.WINDOW_FEATURES,
        ["patient_events"],
        ["mortality"],
    ),
    phenotype_labels.stream_phenotype_labels: (
        stated.PHENOTYPE_LABELS,
        Exports._fields,
        ["code_lists"],
    ),
}
parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", STREAMING_JOBS, ids=lambda job: job.__name__
)


def run_stream_with_failures(
    spark, job, source_dir, work_dir, streaming_tables, static_tables, order=None
):
    """Run the job on three batches, restarting after failures before the second commit and just after the third."""
    input_dir = f"{work_dir}/inbox"
    output_dir = f"{work_dir}/output"
    for name in static_tables:
        add_part_file(input_dir, name, pq.read_table(f"{source_dir}/{name}.parquet"))
    for batch_index, failure_point in enumerate([None, "before", "after"]):
        for seed, name in enumerate(streaming_tables):
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            row_indices = (
                np.argsort(table[order])
                if order
                else np.random.default_rng(seed).permutation(len(table))
            )
            add_part_file(
                input_dir, name, table.take(np.array_split(row_indices, 3)[batch_index])
            )
        if failure_point:
            with failing_publication(failure_point), pytest.raises(
                StreamingQueryException
            ):
                job(spark, input_dir, output_dir)
        result = job(spark, input_dir, output_dir)
    return result


@parametrize_streaming_jobs
def test_stream_matches_sql_on_full_tables(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), STREAMING_JOBS[job][0], data_dir)


@parametrize_streaming_jobs
def test_stream_matches_sql_on_edge_cases(spark, edge_dir, job):
    assert_matches_sql(job(spark, edge_dir), STREAMING_JOBS[job][0], edge_dir)


@parametrize_streaming_jobs
def test_empty_tables_produce_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sample_lines"):
        stream_table(spark, str(tmp_path), "sample_lines")


@parametrize_streaming_jobs
def test_shuffled_batches_with_failures_and_restarts(spark, small_dir, tmp_path, job):
    sql, streaming_tables, static_tables = STREAMING_JOBS[job]
    assert_matches_sql(
        run_stream_with_failures(
            spark, job, small_dir, tmp_path, streaming_tables, static_tables
        ),
        sql,
        small_dir,
    )


def test_online_learning_predicts_before_training_regardless_of_batch_boundaries(
    spark, small_dir, tmp_path
):
    keys, x, y = brute_force.samples(small_dir, "train", "validate")
    weights, predictions = brute_force.fit_sgd(x, y)
    expected = np.c_[keys, y, predictions, np.array(predictions) > 0.5]
    job = online_learning.stream_predict_then_learn
    incremental_result = run_stream_with_failures(
        spark, job, small_dir, tmp_path, ["sample_lines"], [], order="line_no"
    )
    for result in (incremental_result, job(spark, small_dir)):
        np.testing.assert_allclose(collect_sorted_rows(result), expected, atol=1e-12)
    _, indices, saved_weights = zip(
        *collect_sorted_rows(
            online_learning.model_store(spark, f"{tmp_path}/output").weights()
        )
    )
    np.testing.assert_allclose(saved_weights, weights[list(indices)], atol=1e-12)


def test_invalid_feed_lines_are_quarantined_exactly_once(spark, edge_dir, tmp_path):
    job = patient_summary.stream_feed_patient_summary
    run_stream_with_failures(spark, job, edge_dir, tmp_path, *STREAMING_JOBS[job][1:])
    invalid_lines_sql = "SELECT line_no, status AS reason FROM feed_lines WHERE status NOT IN ('valid', 'blank', 'header')"
    quarantine = (
        patient_summary.quarantine_table(spark, f"{tmp_path}/output")
        .read()
        .select("line_no", "reason")
    )
    assert_matches_sql(
        quarantine, f"WITH {FEED_LINES_CTES} {invalid_lines_sql}", edge_dir
    )


def test_backlog_processing_limits_files_per_batch_and_uses_rocksdb_state_store(
    spark, edge_dir, tmp_path
):
    input_dir = f"{tmp_path}/inbox"
    feed = pq.read_table(f"{edge_dir}/event_feed.parquet")
    add_part_file(
        input_dir, "mortality", pq.read_table(f"{edge_dir}/mortality.parquet")
    )
    for row_indices in np.array_split(np.arange(len(feed)), 4):
        add_part_file(input_dir, "event_feed", feed.take(row_indices))
    with session_settings(spark, {limits.FILES_PER_BATCH: "2"}):
        summary = patient_summary.stream_feed_patient_summary(
            spark, input_dir, f"{tmp_path}/output"
        )
    assert_matches_sql(summary, stated.FEED_PATIENT_SUMMARY, edge_dir)
    offset_files = sorted(tmp_path.glob("output/checkpoint/offsets/[0-9]*"))
    assert len(offset_files) == 2 and "RocksDB" in offset_files[0].read_text()


def test_running_stream_expires_features_when_null_value_event_advances_window(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "inbox",
        patient_events=[(1, "LAB1", None, day(0), 1.0)],
        mortality=[],
    )
    mortality = read_table(spark, input_dir, "mortality")
    output_dir = f"{tmp_path}/output"
    features = CountFeatureStore(spark, output_dir, mortality).features
    query = window_features.start(
        stream_table(spark, input_dir, "patient_events"),
        mortality,
        output_dir,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(features.read()) == [(1, "LAB1", day(0), 1)]
        add_part_file(
            input_dir,
            "patient_events",
            arrow_table("patient_events", [(1, None, None, day(2001), None)]),
        )
        query.processAllAvailable()
        assert collect_sorted_rows(features.read()) == []
    finally:
        query.stop()
