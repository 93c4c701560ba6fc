"""Test that operators return the same rows under repeated simulated executor loss."""

import contextlib
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from cohortloom.llm import queries
from tests.support import collect_sorted_rows


@contextlib.contextmanager
def losing_executors(spark):
    """Drop all shuffle output and cached blocks while jobs run, at most once per job to avoid exhausting retries."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()

    def inject_failures() -> set[int]:
        affected_jobs = set()
        while not stop_event.wait(0.05):
            active_jobs = set(sc.statusTracker().getActiveJobsIds())
            if active_jobs and not active_jobs & affected_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                affected_jobs |= active_jobs | set(
                    sc.statusTracker().getActiveJobsIds()
                )
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.perplexity_filter,
        queries.archive_round_trip,
        queries.line_frequency_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, small_dir, query):
    expected = collect_sorted_rows(query(spark, small_dir))
    with losing_executors(spark):
        assert collect_sorted_rows(query(spark, small_dir)) == expected
