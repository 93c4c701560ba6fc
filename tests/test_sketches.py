"""Test that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.operators import cohorts
from cohortloom.plans import evaluation, statistics, statistics_sql
from cohortloom.plans.inputs import read_events_and_mortality
from cohortloom.plans.inputs_sql import COHORT_EVENTS_CTE, SCORES_CTES
from tests import brute_force
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["data_dir", "edge_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_patients_per_code(spark, tables):
    exact = (
        connect_duckdb(tables)
        .sql(
            f"""WITH {COHORT_EVENTS_CTE} SELECT cohort, event_id, count(*), count(DISTINCT patient_id)
        FROM cohort_events WHERE event_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
        )
        .fetchall()
    )
    estimated = collect_sorted_rows(statistics.approx_patients_per_code(spark, tables))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimate[3] - expected[3]) <= 0.05 * expected[3] + 2
        for estimate, expected in zip(estimated, exact)
    )


def test_duplicate_rows_do_not_change_patient_estimates(spark, data_dir):
    events_df = cohorts.with_cohort(*read_events_and_mortality(spark, data_dir))
    expected_df, actual_df = map(
        cohorts.approx_patients_per_code, (events_df, events_df.union(events_df))
    )
    assert collect_sorted_rows(expected_df.drop("event_count")) == collect_sorted_rows(
        actual_df.drop("event_count")
    )


def test_utilization_quantiles(spark, tables):
    patients = connect_duckdb(tables).sql(statistics_sql.PATIENT_UTILIZATION)
    estimated = collect_sorted_rows(
        statistics.approx_utilization_quantiles(spark, tables)
    )
    assert len({row[:3] for row in estimated}) == len(estimated) == 30
    for cohort, metric, percentile, count, estimate in estimated:
        values = (
            patients.filter(f"cohort = '{cohort}' AND {metric} IS NOT NULL")
            .select(metric)
            .fetchnumpy()[metric]
        )
        target_rank = count * percentile / 100
        tolerance = 0.001 * count + 1
        assert count == len(values) and estimate in values
        assert (
            np.sum(values < estimate) + 1 - tolerance
            <= target_rank
            <= np.sum(values <= estimate) + tolerance
        )


def test_frequent_codes(spark, tables):
    exact = connect_duckdb(tables).sql(f"""WITH {COHORT_EVENTS_CTE}
        SELECT cohort, event_id, regexp_extract(event_id, '^(DIAG|DRUG|LAB)') AS kind,
            sum(count(*)) OVER (PARTITION BY cohort, kind)::BIGINT, count(*)
        FROM cohort_events WHERE kind <> '' GROUP BY cohort, event_id""").fetchall()
    exact_counts = {row[:4]: row[4] for row in exact}
    estimated_counts = {
        row[:4]: row[4]
        for row in collect_sorted_rows(statistics.approx_frequent_codes(spark, tables))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * key[3]
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.008 * key[3]
            and abs(estimate - exact_counts[key]) <= 0.001 * key[3]
        )


def test_finds_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    code = (
        F.when(row_id % 100 == 0, "often")
        .when(row_id % 250 == 1, "seldom")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(500_000).select(
        F.lit("alive").alias("cohort"), F.concat(F.lit("LAB"), code).alias("event_id")
    )
    [row] = cohorts.approx_frequent_codes(events_df).collect()
    assert (row.event_id, row.total) == ("LABoften", 500_000) and abs(
        row.approx_count - 5000
    ) <= 500


def test_model_auc(spark, tables):
    exact = connect_duckdb(tables).sql(
        f"""WITH {SCORES_CTES}
        SELECT model_id, file_name, list(probability), list(label) FROM scores GROUP BY ALL ORDER BY 1, 2"""
    )
    estimated = collect_sorted_rows(evaluation.approx_model_auc(spark, tables))
    for row, (model_id, file_name, scores, labels) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert row[:4] == (model_id, file_name, sum(labels), labels.count(0))
        assert row[4] == pytest.approx(
            brute_force.auc(np.array(scores), np.array(labels)), abs=0.002
        )
