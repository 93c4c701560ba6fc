"""Test column expressions against Python's built-in conversions and hand-computed results."""

import datetime
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortloom.functions import numeric, text
from cohortloom.operators import scoring, splits
from cohortloom.operators.frames import create_small_table
from cohortloom.sources import svmlight
from cohortloom.sources.schemas import MODEL_WEIGHTS_SCHEMA
from tests.support import collect_sorted_rows, session_settings


def evaluate(spark, column_fn, data_type, values) -> list:
    df = create_small_table(
        spark, f"position int, value {data_type}", range(len(values)), values
    )
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", column_fn(F.col("value")))
        )
    ]


@pytest.mark.parametrize("decimals", [3, 6])
def test_format_fixed_point_matches_python_for_ratios_and_rounding_ties(
    spark, decimals
):
    values = [
        count / max_count
        for max_count in (16, 80, 128, 640, 2000, 3200)
        for count in range(max_count + 1)
    ]
    values += [
        5e-7,
        2.5e-6,
        0.9995,
        0.9999995,
        999.9995,
        -0.0625,
        -0.0,
        -1e-9,
        2.0**53,
        1e19,
    ]
    formatted = evaluate(
        spark,
        lambda value: numeric.format_fixed_point(value, decimals),
        "double",
        values,
    )
    assert formatted == [f"{value:.{decimals}f}" for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.floats(-1e18, 1e18), min_size=100, max_size=200))
def test_format_fixed_point_matches_python_for_arbitrary_doubles(spark, values):
    formatted = evaluate(
        spark, lambda value: numeric.format_fixed_point(value, 6), "double", values
    )
    assert formatted == [f"{value:.6f}" for value in values]


def test_to_number_parses_valid_strings_and_returns_null_otherwise(spark):
    valid = {
        "1": 1.0,
        "+1": 1.0,
        "-.5": -0.5,
        "5.": 5.0,
        "5e-1": 0.5,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "1f",
        " 1",
        "1\n",
        "<5",
        "5 mg",
        "١",
        "1,000",
        None,
    ]
    assert evaluate(spark, text.to_number, "string", [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_to_instant_applies_utc_offset_regardless_of_session_timezone(spark):
    valid = [
        "2020-01-01T10:00:00Z",
        "2020-01-01T05:00:00-05",
        "2020-01-01T15:30:00+05:30",
    ]
    invalid = [
        "2020-01-01",
        "2020-01-01T10:00:00",
        "2020-01-01 10:00:00Z",
        "2021-02-29T10:00:00Z",
        "2020-01-01T10:00:60Z",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Denver"}):
        parsed = evaluate(spark, text.to_instant, "string", valid + invalid)
    assert parsed == [datetime.datetime(2020, 1, 1, 10)] * len(valid) + [None] * len(
        invalid
    )


def test_utc_day_before_and_after_epoch(spark):
    timestamps = [
        datetime.datetime(year, 12, 31, 23, 59, 59, 999999, datetime.UTC)
        for year in (1969, 2024)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, text.utc_day, "timestamp", timestamps) == [
            timestamp.date() for timestamp in timestamps
        ]


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate(
        spark, numeric.first_largest, "array<double>", [[0.0, 0.0], [1.0, 2.0, 2.0]]
    ) == [0, 1]


def test_subset_and_bag_assignments_are_unbiased_and_independent(spark):
    num_rows, key = 40_000, F.col("id")
    rows = collect_sorted_rows(
        spark.range(num_rows).select(
            splits.assign_subset(key) == "testing", splits.assign_bags(key)
        )
    )
    cases = [(0.2, np.array([is_test for is_test, _ in rows]))]
    cases += [
        (0.4, np.array([model_id in bags for _, bags in rows]))
        for model_id in range(1, 6)
    ]
    cases += [
        (p * q, mask_a & mask_b)
        for (p, mask_a), (q, mask_b) in itertools.combinations(cases, 2)
    ]
    for probability, mask in cases:
        assert abs(mask.sum() - probability * num_rows) < 4 * np.sqrt(
            num_rows * probability * (1 - probability)
        )


def test_parses_all_features_of_dense_svmlight_line(spark):
    line = "1 " + " ".join(f"{idx}:0.25" for idx in range(svmlight.WIDE_FILE_WIDTH))
    sample = svmlight.parse_valid_samples(
        create_small_table(spark, "line string", [line]), svmlight.WIDE_FILE_WIDTH
    ).first()
    assert sample.indices == list(range(svmlight.WIDE_FILE_WIDTH)) and set(
        sample.feature_values
    ) == {0.25}


def test_scoring_returns_probabilities_on_overflow(spark):
    rows = [
        (0, [0, 1], [1e308, 1e308]),
        (1, [0, 1], [-1e308, -1e308]),
        (2, [0, 1], [1e308, -1e308]),
    ]
    samples = spark.createDataFrame(rows, ["id", "indices", "feature_values"])
    scores = scoring.score_samples(
        samples,
        create_small_table(spark, MODEL_WEIGHTS_SCHEMA, [1, 1], [0, 1], [4.0, 4.0]),
        ["id"],
    )
    assert collect_sorted_rows(scores.select("id", "probability")) == [
        (0, 1.0),
        (1, 0.0),
        (2, 0.5),
    ]
