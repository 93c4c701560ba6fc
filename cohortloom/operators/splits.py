"""Deterministic splits and subsamples. Draws hash the row's key, so they do not depend on row order or partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import deterministic_uniform
from cohortloom.operators.ordering import add_row_numbers

SUBSETS = ("training", "testing")
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_NUM_FOLDS = 5
DEFAULT_NUM_REPEATS = 5
DEFAULT_NUM_MODELS = 5
DEFAULT_SAMPLE_RATIO = 0.4


def assign_subset(key: Column, test_fraction: float = DEFAULT_TEST_FRACTION) -> Column:
    """Assign each key independently to ``testing`` with probability ``test_fraction``, otherwise to ``training``."""
    return _subset_name(deterministic_uniform("split", key) < test_fraction)


def assign_bags(
    key: Column,
    num_models: int = DEFAULT_NUM_MODELS,
    sample_ratio: float = DEFAULT_SAMPLE_RATIO,
) -> Column:
    """Return the sorted, 1-based ids of the models that sample this key, each with probability ``sample_ratio``."""
    model_ids = F.sequence(F.lit(1), F.lit(num_models), F.lit(1))
    return F.filter(
        model_ids,
        lambda model_id: deterministic_uniform("bag", model_id, key) < sample_ratio,
    )


def assign_consecutive_folds(
    df: DataFrame, key: str, num_folds: int = DEFAULT_NUM_FOLDS
) -> DataFrame:
    """Add 1-based ``position`` and ``fold`` columns, ordered by a unique key. The larger folds come first."""
    numbered = add_row_numbers(df, [key], "position", start=1)
    fold_size, remainder = divmod(numbered.rows, num_folds)
    fold_ends = (
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    )
    return numbered.frame.withColumn(
        "fold",
        sum(((F.col("position") > end).cast("int") for end in fold_ends), F.lit(1)),
    )


def build_fold_filters(
    df: DataFrame, key: str, num_folds: int = DEFAULT_NUM_FOLDS
) -> list[Column]:
    """Build a key range filter for each consecutive fold, which avoids shuffling wide rows."""
    ranges = (
        assign_consecutive_folds(df.select(key), key, num_folds)
        .groupBy("fold")
        .agg(F.min(key), F.max(key))
    )
    bounds = {fold: (min_key, max_key) for fold, min_key, max_key in ranges.collect()}
    return [
        F.col(key).between(*bounds[fold]) if fold in bounds else F.lit(False)
        for fold in range(1, num_folds + 1)
    ]


def assign_repeated_holdouts(
    df: DataFrame,
    key: str,
    num_repeats: int = DEFAULT_NUM_REPEATS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Replicate the rows per ``round_no``, with exactly ``test_fraction`` (rounded up) in the testing ``subset``."""
    permutations, test_size = _build_permutations(df, key, num_repeats, test_fraction)
    return permutations.select(
        "round_no",
        *df.columns,
        _subset_name(F.col("_rank") < test_size).alias("subset"),
    )


def build_holdout_filters(
    df: DataFrame,
    key: str,
    num_repeats: int = DEFAULT_NUM_REPEATS,
    test_fraction: float = DEFAULT_TEST_FRACTION,
) -> list[Column]:
    """Build a filter on the key for each test set of ``assign_repeated_holdouts``."""
    permutations, test_size = _build_permutations(
        df.select(key), key, num_repeats, test_fraction
    )
    cutoffs = (
        permutations.filter(F.col("_rank") == test_size - 1)
        .select("round_no", "_draw", key)
        .collect()
    )
    filters = [F.lit(False)] * num_repeats
    for round_no, cutoff_draw, cutoff_key in cutoffs:
        draw = _holdout_draw(F.lit(round_no), key)
        filters[round_no - 1] = (draw < cutoff_draw) | (
            (draw == cutoff_draw) & (F.col(key) <= cutoff_key)
        )
    return filters


def _build_permutations(
    df: DataFrame, key: str, num_repeats: int, test_fraction: float
) -> tuple[DataFrame, int]:
    """Return an independent permutation of the rows per ``round_no``, as a 0-based ``_rank``, and the test size."""
    replicated = df.withColumn(
        "round_no", F.explode(F.sequence(F.lit(1), F.lit(num_repeats), F.lit(1)))
    )
    with_draws = replicated.withColumn("_draw", _holdout_draw(F.col("round_no"), key))
    numbered = add_row_numbers(with_draws, ["round_no", "_draw", key], "_rank")
    rows_per_round = numbered.rows // num_repeats
    ranked = numbered.frame.withColumn("_rank", F.col("_rank") % max(rows_per_round, 1))
    return ranked, math.ceil(rows_per_round * Fraction(str(test_fraction)))


def _holdout_draw(round_no: Column, key: str) -> Column:
    return deterministic_uniform("holdout", round_no, F.col(key))


def _subset_name(is_test: Column) -> Column:
    return F.when(is_test, "testing").otherwise("training")
