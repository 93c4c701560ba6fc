"""Deterministic range partitioning on an integer key. Bounds depend only on the data, so they match on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 32


def sample_range_bounds(
    df: DataFrame, key: str, weight: Column, range_weight: float
) -> list[int]:
    """Return the inclusive upper bound of every range but the last, so that each holds about ``range_weight``.

    Keys are sampled by hash with probability proportional to their weight. Only a few keys per range are collected
    to the driver, regardless of how many rows the range has.
    """
    uniform = F.xxhash64(key) / 2.0**64 + 0.5
    sample = (
        df.filter(
            uniform * float(range_weight) < weight.cast("double") * SAMPLES_PER_RANGE
        )
        .select(key)
        .distinct()
    )
    return (
        sample.toArrow()[key]
        .sort()
        .to_numpy()[SAMPLES_PER_RANGE - 1 : -1 : SAMPLES_PER_RANGE]
        .tolist()
    )


def range_index(key: Column, bounds: Sequence[int]) -> Column:
    """Return the zero-based index of the range containing the key, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            range_upper_bound(index + step - 1, bounds) < key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def range_upper_bound(index: Column, bounds: Sequence[int]) -> Column:
    """Return the inclusive upper bound of a range, or null for the last range.

    The bounds are sent to the JVM as a single JSON string to avoid one call per element.
    """
    return F.get(F.from_json(F.lit(str(list(bounds))), "array<long>"), index)
