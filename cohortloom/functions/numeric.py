"""Numeric column expressions: safe division, sigmoid, deterministic random values and exact number formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return or_zero(F.try_divide(numerator, denominator))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def predict_class(probability: Column) -> Column:
    """Predict class 1 only when the probability is strictly above 0.5, so an uninformative model raises no alerts."""
    return (probability > 0.5).cast("int")


def first_largest(values: Column) -> Column:
    """Return the zero-based argmax of an array, taking the first index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def deterministic_uniform(salt: str, *keys: Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the salt and the keys.

    Unlike ``rand``, it is stable across repartitioning and task retries, and any engine with MD5 can reproduce it.
    """
    digest = F.md5(F.concat_ws("|", F.lit(salt), *(key.cast("string") for key in keys)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / float(1 << 52)


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a double like C's ``%.nf``, rounding its exact binary value half to even.

    Spark's built-in formatters round the shortest decimal form instead, which misrounds values like 0.0625 or 0.0005.
    """
    if not 1 <= decimals <= 11:
        raise ValueError("decimals must lie between 1 and 11")
    scale = 10**decimals
    magnitude = F.abs(value)
    integer_part = F.floor(magnitude)
    scaled_fraction = _round_product(magnitude - integer_part, scale)
    sign = F.when((value < 0) | ((value == 0) & (F.pow(value, -1) < 0)), "-").otherwise(
        ""
    )
    formatted = F.concat(
        sign,
        (integer_part + (scaled_fraction == scale).cast("long")).cast("string"),
        F.lit("."),
        F.lpad((scaled_fraction % scale).cast("string"), decimals, "0"),
    )
    return F.when(magnitude < 2.0**62, formatted).otherwise(
        F.format_string(f"%.{decimals}f", value)
    )


def _round_product(fraction: Column, scale: int) -> Column:
    """Round the exact product ``fraction * scale`` to the nearest integer.

    Floating-point error only matters when the computed product ends in .5. Splitting the fraction into two 26-bit
    halves makes both partial products exact, which recovers the error needed to break the tie.
    """
    product = fraction * scale
    split_product = fraction * float(2**27 + 1)
    high_part = split_product - (split_product - fraction)
    rounding_error = (high_part * scale - product) + (fraction - high_part) * scale
    is_halfway = product - F.floor(product) == 0.5
    return F.rint(
        F.when(is_halfway, product + F.signum(rounding_error) / 4).otherwise(product)
    ).try_cast("long")
