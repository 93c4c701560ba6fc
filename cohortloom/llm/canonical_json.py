"""Canonical JSON serialization: sorted keys, no whitespace, and a single representation for equal numbers.

Spark's variant serialization provides the first two. However, it stores numbers written with an exponent as doubles,
so ``1e2`` would be serialized as ``100.0`` and ``100.0`` as ``100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.llm.texts import let

# Matches a string, a number, or the text between them.
TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^-"0-9]++'
# Matches formatting that only doubles produce: an exponent, or a fractional part of exactly ".0".
DOUBLE_PATTERN = r"\.(?:[0-9]++E|0(?![0-9]))"


def canonical_json(value: Column) -> Column:
    """Serialize a variant to JSON, writing numbers as plain decimals without redundant zeros. Nulls are preserved."""

    def normalize_numbers(text: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), _canonicalize_token
        )
        return F.when(text.rlike(DOUBLE_PATTERN), F.array_join(tokens, "")).otherwise(
            text
        )

    return let(F.to_json(value), normalize_numbers)


def _canonicalize_token(token: Column) -> Column:
    return (
        F.when(token.startswith('"'), token)
        .when(token == "-0.0", "0")
        .when(
            token.contains("E"),
            let(_shortest_double_repr(token), _expand_scientific_notation),
        )
        .otherwise(F.regexp_replace(token, r"\.0$", ""))
    )


def _shortest_double_repr(scientific: Column) -> Column:
    """Remove the extra digits that Java before 19 prints for some doubles, such as 9.999999999999999E22 for 1e23."""
    number = scientific.cast("double")
    candidates = (F.format_string(f"%.{decimals}E", number) for decimals in (14, 15))
    return F.coalesce(
        *(F.when(text.cast("double") == number, text) for text in candidates),
        scientific,
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    sign = F.regexp_extract(scientific, "^-?", 0)
    digits = F.regexp_replace(scientific, r"[-.]|0*E.*", "")
    point_pos = F.substring_index(scientific, "E", -1).cast("int") + 1
    fraction = F.when(F.length(digits) > point_pos, F.substr(digits, point_pos + 1))
    at_least_one = F.concat_ws(".", F.rpad(digits, point_pos, "0"), fraction)
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    return F.concat(sign, F.when(point_pos > 0, at_least_one).otherwise(below_one))
