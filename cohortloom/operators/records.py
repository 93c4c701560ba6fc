"""Parse raw, string-typed health record exports into typed diagnoses, medication orders and lab results.

Member ids, codes and names are trimmed and lowercased for comparison. Records without a member id are dropped.
Records with a missing name or an unparseable timestamp are kept, with a null in that column.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.functions.text import normalize_name, to_instant, parse_measurement
from cohortloom.operators.frames import compute_once, unpivot_columns, union_all
from cohortloom.operators.joins import lookup_join, many_to_many_join
from cohortloom.scratch import materialize_with_size
from cohortloom.session import run_concurrently


class Exports(NamedTuple):
    encounters: DataFrame
    encounter_dx: DataFrame
    medication_orders: DataFrame
    lab_results: DataFrame


class Records(NamedTuple):
    """Typed DataFrames of ``member_id``, ``recorded_at`` and ``name``; lab results also have a ``value``."""

    diagnoses: DataFrame
    medications: DataFrame
    labs: DataFrame


def load_records(exports: Exports) -> Records:
    return Records(
        parse_diagnoses(exports.encounters, exports.encounter_dx),
        medications(exports.medication_orders),
        parse_lab_results(exports.lab_results),
    )


def filter_recorded_before(exports: Exports, cutoff: str) -> Exports:
    """Keep records with a valid timestamp before ``cutoff``, e.g. ``2022-01-01T00:00:00Z``.

    Diagnoses are filtered indirectly, through their encounter.
    """
    time_cols = {
        "encounters": "encounter_datetime",
        "medication_orders": "order_datetime",
        "lab_results": "result_datetime",
    }
    cutoff_ts = F.lit(cutoff).cast("timestamp")
    return exports._replace(
        **{
            name: getattr(exports, name).filter(to_instant(F.col(time_col)) < cutoff_ts)
            for name, time_col in time_cols.items()
        }
    )


def visits(encounters: DataFrame) -> DataFrame:
    return _clean_member_ids(encounters).select(
        "encounter_id", "member_id", _parse_recorded_at("encounter_datetime")
    )


def parse_encounter_codes(encounter_dx: DataFrame) -> DataFrame:
    return encounter_dx.select("encounter_id", _normalize_name("code"))


def parse_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """Return one row per visit and diagnosis code, with a null name for visits that have no code.

    This left join is written as an inner join plus an anti join, so that a skewed join key (a placeholder id shared
    by many visits or diagnoses) can be spread across tasks.
    """
    jobs = [
        lambda: materialize_with_size(visits(encounters)),
        lambda: materialize_with_size(parse_encounter_codes(encounter_dx)),
    ]
    sized_visits, sized_codes = run_concurrently(encounters.sparkSession, jobs)
    undiagnosed = lookup_join(
        sized_visits.frame,
        sized_codes.frame.select("encounter_id").distinct(),
        "encounter_id",
        "left_anti",
    )
    diagnosed = many_to_many_join(sized_visits, sized_codes, "encounter_id")
    return union_all([diagnosed, undiagnosed]).select(
        "member_id", "recorded_at", "name"
    )


def medications(medication_orders: DataFrame) -> DataFrame:
    return _clean_member_ids(medication_orders).select(
        "member_id", _parse_recorded_at("order_datetime"), _normalize_name("drug_name")
    )


def parse_lab_results(lab_results: DataFrame) -> DataFrame:
    """Parse lab results, keeping only numeric values: ``1,234.5`` is kept, ``<5`` and ``see note`` are dropped."""
    results = _clean_member_ids(lab_results).withColumn(
        "name", _normalize_name("test_name")
    )
    numeric_results = compute_once(
        results, value=parse_measurement(F.col("numeric_result"))
    ).filter(F.isnotnull("value"))
    return numeric_results.select(
        "member_id", _parse_recorded_at("result_datetime"), "name", "value"
    )


def normalize_code_lists(code_lists: DataFrame) -> DataFrame:
    """Return distinct (list_name, name) pairs, normalized the same way as the records they are joined to."""
    return (
        code_lists.select("list_name", _normalize_name("entry"))
        .filter(F.isnotnull("name"))
        .distinct()
    )


def audit_exports(exports: Exports) -> DataFrame:
    """Count the rows per export that would be dropped, duplicated or incomplete on load. Findings may overlap."""

    def is_blank(column: str) -> Column:
        return normalize_name(F.col(column)).isNull()

    def build_common_checks(time_col: str) -> dict[str, Column]:
        return {
            "no_member": is_blank("member_id"),
            "bad_time": to_instant(F.col(time_col)).isNull(),
        }

    checks = {
        "encounters": build_common_checks("encounter_datetime"),
        "encounter_dx": {"no_name": is_blank("code")},
        "medication_orders": {
            **build_common_checks("order_datetime"),
            "no_name": is_blank("drug_name"),
        },
        "lab_results": {
            **build_common_checks("result_datetime"),
            "no_name": is_blank("test_name"),
            "not_numeric": parse_measurement(F.col("numeric_result")).isNull(),
        },
    }
    finding_counts = [
        _count_findings(name, df, checks[name])
        for name, df in exports._asdict().items()
    ]
    return union_all([*finding_counts, _count_unmatched(exports)])


def _count_findings(
    table_name: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    occurrences = F.col("count")
    count_exprs = {"total": occurrences, "repeated": occurrences - 1}
    count_exprs |= {
        name: F.when(condition, occurrences) for name, condition in checks.items()
    }
    totals = (
        df.groupBy(*df.columns)
        .count()
        .agg(*(or_zero(F.sum(expr)).alias(name) for name, expr in count_exprs.items()))
    )
    unpivot_expr = unpivot_columns(
        "finding", "row_count", {name: F.col(name) for name in count_exprs}
    )
    return totals.select(F.lit(table_name).alias("table_name"), unpivot_expr)


def _count_unmatched(exports: Exports) -> DataFrame:
    other_side = {"encounters": "encounter_dx", "encounter_dx": "encounters"}
    ids = union_all(
        getattr(exports, side).select("encounter_id", F.lit(1).alias(side))
        for side in other_side
    )
    counts_by_id = ids.groupBy("encounter_id").agg(
        *(F.count(side).alias(side) for side in other_side)
    )
    totals = counts_by_id.agg(
        *(
            or_zero(F.sum(F.when(F.col(other) == 0, F.col(side)))).alias(side)
            for side, other in other_side.items()
        )
    )
    unpivot_expr = unpivot_columns(
        "table_name", "row_count", {side: F.col(side) for side in other_side}
    )
    return totals.select(F.lit("unmatched").alias("finding"), unpivot_expr)


def _clean_member_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.trim("member_id") != "").withColumn(
        "member_id", normalize_name(F.col("member_id"))
    )


def _parse_recorded_at(column: str) -> Column:
    return to_instant(F.col(column)).alias("recorded_at")


def _normalize_name(column: str) -> Column:
    return normalize_name(F.col(column)).alias("name")
