"""Member-level features: record counts per diagnosis and drug, and the mean result per lab test.

Features are named ``<domain>:<name>``, so a name that is both a drug and a test produces two features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators import records
from cohortloom.operators.frames import union_all
from cohortloom.operators.joins import lookup_join, salted_join
from cohortloom.operators.records import Exports
from cohortloom.scratch import SizedFrame, materialize_with_size

# The code lists that each domain's names are matched against; the first is its feature allow-list.
CODE_LISTS_BY_DOMAIN = {
    "dx": ("dx_allow", "t1_dx", "t2_dx", "related_dx"),
    "med": ("med_allow", "t1_med", "t2_med"),
    "lab": ("lab_allow",),
}
ALLOW_LISTS = {
    domain: list_names[0] for domain, list_names in CODE_LISTS_BY_DOMAIN.items()
}


def count_diagnoses(
    encounters: DataFrame, encounter_dx: DataFrame, allow_list: SizedFrame | None = None
) -> DataFrame:
    """Count ``records`` per member and code, one for each matching pair of visit row and diagnosis row.

    Both sides are pre-aggregated and their counts multiplied, so duplicate rows do not fan out in the join and each
    encounter ID has at most one diagnosis row per code.
    """
    visit_counts = (
        records.visits(encounters)
        .groupBy("encounter_id", "member_id")
        .agg(F.count("*").alias("visit_rows"))
    )
    code_counts = (
        _filter_by_name(records.parse_encounter_codes(encounter_dx), allow_list)
        .groupBy("encounter_id", "name")
        .count()
    )
    joined = salted_join(visit_counts, code_counts, ["encounter_id"], probe=encounters)
    return joined.groupBy("member_id", "name").agg(
        F.sum(F.col("visit_rows") * F.col("count")).alias("records")
    )


def count_medications(
    medication_orders: DataFrame, allow_list: SizedFrame | None = None
) -> DataFrame:
    """Count ``records`` per member and drug."""
    orders = _filter_by_name(records.medications(medication_orders), allow_list)
    return orders.groupBy("member_id", "name").agg(F.count("*").alias("records"))


def compute_lab_means(
    lab_results: DataFrame, allow_list: SizedFrame | None = None
) -> DataFrame:
    """Return the ``records`` count and ``mean`` value per member and lab test."""
    results = _filter_by_name(records.parse_lab_results(lab_results), allow_list)
    return results.groupBy("member_id", "name").agg(
        F.count("*").alias("records"), F.avg("value").alias("mean")
    )


def features(exports: Exports, allow_lists: DataFrame | None = None) -> DataFrame:
    """Return (member_id, feature, feature_value) rows, filtering each domain by its allow-list if lists are given."""
    return _aggregate_by_domain(exports, allow_lists).select(
        "member_id",
        F.concat_ws(":", "domain", "name").alias("feature"),
        F.coalesce("mean", F.col("records").cast("double")).alias("feature_value"),
    )


def compute_list_coverage(exports: Exports, code_lists: DataFrame) -> DataFrame:
    """Count the records and members matching each code list entry. Unmatched entries are kept with zero counts."""
    entries = records.normalize_code_lists(code_lists).withColumn(
        "domain", _get_list_domain(F.col("list_name"))
    )
    usage = (
        _aggregate_by_domain(exports, None)
        .groupBy("domain", "name")
        .agg(F.sum("records").alias("records"), F.count("*").alias("members"))
    )
    count_cols = (or_zero(column).alias(column) for column in ("records", "members"))
    return entries.join(usage, ["domain", "name"], "left").select(
        "list_name", F.col("name").alias("entry"), *count_cols
    )


def mark_allowed(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add an ``allowed`` flag indicating whether a record's ``name`` is on the allow-list for its ``kind``."""
    entries = records.normalize_code_lists(
        code_lists.filter(F.col("list_name").isin(*ALLOW_LISTS.values()))
    )
    allowed_names = entries.select(
        _get_list_domain(F.col("list_name")).alias("kind"),
        "name",
        F.lit(True).alias("listed"),
    )
    joined = lookup_join(df, allowed_names, ["kind", "name"], "left")
    return joined.select(*df.columns, F.isnotnull("listed").alias("allowed"))


def get_most_frequent_diagnosis(
    encounters: DataFrame, encounter_dx: DataFrame
) -> DataFrame:
    """Return each member's most frequent diagnosis code as ``cluster``, breaking ties by ascending byte order."""
    most_frequent = F.min(F.struct((-F.col("records")).alias("rank"), "name"))
    return (
        count_diagnoses(encounters, encounter_dx)
        .groupBy("member_id")
        .agg(most_frequent["name"].alias("cluster"))
    )


def _aggregate_by_domain(exports: Exports, allow_lists: DataFrame | None) -> DataFrame:
    allowed_by_domain = dict.fromkeys(CODE_LISTS_BY_DOMAIN)
    if allow_lists is not None:
        entries = materialize_with_size(records.normalize_code_lists(allow_lists))
        for domain, list_name in ALLOW_LISTS.items():
            allowed_by_domain[domain] = entries._replace(
                frame=entries.frame.filter(F.col("list_name") == list_name)
            )
    aggregates = {
        "dx": count_diagnoses(
            exports.encounters, exports.encounter_dx, allowed_by_domain["dx"]
        ),
        "med": count_medications(exports.medication_orders, allowed_by_domain["med"]),
        "lab": compute_lab_means(exports.lab_results, allowed_by_domain["lab"]),
    }
    return union_all(
        df.withColumn("domain", F.lit(domain)) for domain, df in aggregates.items()
    )


def _filter_by_name(df: DataFrame, allow_list: SizedFrame | None) -> DataFrame:
    return (
        df.filter(F.isnotnull("name"))
        if allow_list is None
        else lookup_join(df, allow_list, "name", "left_semi")
    )


def _get_list_domain(list_name: Column) -> Column:
    return F.coalesce(
        *(
            F.when(list_name.isin(*list_names), domain)
            for domain, list_names in CODE_LISTS_BY_DOMAIN.items()
        )
    )
