"""Evaluate a clustering against known classes, given rows of ``cluster`` and ``label``.

Any number of clusters and classes is supported. Rows with a null label are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.ordering import add_row_numbers
from cohortloom.operators.vectors import absent_indices
from cohortloom.scratch import pin


def compute_purity(assignments: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute cluster purity and its underlying counts for each group of ``group_cols``.

    Purity is the fraction of members in their cluster's majority class. ``baseline`` is the purity of a single
    cluster containing every member, which is a lower bound for any clustering.
    """
    grouped = _filter_labelled(assignments).groupingSets(
        [[*group_cols, "cluster", "label"], [*group_cols, "label"]],
        *group_cols,
        "cluster",
        "label",
    )
    clusters = (
        grouped.agg(
            F.count("*").alias("members"), (F.grouping("cluster") == 1).alias("pooled")
        )
        .groupBy(*group_cols, "pooled", "cluster")
        .agg(F.sum("members").alias("size"), F.max("members").alias("largest"))
    )
    is_pooled = F.col("pooled")
    member_count = or_zero(F.sum(F.when(is_pooled, F.col("size"))))
    majority_count = or_zero(F.sum(F.when(~is_pooled, F.col("largest"))))
    return clusters.groupBy(*group_cols).agg(
        member_count.alias("members"),
        F.count_if(~is_pooled).alias("clusters"),
        majority_count.alias("matched"),
        F.try_divide(majority_count, member_count).alias("purity"),
        F.try_divide(F.max(F.when(is_pooled, F.col("largest"))), member_count).alias(
            "baseline"
        ),
    )


def build_contingency_table(assignments: DataFrame) -> DataFrame:
    """Count ``members`` per cluster and class, including empty cells, with their ``share`` of the cluster."""
    cells = pin(
        _filter_labelled(assignments)
        .groupBy("cluster", "label")
        .agg(F.count("*").alias("members"))
    )
    classes = add_row_numbers(cells.select("label").distinct(), ["label"], "idx")
    clusters = (
        lookup_join(cells, classes, "label")
        .groupBy("cluster")
        .agg(
            F.collect_list(F.struct("idx", "members")).alias("cells"),
            F.sum("members").alias("size"),
        )
    )
    empty_cells = F.transform(
        absent_indices(F.col("cells.idx"), classes.rows),
        lambda idx: F.struct(idx.alias("idx"), F.lit(0).cast("long").alias("members")),
    )
    all_cells = clusters.select(
        "cluster", "size", F.inline(F.concat("cells", empty_cells))
    )
    share = (F.col("members") / F.col("size")).alias("share")
    return lookup_join(all_cells, classes, "idx").select(
        "cluster", "label", "members", share
    )


def _filter_labelled(assignments: DataFrame) -> DataFrame:
    return assignments.filter(F.isnotnull("label"))
