"""Topological sort of dependency graphs too large for one task, combining node resolution with path compression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.scratch import materialize_with_metrics


def topological_levels(edges: DataFrame) -> DataFrame:
    """Compute each node's topological level (``step``), given edges from a ``node`` to a ``parent`` it depends on.

    The level is the length of the longest dependency chain, so sorting by it gives a topological order. It is null for
    nodes in or downstream of a cycle. Each iteration halves every linear chain, so a chain of n nodes takes about
    log n iterations; the worst case is one per level. High-fan-out parents are split by Spark's skew-join handling.
    """
    null_parent = F.lit(None).cast(edges.schema["parent"].dataType).alias("parent")
    bounds = edges.select("node", "parent", F.lit(1.0).alias("distance")).union(
        edges.select(F.col("parent").alias("node"), null_parent, F.lit(0.0))
    )
    nodes, num_pending = _checkpoint_and_count_pending(
        _aggregate_bounds(bounds.withColumn("floor", F.lit(0.0)))
    )
    while num_pending:
        resolved = nodes.filter("size(awaited) = 0")
        prev_pending, (nodes, num_pending) = num_pending, _checkpoint_and_count_pending(
            _aggregate_bounds(_compress_paths(nodes)).unionByName(resolved)
        )
        if num_pending == prev_pending:
            break
    return nodes.select(
        "node",
        F.when(F.size("awaited") == 0, F.col("floor").cast("long")).alias("step"),
    )


def _compress_paths(nodes: DataFrame) -> DataFrame:
    """Skip each parent with at most one pending dependency, propagating its lower bound and that dependency."""
    skippable = nodes.filter("size(awaited) <= 1").select(
        F.col("node").alias("parent"),
        F.col("floor").alias("parent_floor"),
        F.get("awaited", 0).alias("beyond"),
    )
    joined = nodes.select("node", "floor", F.inline("awaited")).join(
        skippable, "parent", "left"
    )
    return joined.select(
        "node",
        F.when(F.isnull("parent_floor"), F.col("parent"))
        .otherwise(F.col("beyond.parent"))
        .alias("parent"),
        (F.col("distance") + F.coalesce("beyond.distance", F.lit(0.0))).alias(
            "distance"
        ),
        F.greatest("floor", F.col("parent_floor") + F.col("distance")).alias("floor"),
    )


def _aggregate_bounds(bounds: DataFrame) -> DataFrame:
    """Aggregate each node's level lower bound (``floor``) and pending parents (``awaited``) at their maximum distance.

    Distances use floating point because they double on every iteration within a cycle.
    """
    entry = F.when(F.isnotnull("parent"), F.struct("parent", "distance"))
    nodes = bounds.groupBy("node").agg(
        F.max("floor").alias("floor"), F.sort_array(F.collect_list(entry)).alias("all")
    )
    deduplicated = F.filter(
        "all", lambda edge, i: ~edge["parent"].eqNullSafe(F.get("all", i + 1)["parent"])
    )
    return nodes.select("node", "floor", deduplicated.alias("awaited"))


def _checkpoint_and_count_pending(nodes: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        nodes.hint("rebalance", "node"), waiting=F.count_if(F.size("awaited") > 0)
    )
    return materialized, metrics["waiting"]
