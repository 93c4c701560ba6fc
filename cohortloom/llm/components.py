"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_size,
)


def component_roots(edges: DataFrame) -> SizedFrame:
    """Find each component's minimum ID, given materialized ``edges`` from a ``doc_id`` to a smaller ``parent``.

    Returns ``doc_id`` and ``root`` for every non-root node. The number of iterations is logarithmic in the component
    size, and no task ever holds a node's full adjacency list.
    """
    while True:
        min_parents = _min_parents(edges)
        # Large-star step: redirect each edge to its target's minimum parent.
        grandparents = min_parents._replace(
            frame=min_parents.frame.toDF("parent", "grandparent")
        )
        joined, metrics = materialize_with_metrics(
            lookup_join(edges, grandparents, "parent", "left"),
            links=F.count("*"),
            lifted=F.count("grandparent"),
        )
        if metrics["links"] == min_parents.rows and not metrics["lifted"]:
            return min_parents
        edges = joined.select(
            "doc_id", F.coalesce("grandparent", "parent").alias("parent")
        )
        if metrics["links"] > min_parents.rows:
            edges = _small_star(edges)


def _min_parents(edges: DataFrame) -> SizedFrame:
    return materialize_with_size(
        edges.groupBy("doc_id").agg(F.min("parent").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), "doc_id")
    child = F.when(F.col("parent") == F.col("root"), F.col("doc_id")).otherwise(
        F.col("parent")
    )
    return materialize_with_size(
        joined.select(child.alias("doc_id"), F.col("root").alias("parent")).distinct()
    ).frame
