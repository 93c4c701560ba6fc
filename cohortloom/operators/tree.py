"""A shallow Gini decision tree with exact splits, trained with one aggregation per level.

``pyspark.ml`` trees densify every row and evaluate only sampled thresholds. This implementation aggregates only
non-zero cells and evaluates every threshold. Each split has an outer child, holding the values of one sign at or
beyond some distance from zero, and an inner child, holding all other rows. Inner counts are derived by subtraction.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.ordering import add_running_totals
from cohortloom.operators.vectors import to_cells, value_at
from cohortloom.scratch import SizedFrame, materialize_with_size

ROOT_NODE_ID = 1
MAX_DEPTH = 8


class Node(NamedTuple):
    """A tree node. Node n routes rows with feature ``idx`` <= ``threshold`` to node 2n, and the rest to 2n + 1."""

    samples: int
    positives: int
    idx: int | None = None
    threshold: float | None = None

    @property
    def predicted(self) -> int:
        return int(2 * self.positives > self.samples)


def fit_tree(samples: DataFrame, depth: int = 3) -> dict[int, Node]:
    """Fit a tree and return its nodes keyed by ID. Materialize ``samples`` first, as it is scanned once per level."""
    if depth > MAX_DEPTH:
        raise ValueError(f"a tree is at most {MAX_DEPTH} splits deep")
    tree = {
        ROOT_NODE_ID: Node(
            *samples.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        )
    }
    for level in range(depth):
        impure_nodes = {
            n: node
            for n, node in tree.items()
            if n >> level == 1 and 0 < node.positives < node.samples
        }
        if not impure_nodes:
            break
        node_samples = samples.withColumn("node", predict_leaf(tree)).filter(
            F.col("node").isin(*impure_nodes)
        )
        cells = to_cells(node_samples, ["node", "label"]).filter(
            F.col("feature_value") != 0
        )
        value = F.col("feature_value")
        grouped = cells.groupBy(
            "node", "idx", F.signum(value).alias("side"), F.abs(value).alias("distance")
        )
        histogram = materialize_with_size(
            grouped.agg(
                F.count("*").alias("samples"), F.sum("label").alias("positives")
            )
        )
        for n, idx, side, threshold, outer in _find_best_splits(
            histogram, impure_nodes
        ):
            inner = Node(
                tree[n].samples - outer.samples, tree[n].positives - outer.positives
            )
            tree[n] = tree[n]._replace(idx=idx, threshold=threshold)
            tree[2 * n], tree[2 * n + 1] = (
                (inner, outer) if side > 0 else (outer, inner)
            )
    return tree


def predict_leaf(tree: Mapping[int, Node], node_id: int = ROOT_NODE_ID) -> Column:
    """Return the ID of the leaf that a sparse row reaches."""
    node = tree[node_id]
    if node.idx is None:
        return F.lit(node_id)
    left = predict_leaf(tree, 2 * node_id)
    right = predict_leaf(tree, 2 * node_id + 1)
    return F.when(value_at(node.idx) <= node.threshold, left).otherwise(right)


def predict_label(tree: Mapping[int, Node]) -> Column:
    """Return the majority label of a sparse row's leaf, or 0 on a tie."""
    return (
        predict_leaf(tree)
        .isin([n for n, node in tree.items() if node.predicted])
        .cast("int")
    )


def predict_probability(tree: Mapping[int, Node]) -> Column:
    """Return the fraction of positive training samples in a sparse row's leaf, or 0 if the leaf is empty."""
    map_args = (
        F.lit(item)
        for n, node in tree.items()
        for item in (n, node.positives / max(node.samples, 1))
    )
    return F.create_map(*map_args)[predict_leaf(tree)]


def build_rules_table(spark: SparkSession, tree: Mapping[int, Node]) -> DataFrame:
    rows = [
        (n, node.idx, node.threshold, node.samples, node.positives, node.predicted)
        for n, node in tree.items()
    ]
    schema = "node_id int, idx bigint, threshold double, samples bigint, positives bigint, predicted int"
    return create_small_table(spark, schema, *zip(*sorted(rows)))


def _find_best_splits(
    histogram: SizedFrame, nodes: Mapping[int, Node]
) -> list[tuple[int, int, float, float, Node]]:
    """Return the best split of each splittable node as (node ID, feature index, sign, threshold, outer child)."""

    def lookup_by_node(counts: Mapping[int, int]) -> Column:
        return F.coalesce(
            *(F.when(F.col("node") == n, count) for n, count in counts.items())
        )

    def impurity(samples: Column, positives: Column) -> Column:
        return positives * (1 - positives / samples)

    totals = {"outer_samples": "samples", "outer_positives": "positives"}
    outer_samples, outer_positives = map(F.col, totals)
    inner_samples = (
        lookup_by_node({n: node.samples for n, node in nodes.items()}) - outer_samples
    )
    inner_positives = (
        lookup_by_node({n: node.positives for n, node in nodes.items()})
        - outer_positives
    )
    split_impurity = impurity(outer_samples, outer_positives) + impurity(
        inner_samples, inner_positives
    )
    best_split_expr = F.min(
        F.struct(split_impurity, "idx", "side", "distance", *totals)
    )
    candidates = add_running_totals(
        histogram, ["node", "idx", "side"], F.desc("distance"), totals
    )
    best_splits = dict(
        candidates.filter(inner_samples > 0)
        .groupBy("node")
        .agg(best_split_expr)
        .collect()
    )
    if not best_splits:
        return []

    def max_inner_distance(n: int, split) -> Column:
        same_group = (
            (F.col("node") == n)
            & (F.col("idx") == split.idx)
            & (F.col("side") == split.side)
        )
        return or_zero(
            F.max(
                F.when(
                    same_group & (F.col("distance") < split.distance), F.col("distance")
                )
            )
        )

    inner_distances = histogram.frame.agg(
        *(max_inner_distance(n, split) for n, split in best_splits.items())
    ).first()
    return [
        (
            n,
            s.idx,
            s.side,
            _midpoint(s.side * s.distance, s.side * inner_distance),
            Node(s.outer_samples, s.outer_positives),
        )
        for (n, s), inner_distance in zip(best_splits.items(), inner_distances)
    ]


def _midpoint(a: float, b: float) -> float:
    """Return the midpoint of two values, or the lower one if no representable double lies between them."""
    low, high = sorted((a, b))
    middle = low / 2 + high / 2
    return middle if low <= middle < high else low
