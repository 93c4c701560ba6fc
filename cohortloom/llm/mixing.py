"""Mix sources to target weights by allocating a token budget over a hierarchy, such as domain, language and source."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.llm.texts import WORD_PATTERN, filter_valid_ids, sanitize_text
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import (
    SizedFrame,
    pin,
    materialize_with_metrics,
    materialize_with_size,
)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that identifies its nodes, and their weights relative to their siblings.

    Each unlisted or null name is a separate node with the ``default`` weight. A weight of 0 excludes a node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, name: Column) -> Column:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for key, weight in self.weights.items()
                for item in (key, float(weight))
            )
        )
        return F.coalesce(
            weight_map.cast("map<string, double>")[name], F.lit(float(self.default))
        )


@dataclass(frozen=True)
class MixtureRecipe:
    """The levels of the hierarchy, from the top down, and the token budget to sample.

    The budget is ``budget_tokens`` if set, otherwise ``budget_share`` times the input token count. No document is
    sampled more than ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    budget_share: float = 1.0
    budget_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def path(self) -> Column:
        return F.array(*(F.col(level.column).cast("string") for level in self.levels))

    def draw(self, epoch: Column | str) -> Column:
        """Return a document's seeded pseudorandom sort key for the given epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, "doc_id")


def word_count() -> Column:
    """Count the words in ``text``, as a proxy for the token count before tokenization."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")


def sample_mixture(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Return one row per sampled document and epoch, adding the zero-based ``epoch`` and its sort key ``draw``.

    Each leaf is repeated for as many full epochs as fit its quota. From the next epoch, in seeded order, it takes the
    documents that start within the quota, so it overshoots by less than one document. The text is never shuffled.

    A null or negative ``token_count`` is treated as 0, and a leaf without tokens yields no rows. Rows with the same id
    and leaf are sampled together. Rows without an id are dropped. Existing ``epoch`` or ``draw`` columns are replaced.
    """
    cutoffs = _sampling_cutoffs(_count_tokens(docs, recipe, token_count), recipe)
    df = filter_valid_ids(docs).select(
        F.to_json(recipe.path()).alias("leaf"),
        "doc_id",
        F.struct("*").dropFields("epoch", "draw").alias("row"),
    )
    num_copies = F.col("epochs") + F.coalesce(
        recipe.draw("epochs") <= F.col("last_draw"), F.lit(False)
    ).cast("int")
    sampled = lookup_join(df, cutoffs, "leaf").filter(num_copies > 0)
    exploded = sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    return exploded.select("row.*", "epoch", recipe.draw("epoch").alias("draw"))


def compute_quotas(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    """Return the ``path``, ``rows``, ``tokens`` and ``quota`` of each leaf that has tokens and is not excluded."""
    return _allocate_budget(_count_tokens(docs, recipe, token_count), recipe).select(
        "path", "rows", "tokens", "quota"
    )


def _count_tokens(
    docs: DataFrame, recipe: MixtureRecipe, token_count: Column
) -> DataFrame:
    clamped_count = F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens")
    return pin(
        filter_valid_ids(docs).select(
            F.to_json(recipe.path()).alias("leaf"), "doc_id", clamped_count
        )
    )


def _allocate_budget(doc_sizes: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Allocate the token budget top-down, one level at a time.

    A node's capacity is the total capacity of its leaves. A leaf's shortfall is therefore redistributed to its
    siblings, and reaches its parent's siblings only when the parent as a whole is out of capacity.
    """
    leaves, metrics = materialize_with_metrics(
        doc_sizes.groupBy("leaf").agg(
            F.count("*").alias("rows"), F.sum("tokens").alias("tokens")
        ),
        tokens=F.coalesce(F.sum("tokens"), F.lit(0)),
    )
    budget = (
        recipe.budget_share * metrics["tokens"]
        if recipe.budget_tokens is None
        else recipe.budget_tokens
    )
    weight_filters = (
        level.weight_of(F.col("path")[depth]) > 0
        for depth, level in enumerate(recipe.levels)
    )
    leaves = leaves.withColumn("path", F.from_json("leaf", "array<string>"))
    leaves = leaves.filter(
        functools.reduce(
            lambda left, right: left & right, weight_filters, F.col("tokens") > 0
        )
    )

    allocations = None
    for depth, level in enumerate(recipe.levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            (F.sum("tokens") * recipe.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth))
        nodes = nodes.withColumn("weight", level.weight_of(F.col("path")[depth]))
        if allocations is None:
            allocations = _allocate_among_siblings(
                nodes.withColumn("budget", F.lit(float(budget)))
            )
        else:
            allocations = _allocate_among_siblings(
                nodes.join(allocations.toDF("parent", "budget"), "parent")
            )
    return leaves.join(allocations, "path").withColumn(
        "quota", F.round("share").cast("long")
    )


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split the budget among siblings in proportion to weight, capping each at its capacity (water-filling).

    Siblings saturate in order of capacity per unit of weight. Assuming that all siblings before a given node are
    saturated gives a lower bound on the rate for the rest; the largest of these bounds is the rate that uses up the
    budget.
    """
    ascending_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding_capacity = F.sum("capacity").over(ascending_window) - F.col("capacity")
    descending_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    rates = nodes.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity)
        / F.sum("weight").over(descending_window),
    )
    allocation = F.least(
        "capacity", F.col("weight") * F.max("rate").over(Window.partitionBy("parent"))
    )
    return rates.select("path", allocation.alias("share"))


def _sampling_cutoffs(doc_sizes: DataFrame, recipe: MixtureRecipe) -> SizedFrame:
    """Return each leaf's number of full ``epochs`` and the ``last_draw`` cutoff of its partial epoch, if any.

    To avoid sorting a whole leaf, its sort keys are split into about sqrt(rows) range buckets. Cumulative token counts
    locate the bucket in which the quota is reached, and only that bucket is sorted.
    """
    leaves = materialize_with_size(
        _allocate_budget(doc_sizes, recipe).select(
            "leaf",
            F.expr("quota div tokens").cast("int").alias("epochs"),
            (F.col("quota") % F.col("tokens")).alias("wanted"),
            F.ceil(F.sqrt("rows")).alias("stretches"),
        )
    )
    df = lookup_join(doc_sizes, leaves, "leaf").withColumn(
        "draw", recipe.draw("epochs")
    )
    df = df.withColumn("stretch", F.floor(F.col("draw") / 2.0**64 * F.col("stretches")))
    cutoff_buckets = _find_quota_cutoff(df, "stretch")
    cutoffs = _find_quota_cutoff(
        lookup_join(df.drop("wanted"), cutoff_buckets, ["leaf", "stretch"]), "draw"
    )
    return materialize_with_size(
        leaves.frame.join(cutoffs, "leaf", "left").select(
            "leaf", "epochs", F.col("draw").alias("last_draw")
        )
    )


def _find_quota_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per leaf, find the ``order_col`` value where cumulative tokens reach ``wanted``, and the quota left for it."""
    token_totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = token_totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("tokens"))).select(
        "leaf", order_col, "wanted"
    )
