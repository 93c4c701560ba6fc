"""Cluster duplicate documents from candidate buckets without enumerating every pair in a bucket.

1. Exact duplicates are reduced to one representative.
2. Each document is compared with one other: the most frequent leader (minimum ID) among its buckets. This connects a
   group of near-duplicates with one comparison per member.
3. Buckets that still span multiple clusters, usually because of a shared passage, are prefiltered in bounded tiles
   using a few bits per token. This rules out cross-cluster duplicates for nearly all members.
4. The remaining members are compared in full, again in tiles and only across clusters.

The clusters are identical to those from an all-pairs comparison within each bucket. Bucket size is not capped, so the
prefilter is quadratic in the number of non-duplicate documents that consist largely of the same passage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortloom.llm import tiles
from cohortloom.llm.components import component_roots
from cohortloom.llm.exchange import block_bytes, shuffles_released
from cohortloom.operators.joins import lookup_join, salted_join
from cohortloom.scratch import SizedFrame, pin, materialize_with_size

DOCUMENT_COLUMNS = ["doc_id", "size"]
MEMBERS_SCHEMA = "bucket long, doc_id long, root long, size int"
EDGES_SCHEMA = "doc_id long, parent long"
# A tile's cost is quadratic in its member count, so even a short document counts as this many tokens.
MIN_LOAD = 2048


class DuplicateCriteria(NamedTuple):
    """Criteria for deciding whether two documents are duplicates.

    ``tokenize`` maps documents to (``doc_id``, ``tokens``) and ``confirm`` verifies a pair of token arrays. It is
    called only if the token overlap can reach ``threshold`` as a fraction of the longer array.
    """

    tokenize: Callable[[DataFrame], DataFrame]
    confirm: Callable[[np.ndarray, np.ndarray], bool]
    threshold: float


def cluster_duplicates(
    docs: DataFrame, index: DataFrame, criteria: DuplicateCriteria
) -> DataFrame:
    """Cluster documents into connected components of duplicate pairs that share a bucket.

    ``index`` has one row per document: ``doc_id``, a ``digest`` shared by exact duplicates, the ``size`` in tokens
    and its ``buckets``. Returns ``doc_id``, ``class_id`` (the cluster's minimum ID) and ``kept`` for each index row.
    """
    with shuffles_released(docs.sparkSession):
        index = pin(index)
        by_digest = index.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
        )
        index = lookup_join(
            index, by_digest.filter("original < last").drop("last"), "digest", "left"
        )
        index = index.withColumn("original", F.coalesce("original", "doc_id"))
        roots = _find_cluster_roots(
            docs, _shared_buckets(index.filter("doc_id = original")), criteria
        )
    with_roots = lookup_join(
        index,
        roots._replace(frame=roots.frame.toDF("original", "root")),
        "original",
        "left",
    )
    cluster_id = F.coalesce("root", "original")
    return with_roots.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == F.col("doc_id")).alias("kept"),
    )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's representative from ``docs``, deterministically keeping one row if its ID is duplicated."""
    by_id = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize_with_size(
        by_id.filter("not kept or rows > 1").drop("rows")
    )
    flagged = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
        "left",
    )
    representatives = flagged.filter(F.isnull("kept")).select("row")
    if not duplicate_ids.frame.filter("kept").isEmpty():
        deduplicated = (
            flagged.filter("kept")
            .groupBy("doc_id")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        representatives = representatives.union(deduplicated.select("row"))
    return representatives.select("row.*")


def _shared_buckets(index: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's minimum ID as ``leader``."""
    members = index.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return pin(
        lookup_join(members, id_ranges.filter("leader < last").drop("last"), "bucket")
    )


def _find_cluster_roots(
    docs: DataFrame, members: DataFrame, criteria: DuplicateCriteria
) -> SizedFrame:
    candidates = lookup_join(
        docs, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    tokens = pin(criteria.tokenize(candidates))
    roots = component_roots(pin(_edges_to_leaders(members, tokens, criteria)))
    cross_edges = materialize_with_size(
        _cross_cluster_edges(members, roots, tokens, criteria)
    )
    return (
        component_roots(cross_edges.frame.union(roots.frame))
        if cross_edges.rows
        else roots
    )


def _edges_to_leaders(
    members: DataFrame, tokens: DataFrame, criteria: DuplicateCriteria
) -> DataFrame:
    confirm = criteria.confirm

    def verify_pairs(batches):
        for batch in batches:
            pairs = zip(batch["tokens"], batch["parent_tokens"], strict=True)
            is_duplicate = [
                confirm(doc.values.to_numpy(), parent.values.to_numpy())
                for doc, parent in pairs
            ]
            yield batch.select(["doc_id", "parent"]).filter(
                pa.array(is_duplicate, pa.bool_())
            )

    non_leaders = members.filter("leader < doc_id")
    pairs = pin(
        non_leaders.groupBy("doc_id").agg(
            F.mode("leader", deterministic=True).alias("parent")
        )
    )
    joined = salted_join(
        pairs.join(tokens, "doc_id"),
        tokens.toDF("parent", "parent_tokens"),
        ["parent"],
        probe=pairs,
    )
    return joined.mapInArrow(verify_pairs, EDGES_SCHEMA)


def _cross_cluster_edges(
    members: DataFrame,
    roots: SizedFrame,
    tokens: DataFrame,
    criteria: DuplicateCriteria,
) -> DataFrame:
    """Return edges between the roots of clusters that have a duplicate pair in a shared bucket."""
    confirm = criteria.confirm
    threshold = criteria.threshold

    def compute_sketches(batches):
        for batch in batches:
            parities = [
                tiles.parity_bits(doc_tokens.values.to_numpy())
                for doc_tokens in batch["tokens"]
            ]
            yield batch.drop_columns("tokens").append_column(
                "parities", pa.array(parities, pa.list_(pa.int64()))
            )

    slice_bytes = block_bytes(members.sparkSession)
    tokens = tokens.withColumn("size", F.size("tokens"))
    members = lookup_join(members, roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    sketches = tokens.mapInArrow(
        compute_sketches, "doc_id long, size int, parities array<long>"
    )
    sketch_tiles = _group_by_tile(
        _assign_bucket_slices(members, 2 * slice_bytes).join(sketches, DOCUMENT_COLUMNS)
    )
    members = pin(
        sketch_tiles.applyInArrow(
            lambda tile: tiles.prefilter_candidates(tile, threshold), MEMBERS_SCHEMA
        ).distinct()
    )

    tokens = lookup_join(
        tokens, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    earlier_buckets = F.filter("seats.bucket", lambda bucket: bucket < F.col("bucket"))
    token_tiles = _group_by_tile(
        _assign_bucket_slices(members, slice_bytes / 4).join(tokens, DOCUMENT_COLUMNS),
        earlier_buckets=earlier_buckets,
    )
    return token_tiles.applyInArrow(
        lambda tile: tiles.search(tile, confirm, threshold), EDGES_SCHEMA
    ).distinct()


def _assign_bucket_slices(members: DataFrame, slice_tokens: float) -> DataFrame:
    """Assign each document to a slice in each of its multi-cluster buckets.

    Each entry in ``seats`` holds the ``bucket``, the ``slice`` and the number of slices to compare against (``met``).
    Slices of the smaller clusters are numbered first and are compared with every slice. Slices of the largest cluster
    are compared only with those of the smaller clusters.
    """
    members = lookup_join(
        members, _multi_cluster_buckets(members, slice_tokens), "bucket"
    )
    in_largest = F.col("root") == F.col("largest")
    member_hash = F.xxhash64("doc_id", "bucket")
    major_slice = F.col("minor_slices") + F.pmod(member_hash, "major_slices")
    slice_id = F.when(in_largest, major_slice).otherwise(
        F.pmod(member_hash, "minor_slices")
    )
    num_paired_slices = F.col("minor_slices") + F.when(in_largest, 0).otherwise(
        F.col("major_slices")
    )
    assignment = F.struct(
        "bucket", slice_id.alias("slice"), num_paired_slices.alias("met")
    )
    return members.groupBy(*DOCUMENT_COLUMNS, "root").agg(
        F.collect_set(assignment).alias("seats")
    )


def _group_by_tile(docs: DataFrame, **extra_columns: Column) -> GroupedData:
    """Group documents by tile, replicating each to every slice pair (``low``, ``high``) that includes its slice."""
    assignments = (
        docs.select("*", F.inline("seats")).withColumns(extra_columns).drop("seats")
    )
    paired = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("met") - 1))
    )
    tile_keys = {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    return (
        paired.withColumns(tile_keys).drop("met", "other").groupBy("bucket", *tile_keys)
    )


def _multi_cluster_buckets(members: DataFrame, slice_tokens: float) -> DataFrame:
    """Return each multi-cluster bucket with its largest cluster and the slice counts for that cluster and the rest."""

    def count_slices(load: Column) -> Column:
        return F.ceil(load / slice_tokens).cast("int")

    load = F.least(F.greatest("size", F.lit(MIN_LOAD)), F.lit(slice_tokens))
    clusters = members.groupBy("bucket", "root").agg(F.sum(load).alias("load"))
    buckets = clusters.groupBy("bucket").agg(
        F.sum("load").alias("load"), F.max(F.struct("load", "root")).alias("top")
    )
    return buckets.filter("load > top.load").select(
        "bucket",
        F.col("top.root").alias("largest"),
        count_slices(F.col("top.load")).alias("major_slices"),
        count_slices(F.col("load") - F.col("top.load")).alias("minor_slices"),
    )
