"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Articles and forms of "to be" are frequent in running text and rare in menus, lists and advertisements. A signature
combines one such *anchor* with the chain of content words after it, so a signature set captures a page's main content
and ignores its boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cohortloom.llm import arrays
from cohortloom.llm.duplicate_classes import DuplicateCriteria, cluster_duplicates
from cohortloom.llm.texts import (
    hash_words,
    filter_valid_ids,
    limit_arrow_batch_size,
    let,
    slice_batches,
    sanitize_text,
)
from cohortloom.llm.tiles import ROUNDING_TOLERANCE
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import pin

# Articles and the most common verbs in English, French, German and Spanish, one line per language.
ANCHOR_WORDS = """
    a an the is are was were be been has have had
    le la les un une des est sont était
    der die das den dem ein eine ist sind war
    el los las una es son era
"""
# The most common conjunctions, prepositions and pronouns in those languages. Chains skip both these and anchors.
STOP_WORDS = """
    and as at by for from in it not of on or that this to with
    au avec dans de du en et par pas pour que qui sur
    auf für im mit nicht sich und von zu
    al con del no para por se su y
"""


@dataclass(frozen=True)
class ChainConfig:
    """Chain settings: take every ``spacing``-th content word after an anchor, up to ``length`` words or end of text."""

    anchors: str = ANCHOR_WORDS
    skipped: str = STOP_WORDS
    spacing: int = 1
    length: int = 3
    sparse_words: int = 25

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct signatures in ascending order.

        If a text has at most one signature per ``sparse_words`` words, its signatures are unrepresentative: they may
        all come from one line of boilerplate. Such texts fall back to treating every word as both anchor and content,
        so only texts without words have no signatures.
        """
        offsets, words = hash_words(texts, strip_punctuation=True)
        (_, num_anchors, _), vocab = hash_words(pa.array([self.anchors, self.skipped]))
        vocab_indices = (
            pc.index_in(words, pa.array(vocab)).fill_null(len(vocab)).to_numpy()
        )
        is_anchor = vocab_indices < num_anchors
        is_content = vocab_indices == len(vocab)
        signature_sets = _deduplicate_signatures(
            *self._chain(offsets, words, is_anchor, is_content, shortest=1)
        )
        is_sparse = np.repeat(
            self.sparse_words * arrays.list_lengths(signature_sets) <= np.diff(offsets),
            np.diff(offsets),
        )
        if is_sparse.any():
            is_anchor = is_anchor | is_sparse
            is_content = is_content | is_sparse
            signature_sets = _deduplicate_signatures(
                *self._chain(
                    offsets,
                    words,
                    is_anchor,
                    is_content,
                    shortest=1 - is_sparse[is_anchor],
                )
            )
        return signature_sets

    def _chain(
        self,
        offsets: np.ndarray,
        words: np.ndarray,
        is_anchor: np.ndarray,
        is_content: np.ndarray,
        shortest: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_indices = np.flatnonzero(is_anchor)
        content_words = words[is_content]
        content_offsets = arrays.lengths_to_offsets(is_content)
        anchor_offsets = np.searchsorted(anchor_indices, offsets)
        chain_starts = content_offsets[anchor_indices + 1]
        available_steps = (
            np.repeat(content_offsets[offsets[1:]], np.diff(anchor_offsets))
            - chain_starts
        ) // self.spacing
        signatures = words[anchor_indices]
        for step in range(1, self.length + 1):
            can_extend = available_steps >= step
            next_words = content_words[
                chain_starts[can_extend] + step * self.spacing - 1
            ]
            signatures[can_extend] = arrays.mix64(signatures[can_extend]) + next_words
        meets_min_length = available_steps >= shortest
        return arrays.lengths_to_offsets(meets_min_length)[anchor_offsets], signatures[
            meets_min_length
        ].view(np.int64)


def _deduplicate_signatures(
    offsets: np.ndarray, signatures: np.ndarray
) -> pa.ListArray:
    for start, stop in pairwise(offsets.tolist()):
        signatures[start:stop].sort()
    is_run_start = np.ones(len(signatures) + 1, bool)
    is_run_start[1:-1] = signatures[1:] != signatures[:-1]
    is_run_start[offsets] = True
    return arrays.to_list_array(
        arrays.lengths_to_offsets(is_run_start)[offsets], signatures[is_run_start[:-1]]
    )


def with_signatures(
    df: DataFrame, column_map: Mapping[str, str], config: ChainConfig = ChainConfig()
) -> DataFrame:
    """Replace text columns with their signature sets; ``column_map`` maps each text column to its output column.

    Case and ASCII punctuation are ignored. Null text, or text without words, produces an empty set. Each row is
    fingerprinted independently, and an existing column with an output column's name is overwritten.
    """
    df = df.drop(*(set(column_map.values()) - set(column_map))).withColumns(
        {name: sanitize_text(name) for name in column_map}
    )

    def compute_signatures(batches):
        for batch in slice_batches(batches, next(iter(column_map))):
            signature_sets = [
                config.signatures(batch[text_col]) for text_col in column_map
            ]
            yield pa.record_batch(
                [*batch.drop_columns(list(column_map)).columns, *signature_sets],
                schema.names,
            )

    signature_fields = (
        StructField(name, ArrayType(LongType())) for name in column_map.values()
    )
    schema = StructType([*df.drop(*column_map).schema, *signature_fields])
    return limit_arrow_batch_size(df).mapInArrow(compute_signatures, schema)


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format a signature set as space-separated hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Partition sets by size so that any pair meeting the Jaccard threshold is in the same or adjacent partitions."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / (1e-6 - math.log(threshold)))


def jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty.

    Returns null without computing the intersection if the set sizes alone rule out reaching ``threshold``.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    similarity = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return F.when(max_size == 0, 1.0).when(
        min_size >= threshold * max_size - ROUNDING_TOLERANCE, similarity
    )


def cluster_by_signatures(
    docs: DataFrame, threshold: float = 0.8, config: ChainConfig = ChainConfig()
) -> DataFrame:
    """Cluster documents into connected components of pairs whose signature sets meet a Jaccard ``threshold``.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest ID) and ``kept`` per row. Two sets are compared only within
    a length partition and only if they share one of their rarest signatures (prefix filtering). Every matching pair
    passes these filters, so there are no false negatives.

    Null texts and texts without words form one cluster. Rows that share an ID are treated as versions of one document,
    and a match on any version counts. Rows with a null ID are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def tokenize(texts: DataFrame) -> DataFrame:
        return with_signatures(texts, {"text": "tokens"}, config)

    def is_match(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            overlap
            >= threshold * (len(left) + len(right) - overlap) - ROUNDING_TOLERANCE
        )

    texts = filter_valid_ids(docs).select("doc_id", "text")
    return cluster_duplicates(
        texts,
        _build_inverted_index(tokenize(texts), threshold),
        DuplicateCriteria(tokenize, is_match, threshold),
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in both its own length partition and the next one."""
    metadata_cols = {
        "digest": F.md5(signatures_to_hex("tokens")),
        "size": F.size("tokens"),
        "row": F.monotonically_increasing_id(),
    }
    doc_cols = ["doc_id", *metadata_cols]
    postings = pin(signature_sets.withColumns(metadata_cols)).select(
        *doc_cols, F.explode_outer("tokens").alias("signature")
    )
    shared_counts = postings.groupBy("signature").count().filter("count > 1")
    frequency_key = F.when(F.isnotnull("count"), F.struct("count", "signature"))
    ranked = lookup_join(postings, shared_counts, "signature", "left").groupBy(
        *doc_cols
    )
    ranked = ranked.agg(F.sort_array(F.collect_set(frequency_key)).alias("shared"))

    # A match can lack at most size - min_overlap of a set's signatures. Signatures unique to the set count toward
    # that limit, which shortens the prefix.
    min_overlap = F.ceil(threshold * F.col("size") - ROUNDING_TOLERANCE).cast("int")
    prefix = F.slice(
        "shared.signature", 1, F.greatest(F.size("shared") - min_overlap + 1, F.lit(0))
    )
    partition = length_partition(F.col("size"), threshold)
    buckets = F.transform(
        prefix,
        lambda signature: F.array(
            F.xxhash64(signature, partition), F.xxhash64(signature, partition + 1)
        ),
    )
    return ranked.select(*doc_cols, F.flatten(buckets).alias("buckets"))
