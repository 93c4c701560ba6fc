"""Near-duplicate detection by Order MinHash (Marçais et al., 2019), verified by banded alignment.

A sketch tags each shingle with its occurrence index, selects the few with the smallest hashes and lists them in text
order. Two texts therefore match on a sketch only if they share those shingles with the same multiplicity and order,
so the collision probability reflects edit similarity rather than set overlap alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.llm import arrays
from cohortloom.llm.alignment import within_edit_distance
from cohortloom.llm.duplicate_classes import (
    DuplicateCriteria,
    cluster_duplicates,
    keep_cluster_representatives,
)
from cohortloom.llm.texts import (
    hash_words,
    filter_valid_ids,
    limit_arrow_batch_size,
    slice_batches,
    sanitize_text,
)
from cohortloom.llm.tiles import ROUNDING_TOLERANCE

HASHES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SketchConfig:
    """Parameters for ``sketches`` independent sketches, each sampling ``minima`` shingles of ``shingle_words`` words.

    Texts whose shingles are in the same order and have Jaccard similarity J match on a sketch with probability about
    J ** minima. With the defaults, the false negative rate at J = 0.8 is below 1 in 10**28. One edit changes up to
    ``shingle_words`` shingles, so shingles must be short: a long copy with exactly every fifth word changed, the worst
    case at edit similarity 0.8, has J = 0.25 and is missed about 1 time in 60. It shares no 5-gram with the original.
    """

    shingle_words: int = 3
    minima: int = 2
    sketches: int = 64
    seed: int = 0

    def buckets(self, words: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per sketch of a text's word hashes. A text shorter than a shingle is one shingle."""
        num_shingles = max(len(words) - self.shingle_words + 1, 1)
        shingles = np.zeros(num_shingles, np.uint64)
        for offset in range(min(self.shingle_words, len(words))):
            shingles = (
                shingles * arrays.GOLDEN_RATIO_64
                + words[offset : offset + num_shingles]
            )
        occurrence_hashes = arrays.mix64(arrays.disambiguate_repeated_hashes(shingles))
        hashes32 = (occurrence_hashes >> np.uint64(32)).astype(np.uint32)

        buckets = arrays.mix64(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        multipliers = (buckets >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        batch_size = max(1, HASHES_PER_BATCH // num_shingles)
        min_indices = [
            _bottom_k_indices(
                multipliers[start : start + batch_size, None] * hashes32,
                min(self.minima, num_shingles),
            )
            for start in range(0, self.sketches, batch_size)
        ]
        for indices in np.sort(np.concatenate(min_indices), axis=1).T:
            buckets = arrays.mix64(buckets) + occurrence_hashes[indices]
        return buckets.view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``class_id`` and ``kept`` for every row.

    Documents that match on a sketch are linked if their edit similarity, 1 - word edit distance / longer word count,
    is at least ``threshold``. Clusters are the connected components. The smallest id is the cluster id and is kept.

    Case and whitespace are ignored, so all null, empty and blank texts form one cluster. Rows that share an id are
    treated as versions of one document, and links from any version apply. Rows without an id are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = filter_valid_ids(docs).select("doc_id", sanitize_text())
    criteria = DuplicateCriteria(
        _tokenize_words,
        lambda left, right: meets_edit_similarity(left, right, threshold),
        threshold,
    )
    return cluster_duplicates(texts, compute_sketches(texts, config), criteria)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``cluster_near_duplicates``."""
    return keep_cluster_representatives(
        filter_valid_ids(docs), cluster_near_duplicates(docs, threshold, config)
    )


def compute_sketches(
    docs: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``digest`` of its words, its word count as ``size`` and its LSH ``buckets``."""

    def sketch_batches(batches):
        for batch in slice_batches(batches):
            offsets, words = hash_words(batch["text"])
            texts = [words[start:stop] for start, stop in pairwise(offsets)]
            digests = pa.array(
                [blake2b(text, digest_size=16).hexdigest() for text in texts]
            )
            buckets = pa.array([config.buckets(text) for text in texts])
            columns = [
                batch["doc_id"],
                digests,
                np.diff(offsets).astype(np.int32),
                buckets,
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "size", "buckets"])

    schema = "doc_id long, digest string, size int, buckets array<long>"
    return limit_arrow_batch_size(
        filter_valid_ids(docs).select("doc_id", sanitize_text())
    ).mapInArrow(sketch_batches, schema)


def meets_edit_similarity(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Check whether two word sequences meet an edit similarity threshold, skipping alignment if overlap is too low."""
    max_length = max(len(left), len(right))
    max_edits = int((1 - threshold) * max_length + ROUNDING_TOLERANCE)
    if abs(len(left) - len(right)) > max_edits:
        return False
    words, counts = np.unique(left, return_counts=True)
    sorted_right = np.sort(right)
    overlap = np.minimum(
        counts,
        np.searchsorted(sorted_right, words, "right")
        - np.searchsorted(sorted_right, words),
    ).sum()
    return bool(overlap >= max_length - max_edits) and within_edit_distance(
        left, right, max_edits
    )


def _bottom_k_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest hashes, overwriting those hashes in place."""
    rows = np.arange(len(hashes))
    indices = np.empty((len(hashes), k), np.int64)
    for rank in range(k):
        indices[:, rank] = hashes.argmin(axis=1)
        hashes[rows, indices[:, rank]] = np.iinfo(np.uint32).max
    return indices


def _tokenize_words(texts: DataFrame) -> DataFrame:
    def tokenize_batches(batches):
        for batch in slice_batches(batches):
            offsets, words = hash_words(batch["text"])
            tokens = arrays.to_list_array(
                offsets, (words >> np.uint64(32)).astype(np.int32)
            )
            yield pa.record_batch([batch["doc_id"], tokens], ["doc_id", "tokens"])

    return texts.mapInArrow(tokenize_batches, "doc_id long, tokens array<int>")
