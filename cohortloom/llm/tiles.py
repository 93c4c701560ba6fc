"""Search a *tile* (one or two size-bounded slices of a bucket) for duplicates not yet in the same cluster."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm import arrays

ROUNDING_TOLERANCE = 1e-9
BITS_PER_TOKEN = 4
WORDS_PER_BATCH = 1 << 16


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap in which each token flips one bit (Sandes, Teodoro and Melo, 2020).

    The bitmap is packed into a power-of-two number of 64-bit words. When two bitmaps are folded to the same length,
    their Hamming distance is a lower bound on the size of the symmetric difference of their tokens.
    """
    exponent = max((BITS_PER_TOKEN * len(tokens)).bit_length(), 6)
    hashes = arrays.mix64(
        arrays.disambiguate_repeated_hashes(arrays.mix64(tokens.astype(np.uint64)))
    )
    bit_positions = (hashes >> np.uint64(32)).astype(np.int64) & (1 << exponent) - 1
    return np.packbits(np.bincount(bit_positions, minlength=1 << exponent) & 1).view(
        np.int64
    )


def prefilter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Keep rows whose ``parities`` bitmaps allow a token overlap of at least ``threshold`` with another cluster."""
    tile = tile.sort_by("size")
    sizes = tile["size"].to_numpy()
    roots = tile["root"].to_numpy()
    widths = arrays.list_lengths(tile["parities"])
    words = arrays.flatten_lists(tile["parities"]).view(np.uint64)
    offsets = arrays.lengths_to_offsets(widths)
    width_groups = list(pairwise([*arrays.run_starts(widths), len(widths)]))
    candidate_stops = np.searchsorted(
        sizes, sizes / threshold + ROUNDING_TOLERANCE, "right"
    )
    keep_mask = np.zeros(len(sizes), bool)
    for group_start, group_stop in width_groups:
        width = widths[group_start]
        candidate_groups = (
            (low, high)
            for low, high in width_groups
            if group_start <= low < candidate_stops[group_stop - 1]
        )
        group_bitmaps = (
            words[offsets[low] : offsets[high]].reshape(high - low, -1, width)
            for low, high in candidate_groups
        )
        folded = np.ascontiguousarray(
            np.concatenate(
                [np.bitwise_xor.reduce(bitmaps, axis=1) for bitmaps in group_bitmaps]
            ).T
        )
        batch_size = max(
            1,
            WORDS_PER_BATCH
            // (
                width
                * (
                    candidate_stops[group_start:group_stop]
                    - np.arange(group_start, group_stop)
                ).max()
            ),
        )
        for start in range(group_start, group_stop, batch_size):
            stop = min(start + batch_size, group_stop)
            batch = slice(start, stop)
            candidates = slice(start, candidate_stops[stop - 1])
            bits = folded[:, start - group_start : candidates.stop - group_start]
            hamming_distances = np.bitwise_count(
                bits[:, : stop - start, None] ^ bits[:, None]
            ).sum(axis=0, dtype=np.int32)
            twice_min_overlap = (
                2 * threshold * np.maximum(sizes[batch, None], sizes[candidates])
                - ROUNDING_TOLERANCE
            )
            may_match = (
                sizes[batch, None] + sizes[candidates] - hamming_distances
                >= twice_min_overlap
            ) & (roots[batch, None] != roots[candidates])
            keep_mask[batch] |= may_match.any(axis=1)
            keep_mask[candidates] |= may_match.any(axis=0)
    return tile.select(["bucket", "doc_id", "root", "size"]).filter(keep_mask)


def search(
    tile: pa.Table,
    is_duplicate: Callable[[np.ndarray, np.ndarray], bool],
    threshold: float,
) -> pa.Table:
    """Return edges between the cluster roots of duplicates. Each pair is compared only in its smallest shared bucket."""
    tokens = _OverlapCounter(tile["tokens"])
    earlier_buckets = _OverlapCounter(tile["earlier_buckets"])
    roots = tile["root"].to_numpy().copy()
    slices = tile["slice"].to_numpy()
    is_pending = slices == tile["high"][0].as_py()
    edges = []
    for row in np.flatnonzero(slices == tile["low"][0].as_py()):
        is_pending[row] = False
        min_overlap = (
            threshold * np.maximum(tokens.sizes, tokens.sizes[row]) - ROUNDING_TOLERANCE
        )
        passes_length_filter = (
            np.minimum(tokens.sizes, tokens.sizes[row]) >= min_overlap
        )
        candidates = np.flatnonzero(
            is_pending & (roots != roots[row]) & passes_length_filter
        )
        if not len(candidates):
            continue
        candidates = candidates[earlier_buckets.found_in(row, candidates) == 0]
        for candidate in candidates[
            tokens.found_in(row, candidates) >= min_overlap[candidates]
        ]:
            min_root, max_root = sorted((roots[row], roots[candidate]))
            if min_root != max_root and is_duplicate(tokens[row], tokens[candidate]):
                roots[roots == max_root] = min_root
                edges.append((max_root, min_root))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "parent"]
    )


class _OverlapCounter:
    """Stores integer lists and counts, for many lists at once, the elements that also occur in a given list."""

    def __init__(self, lists: pa.ChunkedArray):
        self.sizes = arrays.list_lengths(lists)
        self.offsets = arrays.lengths_to_offsets(self.sizes)
        self.values = arrays.flatten_lists(lists)
        encoded = pc.dictionary_encode(pa.array(self.values))
        self.codes = encoded.indices.to_numpy()
        self.marks = np.zeros(len(encoded.dictionary), bool)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def found_in(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_codes = self.codes[self.offsets[row] : self.offsets[row + 1]]
        self.marks[row_codes] = True
        matches = self.marks.take(
            self.codes.take(
                arrays.ranges(self.offsets[candidates], self.sizes[candidates])
            )
        )
        self.marks[row_codes] = False
        return arrays.segment_sums(
            matches, arrays.lengths_to_offsets(self.sizes[candidates]), np.int32
        )
