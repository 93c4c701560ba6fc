"""Vectorized DC3 suffix array construction using the difference cover {1, 2} mod 3 (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a sequence of positive integers, in lexicographic suffix order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.pad(symbols.astype(np.int64, copy=False), (0, 3))
    # Add an empty suffix as a sentinel when the first half of the sample would not end in a padded triple.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    order, ranks = _rank_triples(text, sample)
    if ranks.max() < len(sample):
        order = suffix_array(ranks)
    sorted_sample = sample[order]
    return _merge_remaining(text, size, sorted_sample[sorted_sample < size])


def _rank_triples(
    text: np.ndarray, sample: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and one-based dense ranks of the triples starting at the sampled positions."""
    base = int(text.max()) + 1
    pairs = text[sample] * base + text[sample + 1]
    if base**3 >= 1 << 63:
        _, pairs = _rank(pairs)
    return _rank(pairs * base + text[sample + 2])


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
    return order, ranks


def _merge_remaining(
    text: np.ndarray, size: int, sorted_sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes starting at multiples of three and merge them into the sorted sample.

    Suffixes are compared by their first symbol, then by the rank of the remaining suffix. The sample's ranks order
    residue 0 against residue 1, and the combined ranks of those two order residue 0 against residue 2.
    """

    def compute_ranks(sorted_starts: np.ndarray) -> np.ndarray:
        ranks = np.zeros(size + 1, np.int64)
        ranks[sorted_starts] = np.arange(1, len(sorted_starts) + 1)
        return ranks

    def build_sort_keys(starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return text[starts] * (size + 1) + ranks[starts + 1]

    is_mod1 = sorted_sample % 3 == 1
    mod1 = sorted_sample[is_mod1]
    mod2 = sorted_sample[~is_mod1]
    mod0 = np.arange(0, size, 3)
    ranks = compute_ranks(sorted_sample)
    mod0 = mod0[np.argsort(build_sort_keys(mod0, ranks))]
    mod1_before = np.searchsorted(
        build_sort_keys(mod1, ranks), build_sort_keys(mod0, ranks)
    )
    ranks = compute_ranks(np.insert(mod1, mod1_before, mod0))
    mod2_before = np.searchsorted(
        build_sort_keys(mod2, ranks), build_sort_keys(mod0, ranks)
    )
    return np.insert(sorted_sample, mod1_before + mod2_before, mod0)
