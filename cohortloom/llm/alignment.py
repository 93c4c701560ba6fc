"""Bit-parallel banded edit distance, with each column of the band stored as a bit vector (Myers; Hyyrö)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

INITIAL_BAND_WIDTH = 128
CELLS_PER_BATCH = 1 << 22


def within_edit_distance(first: np.ndarray, second: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The band starts narrow and widens only on failure, so near-duplicates are cheap to compare even when long.
    """
    shorter, longer = sorted((first, second), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits or not len(shorter):
        return length_diff <= max_edits
    band_width = length_diff + INITIAL_BAND_WIDTH
    while band_width < max_edits:
        if _aligns_within_band(longer, shorter, band_width):
            return True
        band_width *= 8
    return _aligns_within_band(longer, shorter, max_edits)


def _aligns_within_band(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int
) -> bool:
    """Compute only the diagonals reachable within ``max_edits``, tracking the distance along the final diagonal."""
    edits = len(longer) - len(shorter)
    margin = (max_edits - edits) // 2
    width = edits + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (margin + edits)
    # Vertical delta bit vectors: the cells that are one less, or one more, than the cell above them.
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for matches in _matches_by_column(longer, shorter, margin, width):
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            edits += 1
            if edits > max_edits:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | (band_mask ^ (diag_zero | horiz_pos))
        vert_neg = diag_zero & horiz_pos
    return True


def _matches_by_column(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    padded = np.full(len(longer) + 2 * margin, int(shorter.min()) - 1, np.int64)
    padded[margin : margin + len(longer)] = longer
    windows = sliding_window_view(padded, width)
    step = max(1, CELLS_PER_BATCH // width)
    for start in range(0, len(shorter), step):
        bits = np.packbits(
            windows[start : start + step] == shorter[start : start + step, None],
            1,
            bitorder="little",
        )
        columns = np.ascontiguousarray(bits).view(f"V{bits.shape[1]}").ravel().tolist()
        yield from (int.from_bytes(column, "little") for column in columns)
