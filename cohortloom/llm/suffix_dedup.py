"""Exact substring deduplication across documents, using a suffix array sharded by content.

Only the first ``length`` bytes of a suffix, its *window*, determine whether it is a duplicate. A window's *anchor* is
its minimizer: the minimum hash of its k-grams. Equal windows have equal anchors, so anchors partition the suffixes into
shards that can be sorted independently. Adjacent windows usually share an anchor and are shuffled as one *fragment*.

1. Blocks of documents emit their anchors to the shards. A suffix whose anchor occurs once is unique and not shuffled.
2. Blocks deduplicate and emit the remaining fragments. Windows with a hot anchor are sharded individually to avoid skew.
3. Each shard sorts its suffixes with the difference-cover algorithm, compares the prefixes of adjacent suffixes and
   reports to the blocks which windows also occur in an earlier document.
4. Blocks remove those windows from their texts.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.llm import arrays
from cohortloom.llm.difference_cover import suffix_array
from cohortloom.llm.exchange import (
    align_responses,
    block_count,
    bundle_by_target,
    cogroup_apply,
    source_block_ids,
    assign_shards,
    text_bytes,
)
from cohortloom.llm.texts import sliding_uint64_view, filter_valid_ids

FRAGMENT_WINDOWS = 32  # one window per bit of a fragment's repeat mask
HASH_BATCH_SIZE = 1 << 15
SORT_BATCH_SIZE = 1 << 16
HOT_ANCHOR_FRACTION = 1 / 32
HOT_ANCHOR_MIN_COUNT = 64
UNIQUE, SHARED, CROWDED = np.arange(3, dtype=np.int8)

ANCHORS_SCHEMA = "shard int, block int, anchor array<long>, uses array<int>"
ANCHOR_STATUS_SCHEMA = "shard int, block int, standing array<tinyint>"
FRAGMENTS_SCHEMA = (
    "shard int, block int, key array<smallint>, windows array<tinyint>, doc_id array<long>, start array<int>, "
    "bytes binary, copies array<int>"
)
REPEAT_MASKS_SCHEMA = "block int, start array<int>, mask array<int>, copies array<int>"
DEDUP_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
)


def find_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find the spans of ``text`` covered by ``length``-byte substrings that also occur in a document with a lower id.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal covered ranges, as start and stop byte offsets) and ``kept``
    (the remaining bytes) for each row. Substrings never cross document boundaries and are matched against the original
    input, before any removal.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Repeats within a document or between
    rows with the same id are ignored; each such row still gets a result. Rows with a null id are dropped.
    """
    return _deduplicate_substrings(docs.select("doc_id", "text"), length, False).select(
        "rest.doc_id", "n_bytes", "spans", "kept"
    )


def remove_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, preserving all other columns.

    Characters only partly covered by a span are kept. Documents reduced to whitespace or nothing are dropped.
    Documents with no repeated spans are kept, with null text replaced by an empty string.
    """
    text = F.col("kept").cast("string")
    deduplicated = _deduplicate_substrings(docs, length, True).filter(
        (F.size("spans") == 0) | text.rlike(r"\S")
    )
    return deduplicated.select(
        *(
            (text if name == "text" else F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


class _Block(NamedTuple):
    """A block's concatenated texts, sorted by id and then text so that every pass sees the same order."""

    number: int
    rows: pa.Table
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            sorted_rows,
            *arrays.from_binary_array(sorted_rows["text"]),
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[self.row_at(positions)]


def _deduplicate_substrings(
    docs: DataFrame, length: int, whole_characters: bool
) -> DataFrame:
    if length < 2:
        raise ValueError("repeated strings must be at least 2 bytes long")
    docs = filter_valid_ids(docs)
    num_blocks = block_count(docs.sparkSession, text_bytes(docs))
    blocks = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
        "doc_id",
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct("*").dropFields("text").alias("rest"),
    )

    def emit_anchors(rows):
        return _emit_anchors(_Block.of(rows), length, num_blocks)

    def emit_fragments(rows, anchor_statuses):
        return _emit_fragments(_Block.of(rows), anchor_statuses, length, num_blocks)

    def compute_repeat_masks(fragments):
        return _compute_repeat_masks(fragments, length)

    def remove_spans(rows, repeat_masks):
        block = _Block.of(rows)
        return _remove_block_spans(
            block,
            *_covered_spans(
                block, _repeated_windows(block, repeat_masks), length, whole_characters
            ),
        )

    # All three passes over ``blocks`` reuse a single shuffle of the texts.
    anchors = blocks.groupBy("block").applyInArrow(emit_anchors, ANCHORS_SCHEMA)
    anchor_statuses = anchors.groupBy("shard").applyInArrow(
        _classify_anchors, ANCHOR_STATUS_SCHEMA
    )
    repeat_masks = (
        cogroup_apply(
            blocks, anchor_statuses, "block", emit_fragments, FRAGMENTS_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(compute_repeat_masks, REPEAT_MASKS_SCHEMA)
    )
    schema = StructType(
        [blocks.schema["rest"], *StructType.fromDDL(DEDUP_RESULT_SCHEMA)]
    )
    return cogroup_apply(blocks, repeat_masks, "block", remove_spans, schema)


def _emit_anchors(block: _Block, length: int, num_shards: int) -> pa.Table:
    anchors, counts = np.unique(
        _split_into_fragments(block, length)[2], return_counts=True
    )
    return bundle_by_target(
        "shard",
        assign_shards(anchors, num_shards),
        block=block.number,
        anchor=anchors,
        uses=counts.astype(np.int32),
    )


def _classify_anchors(announced: pa.Table) -> pa.Table:
    """Classify each anchor as ``UNIQUE``, ``SHARED`` or ``CROWDED`` (a hot key that would overload its shard)."""
    anchors = arrays.flatten_lists(announced["anchor"])
    _, codes = np.unique(anchors, return_inverse=True)
    counts = np.bincount(codes, arrays.flatten_lists(announced["uses"]))[codes]
    is_hot = counts > max(HOT_ANCHOR_MIN_COUNT, HOT_ANCHOR_FRACTION * len(anchors))
    statuses = np.where(is_hot, CROWDED, np.where(counts > 1, SHARED, UNIQUE))
    offsets = arrays.lengths_to_offsets(arrays.list_lengths(announced["anchor"]))
    return announced.select(["shard", "block"]).append_column(
        "standing", arrays.to_list_array(offsets, statuses)
    )


def _emit_fragments(
    block: _Block, anchor_statuses: pa.Table, length: int, num_shards: int
) -> pa.Table:
    """Bundle distinct fragments with non-unique anchors by shard, plus one row mapping the block's local duplicates."""
    starts, window_counts, anchors = _split_into_fragments(block, length)
    statuses = align_responses(anchors, anchor_statuses, "standing", num_shards)
    candidates = np.flatnonzero(statuses != UNIQUE)
    is_first, texts, duplicates = _deduplicate_fragments(
        block.data, starts[candidates], window_counts[candidates], length
    )
    is_hot = statuses[candidates[is_first]] == CROWDED
    shared_indices = candidates[is_first][~is_hot]
    hot_indices = candidates[is_first][is_hot]

    window_starts = arrays.ranges(starts[hot_indices], window_counts[hot_indices])
    is_first, window_texts, window_duplicates = _deduplicate_fragments(
        block.data, window_starts, np.ones_like(window_starts), length
    )
    window_keys = _substring_hashes(arrays.from_binary_array(window_texts)[1], length)[
        ::length
    ].view(np.int64)

    starts = np.concatenate([starts[shared_indices], window_starts[is_first]])
    keys = np.concatenate([anchors[shared_indices], window_keys])
    bundles = bundle_by_target(
        "shard",
        assign_shards(keys, num_shards),
        block=block.number,
        key=keys.astype(np.int16),
        windows=np.pad(
            window_counts[shared_indices], (0, len(window_keys)), constant_values=1
        ).astype(np.int8),
        doc_id=block.doc_id_at(starts),
        start=starts.astype(np.int32),
        bytes=pa.concat_arrays([texts.filter(~is_hot), window_texts]),
    )
    duplicate_map = (
        np.concatenate([duplicates, window_duplicates]).astype(np.int32).ravel()
    )
    duplicate_map_row = bundle_by_target(
        "shard",
        np.full(len(duplicate_map), block.number),
        block=block.number,
        copies=duplicate_map,
    )
    return pa.concat_tables(
        [_compress_fragments(bundles), duplicate_map_row], promote_options="default"
    )


def _compress_fragments(bundles: pa.Table) -> pa.Table:
    """Compress each bundle's fragments into one zstd frame, as shuffle compression barely shrinks unrelated snippets."""
    offsets, data = arrays.from_binary_array(pc.list_flatten(bundles["bytes"]))
    bounds = offsets[arrays.lengths_to_offsets(arrays.list_lengths(bundles["bytes"]))]
    codec = pa.Codec("zstd")
    compressed = [
        codec.compress(data[start:stop], asbytes=True)
        for start, stop in pairwise(bounds)
    ]
    return bundles.drop_columns("bytes").append_column(
        "bytes", pa.array(compressed, pa.binary())
    )


def _decompress_fragments(bundles: pa.Table, length: int) -> pa.Array:
    offsets = arrays.lengths_to_offsets(
        arrays.flatten_lists(bundles["windows"]).astype(np.int64) + length - 1
    )
    frames = pa.BufferReader(arrays.from_binary_array(bundles["bytes"].drop_null())[1])
    return arrays.to_binary_array(
        offsets,
        np.frombuffer(pa.CompressedInputStream(frames, "zstd").read(), np.uint8),
    )


def _compute_repeat_masks(bundles: pa.Table, length: int) -> pa.Table:
    """Compute each fragment's bitmask of windows also found in an earlier document. Duplicate maps pass through."""
    encoded = _decompress_fragments(bundles, length).dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = arrays.flatten_lists(bundles["doc_id"])
    owner_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(owner_ids, codes, doc_ids)
    keys = np.zeros(len(owner_ids), np.int16)
    keys[codes] = arrays.flatten_lists(bundles["key"])

    # Equal windows have equal keys, so the shard can be split into batches that fit in the CPU cache.
    order = np.argsort(keys)
    bounds = np.append(arrays.run_starts(keys[order]), len(order))
    min_doc_ids = np.empty((len(owner_ids), FRAGMENT_WINDOWS), np.int64)
    for start, stop in arrays.chunk_ranges(np.diff(bounds) * length, SORT_BATCH_SIZE):
        batch = order[bounds[start] : bounds[stop]]
        min_doc_ids[batch] = _earliest_owners(
            encoded.dictionary.take(batch), owner_ids[batch], length
        )

    masks = np.packbits(min_doc_ids[codes] < doc_ids[:, None]).view(np.int32)
    has_repeats = masks != 0
    mask_rows = bundle_by_target(
        "block",
        source_block_ids(bundles, "key")[has_repeats],
        start=arrays.flatten_lists(bundles["start"])[has_repeats],
        mask=masks[has_repeats],
    )
    duplicate_map_rows = bundles.select(["block", "copies"]).drop_null()
    return pa.concat_tables([mask_rows, duplicate_map_rows], promote_options="default")


def _earliest_owners(
    fragments: pa.Array, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each window of each fragment, return the minimum document id among the fragments containing that window."""
    offsets, data = arrays.from_binary_array(fragments)
    num_fragments = len(owner_ids)
    window_counts = np.diff(offsets) - length + 1
    # Terminate each fragment with a unique sentinel so that no common prefix extends into the next fragment.
    symbols = np.insert(
        data.astype(np.int64) + num_fragments + 1,
        offsets[1:],
        np.arange(1, num_fragments + 1),
    )
    window_ids = np.full(len(symbols), -1)
    window_ids[
        arrays.ranges(offsets[:-1] + np.arange(num_fragments), window_counts)
    ] = arrays.ranges(FRAGMENT_WINDOWS * np.arange(num_fragments), window_counts)
    sorted_ids = window_ids[suffix_array(symbols)]
    fragment_idx, window_idx = np.divmod(sorted_ids[sorted_ids >= 0], FRAGMENT_WINDOWS)

    prefixes = sliding_window_view(data, length)[offsets[fragment_idx] + window_idx]
    run_starts = arrays.run_starts(prefixes.view(f"S{length}").ravel())
    min_doc_ids = np.full((num_fragments, FRAGMENT_WINDOWS), np.iinfo(np.int64).max)
    run_minima = np.minimum.reduceat(owner_ids[fragment_idx], run_starts)
    min_doc_ids[fragment_idx, window_idx] = np.repeat(
        run_minima, np.diff(run_starts, append=len(fragment_idx))
    )
    return min_doc_ids


def _repeated_windows(block: _Block, repeat_masks: pa.Table) -> np.ndarray:
    """Return a boolean mask of the block positions whose window also occurs in an earlier document."""
    is_repeated = np.zeros(len(block.data), bool)
    fragment_idx, window_idx = np.divmod(
        np.flatnonzero(
            np.unpackbits(arrays.flatten_lists(repeat_masks["mask"]).view(np.uint8))
        ),
        32,
    )
    is_repeated[
        arrays.flatten_lists(repeat_masks["start"])[fragment_idx] + window_idx
    ] = True

    duplicate_starts, original_starts, window_counts = (
        arrays.flatten_lists(repeat_masks["copies"]).reshape(-1, 3).T
    )
    in_later_doc = np.repeat(
        block.doc_id_at(duplicate_starts) > block.doc_id_at(original_starts),
        window_counts,
    )
    duplicate_starts = arrays.ranges(duplicate_starts, window_counts)
    original_starts = arrays.ranges(original_starts, window_counts)
    for _ in range(
        2
    ):  # a duplicate fragment's original may itself consist of duplicate windows
        is_repeated[duplicate_starts] = is_repeated[original_starts] | in_later_doc
    return is_repeated


def _covered_spans(
    block: _Block, is_repeated: np.ndarray, length: int, whole_characters: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal byte spans within each text and return their start and stop offsets."""
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = boundaries[::2]
    stops = boundaries[1::2] + length - 1
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > stops[:-1]) | (np.diff(block.row_at(starts)) > 0)
    starts = starts[is_new_span[:-1]]
    stops = stops[is_new_span[1:]]
    if whole_characters:
        is_continuation_byte = np.pad(block.data & 0xC0 == 0x80, (0, 1))
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            stops = stops - is_continuation_byte[stops]
    return starts[starts < stops], stops[starts < stops]


def _remove_block_spans(
    block: _Block, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    text_starts = block.offsets[block.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduplicated_texts = arrays.to_binary_array(
        block.offsets - arrays.lengths_to_offsets(stops - starts)[span_offsets],
        block.data[keep_mask],
    )
    columns = [
        block.rows["rest"],
        np.diff(block.offsets),
        arrays.to_list_array(span_offsets, spans),
        deduplicated_texts,
    ]
    return pa.table(columns, ["rest", "n_bytes", "spans", "kept"])


def _split_into_fragments(
    block: _Block, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block's windows into runs that share an anchor. Return each run's start, window count and anchor."""
    kgram_size = max(length // 2, length - FRAGMENT_WINDOWS + 1)
    tail_lengths = np.minimum(np.diff(block.offsets), length - 1)
    crosses_boundary = np.zeros(len(block.data), bool)
    crosses_boundary[arrays.ranges(block.offsets[1:] - tail_lengths, tail_lengths)] = (
        True
    )

    num_positions = max(len(block.data) - length + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, num_positions, HASH_BATCH_SIZE):
        hashes = _substring_hashes(
            block.data[batch_start : batch_start + HASH_BATCH_SIZE + length - 1],
            kgram_size,
        )
        minimizers = _sliding_minimum(hashes, length - kgram_size + 1) | np.uint64(1)
        minimizers[crosses_boundary[batch_start : batch_start + len(minimizers)]] = 0
        run_starts = arrays.run_starts(minimizers)
        starts.append(batch_start + run_starts)
        anchors.append(minimizers[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors).view(np.int64)

    # Split runs longer than FRAGMENT_WINDOWS, which only occur in periodic text.
    run_lengths = np.diff(starts, append=num_positions) * (anchors != 0)
    fragment_counts = -(-run_lengths // FRAGMENT_WINDOWS)
    offsets_in_run = FRAGMENT_WINDOWS * arrays.ranges(0, fragment_counts)
    window_counts = np.minimum(
        np.repeat(run_lengths, fragment_counts) - offsets_in_run, FRAGMENT_WINDOWS
    )
    return (
        np.repeat(starts, fragment_counts) + offsets_in_run,
        window_counts,
        np.repeat(anchors, fragment_counts),
    )


def _deduplicate_fragments(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return a first-occurrence mask, the distinct bytes, and each duplicate's (start, original start, window count)."""
    sizes = window_counts + length - 1
    width = int(sizes.max(initial=length))
    fragment_bytes = sliding_window_view(np.pad(data, (0, width)), width)[starts][
        np.arange(width) < sizes[:, None]
    ]
    encoded = arrays.to_binary_array(
        arrays.lengths_to_offsets(sizes), fragment_bytes
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()  # assigned in order of first occurrence
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return (
        is_first,
        encoded.dictionary,
        np.column_stack([starts, starts[is_first][codes], window_counts])[~is_first],
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every ``size``-byte substring of ``data``."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    hashes, width = (
        (sliding_uint64_view(data).copy(), 8)
        if size >= 8
        else (data.astype(np.uint64), 1)
    )
    while width < size:
        step = min(width, size - width)
        hashes = arrays.mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return arrays.mix64(hashes)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values
