"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from __future__ import annotations

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.llm import arrays
from cohortloom.llm.texts import (
    filter_valid_ids,
    limit_arrow_batch_size,
    slice_batches,
    sanitize_text,
)
from cohortloom.llm.tokenizing import (
    Encoder,
    default_tokenizer_path,
    broadcast_tokenizer,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
TOKENIZE_BATCH_BYTES = 2 << 20


class BestFitPacker:
    """Online bin packer that assigns each item to the fullest open bin with enough free space.

    ``free_spaces`` is a bitmask in which bit ``n`` is set if an open bin has ``n`` free slots, so the best fit is the
    lowest set bit at or above the item's size. If a new bin would exceed ``open_bins``, the fullest bin is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.vacancies = open_bins
        self.by_free_space: dict[int, list[int]] = {}
        self.free_spaces = 0
        self.bins = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its zero-based bin index and its offset within that bin."""
        candidate_mask = self.free_spaces >> size << size
        if candidate_mask:
            bin_index, free_space = self._take_fullest(candidate_mask)
        else:
            bin_index, free_space, self.bins = self.bins, self.capacity, self.bins + 1
        if free_space > size:
            if not self.vacancies:
                self._take_fullest(self.free_spaces)
            self.by_free_space.setdefault(free_space - size, []).append(bin_index)
            self.free_spaces |= 1 << (free_space - size)
            self.vacancies -= 1
        return bin_index, self.capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_index = self.by_free_space[free_space].pop()
        if not self.by_free_space[free_space]:
            self.free_spaces ^= 1 << free_space
        self.vacancies += 1
        return bin_index, free_space


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 8192,
    shard_documents: int = 20_000,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into sequences using best fit; see ``split_into_pieces`` and ``pack_pieces``.

    Null or empty text produces only the EOS token. Duplicate rows are packed separately. Rows with a null ID are
    dropped.
    """
    pieces = split_into_pieces(
        docs,
        tokenizer_path or default_tokenizer_path(),
        sequence_length,
        eos_token_id,
        with_ids,
    )
    num_shards = max(1, math.ceil(filter_valid_ids(docs).count() / shard_documents))
    return pack_pieces(pieces, sequence_length, open_bins, num_shards)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result only if it exceeds ``sequence_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (checksum of the token IDs as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches):
        encoder = None
        for batch in slice_batches(batches, size=TOKENIZE_BATCH_BYTES):
            encoder = encoder or Encoder(*tokenizer_broadcast.value)
            offsets, ids = encoder.encode(batch["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-doc_lengths // sequence_length)
            piece_indices = arrays.ranges(0, piece_counts)
            lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - piece_indices * sequence_length,
                sequence_length,
            )
            bounds = arrays.lengths_to_offsets(lengths)
            columns = {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * sequence_length,
                "length": lengths,
                "ids_crc32": np.array(
                    [zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)],
                    np.int64,
                ),
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": arrays.to_list_array(bounds, ids.view(np.int32))}
                    if with_ids
                    else {}
                )
            )

    texts = limit_arrow_batch_size(
        filter_valid_ids(docs).select("doc_id", sanitize_text())
    )
    return texts.mapInArrow(
        tokenize_and_split, PIECES_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int, open_bins: int, num_shards: int
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into shards, and each shard is packed longest first by its own ``BestFitPacker``. The
    result is deterministic regardless of row order or cluster configuration.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must be open")

    def pack_partition(batches):
        current_shard, packer = None, None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist(), strict=True
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(sequence_length, open_bins)
                bin_index, offset = packer.place(length)
                placements.append((bin_index * num_shards + shard, offset))
            yield pa.record_batch(
                [batch["row"], *np.array(placements, np.int64).reshape(-1, 2).T],
                schema.names,
            )

    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(num_shards)).cast(
        "int"
    )
    sharded = pieces.drop("sequence_id", "offset").select(
        shard.alias("shard"), "length", F.struct("*").alias("row")
    )
    schema = StructType(
        [sharded.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    sort_keys = ["shard", F.desc("length"), "row.doc_id", "row.piece", "row.ids_crc32"]
    packed = (
        sharded.repartitionById(num_shards, "shard")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
