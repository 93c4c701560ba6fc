"""Text utilities for the operators: preparing text columns in Spark and hashing words in Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary_array,
    lengths_to_offsets,
    chunk_ranges,
    ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)


def filter_valid_ids(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and cast the id to long."""
    return df.filter(F.col(id_col).isNotNull()).withColumn(
        id_col, F.col(id_col).cast("long")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at 8 MiB unless the session already sets a limit. Spark's default is 64 MiB."""
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES, conf.get(BATCH_BYTES, "8m"))
    return df


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes of text to keep temporary arrays small."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy(), size
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each sliding 8-byte window as a little-endian uint64. The last seven positions have no full window."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_words(
    texts: pa.Array, strip_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each text's first word and a 64-bit hash of every lowercased word.

    Words are split on ASCII whitespace or, with ``strip_punctuation``, on any non-alphanumeric ASCII character.
    """
    offsets, data = from_binary_array(pc.utf8_lower(texts))
    if strip_punctuation:
        in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    else:
        in_word = (data != ord(" ")) & (data - ord("\t") >= 5)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return np.searchsorted(starts, offsets), _hash_strings(data, starts, lengths)


def _hash_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length strings in bulk by mixing each 8-byte chunk with its offset and summing per string."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = ranges(0, chunk_counts) << 3
    chunks = sliding_uint64_view(np.pad(data, (0, 8)))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    padding_bytes = np.maximum(chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0)
    chunks &= ~np.uint64(0) >> (padding_bytes << 3).view(np.uint64)
    chunk_hashes = mix64(
        chunks + (chunk_offsets + padding_bytes + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return mix64(np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]))
