"""Shuffle large numbers of small items between tasks without creating a Spark row per item.

Documents are grouped into *blocks* and the key space is partitioned into *shards*. A block sends each shard one
request row with an array of its distinct keys and receives one response row. Even a key that occurs in every document
reaches its shard only once per block, which avoids hot keys.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_lengths,
    run_starts,
    mix64,
)

BLOCK_BYTES = "spark.cohortloom.llm.blockBytes"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def block_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of text a task holds at a time. This setting does not affect results."""
    return int(spark.conf.get(BLOCK_BYTES, str(4 << 20)))


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_count(spark: SparkSession, total_bytes: float) -> int:
    """Return the number of blocks needed to hold ``total_bytes``, with at least one block per core."""
    return max(
        math.ceil(total_bytes / block_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )


def wave_count(spark: SparkSession, total_bytes: float, max_waves: int) -> int:
    """Return how many waves to process ``total_bytes`` in: at most ``max_waves``, each with a block for every core."""
    return max(
        1,
        min(
            max_waves,
            block_count(spark, total_bytes) // spark.sparkContext.defaultParallelism,
        ),
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    shard_ids = (mix64(keys.view(np.uint64)) >> np.uint64(32)) * np.uint64(
        num_shards
    ) >> np.uint64(32)
    return shard_ids.astype(np.min_scalar_type(num_shards))


def bundle_by_target(
    target_col: str, targets: np.ndarray, **columns: np.ndarray | pa.Array | int
) -> pa.Table:
    """Group items into one row of arrays per target, preserving their order. Scalars are repeated on every row."""
    order = np.argsort(targets, kind="stable")
    starts = run_starts(targets[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: (
            np.full(len(starts), items, np.int32)
            if isinstance(items, int)
            else to_list_array(offsets, items.take(order))
        )
        for name, items in columns.items()
    }
    return pa.table({target_col: targets[order[starts]].astype(np.int32), **packed})


def source_block_ids(bundles: pa.Table, items_col: str) -> np.ndarray:
    """Return the source block ID of each item in the list column ``items_col``."""
    return np.repeat(bundles["block"].to_numpy(), list_lengths(bundles[items_col]))


def align_responses(
    keys: np.ndarray, responses: pa.Table, value_col: str, num_shards: int
) -> np.ndarray:
    """Return the response for each of a block's keys. The block must have sent its distinct keys in ascending order.

    Responses are in request order, so they don't need to include the keys.
    """
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    values = flatten_lists(responses.sort_by("shard")[value_col])
    by_key = np.empty_like(values)
    by_key[np.argsort(assign_shards(unique_keys, num_shards), kind="stable")] = values
    return by_key[inverse]


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each group. ``right`` may be derived from ``left``."""
    aliased_left = left.toDF(*left.columns)
    return (
        aliased_left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)
    )


@contextlib.contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query started in this context when it ends, rather than at garbage collection.

    Use it around steps whose results are materialized or written, so their shuffle files don't accumulate on disk.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
