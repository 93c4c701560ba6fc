"""Distributed sparse matrix products for iterative algorithms.

Rows are cached on the executors as blocks of NumPy arrays. Each iteration ships the current model to the executors and
collects one sum, so network traffic scales with the feature count rather than the row count. Lineage does not grow
across iterations, so losing an executor only requires repacking its blocks.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom import limits
from cohortloom.functions.numeric import or_zero
from cohortloom.scratch import materialize_with_metrics

PACKED_SCHEMA = "lengths binary, indices binary, values binary, labels binary"
PACKED_DTYPES = (np.int64, np.int64, np.float64, np.float64)
PARTIAL_SUM_SCHEMA = (
    StructType().add("part", "long").add("chunk", "long").add("total", "binary")
)
CHUNK_LENGTH = 1 << 17
FAN_IN = 64
# Partial sums are collected directly to the driver only if their combined size is too small to justify a shuffle.
UNMERGED_BYTES = 64 << 10


class CheckpointedRows(NamedTuple):
    """Checkpointed sparse rows with their row count, entry count (plus one per row) and a width covering all indices."""

    frame: DataFrame
    height: int
    entries: int
    width: int

    def tasks(self) -> int:
        """Return a task count suited to the data size. Extra tasks would only add overhead to every iteration."""
        target_tasks = math.ceil(
            self.entries / limits.task_entries(self.frame.sparkSession)
        )
        return max(min(target_tasks, self.frame.rdd.getNumPartitions()), 1)

    def compacted(self) -> DataFrame:
        return self.frame.coalesce(self.tasks())


class SparseBlock(NamedTuple):
    """A block of sparse rows and their labels, stored as flat arrays. Each row may have zero or more labels."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseBlock:
        labels = (
            batch["label"]
            if "label" in batch.column_names
            else pa.array([], pa.int32())
        )
        return cls(
            batch["indices"].value_lengths().to_numpy().astype(np.int64),
            batch["indices"].flatten().to_numpy().astype(np.int64),
            batch["feature_values"].flatten().to_numpy().astype(np.float64),
            (labels.flatten() if isinstance(labels, pa.ListArray) else labels)
            .to_numpy()
            .astype(np.float64),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``block @ matrix``, where ``matrix`` has one row per feature."""
        is_nonempty = self.lengths > 0
        row_offsets = (np.cumsum(self.lengths) - self.lengths)[is_nonempty]
        product = np.zeros((matrix.shape[1], len(self.lengths)))
        for sums, column in zip(product, np.ascontiguousarray(matrix.T)):
            sums[is_nonempty] = np.add.reduceat(
                self.values * column.take(self.indices), row_offsets
            )
        return product.T

    def transposed_times(self, matrix: np.ndarray, num_features: int) -> np.ndarray:
        """Compute ``block.T @ matrix``, where ``matrix`` has the same number of rows as the block."""
        columns = [
            np.bincount(
                self.indices, self.values * column.repeat(self.lengths), num_features
            )
            for column in matrix.T
        ]
        return np.array(columns, np.float64).T

    def products(self, num_features: int) -> np.ndarray:
        """Compute the Gram matrix ``block.T @ block`` from pairs of entries in the same row, without densifying."""
        row_ends = np.cumsum(self.lengths).repeat(self.lengths)
        positions = np.arange(len(self.indices))
        half_gram = np.diag(np.bincount(self.indices, self.values**2, num_features) / 2)
        for offset in range(1, self.lengths.max(initial=0)):
            positions = positions[positions + offset < row_ends[positions]]
            flat_indices = (
                self.indices[positions] * num_features
                + self.indices[positions + offset]
            )
            np.add.at(
                half_gram.ravel(),
                flat_indices,
                self.values[positions] * self.values[positions + offset],
            )
        return half_gram + half_gram.T

    def dense_columns(self, feature_indices: np.ndarray) -> np.ndarray:
        """Return the selected features as a dense matrix. ``feature_indices`` must be in ascending order."""
        row_indices = np.arange(len(self.lengths)).repeat(self.lengths)
        mask = np.isin(self.indices, feature_indices)
        dense = np.zeros((len(self.lengths), len(feature_indices)))
        dense[
            row_indices[mask], np.searchsorted(feature_indices, self.indices[mask])
        ] = self.values[mask]
        return dense


def entry_count() -> Column:
    return or_zero(F.sum(F.size("indices") + 1))


def min_width() -> Column:
    return or_zero(F.max(F.array_max("indices")) + 1)


def checkpoint_rows(df: DataFrame) -> CheckpointedRows:
    checkpointed_df, metrics = materialize_with_metrics(
        df, height=F.count("*"), entries=entry_count(), width=min_width()
    )
    return CheckpointedRows(checkpointed_df, **metrics)


def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a batch of sparse rows into one row of raw buffers that later iterations can read without conversion."""
    return pa.RecordBatch.from_pydict(
        {
            name: [array.tobytes()]
            for name, array in SparseBlock.of(batch)._asdict().items()
        }
    )


class CachedBlocks:
    """Context manager that caches packed blocks for repeated aggregation with ``total``."""

    def __init__(self, packed: DataFrame) -> None:
        # Spark shares a cache entry between identical plans. The unique tag stops a finished fit from evicting
        # another fit's blocks.
        self.packed = packed.withColumn("tag", F.lit(uuid.uuid4().hex))

    @classmethod
    def over(cls, rows: CheckpointedRows, label: Column | None = None) -> CachedBlocks:
        label_cols = [] if label is None else [label.alias("label")]
        vectors = rows.compacted().select(*label_cols, "indices", "feature_values")
        return cls(
            vectors.mapInArrow(lambda batches: map(pack, batches), PACKED_SCHEMA)
        )

    def __enter__(self) -> CachedBlocks:
        self.partitions = self.packed.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.packed.unpersist()

    def total(
        self, kernel: Callable[[SparseBlock], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Sum ``kernel(block)`` over all blocks, returning an array of the given shape."""
        return self.totals(lambda block: [kernel(block)], shape)[0]

    def totals(
        self,
        kernel: Callable[[SparseBlock], Sequence[np.ndarray]],
        *shapes: tuple[int, ...],
    ) -> list[np.ndarray]:
        """Sum each array returned by ``kernel`` over all blocks. Executors merge partial sums in a deterministic order."""
        spark = self.packed.sparkSession
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        num_parts = self.partitions
        length = int(end_offsets[-1])
        limits.require_model_fits(spark, length)
        partial_sums = self.packed.mapInArrow(
            lambda batches: _sum_partition(batches, kernel, length), PARTIAL_SUM_SCHEMA
        )
        max_collect_bytes = min(UNMERGED_BYTES, limits.broadcast_bytes(spark))
        while (
            length
            and num_parts > 1
            and (num_parts > FAN_IN or num_parts * length * 8 > max_collect_bytes)
        ):
            num_parts = math.ceil(num_parts / FAN_IN)
            partial_sums = _merge_partial_sums(
                partial_sums, num_parts, math.ceil(length / CHUNK_LENGTH)
            )
        result = np.zeros(length)
        for _, offset, values in sorted(partial_sums.collect()):
            result[offset : offset + CHUNK_LENGTH] += np.frombuffer(values)
        return [
            array.reshape(shape)
            for array, shape in zip(np.split(result, end_offsets[:-1]), shapes)
        ]


def project(
    df: DataFrame,
    key: str,
    output_col: str,
    kernel: Callable[[SparseBlock], np.ndarray],
) -> DataFrame:
    """Apply ``kernel`` to each block and return each row's ``key`` with its result vector in ``output_col``."""

    def project_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        dense = kernel(SparseBlock.of(batch))
        offsets = np.arange(len(dense) + 1, dtype=np.int32) * dense.shape[1]
        return pa.record_batch(
            [batch[key], pa.ListArray.from_arrays(offsets, dense.ravel())],
            names=[key, output_col],
        )

    schema = (
        f"{key} {df.schema[key].dataType.simpleString()}, {output_col} array<double>"
    )
    return df.select(key, "indices", "feature_values").mapInArrow(
        lambda batches: map(project_batch, batches), schema
    )


def _sum_partition(
    batches: Iterator[pa.RecordBatch], kernel: Callable, length: int
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(length)
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        for buffers in zip(*batch.select(SparseBlock._fields).columns):
            block = SparseBlock(
                *(
                    np.frombuffer(raw.as_buffer(), dtype)
                    for raw, dtype in zip(buffers, PACKED_DTYPES)
                )
            )
            total += np.concatenate([np.ravel(array) for array in kernel(block)])
    for offset in range(0, length, CHUNK_LENGTH):
        values = total[offset : offset + CHUNK_LENGTH].tobytes()
        yield pa.RecordBatch.from_pydict(
            {"part": [partition_id], "chunk": [offset], "total": [values]}
        )


def _merge_partial_sums(
    partial_sums: DataFrame, num_parts: int, num_chunks: int
) -> DataFrame:
    """Run one tree aggregation level, leaving ``num_parts`` sums. Each task merges one chunk of up to ``FAN_IN`` sums."""

    def merge_chunk(batches):
        sums = pa.Table.from_batches(batches).sort_by("part")
        part = sums["part"][0].as_py() % num_parts
        offset = sums["chunk"][0].as_py()
        values = sum(np.frombuffer(raw.as_buffer()) for raw in sums["total"]).tobytes()
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "chunk": [offset], "total": [values]}
        )

    partition_id = F.expr(
        f"int(part % {num_parts} * {num_chunks} + chunk DIV {CHUNK_LENGTH})"
    )
    return partial_sums.repartitionById(
        num_parts * num_chunks, partition_id
    ).mapInArrow(merge_chunk, PARTIAL_SUM_SCHEMA)
