"""Logistic regression without an intercept, trained by stochastic gradient descent (SGD).

For each sample, ``p = sigmoid(w.x)`` and then ``w = (1 - 2 eta mu) w + eta (label - p) x``. Each update depends on the
previous one, so ``train`` runs sequentially: the samples are range-partitioned into *segments* of bounded size, each
model processes a segment in its own task, and its weights are checkpointed for the next segment. Spark sorts the
segment and streams it through the model, so Python holds only the weights and one Arrow batch, and a failure reruns
at most one segment. Run time still grows with the data; ``train_averaged``, ``implicit_descent.train`` and
``gradient.train`` trade exact sample order for full horizontal scaling.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.operators.blocks import (
    PACKED_SCHEMA,
    SparseBlock,
    CachedBlocks,
    CheckpointedRows,
    pack,
    checkpoint_rows,
)
from cohortloom.operators.frames import create_small_table
from cohortloom.scratch import pin, new_scratch_path
from cohortloom.sources.schemas import MODEL_WEIGHTS_SCHEMA

SEGMENT_RESULT_SCHEMA = (
    f"{MODEL_WEIGHTS_SCHEMA}, position bigint, label int, probability double"
)
WEIGHTS_ARROW_SCHEMA = pa.schema({"idx": pa.int64(), "weight": pa.float64()})
PREDICTIONS_ARROW_SCHEMA = pa.schema(
    {"position": pa.int64(), "label": pa.int32(), "probability": pa.float64()}
)
TASKS_PER_SEGMENT = 16


class SGDParams(NamedTuple):
    """The learning rate ``eta`` and the L2 penalty ``mu``."""

    eta: float = 0.01
    mu: float = 0.0


class TrainingResult(NamedTuple):
    """The final ``weights`` of all features seen, and what each model ``predicted`` before training on a sample."""

    weights: DataFrame
    predicted: DataFrame


def train(
    samples: DataFrame | CheckpointedRows,
    steps: Mapping[int, SGDParams],
    order: str = "line_no",
    bags: Column | None = None,
    start: DataFrame | None = None,
) -> TrainingResult:
    """Train one model per id in ``steps`` with a single pass over the samples, in ascending ``order``.

    ``bags`` lists the ids of the models that train on each sample (default: all). ``start`` provides initial weights
    for a warm start (default: all 0).
    """
    rows = (
        samples if isinstance(samples, CheckpointedRows) else checkpoint_rows(samples)
    )
    spark = rows.frame.sparkSession
    params_by_model = dict(steps)
    model_ids = F.lit(list(steps)).cast("array<bigint>")

    def partition_by_model(df: DataFrame) -> DataFrame:
        partition_id = (F.array_position(model_ids, F.col("model_id")) - 1).cast("int")
        return df.filter(partition_id >= 0).repartitionById(
            max(len(params_by_model), 1), partition_id
        )

    def train_segment(batches):
        return _run_leg(params_by_model, batches)

    model_id_col = F.explode(model_ids if bags is None else bags).alias("model_id")
    # Materialize the empty table; otherwise the optimizer would prune it and discard the requested partitioning.
    weights = (
        pin(create_small_table(spark, MODEL_WEIGHTS_SCHEMA))
        if start is None
        else start.select("model_id", "idx", "weight")
    )
    output_dir = new_scratch_path(spark, "sgd")
    for segment_id, segment in enumerate(_split_into_segments(rows, order)):
        segment_samples = segment.select(
            model_id_col,
            F.col(order).alias("position"),
            "label",
            "indices",
            "feature_values",
        )
        partitioned = partition_by_model(
            weights.unionByName(segment_samples, allowMissingColumns=True)
        )
        ordered = partitioned.sortWithinPartitions(
            F.isnotnull("indices"), F.asc_nulls_last("position")
        )
        ordered.mapInArrow(train_segment, SEGMENT_RESULT_SCHEMA).write.parquet(
            f"{output_dir}/leg={segment_id}"
        )
        weights = (
            spark.read.schema(MODEL_WEIGHTS_SCHEMA)
            .parquet(f"{output_dir}/leg={segment_id}")
            .filter(F.isnotnull("idx"))
        )
    predictions = (
        spark.read.schema(SEGMENT_RESULT_SCHEMA)
        .parquet(output_dir)
        .filter(F.isnotnull("position"))
    )
    return TrainingResult(
        weights,
        predictions.select(
            "model_id", F.col("position").alias(order), "label", "probability"
        ),
    )


def train_averaged(
    samples: DataFrame,
    width: int,
    step: SGDParams = SGDParams(),
    epochs: int = 5,
    shard_size: int = 2000,
    key: str = "line_no",
) -> np.ndarray:
    """Train one model in parallel by iterative parameter mixing (McDonald, Hall and Mann, 2010).

    Samples are hash-partitioned by key into shards of about ``shard_size``. In each epoch, all shards run SGD in
    parallel from the current weights, and their results are averaged, weighted by shard size.
    """
    rows = checkpoint_rows(samples.select(key, "label", "indices", "feature_values"))
    shard_id = F.pmod(
        F.xxhash64(key), F.lit(max(math.ceil(rows.height / shard_size), 1))
    )
    partitioned = rows.frame.withColumn("shard", shard_id).repartition(
        rows.tasks(), "shard"
    )
    shards = partitioned.groupBy("shard").applyInArrow(
        lambda table: pa.table(pack(_to_sorted_batch(table, key))), PACKED_SCHEMA
    )
    weights = np.zeros(width)
    with CachedBlocks(shards) as cached_blocks:
        for _ in range(epochs if rows.height else 0):
            weighted_sum = cached_blocks.total(
                lambda block: run_sgd_pass(block, weights, step)[0] * len(block.labels),
                width,
            )
            weights = weighted_sum / rows.height
    return weights


def run_sgd_pass(
    block: SparseBlock, weights: np.ndarray, step: SGDParams
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD over a block's rows in order and return the new weights and each row's pre-update probability.

    The L2 penalty decays all weights by the same factor, so it is applied lazily through ``scale``. The cost of an
    update therefore depends on the sample's nonzero features rather than on the model's width.
    """
    unscaled_weights = weights.copy()
    scale = 1.0
    decay = 1 - 2 * step.eta * step.mu
    probabilities, row_start = [], 0
    for row_end, label in zip(np.cumsum(block.lengths).tolist(), block.labels.tolist()):
        indices = block.indices[row_start:row_end]
        values = block.values[row_start:row_end]
        active_weights = unscaled_weights[indices]
        margin = scale * float(active_weights.dot(values))
        probability = 1 / (1 + math.exp(-margin)) if margin > -700 else 0.0
        scale *= decay
        if not 1e-100 < abs(scale) < 1e100:
            unscaled_weights = unscaled_weights * scale
            active_weights = active_weights * scale
            scale = 1.0
        unscaled_weights[indices] = active_weights + values * (
            step.eta * (label - probability) / scale
        )
        probabilities.append(probability)
        row_start = row_end
    return unscaled_weights * scale, np.array(probabilities, np.float64)


def fill_missing_weights(
    weights: DataFrame, model_ids: list[int], width: int
) -> DataFrame:
    """Return one row per model and ``idx`` from 0 to ``width`` - 1, filling missing weights with 0."""
    model_id_col = F.explode(F.lit(model_ids).cast("array<bigint>")).alias("model_id")
    num_partitions = math.ceil(width / limits.task_rows(weights.sparkSession))
    all_indices = weights.sparkSession.range(
        0, width, numPartitions=num_partitions
    ).select(model_id_col, F.col("id").alias("idx"))
    return all_indices.join(weights, ["model_id", "idx"], "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0))
    )


def _split_into_segments(rows: CheckpointedRows, order: str) -> Iterable[DataFrame]:
    """Range-partition the samples by ``order`` into consecutive segments, each small enough for one task."""
    spark = rows.frame.sparkSession
    num_segments = math.ceil(
        rows.entries / (TASKS_PER_SEGMENT * limits.task_entries(spark))
    )
    if num_segments <= 1:
        return [rows.frame]
    path = new_scratch_path(spark, "legs")
    partitioned = rows.frame.repartitionByRange(num_segments, order).withColumn(
        "leg", F.spark_partition_id()
    )
    partitioned.write.partitionBy("leg").parquet(path)
    segments = spark.read.schema(partitioned.schema).parquet(path)
    return (
        segments.filter(F.col("leg") == segment_id)
        for segment_id in range(num_segments)
    )


def _to_sorted_batch(table: pa.Table, order: str) -> pa.RecordBatch:
    return table.sort_by(order).combine_chunks().to_batches()[0]


def _run_leg(
    steps: Mapping[int, SGDParams], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one model on a segment, yielding each batch's predictions and then the final weights.

    ``batches`` must contain the model's weight rows first, followed by its samples in order.
    """
    weight_tables = []
    for batch in batches:
        model_id = batch["model_id"][0].as_py()
        num_weight_rows = batch["indices"].null_count
        weight_tables.append(
            pa.table(
                batch.slice(0, num_weight_rows).select(WEIGHTS_ARROW_SCHEMA.names)
            ).cast(WEIGHTS_ARROW_SCHEMA)
        )
        if samples := batch.slice(num_weight_rows):
            weights, probabilities = _update_sparse_weights(
                pa.concat_tables(weight_tables),
                SparseBlock.of(samples),
                steps[model_id],
            )
            weight_tables = [weights]
            predictions = samples.select(["position", "label"]).append_column(
                "probability", pa.array(probabilities)
            )
            yield from _build_segment_result(model_id, pa.table(predictions))
    for weights in weight_tables:
        yield from _build_segment_result(model_id, weights)


def _update_sparse_weights(
    sparse_weights: pa.Table, block: SparseBlock, step: SGDParams
) -> tuple[pa.Table, np.ndarray]:
    """Apply ``run_sgd_pass`` to sparse weights, extending them with any new features in the block."""
    existing_indices = sparse_weights["idx"].to_numpy()
    encoded = pa.array(
        np.concatenate([existing_indices, block.indices])
    ).dictionary_encode()
    features = encoded.dictionary
    dense_indices = encoded.indices.to_numpy().astype(np.int64)
    weights = np.zeros(len(features))
    weights[dense_indices[: len(existing_indices)]] = sparse_weights[
        "weight"
    ].to_numpy()
    weights, probabilities = run_sgd_pass(
        block._replace(indices=dense_indices[len(existing_indices) :]), weights, step
    )
    return pa.table([features, weights], schema=WEIGHTS_ARROW_SCHEMA), probabilities


def _build_segment_result(model_id: int, part: pa.Table) -> list[pa.RecordBatch]:
    """Convert weights or predictions to ``SEGMENT_RESULT_SCHEMA`` batches, filling missing columns with nulls."""
    columns = {"model_id": np.full(part.num_rows, model_id, np.int64)}
    for field in (*WEIGHTS_ARROW_SCHEMA, *PREDICTIONS_ARROW_SCHEMA):
        column = (
            part[field.name]
            if field.name in part.column_names
            else pa.nulls(part.num_rows)
        )
        columns[field.name] = column.cast(field.type)
    return pa.table(columns).to_batches()
