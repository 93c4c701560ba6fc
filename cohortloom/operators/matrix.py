"""The member-by-feature matrix: sparse rows, an indexed feature dictionary and column statistics.

Missing features are treated as 0. Statistics include these implicit zeros without materializing them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.operators.blocks import SparseBlock, CheckpointedRows, checkpoint_rows
from cohortloom.operators.joins import lookup_join
from cohortloom.operators.ordering import add_row_numbers
from cohortloom.operators.vectors import absent_indices, to_sparse_rows
from cohortloom.scratch import SizedFrame, pin

KEY_COLUMN = "member_id"

# A standard deviation this small relative to the mean is floating-point error from averaging equal values.
NOISE_TOLERANCE = 1e-12


class FeatureMatrix(NamedTuple):
    """Sparse ``rows``, and ``columns`` with each feature's ``idx``, ``maximum``, ``mean`` and ``inverse_deviation``.

    ``inverse_deviation`` is 1 / sample standard deviation, or 0 for a constant feature so that it standardizes to 0.
    """

    rows: CheckpointedRows
    columns: SizedFrame

    @property
    def height(self) -> int:
        return self.rows.height

    @property
    def width(self) -> int:
        return self.columns.rows

    def statistics(self, *names: str) -> list[np.ndarray]:
        """Collect the named column statistics as arrays ordered by ``idx``."""
        limits.require_model_fits(
            self.columns.frame.sparkSession, self.width * len(names)
        )
        table = self.columns.frame.select("idx", *names).toArrow().sort_by("idx")
        return [table[name].to_numpy() for name in names]


def vectorize(features: DataFrame) -> tuple[DataFrame, SizedFrame]:
    """Convert (member_id, feature, feature_value) rows to sparse rows and a feature dictionary indexed in byte order."""
    cells = pin(features)
    value = F.col("feature_value")
    feature_stats = cells.groupBy("feature").agg(
        F.count("*").alias("present"),
        F.avg(value).alias("present_mean"),
        F.var_pop(value).alias("present_variance"),
        F.max(value).alias("maximum"),
    )
    columns = add_row_numbers(feature_stats, ["feature"], "idx")
    return to_sparse_rows(lookup_join(cells, columns, "feature"), [KEY_COLUMN]), columns


def build_feature_matrix(features: DataFrame) -> FeatureMatrix:
    sparse_rows, columns = vectorize(features)
    rows = checkpoint_rows(sparse_rows)
    num_rows = float(rows.height)
    present_count = F.col("present")
    present_mean = F.col("present_mean")
    mean = present_mean * present_count / num_rows
    sum_squares = present_count * (
        F.col("present_variance")
        + present_mean**2 * (num_rows - present_count) / num_rows
    )
    stddev = F.sqrt(F.try_divide(sum_squares, F.lit(num_rows - 1)))
    inverse_deviation = F.when(
        stddev > NOISE_TOLERANCE * F.abs(mean), 1 / stddev
    ).otherwise(0.0)
    feature_stats = columns.frame.select(
        "feature",
        "idx",
        "maximum",
        mean.alias("mean"),
        inverse_deviation.alias("inverse_deviation"),
    )
    return FeatureMatrix(rows, columns._replace(frame=feature_stats))


def standardize_cells(matrix: FeatureMatrix) -> DataFrame:
    """Return the raw value and per-feature z-score of every cell, including implicit zeros."""
    all_indices = F.concat("indices", absent_indices(F.col("indices"), matrix.width))
    rows = matrix.rows.frame
    repartitioned = rows.repartition(
        limits.shuffle_partitions(rows.sparkSession), KEY_COLUMN
    )
    cells = repartitioned.select(
        KEY_COLUMN, "feature_values", F.posexplode(all_indices).alias("slot", "idx")
    )
    raw = cells.select(
        KEY_COLUMN,
        "idx",
        F.coalesce(F.get("feature_values", "slot"), F.lit(0.0)).alias("raw_value"),
    )
    scaled = (F.col("raw_value") - F.col("mean")) * F.col("inverse_deviation") + 0.0
    return lookup_join(raw, matrix.columns, "idx").select(
        KEY_COLUMN, "feature", "raw_value", scaled.alias("scaled_value")
    )


def compute_correlations(matrix: FeatureMatrix) -> DataFrame:
    """Return each feature pair's member co-occurrence count and Pearson correlation (null if either is constant).

    Each partition accumulates its rows into a Gram matrix, so pairs are emitted per partition rather than per member.
    """
    width, (means, inverse_deviations) = matrix.width, matrix.statistics(
        "mean", "inverse_deviation"
    )
    limits.require_model_fits(matrix.rows.frame.sparkSession, 2 * width * width)

    def compute_pair_sums(batches):
        gram, cooccurrences = np.zeros((2, width, width))
        for block in map(SparseBlock.of, batches):
            gram += compute_standardized_gram_matrix(block, means, inverse_deviations)
            cooccurrences += block._replace(values=np.ones_like(block.values)).products(
                width
            )
        a, b = np.triu_indices(width, 1)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "product": gram[a, b],
                "both": cooccurrences[a, b].astype(np.int64),
            }
        )

    vectors = matrix.rows.compacted().select("indices", "feature_values")
    partial_sums = vectors.mapInArrow(
        compute_pair_sums, "a bigint, b bigint, product double, both bigint"
    )
    pairs = partial_sums.groupBy("a", "b").agg(
        F.sum("product").alias("product"), F.sum("both").alias("both_members")
    )
    for side in "ab":
        feature_lookup = matrix.columns.frame.select(
            F.col("idx").alias(side),
            F.col("feature").alias(f"feature_{side}"),
            (F.col("inverse_deviation") > 0).alias(f"{side}_varies"),
        )
        pairs = lookup_join(pairs, matrix.columns._replace(frame=feature_lookup), side)
    correlation = F.when(
        F.col("a_varies") & F.col("b_varies"), F.col("product") / (matrix.height - 1)
    )
    return pairs.select(
        "feature_a", "feature_b", "both_members", correlation.alias("correlation")
    )


def compute_standardized_gram_matrix(
    block: SparseBlock, means: np.ndarray, inverse_deviations: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix of a block's standardized features.

    Rows are multiplied in sparse form and centred afterwards. Features whose mean exceeds their standard deviation
    are centred first to avoid catastrophic cancellation. They are present for roughly half the members or more, so
    densifying them adds few zeros.
    """
    width = len(means)
    offsets = means * inverse_deviations
    scaled = block._replace(values=block.values * inverse_deviations[block.indices])
    mean_correction = np.outer(
        np.bincount(scaled.indices, scaled.values, width)
        - len(block.lengths) * offsets / 2,
        offsets,
    )
    gram = scaled.products(width)
    gram -= mean_correction
    gram -= mean_correction.T
    dense_indices = np.flatnonzero(np.abs(offsets) > 1)
    if len(dense_indices):
        centred = (
            block.dense_columns(dense_indices) - means[dense_indices]
        ) * inverse_deviations[dense_indices]
        cross_products = scaled.transposed_times(centred, width) - np.outer(
            offsets, centred.sum(axis=0)
        )
        cross_products[dense_indices] = centred.T @ centred
        gram[:, dense_indices], gram[dense_indices] = cross_products, cross_products.T
    return gram
