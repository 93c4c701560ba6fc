"""Conversions between the long and sparse formats of a feature table.

*Cells* are long-format rows of (keys, idx, feature_value). *Sparse rows* hold one subject each, with ascending
``indices`` and matching ``feature_values``. The length of a sparse row is bounded by the feature dictionary size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.frames import compute_once


def to_sparse_rows(
    cells: DataFrame, keys: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Aggregate cells into sparse rows. Each of ``extra_cols`` is evaluated per cell and becomes an array column.

    Partial aggregation into lists would not reduce the shuffle size, so cells are repartitioned before grouping.
    """
    return _collect_cells(cells.repartition(keys[0]), keys, extra_cols)


def to_sorted_sparse_rows(
    cells: DataFrame, keys: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Build sparse rows globally sorted by the first key, using one range shuffle for both grouping and sorting."""
    return _collect_cells(
        cells.repartitionByRange(keys[0]), keys, extra_cols
    ).sortWithinPartitions(keys[0])


def to_cells(
    rows: DataFrame, keys: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode sparse rows into cells. With ``keep_empty``, a row without features yields one null cell."""
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    entries = rows.select(
        *keys, "feature_values", explode_fn("indices").alias("_slot", "idx")
    )
    return entries.select(
        *keys,
        F.col("idx").cast("long"),
        F.get("feature_values", "_slot").alias("feature_value"),
    )


def absent_indices(indices: Column, width: int) -> Column:
    """Return the indices from 0 to ``width`` - 1 that are missing from ``indices``."""
    all_indices = F.sequence(F.lit(0), F.lit(width - 1)) if width else F.array()
    return F.array_except(all_indices.cast("array<long>"), indices.cast("array<long>"))


def to_ml_vector(width: int) -> Column:
    """Convert a sparse row to a ``pyspark.ml`` vector via ``from_json``, the only built-in that can construct one."""
    vector_struct = F.named_struct(
        *(F.lit("type"), F.lit(0), F.lit("size"), F.lit(width)),
        *(F.lit("indices"), F.col("indices"), F.lit("values"), F.col("feature_values")),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def value_at(idx: int) -> Column:
    """Return the value of feature ``idx`` in a sparse row, or 0 if it is absent."""
    position = (F.array_position("indices", idx) - 1).cast("int")
    return F.coalesce(F.get("feature_values", position), F.lit(0.0))


def _collect_cells(
    cells: DataFrame, keys: Sequence[str], extra_cols: Mapping[str, Column]
) -> DataFrame:
    cell = F.struct(
        "idx",
        "feature_value",
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    # Project the struct first so it uses codegen; inside ``collect_list`` it would be interpreted.
    grouped = (
        cells.select(*keys, cell.alias("cell"))
        .groupBy(*keys)
        .agg(F.collect_list("cell").alias("cells"))
    )
    return compute_once(grouped, cells=F.sort_array("cells")).select(
        *keys,
        F.col("cells.idx").alias("indices"),
        F.col("cells.feature_value").alias("feature_values"),
        *(F.col(f"cells.{name}").alias(name) for name in extra_cols),
    )
