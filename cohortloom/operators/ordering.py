"""Globally ordered row numbers and running totals, without a single-partition sort.

Rows are split into contiguous runs that are processed in parallel. Only one summary row per run is processed
sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom import limits
from cohortloom.operators.joins import lookup_join
from cohortloom.scratch import SizedFrame, pin, materialize_with_metrics, total_bytes


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> SizedFrame:
    """Add consecutive row numbers, ascending by ``order_by``. Sorting reads ``df`` twice, so ``pin`` it if expensive."""
    return add_row_numbers_from_runs(
        df.orderBy(*order_by).withColumn("_range", F.spark_partition_id()),
        "_range",
        output_col,
        start,
    )


def add_row_numbers_from_runs(
    df: DataFrame, run_col: str, output_col: str, start: int = 0
) -> SizedFrame:
    """Replace ``run_col`` with consecutive row numbers, assuming rows are already sorted within each run.

    A run, such as a file split, must be contiguous rows in a single partition. Runs are numbered in ascending order.
    """
    with_ids, metrics = materialize_with_metrics(
        df.withColumn("_serial", F.monotonically_increasing_id()),
        rows=F.count("*"),
        bytes=total_bytes(df),
        first=F.min("_serial"),
        several=F.min(run_col) != F.max(run_col),
    )
    if metrics["several"]:
        with_ids = lookup_join(
            with_ids, _compute_run_offsets(with_ids, run_col), run_col
        )
    else:
        with_ids = with_ids.withColumn("_shift", F.lit(-(metrics["first"] or 0)))
    numbered = with_ids.select(
        *df.columns, (F.col("_serial") + F.col("_shift") + start).alias(output_col)
    )
    return SizedFrame(numbered.drop(run_col), metrics["rows"], metrics["bytes"])


def add_running_totals(
    table: SizedFrame,
    group_by: Sequence[str],
    order_by: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add cumulative sums within each ``group_by`` group, up to and including the current row.

    ``totals`` maps output column names to input columns. Grouping keys must not be null.
    """

    def add_cumulative_sums(
        df: DataFrame, partition_cols: Sequence[str], sort_col: Column
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                output_col: F.sum(input_col).over(window)
                for output_col, input_col in totals.items()
            }
        )

    if table.rows <= limits.task_rows(table.frame.sparkSession):
        return add_cumulative_sums(table.frame, group_by, order_by)

    run_keys = [*group_by, "_run"]
    partitioned = pin(
        table.frame.repartitionByRange(*group_by, order_by).withColumn(
            "_run", F.spark_partition_id()
        )
    )
    run_sums = partitioned.groupBy(*run_keys).agg(
        *(F.sum(input_col).alias(input_col) for input_col in totals.values())
    )
    run_offsets = add_cumulative_sums(run_sums, group_by, F.col("_run")).select(
        *run_keys,
        *(
            (F.col(output_col) - F.col(input_col)).alias(f"_earlier_{output_col}")
            for output_col, input_col in totals.items()
        ),
    )
    local_totals = add_cumulative_sums(
        lookup_join(partitioned, run_offsets, run_keys), run_keys, order_by
    )
    global_total_cols = (
        (F.col(output_col) + F.col(f"_earlier_{output_col}")).alias(output_col)
        for output_col in totals
    )
    return local_totals.select(*table.frame.columns, *global_total_cols)


def _compute_run_offsets(df: DataFrame, run_col: str) -> SizedFrame:
    """Compute the offset to add to each run's ``_serial`` values.

    Collecting to the driver is safe: there are no more runs than splits, which Spark has already listed.
    """
    summary = df.groupBy(run_col).agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    runs = summary.toArrow().sort_by(run_col)
    offsets = pa.table(
        {
            run_col: runs[run_col],
            "_shift": np.cumsum(runs["rows"]) - 1 - runs["last"].to_numpy(),
        }
    )
    return SizedFrame(
        df.sparkSession.createDataFrame(offsets), offsets.num_rows, offsets.nbytes
    )
