"""Small reshaping helpers shared by the other operators."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Catalyst inlines a projected expression into each filter that references it, but never pushes such a filter
    through a generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(computed)),
    )


def unpivot_columns(
    name_col: str, value_col: str, columns: Mapping[Any, Column]
) -> Column:
    """Return a generator column that unpivots ``columns`` into (``name_col``, ``value_col``) rows."""
    pairs = (
        F.struct(F.lit(key).alias(name_col), column.alias(value_col))
        for key, column in columns.items()
    )
    return F.inline(F.array(*pairs))


def create_small_table(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a DataFrame of settings or model parameters from columnar data, transferred to the JVM via Arrow."""
    spark_schema = StructType.fromDDL(schema)
    values = list(columns) or [[] for _ in spark_schema]
    return spark.createDataFrame(
        pa.table(values, schema=to_arrow_schema(spark_schema)), spark_schema
    )
