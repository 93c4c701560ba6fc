"""Materialize intermediate results in the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cohortloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_created_paths: dict[str, str] = {}


class SizedFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with its measured row count and uncompressed size."""

    frame: DataFrame
    rows: int
    bytes: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return new_unique_path(get_checkpoint_dir(spark), prefix)


def new_unique_path(parent: str, prefix: str) -> str:
    """Generate and register a unique path under ``parent``. Only registered paths are eligible for deletion."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _created_paths[name] = f"{parent}/{name}"
    return _created_paths[name]


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory and return True if this process created it. Otherwise leave it intact and return False."""
    owned_path = _created_paths.pop(path.rsplit("/", 1)[-1], None)
    if owned_path:
        fs, hadoop_path = files.get_filesystem_and_path(spark, owned_path)
        fs.delete(hadoop_path, True)
    return bool(owned_path)


@contextlib.contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created within the context. Results not saved elsewhere are lost."""
    existing_names = set(_created_paths)
    try:
        yield
    finally:
        for name in _created_paths.keys() - existing_names:
            if _created_paths[name] == f"{get_checkpoint_dir(spark)}/{name}":
                delete_if_owned(spark, name)


def pin(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, for plans that read it more than once."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(frame.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute numeric or boolean global aggregates in the same pass.

    Metrics are read from the completed query execution. An ``Observation`` would wait for a listener event that a busy
    cluster may drop, and in Spark 4.1 it leaves the session unable to send fitted ``pyspark.ml`` models to tasks.
    """
    observed = frame.observe(
        "pinned", *(expr.alias(name) for name, expr in aggregates.items())
    )
    checkpointed = pin(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("pinned")
    return checkpointed, {
        name: metrics.get(position) for position, name in enumerate(aggregates)
    }


def materialize_with_size(frame: DataFrame) -> SizedFrame:
    """Checkpoint and measure a DataFrame so callers can choose a strategy from its actual size, not an estimate."""
    checkpointed, metrics = materialize_with_metrics(
        frame, rows=F.count("*"), bytes=total_bytes(frame)
    )
    return SizedFrame(checkpointed, metrics["rows"], metrics["bytes"])


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize rows as scratch Parquet. For narrow rows, this is smaller and faster to read than a checkpoint."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, prefix))


@contextlib.contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield rows as a Parquet table that is deleted on exit. For narrow rows, this is far smaller than a checkpoint."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    try:
        yield _write_and_reload(rows, path)
    finally:
        delete_if_owned(spark, path)


def total_bytes(frame: DataFrame) -> Column:
    """Build an aggregate expression for the in-memory size of a DataFrame of scalars, strings and numeric arrays."""
    row_size = F.lit(8 * (len(frame.columns) + 1)).cast("long")
    for field in frame.schema:
        if isinstance(field.dataType, StringType):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_size += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
    return F.coalesce(F.sum(row_size), F.lit(0))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cohortloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
