"""Size thresholds for selecting execution strategies. Each is a session config, and none affects results."""

from __future__ import annotations

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.cohortloom.broadcastBytes"
TASK_ROWS = "spark.cohortloom.taskRows"
TASK_ENTRIES = "spark.cohortloom.taskEntries"
MODEL_BYTES = "spark.cohortloom.modelBytes"
FILES_PER_BATCH = "spark.cohortloom.filesPerBatch"

# ``pyspark.ml`` estimators sample rows by position, so their input partitioning is fixed rather than configurable.
CELLS_PER_PARTITION = 500_000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split across tasks."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def task_entries(spark: SparkSession) -> int:
    """Return the target number of sparse-vector entries per training task."""
    return int(spark.conf.get(TASK_ENTRIES, "250000"))


def files_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of files read from a table per micro-batch, so a backlog is committed incrementally."""
    return int(spark.conf.get(FILES_PER_BATCH, "1000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def require_model_fits(spark: SparkSession, num_params: int) -> None:
    """Raise if a dense model is too large to send to every task. Its size depends on feature count, not row count."""
    max_bytes = int(spark.conf.get(MODEL_BYTES, str(512 << 20)))
    if 8 * num_params > max_bytes:
        raise ValueError(
            f"{num_params} parameters exceed {MODEL_BYTES}={max_bytes}; use fewer features or raise it"
        )
