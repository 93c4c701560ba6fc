"""Read and write Parquet tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom import limits
from cohortloom.sources import files
from cohortloom.sources.schemas import TABLE_SCHEMAS

SPLIT_BYTES = 32 << 20
# maxFilesPerTrigger for jobs that sort each micro-batch themselves, since a table's files are unordered.
UNLIMITED_FILES_PER_TRIGGER = 2**31 - 1


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_sample_lines(
    spark: SparkSession,
    data_dir: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``sample_lines``, repartitioning it if it is too small to provide one input split per core.

    Parsing costs ten times as much as a shuffle, so the extra parallelism pays off. Larger tables are never shuffled.
    """
    if streaming:
        lines = stream_table(spark, data_dir, "sample_lines", files_per_batch)
    else:
        lines = read_table(spark, data_dir, "sample_lines")
    parallelism = spark.sparkContext.defaultParallelism
    if files.is_below_file_limits(
        spark,
        table_path(data_dir, "sample_lines"),
        parallelism,
        parallelism * SPLIT_BYTES,
    ):
        return lines.repartition(parallelism, "line_no")
    return lines


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table, processing each new file once, oldest first, up to ``files_per_batch`` per micro-batch."""
    if not files.glob_paths(spark, data_dir, f"{name}.parquet"):
        raise FileNotFoundError(table_path(data_dir, name))
    max_files = files_per_batch or limits.files_per_batch(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    # The file stream source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(f"{files.escape_glob(data_dir)}/{{{name}.parquet}}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
