"""Load and audit health record exports, and build member features from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import or_zero
from cohortloom.operators import matrix, member_features, records
from cohortloom.operators.frames import union_all
from cohortloom.plans.inputs import all_member_features, allowed_member_features
from cohortloom.sources import delimited, files
from cohortloom.sources.health_exports import (
    DELIVERED_COLUMNS,
    DELIVERED_FILES,
    ColumnMapping,
    FileNames,
    read_export_files,
    read_export_tables,
    read_list_files,
)
from cohortloom.sources.tables import read_table, read_tables


def load_health_records(
    spark: SparkSession,
    input_dir: str,
    file_names: FileNames | None = None,
    columns: ColumnMapping | None = None,
) -> DataFrame:
    """Load the four CSV exports into one typed DataFrame, with a ``kind`` of ``dx``, ``med`` or ``lab``.

    See ``read_export_files`` for ``file_names`` and ``columns``. Use ``records.load_records`` to get a separate
    DataFrame for each kind.
    """
    record_dfs = records.load_records(
        read_export_files(spark, input_dir, file_names, columns)
    )
    tagged_dfs = (
        df.withColumn("kind", F.lit(kind))
        for kind, df in zip(("dx", "med", "lab"), record_dfs)
    )
    return union_all(tagged_dfs).select(
        "kind", "member_id", "recorded_at", "name", "value"
    )


def load_delivered_records(
    spark: SparkSession,
    input_dir: str,
    file_names: FileNames | None = None,
    columns: ColumnMapping | None = None,
) -> DataFrame:
    """Load exports and allow-lists using the source's file names and column positions, and flag allow-listed records.

    ``file_names`` and ``columns`` override entries of ``DELIVERED_FILES`` and ``DELIVERED_COLUMNS``. A missing
    allow-list raises an error.
    """
    file_names = {**DELIVERED_FILES, **(file_names or {})}
    columns = {**DELIVERED_COLUMNS, **(columns or {})}
    code_lists = read_list_files(spark, input_dir, complete=True, file_names=file_names)
    return member_features.mark_allowed(
        load_health_records(spark, input_dir, file_names, columns), code_lists
    )


def health_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each export that would be dropped, duplicated or incomplete after loading."""
    return records.audit_exports(read_export_tables(spark, data_dir))


def catalog_csv_folder(
    spark: SparkSession, input_dir: str, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Register every ``*.csv`` in a directory as a SQL table, and profile the completeness of each column.

    Table names are inferred from file paths; ``names`` maps inferred names to overrides.
    """
    paths = files.glob_paths(spark, input_dir, "*.csv")
    if not paths:
        raise FileNotFoundError(f"{input_dir} holds no CSV export")
    tables = [
        delimited.register_csv(
            spark, path, (names or {}).get(delimited.infer_table_name(path))
        )
        for path in paths
    ]
    return union_all(_describe_columns(spark, table) for table in tables)


def list_file_coverage(spark: SparkSession, data_dir: str, list_dir: str) -> DataFrame:
    """Count the records and members matching each entry of the ``<list_name>.txt`` code lists in ``list_dir``."""
    return member_features.compute_list_coverage(
        read_export_tables(spark, data_dir), read_list_files(spark, list_dir)
    )


def diagnosis_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses per member and diagnosis code."""
    counts = member_features.count_diagnoses(
        *read_tables(spark, data_dir, "encounters", "encounter_dx")
    )
    return counts.toDF("member_id", "code", "feature_value")


def medication_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medication orders per member and drug."""
    counts = member_features.count_medications(
        read_table(spark, data_dir, "medication_orders")
    )
    return counts.toDF("member_id", "drug_name", "feature_value")


def lab_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of numeric results per member and lab test."""
    means = member_features.compute_lab_means(
        read_table(spark, data_dir, "lab_results")
    )
    return means.toDF("member_id", "test_name", "results", "feature_value")


def allow_listed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build diagnosis, drug and lab features, restricted to the names on each domain's allow-list."""
    return allowed_member_features(spark, data_dir)


def member_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse vector per member over all diagnosis, drug and lab features, indexed by name in byte order."""
    vectors, feature_index = matrix.vectorize(all_member_features(spark, data_dir))
    indices = F.col("indices").cast("array<int>")
    return vectors.select(
        "member_id", F.lit(feature_index.rows).alias("width"), indices, "feature_values"
    )


def _describe_columns(spark: SparkSession, table_name: str) -> DataFrame:
    table = spark.table(delimited.quote_identifier(table_name))
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(delimited.quote_identifier(name)) != "").alias("filled"),
            or_zero(F.sum(F.length(delimited.quote_identifier(name)))).alias(
                "total_chars"
            ),
        )
        for position, name in enumerate(table.columns, start=1)
    )
    return table.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
