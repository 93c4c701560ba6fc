"""Readers for the four health record exports and their code lists."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.diabetes_criteria import standard_criteria
from cohortloom.operators.frames import create_small_table
from cohortloom.operators.member_features import ALLOW_LISTS
from cohortloom.operators.records import Exports
from cohortloom.scratch import pin
from cohortloom.session import run_concurrently
from cohortloom.sources import files
from cohortloom.sources.delimited import read_csv
from cohortloom.sources.schemas import CODE_LISTS_SCHEMA, TABLE_SCHEMAS
from cohortloom.sources.tables import read_tables

# No analysis uses these columns, so an export may omit them.
OPTIONAL_COLUMNS = ("visit_note", "order_id", "dose", "units")

# A common delivery format: its file names, and zero-based positions for columns without meaningful headers.
DELIVERED_FILES = {
    "encounters": "encounter_INPUT.csv",
    "dx_allow": "icd9_filter.txt",
    "med_allow": "med_filter.txt",
    "lab_allow": "lab_filter.txt",
}
DELIVERED_COLUMNS = {
    "medication_orders": {"member_id": 1, "drug_name": 3, "order_datetime": 11},
    "lab_results": {
        "member_id": 1,
        "result_datetime": 8,
        "test_name": 11,
        "numeric_result": 14,
    },
}

FileNames = Mapping[str, str]
ColumnMapping = Mapping[str, Mapping[str, str | int]]


def export_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}_INPUT.csv"


def read_export_tables(spark: SparkSession, data_dir: str) -> Exports:
    """Read the exports from a directory of Parquet tables."""
    return Exports(*read_tables(spark, data_dir, *Exports._fields))


def read_export_files(
    spark: SparkSession,
    input_dir: str,
    file_names: FileNames | None = None,
    columns: ColumnMapping | None = None,
) -> Exports:
    """Read the exports from CSV files with headers. All columns are strings and quoted line breaks are preserved.

    File names default to ``<name>_INPUT.csv`` unless overridden in ``file_names``. Columns are matched by name,
    case-insensitively, unless ``columns`` maps them to another name or a zero-based position for that export.
    Extra columns are ignored.
    """

    def read(name: str) -> DataFrame:
        path = (
            f"{input_dir}/{file_names[name]}"
            if name in (file_names or {})
            else export_path(input_dir, name)
        )
        return _read_export(spark, path, name, (columns or {}).get(name, {}))

    return Exports(
        *run_concurrently(
            spark, [functools.partial(read, name) for name in Exports._fields]
        )
    )


def materialize_exports(exports: Exports) -> Exports:
    """Drop the optional columns and checkpoint the exports, so jobs that read them repeatedly parse them only once."""
    checkpoint_jobs = [
        functools.partial(pin, export.drop(*OPTIONAL_COLUMNS)) for export in exports
    ]
    return Exports(*run_concurrently(exports.encounters.sparkSession, checkpoint_jobs))


def read_list_files(
    spark: SparkSession,
    input_dir: str,
    complete: bool = False,
    file_names: FileNames | None = None,
) -> DataFrame:
    """Read every ``<list_name>.txt`` in a directory, plus the lists in ``file_names``, as (list_name, entry) rows.

    If ``complete`` is set, a diabetes criterion without a file falls back to its standard definition. A missing
    allow-list raises an error, because it would otherwise silently filter out everything.
    """
    paths = {
        path.rsplit("/", 1)[-1].removesuffix(".txt"): [path]
        for path in files.glob_paths(spark, input_dir, "*.txt")
    }
    for name in (file_names or {}).keys() - set(Exports._fields):
        paths[name] = files.glob_paths(
            spark, input_dir, files.escape_glob(file_names[name])
        )
    paths = {name: list_paths for name, list_paths in paths.items() if list_paths}
    if complete and (
        missing_lists := [name for name in ALLOW_LISTS.values() if name not in paths]
    ):
        missing_files = [
            (file_names or {}).get(name, f"{name}.txt") for name in missing_lists
        ]
        raise FileNotFoundError(f"{input_dir} lacks the allow-lists {missing_files}")
    code_lists = (
        standard_criteria(spark, except_for=paths)
        if complete
        else create_small_table(spark, CODE_LISTS_SCHEMA)
    )
    for name, list_paths in paths.items():
        code_lists = code_lists.union(
            spark.read.text(list_paths).select(F.lit(name), "value")
        )
    return code_lists


def _read_export(
    spark: SparkSession, path: str, name: str, mapping: Mapping[str, str | int]
) -> DataFrame:
    export = read_csv(spark, path, None, header=True, quoting="multiline")
    cols_by_position = {
        position: F.col(f"cell{position}") for position in range(len(export.columns))
    }
    cols_by_header = {
        header.lower(): cols_by_position[position]
        for position, header in enumerate(export.columns)
    }
    sources = {
        column: mapping.get(column, column)
        for column in StructType.fromDDL(TABLE_SCHEMAS[name]).names
    }
    resolved_cols = {
        column: (
            cols_by_position.get(source)
            if isinstance(source, int)
            else cols_by_header.get(source.lower())
        )
        for column, source in sources.items()
    }
    if missing := [
        column
        for column, expr in resolved_cols.items()
        if expr is None and column not in OPTIONAL_COLUMNS
    ]:
        raise ValueError(f"{path} lacks the columns {missing}")
    output_cols = (
        F.lit(expr).cast("string").alias(column)
        for column, expr in resolved_cols.items()
    )
    return export.toDF(*(f"cell{position}" for position in cols_by_position)).select(
        *output_cols
    )
