"""Read and write SVMLight text (``label idx:value idx:value ...``) using built-in Spark string functions.

Spark's ``libsvm`` source is unsuitable because it rejects feature index 0 and fails on the first malformed line.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import format_fixed_point, is_finite
from cohortloom.functions.text import NUMBER_PATTERN, full_match, to_number
from cohortloom.operators.blocks import CheckpointedRows, entry_count, min_width
from cohortloom.operators.frames import compute_once
from cohortloom.operators.ordering import add_row_numbers_from_runs
from cohortloom.operators.splits import SUBSETS
from cohortloom.session import run_concurrently
from cohortloom.sources import faults
from cohortloom.sources.tables import read_sample_lines

# Feature dimensions of sample files: the supplied dictionary's size, and the size for files named "wide*".
DEFAULT_WIDTH = 3190
WIDE_FILE_WIDTH = 299135
MAX_WIDTH = 2**31 - 1


def get_feature_width(file_name: Column) -> Column:
    return F.when(file_name.startswith("wide"), WIDE_FILE_WIDTH).otherwise(
        DEFAULT_WIDTH
    )


def parse_lines(lines: DataFrame, width: Column | int) -> DataFrame:
    """Parse ``line``, adding ``status``, ``label``, ``indices`` and ``feature_values``. Supports streaming input.

    The status is the first match among ``blank``, ``label`` (not 0 or 1), ``pair`` (not digits, a colon and a
    finite number), ``order`` (indices not strictly increasing), ``width`` (index out of range) and ``valid``.
    """
    line = F.col("line")
    values = F.col("feature_values")
    is_well_formed = full_match(
        line, rf"[ \t]*+[^ \t]++(?:[ \t]++[0-9]++:{NUMBER_PATTERN})*+[ \t]*+"
    )
    tokens = compute_once(
        lines,
        _label=to_number(F.regexp_extract(line, r"\A[ \t]*+([^ \t]*+)", 1)),
        _digits=F.regexp_extract_all(line, F.lit(r"[ \t]([0-9]++):"), 1),
        feature_values=F.when(
            is_well_formed,
            F.regexp_extract_all(line, F.lit(r":([^ \t]++)"), 1).cast("array<double>"),
        ),
    )
    parsed = compute_once(tokens, indices=F.col("_digits").try_cast("array<int>"))
    has_overflow = _has_null_element(F.col("indices"))
    is_ascending = F.when(
        has_overflow, _is_strictly_increasing(F.transform("_digits", _numeric_sort_key))
    ).otherwise(_is_strictly_increasing(F.col("indices")))
    all_finite = (F.size(values) == 0) | (
        is_finite(F.array_min(values)) & is_finite(F.array_max(values))
    )
    label = F.when(F.col("_label") == 0, 0).when(F.col("_label") == 1, 1)
    status = (
        F.when(full_match(line, r"[ \t]*+"), "blank")
        .when(label.isNull(), "label")
        .when(values.isNull() | ~all_finite, "pair")
        .when(~is_ascending, "order")
        .when(has_overflow | (F.array_max("indices") >= width), "width")
        .otherwise("valid")
    )
    return parsed.select(
        *lines.columns,
        status.alias("status"),
        label.alias("label"),
        "indices",
        "feature_values",
    )


def parse_valid_samples(lines: DataFrame, width: Column | int = MAX_WIDTH) -> DataFrame:
    """Replace ``line`` with its parsed label and sparse vector, dropping invalid lines."""
    return (
        parse_lines(lines, width)
        .filter(F.col("status") == "valid")
        .drop("status", "line")
    )


def read_sample_table(
    spark: SparkSession,
    data_dir: str,
    *file_names: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the valid samples for ``file_names`` from the ``sample_lines`` table, in batch or streaming mode."""
    lines = read_sample_lines(spark, data_dir, streaming, files_per_batch).filter(
        F.col("file_name").isin(*file_names)
    )
    return parse_valid_samples(lines, get_feature_width(F.col("file_name")))


def read_samples(
    spark: SparkSession,
    path: str,
    width: int | None = None,
    key_column: str | None = None,
    separator: str = "\t",
) -> CheckpointedRows:
    """Read valid samples from a text file or directory, adding ``line_no``. Report skips via ``faults.report``.

    By default, ``width`` is the minimum that fits all features, so no line is dropped for exceeding it. Line numbers
    follow file name order and are independent of Spark's input splits. If ``key_column`` is set, each line starts
    with a numeric key followed by ``separator``.
    """
    input_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    raw_lines = spark.read.text(path).select(
        F.col("value").alias("line"), input_split.alias("split")
    )
    parsed = parse_lines(
        _split_key(raw_lines, key_column, separator) if key_column else raw_lines,
        MAX_WIDTH if width is None else width,
    )
    lines = add_row_numbers_from_runs(
        parsed.drop("line"), "split", "line_no", start=1
    ).frame
    stats_df = lines.groupBy("status").agg(F.count("*"), entry_count(), min_width())
    stats_by_status = {status: stats for status, *stats in stats_df.collect()}
    num_valid, num_entries, inferred_width = stats_by_status.pop("valid", (0, 0, 0))
    for reason, (count, *_) in sorted(stats_by_status.items()):
        faults.report(
            spark,
            f"{path}: skipped {count} lines with the fault '{reason}'; {num_valid} lines are valid",
        )
    valid_samples = lines.filter(F.col("status") == "valid").drop("status")
    return CheckpointedRows(
        valid_samples,
        num_valid,
        num_entries,
        inferred_width if width is None else width,
    )


def read_keyed_lines(
    spark: SparkSession, path: str, key_column: str, separator: str = "\t"
) -> DataFrame:
    """Read text lines, splitting each at the first ``separator`` into a numeric ``key_column`` and ``line``."""
    return _split_key(
        spark.read.text(path, lineSep="\n").toDF("line"), key_column, separator
    )


def format_pair(decimals: int) -> Column:
    """Format a feature as ``idx:value``."""
    return F.concat(
        F.col("idx").cast("string"),
        F.lit(":"),
        format_fixed_point(F.col("feature_value"), decimals),
    )


def format_line(pairs_column: str, *leading_fields: Column) -> Column:
    """Join leading fields, such as a label, and an array of formatted pairs into a space-delimited line."""
    return F.concat_ws(
        " ", *(field.cast("string") for field in leading_fields), pairs_column
    )


def write_lines(rows: DataFrame, line: Column | str, path: str) -> None:
    """Write one line of text per row. Part files preserve row order."""
    rows.select(line).write.text(path)


def write_subsets(rows: DataFrame, output_dir: str) -> None:
    """Write each row's ``line`` to the ``training`` or ``testing`` subdirectory, according to its ``subset``."""
    write_tasks = (
        functools.partial(
            write_lines,
            rows.filter(F.col("subset") == subset),
            "line",
            f"{output_dir}/{subset}",
        )
        for subset in SUBSETS
    )
    run_concurrently(rows.sparkSession, write_tasks)


def _split_key(lines: DataFrame, key_column: str, separator: str) -> DataFrame:
    prefix = F.substring_index("line", separator, 1)
    remainder = F.substr("line", F.length(prefix) + len(separator) + 1)
    return lines.withColumns({key_column: prefix.try_cast("long"), "line": remainder})


def _is_strictly_increasing(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values)) == values


def _has_null_element(indices: Column) -> Column:
    """Check whether an array of indices contains a null.

    For an absent value, ``array_contains`` returns null exactly when the array contains a null. Unlike ``exists``,
    it supports codegen.
    """
    return F.array_contains(indices, -1).isNull()


def _numeric_sort_key(digits: Column) -> Column:
    """Return a sort key that orders digit strings of any length numerically."""
    significant_digits = F.regexp_replace(digits, "^0+", "")
    return F.struct(F.length(significant_digits), significant_digits)
