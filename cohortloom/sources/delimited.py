"""Read and write the CSV dialect of clinical exports: embedded quotes are doubled and whitespace is preserved.

Each path may be a single file or a directory of part files. Writers fail if the path already exists.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.text import full_match
from cohortloom.operators.frames import union_all
from cohortloom.sources import faults, files

QUOTING_MODES = ("line", "multiline", "none")

# Unicode noncharacters do not occur in real text, so they are safe sentinels for options that would otherwise corrupt
# it: a quoted empty field stays an empty string instead of becoming null, and NUL is not treated as an escape or quote.
NULL_STAND_IN = chr(0xFDD0)
UNUSED_ESCAPE = chr(0xFDD1)
UNUSED_QUOTE = chr(0xFDD2)

DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": UNUSED_ESCAPE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Accept the C and Python spellings. Java's ``NaN`` and ``Infinity`` are always recognized.
NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# A field is quoted only if it starts with a quote. Elsewhere, as in 5'10", a quote is a literal character.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
ENDS_INSIDE_QUOTES = rf'(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}'
STARTS_INSIDE_QUOTES = (
    rf'{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*+(?:,"{QUOTED_CONTENT_PATTERN})?'
)
FIRST_LINE_END = re.compile(rb'(?:(?<![^,])"(?:[^"]|"")*+"|[^\r\n])*+(\r\n|\r|\n)')
FIRST_RECORD_BYTES = 1 << 20


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | None,
    header: bool,
    quoting: str = "line",
) -> DataFrame:
    """Read CSV with an explicit schema. Values that cannot be parsed as their column's type become null.

    Without a schema, column names come from the header and all columns are strings. LF, CRLF and CR all end a line,
    blank lines are skipped, and the result does not depend on how files are split across tasks. ``quoting`` is one of:

    - ``line``: quoted fields may contain commas. Each line is one row, even if it or another line is malformed.
    - ``none``: like ``line``, but quotes are literal characters.
    - ``multiline``: quoted fields may also contain line breaks. A file with multiline records is read by a single task,
      so such data should be split into many files. A file with an unclosed quote falls back to ``line`` mode so that
      no rows are lost.

    Malformed records are counted and reported through ``faults.report``.
    """
    if quoting not in QUOTING_MODES:
        raise ValueError(f"quoting must be one of {QUOTING_MODES}, not {quoting!r}")

    def parse(
        csv_paths: str | list[str],
        csv_schema: StructType | str | None,
        **overrides: object,
    ) -> DataFrame:
        quote_options = {"quote": UNUSED_QUOTE} if quoting == "none" else {}
        options = (
            DIALECT
            | NON_FINITE_OPTIONS
            | {"header": header, "nullValue": NULL_STAND_IN}
            | quote_options
            | overrides
        )
        return spark.read.options(**options).csv(csv_paths, schema=csv_schema)

    if quoting != "multiline":
        df = parse(paths, schema)
        if malformed_count := find_malformed_lines(
            spark, paths, len(df.columns), quoting
        ).count():
            faults.report(
                spark,
                f"{paths}: {malformed_count} lines are not {len(df.columns)} well-formed fields",
            )
        return df

    multiline_paths = _find_multiline_files(spark, paths)
    if not multiline_paths:
        return parse(paths, schema)
    # Spark infers the line separator from a file's first line break, which may be inside quotes if there is no header.
    line_sep_options = (
        {} if header else {"lineSep": _detect_line_separator(spark, multiline_paths[0])}
    )
    df = parse(
        list(map(files.escape_glob, multiline_paths)),
        schema,
        multiLine=True,
        **line_sep_options,
    )
    other_paths = sorted(
        {_uri_to_path(uri) for uri in spark.read.text(paths).inputFiles()}.difference(
            multiline_paths
        )
    )
    return (
        union_all([df, parse(list(map(files.escape_glob, other_paths)), df.schema)])
        if other_paths
        else df
    )


def find_malformed_lines(
    spark: SparkSession, paths: str | list[str], num_fields: int, quoting: str = "line"
) -> DataFrame:
    """Return the ``file`` and text of each ``line`` with an unclosed quote or the wrong number of fields."""
    line = F.col("value")
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    is_quoted = line.contains('"') & F.lit(quoting != "none")
    is_valid = F.when(
        is_quoted, full_match(line, ",".join([FIELD_PATTERN] * num_fields))
    ).otherwise(comma_count == num_fields - 1)
    malformed = spark.read.text(paths).filter(~is_valid & (F.trim(line) != ""))
    return malformed.select(
        F.col("_metadata.file_path").alias("file"), line.alias("line")
    )


def write_csv(df: DataFrame, path: str, header: bool, separator: str = ",") -> None:
    df.write.options(**DIALECT, header=header, sep=separator).csv(path)


def infer_table_name(path: str) -> str:
    """Return the last sequence of word characters before ``.csv``: ``data/labs_INPUT.csv`` gives ``labs_INPUT``."""
    tokens = re.findall(r"\w+", path.rstrip("/").removesuffix(".csv"))
    if not tokens:
        raise ValueError(f"no table name can be taken from {path!r}")
    return tokens[-1]


def register_csv(spark: SparkSession, path: str, name: str | None = None) -> str:
    """Register a CSV export with a header as a temporary view of string columns, and return the view name."""
    name = name or infer_table_name(path)
    read_csv(
        spark, path, None, header=True, quoting="multiline"
    ).createOrReplaceTempView(quote_identifier(name))
    return name


def quote_identifier(identifier: str) -> str:
    """Quote a table or column name for use in SQL, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def _find_multiline_files(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """Find files with properly closed multiline quoted fields. Only lines with unbalanced quotes need checking."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines = spark.read.text(paths).filter(line.contains('"'))
    unbalanced = lines.filter(
        (quote_count % 2 == 1) | full_match(line, ENDS_INSIDE_QUOTES)
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        full_match(line, ENDS_INSIDE_QUOTES).alias("opens"),
        full_match(line, STARTS_INSIDE_QUOTES).alias("closes"),
    )
    file_window = Window.partitionBy("file").orderBy("place")
    is_closing = F.col("closes") & F.lag("opens", default=False).over(file_window)
    is_unclosed = (
        F.col("opens")
        & ~is_closing
        & ~F.lead("closes", default=False).over(file_window)
    )
    counts_df = (
        unbalanced.withColumn("unclosed", is_unclosed)
        .filter("opens")
        .groupBy("file")
        .agg(F.count_if("unclosed"))
    )
    unclosed_counts = {_uri_to_path(uri): count for uri, count in counts_df.collect()}
    if malformed := sorted(path for path, count in unclosed_counts.items() if count):
        faults.report(
            spark,
            f"{sum(unclosed_counts.values())} quotes are never closed in {len(malformed)} files, such as {malformed[0]}",
        )
    return sorted(unclosed_counts.keys() - malformed)


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    match = FIRST_LINE_END.match(
        files.read_first_bytes(spark, path, FIRST_RECORD_BYTES)
    )
    return match[1].decode() if match else "\n"
