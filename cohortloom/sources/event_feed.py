"""Parse raw event feed lines into patient id, event id, description, date and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.text import (
    empty_to_null,
    full_match,
    to_day,
    to_identifier,
    to_number,
)
from cohortloom.operators.frames import compute_once

HEADER = "patient_id,event_id,event_description,timestamp,value"
FIELDS = ("patient_id", "event_id", "event_description", "event_date", "value")
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

SKIPPED_STATUSES = ("blank", "header")
ERROR_STATUSES = ("fields", "patient", "date", "value")
QUARANTINE_SCHEMA = "line_no bigint, line string, reason string"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding five typed fields and a ``status``. Also supports streaming DataFrames.

    The status is the first match among ``blank``, ``header``, ``fields`` (not five correctly quoted fields),
    ``patient``, ``date``, ``value`` (that field failed to parse) and ``valid``. Fields are parsed independently,
    so an invalid line keeps its valid fields. Empty fields become null and whitespace is not trimmed.
    """
    line = F.col("line")
    split_df = compute_once(lines, _cells=_split_fields(line))
    has_five_fields = F.array_size("_cells").eqNullSafe(len(FIELDS))
    unquoted_cols = {
        f"_{name}": F.when(has_five_fields, _unquote(F.get("_cells", i)))
        for i, name in enumerate(FIELDS)
    }
    unquoted_df = compute_once(split_df, **unquoted_cols)
    typed_df = compute_once(
        unquoted_df,
        patient_id=to_identifier(F.col("_patient_id")),
        event_id=F.col("_event_id"),
        event_description=F.col("_event_description"),
        event_date=to_day(F.col("_event_date")),
        value=to_number(F.col("_value")),
    )
    status = (
        F.when(line == "", "blank")
        .when(line == HEADER, "header")
        .when(~has_five_fields, "fields")
        .when(F.isnull("patient_id"), "patient")
        .when(F.isnotnull("_event_date") & F.isnull("event_date"), "date")
        .when(F.isnotnull("_value") & F.isnull("value"), "value")
        .otherwise("valid")
    )
    return typed_df.select(*lines.columns, status.alias("status"), *FIELDS)


def parse_plain_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` on every comma, regardless of quotes, and return the five typed fields and ``field_count``.

    Missing, empty and unparseable fields become null. Extra fields are ignored and whitespace is not trimmed.
    """
    parsers = (to_identifier, empty_to_null, empty_to_null, to_day, to_number)
    typed_cols = (
        parse(F.get("cells", i)).alias(name)
        for i, (name, parse) in enumerate(zip(FIELDS, parsers))
    )
    return compute_once(lines, cells=F.split("line", ",")).select(
        *typed_cols, F.size("cells").alias("field_count")
    )


def select_valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "valid").select("line_no", *FIELDS)


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with line number, text and reason. Headers and blank lines are not errors."""
    return parsed.filter(F.col("status").isin(*ERROR_STATUSES)).select(
        "line_no", "line", F.col("status").alias("reason")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes, or return null if the quoting is malformed.

    Most lines contain no quotes and skip the regex.
    """
    has_valid_quoting = full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
