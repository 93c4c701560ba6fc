"""Helpers for building small test tables and files and comparing results against DuckDB."""

from __future__ import annotations

import datetime
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cohortloom.sources import files
from cohortloom.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name, rows) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, TABLE_SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_part_file(data_dir, name, table: pa.Table) -> None:
    """Atomically add a part file to a table directory so that streaming readers never see a partial file."""
    path = Path(data_dir, f"{name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / "_arriving")
    (path / "_arriving").rename(path / f"part-{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables) -> str:
    for name, rows in tables.items():
        add_part_file(data_dir, name, arrow_table(name, rows))
    return str(data_dir)


def connect_duckdb(data_dir, sql: str = "") -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB and register the clinical tables in ``data_dir``, plus any others that ``sql`` reads."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in TABLE_SCHEMAS or f"FROM {path.stem}" in sql:
            connection.register(path.stem, pq.read_table(path))
    return connection


def export_csv(data_dir, name, path, header=True) -> None:
    """Export a table to a single CSV file with DuckDB, independently of the library's writer."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    connect_duckdb(data_dir).sql(
        f"COPY {name} TO '{path}' (FORMAT csv, HEADER {header})"
    )


def export_samples(data_dir, file_name, path) -> str:
    lines = connect_duckdb(data_dir).sql(
        f"SELECT line FROM sample_lines WHERE file_name = '{file_name}' ORDER BY line_no"
    )
    Path(path).write_text("".join(f"{line}\n" for (line,) in lines.fetchall()))
    return str(path)


def read_text_lines(directory) -> list[str]:
    """Return the lines of all part files in a directory, in order."""
    return [
        line
        for part in sorted(Path(directory).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def collect_sorted_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and return the total number of rows output by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_same_rows(actual, expected) -> None:
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert _is_close(found, wanted), f"{found} is not {wanted}"


def assert_matches_sql(df, sql, data_dir) -> None:
    actual = df.toArrow()
    expected = connect_duckdb(data_dir, sql).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def failing_publication(moment: str):
    """Inject a failure just ``before`` or just ``after`` each output's commit marker is written."""
    original_touch = files.touch

    def failing_touch(spark, path):
        if moment == "after":
            original_touch(spark, path)
        raise InterruptedError

    with mock.patch.object(files, "touch", failing_touch):
        yield


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days from 3000-01-01, a base date that overflows nanosecond timestamps."""
    return datetime.date(3000, 1, 1) + datetime.timedelta(offset)


def _sort_key(value):
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
