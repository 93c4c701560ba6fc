"""Test delimited text parsing on synthetic data with malformed lines and LF, CRLF and CR line endings."""

import pytest

from cohortloom.plans import feeds, feeds_sql, statistics
from cohortloom.sources import delimited, faults
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    day,
    collect_sorted_rows,
    session_settings,
)

NOTES_SCHEMA = "id int, note string, value double"
parametrize_line_endings = pytest.mark.parametrize(
    "end", ["\n", "\r\n", "\r"], ids=["LF", "CRLF", "CR"]
)


@pytest.fixture(params=["128m", "3k"], ids=["one split", "many splits"])
def any_splits(request, spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def write(path, lines, end="\n") -> str:
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


@parametrize_line_endings
@pytest.mark.parametrize("quoting", ["line", "multiline"])
def test_truncated_and_blank_lines_do_not_affect_other_rows(
    spark, tmp_path, any_splits, caplog, end, quoting
):
    lines = [f'{n},"cough, dry",1' if n != 10 else '10,"cough, dr' for n in range(1000)]
    path = write(tmp_path / "notes.csv", ["", *lines[:500], "", *lines[500:], ""], end)
    expected = [
        (n, "cough, dry", 1) if n != 10 else (10, "cough, dr", None)
        for n in range(1000)
    ]
    assert (
        collect_sorted_rows(
            delimited.read_csv(spark, path, NOTES_SCHEMA, False, quoting)
        )
        == expected
    )
    assert [
        record.levelname for record in caplog.records if record.name == faults.LOG.name
    ] == ["WARNING"]


@parametrize_line_endings
@pytest.mark.parametrize("header", [True, False])
def test_parses_quoted_multiline_fields_with_any_line_ending(
    spark, tmp_path, any_splits, caplog, end, header
):
    lines = [
        f'{n},"two\nlines",1' if n % 100 == 0 else f"{n},5'10\" tall,1"
        for n in range(400)
    ]
    write(
        tmp_path / "with breaks.csv",
        ["id,note,value"] * header + lines[:301] + [""],
        end,
    )
    write(tmp_path / "without.csv", ["id,note,value"] * header + lines[301:], end)
    expected = [
        (n, "two\nlines" if n % 100 == 0 else "5'10\" tall", 1) for n in range(400)
    ]
    assert (
        collect_sorted_rows(
            delimited.read_csv(spark, str(tmp_path), NOTES_SCHEMA, header, "multiline")
        )
        == expected
    )
    assert "never closed" not in caplog.text


def test_supports_disabling_quoting_and_listing_malformed_lines(spark, tmp_path):
    lines = ['1,"a,2', '2,"a,b",3', "3,a"]
    path = write(tmp_path / "notes.csv", lines)
    df = delimited.read_csv(spark, path, NOTES_SCHEMA, False, "none")
    assert collect_sorted_rows(df) == [(1, '"a', 2), (2, '"a', None), (3, "a", None)]
    for quoting, malformed_lines in {"line": lines[::2], "none": lines[1:]}.items():
        assert [
            line
            for _, line in collect_sorted_rows(
                delimited.find_malformed_lines(spark, path, 3, quoting)
            )
        ] == malformed_lines


def test_cohort_statistics_tolerates_truncated_line_unless_strict(spark, tmp_path):
    lines = [
        f"{n},DIAG1,cough,3000-01-01,1" if n != 10 else '10,DIAG1,"cough, dr'
        for n in range(1000)
    ]
    write(tmp_path / "events.csv", lines)
    write(tmp_path / "mortality.csv", [])
    report = statistics.cohort_statistics(spark, str(tmp_path), "headerless")
    assert report.filter("metric = 'event_count'").first().patients == 1000
    with session_settings(spark, {faults.STRICT_INPUT_KEY: "true"}), pytest.raises(
        faults.MalformedInputError, match="1 lines"
    ):
        statistics.cohort_statistics(spark, str(tmp_path), "headerless")


@parametrize_line_endings
def test_plain_event_text_loads_one_row_per_line(spark, tmp_path, caplog, end):
    lines = [
        '7,LAB1,"a \\,3000-01-01,5e-1',
        '7,LAB1,"a, b",3000-01-01,1',
        "",
        " 7,,é,3000-02-30",
    ]
    feeds.load_plain_event_text(spark, write(tmp_path / "events", lines, end))
    assert collect_sorted_rows(spark.sql("SELECT * FROM plain_events")) == [
        (None, None, None, None, None, 1),
        (None, None, "é", None, None, 4),
        (7, "LAB1", '"a', None, None, 6),
        (7, "LAB1", '"a \\', day(0), 0.5, 5),
    ]
    assert "3 lines do not have exactly five fields" in caplog.text


@pytest.mark.parametrize("folder", ["small_dir", "edge_dir"])
def test_plain_event_text_matches_sql_on_full_feeds(
    spark, request, tmp_path, any_splits, folder
):
    input_dir = request.getfixturevalue(folder)
    lines = [
        line
        for _, line in connect_duckdb(input_dir)
        .sql("SELECT DISTINCT line_no, line FROM event_feed")
        .fetchall()
    ]
    events = feeds.load_plain_event_text(spark, write(tmp_path / "feed", lines))
    assert_matches_sql(events, feeds_sql.PLAIN_EVENTS, input_dir)
