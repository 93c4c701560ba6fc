"""Tests for jobs that read and write CSV and text. Inputs are written by DuckDB and outputs are read as plain text."""

import csv
import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cohortloom import cli
from cohortloom.operators import records
from cohortloom.operators.records import Exports
from cohortloom.plans import (
    feature_etl,
    feature_etl_sql,
    features_sql,
    health_records,
    health_records_sql,
    samples,
    statistics,
    statistics_sql,
    windows_sql,
)
from cohortloom.sources import delimited
from cohortloom.sources.extracts import Extract
from cohortloom.sources.health_exports import read_export_files
from cohortloom.sources.schemas import TABLE_SCHEMAS
from cohortloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    export_csv,
    collect_sorted_rows,
    session_settings,
    read_text_lines,
    write_tables,
)


@pytest.fixture(params=["small_dir", "edge_dir"])
def tables(spark, request):
    """Yield the source table directory, with partition coalescing disabled so outputs span multiple part files."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield request.getfixturevalue(request.param)


def write_input_extract(
    data_dir, tmp_path, header=True, events="patient_events"
) -> str:
    for table, file_stem in {
        events: "events",
        "mortality": "mortality",
        "event_feature_map": "event_feature_map",
    }.items():
        export_csv(data_dir, table, tmp_path / "in" / f"{file_stem}.csv", header)
    return f"{tmp_path}/in"


def write_exports(data_dir, tmp_path) -> str:
    for name in Exports._fields:
        export_csv(data_dir, name, tmp_path / f"{name}_INPUT.csv")
    return str(tmp_path)


def test_cohort_statistics(spark, tables, tmp_path):
    result_df = statistics.cohort_statistics(
        spark, write_input_extract(tables, tmp_path), quoting="multiline"
    )
    assert_matches_sql(result_df, statistics_sql.COHORT_STATISTICS, tables)


def test_large_csv_is_split_into_multiple_partitions(spark, data_dir, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        input_dir = write_input_extract(data_dir, tmp_path)
        assert (
            Extract(spark, input_dir).read("patient_events").rdd.getNumPartitions() > 4
        )
        assert_matches_sql(
            statistics.cohort_statistics(spark, input_dir),
            statistics_sql.COHORT_STATISTICS,
            data_dir,
        )


def test_read_csv_detects_single_quoted_newline_in_large_file(spark, tmp_path):
    notes = [
        f'note "{row_id}"' if row_id != 4000 else "two\nlines" for row_id in range(5000)
    ]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *enumerate(notes)])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        notes_df = delimited.read_csv(
            spark, f"{tmp_path}/notes.csv", "id int, note string", True, "multiline"
        )
        assert collect_sorted_rows(notes_df) == list(enumerate(notes))


def test_errors_identify_missing_table_or_unknown_layout(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="events.csv"):
        statistics.cohort_statistics(spark, str(tmp_path))
    with pytest.raises(ValueError, match="xlsx"):
        statistics.cohort_statistics(spark, str(tmp_path), layout="xlsx")


def test_statistics_report_replaces_views_on_rerun(spark, tables, empty_dir, tmp_path):
    assert statistics.statistics_report(
        spark, write_input_extract(empty_dir, tmp_path / "first", header=False)
    ).isEmpty()
    report_df = statistics.statistics_report(
        spark, write_input_extract(tables, tmp_path, header=False), quoting="multiline"
    )
    assert_matches_sql(report_df, statistics_sql.STATISTICS_REPORT, tables)
    columns = "patient_id, event_id, event_date"
    view_queries = (
        f"SELECT '{cohort}' AS cohort, {columns} FROM {cohort}_events"
        for cohort in ("alive", "dead")
    )
    assert_matches_sql(
        spark.sql(" UNION ALL ".join(view_queries)),
        statistics_sql.COHORT_EVENT_SPLIT,
        tables,
    )
    assert (tmp_path / "first/in/events.csv").exists()


def test_cohort_split_is_replaced_on_rerun_and_readable_by_cohort(
    spark, small_dir, edge_dir, tmp_path
):
    statistics.cohort_event_split(spark, small_dir, str(tmp_path))
    statistics.cohort_event_split(spark, edge_dir, str(tmp_path))
    dead_events_df = statistics.read_cohort_events(spark, str(tmp_path), "dead")
    assert_matches_sql(
        dead_events_df,
        f"{statistics_sql.COHORT_EVENT_SPLIT} WHERE cohort = 'dead'",
        edge_dir,
    )
    all_events_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path)
    )
    assert (
        all_events_df.count() == read_table(spark, edge_dir, "patient_events").count()
    )


def test_version_from_previous_run_is_logged_but_not_deleted(
    spark, edge_dir, tmp_path, caplog
):
    old_version_dir = tmp_path / "v0000000000-whole-earlier"
    old_version_dir.mkdir()
    (old_version_dir / "_PUBLISHED").touch()
    statistics.cohort_event_split(spark, edge_dir, str(tmp_path))
    assert old_version_dir.exists() and old_version_dir.name in caplog.text


def test_mapped_feature_files(spark, tables, tmp_path):
    result_df = feature_etl.export_mapped_features(
        spark, write_input_extract(tables, tmp_path), str(tmp_path), quoting="multiline"
    )
    assert_matches_sql(result_df, feature_etl_sql.MAPPED_SAMPLES, tables)
    rows = collect_sorted_rows(result_df)
    assert read_text_lines(tmp_path / "samples") == [line for *_, line in rows]
    assert read_text_lines(tmp_path / "samples_with_ids") == [
        f"{key} {label}.0{line[1:]}" for key, label, _, line in rows
    ]

    feature_columns = "patient_id, unnest(indices) AS feature_id, unnest(feature_values) AS feature_value"
    for name, schema, sql in [
        (
            "index_dates",
            "patient_id long, index_date date",
            f"SELECT * EXCLUDE label FROM ({windows_sql.INDEX_DATES})",
        ),
        (
            "window_events",
            "patient_id long, event_id string, value double",
            f"SELECT * EXCLUDE event_date FROM ({windows_sql.OBSERVATION_WINDOW_EVENTS})",
        ),
        (
            "features",
            "patient_id long, feature_id long, feature_value double",
            f"SELECT {feature_columns} FROM ({features_sql.MAPPED_FEATURES})",
        ),
    ]:
        written_df = delimited.read_csv(
            spark, f"{tmp_path}/{name}", schema, header=True
        )
        assert read_text_lines(tmp_path / name)[0] == ",".join(written_df.columns)
        assert_matches_sql(written_df, sql, tables)


def test_count_feature_files(spark, tables, tmp_path):
    input_dir = write_input_extract(tables, tmp_path, header=False)
    result_df = feature_etl.export_count_features(
        spark, input_dir, str(tmp_path), quoting="multiline"
    )
    assert_matches_sql(result_df, feature_etl_sql.COUNT_SAMPLES, tables)
    rows = collect_sorted_rows(result_df)
    conn = connect_duckdb(tables)
    assert read_text_lines(tmp_path / "samples") == [row[2] for row in rows]
    for subset in ("training", "testing"):
        assert read_text_lines(tmp_path / subset) == [
            row[2] for row in rows if row[3] == subset
        ]
    dictionary = conn.sql(features_sql.FEATURE_DICTIONARY).order("idx").fetchall()
    assert read_text_lines(tmp_path / "dictionary") == [
        f"{idx} {event_id}" for event_id, idx in dictionary
    ]
    actual = [
        (int(key), int(idx), float(value))
        for key, idx, value in csv.reader(read_text_lines(tmp_path / "features"))
    ]
    expected = conn.sql(features_sql.NORMALIZED_COUNT_FEATURES).select(
        "patient_id, idx, feature_value"
    )
    assert actual == sorted(expected.fetchall())


def test_holdout_feature_files(spark, tables, tmp_path):
    input_dir = write_input_extract(tables, tmp_path, events="holdout_events")
    result_df = feature_etl.export_holdout_features(
        spark, input_dir, str(tmp_path), quoting="multiline"
    )
    assert_matches_sql(result_df, feature_etl_sql.HOLDOUT_FEATURES, tables)
    sample_lines, lines_with_ids = {}, {}
    for patient_id, idx, value in collect_sorted_rows(result_df):
        sample_lines[patient_id] = (
            sample_lines.get(patient_id, "1") + f" {idx}:{value:.6f}"
        )
        lines_with_ids[patient_id] = (
            lines_with_ids.get(patient_id, str(patient_id)) + f" {idx}:{value:.3f}"
        )
    assert read_text_lines(tmp_path / "samples") == list(sample_lines.values())
    assert read_text_lines(tmp_path / "features_with_ids") == list(
        lines_with_ids.values()
    )


def test_export_does_not_overwrite_existing_output(spark, edge_dir, tmp_path):
    (tmp_path / "training").mkdir()
    (tmp_path / "training/keep").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        samples.train_test_split(spark, edge_dir, str(tmp_path))
    assert (tmp_path / "training/keep").read_text() == "mine"


def test_train_test_split_writes_each_line_once_unchanged(spark, tables, tmp_path):
    lines_by_number = dict(
        connect_duckdb(tables).sql("SELECT line_no, line FROM sample_lines").fetchall()
    )
    rows = collect_sorted_rows(samples.train_test_split(spark, tables, str(tmp_path)))
    for subset in ("training", "testing"):
        assert sorted(read_text_lines(tmp_path / subset)) == sorted(
            lines_by_number[row[0]] for row in rows if row[2] == subset
        )


def test_subsamples_are_written_as_keyed_lines(spark, tables, tmp_path):
    subsamples_df = samples.bagging_subsamples(
        spark, tables, f"{tmp_path}/bags"
    ).select("line_no", "model_id", "keyed_line")
    assert read_text_lines(tmp_path / "bags") == [
        row[2] for row in collect_sorted_rows(subsamples_df)
    ]


def test_bagging_subsamples_raises_on_round_trip_mismatch(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        sample_lines=[(n, "train", None, "1 0:1" + "\n" * (n % 2)) for n in range(20)],
    )
    with pytest.raises(ValueError, match="does not give back"):
        samples.bagging_subsamples(spark, input_dir)


def test_health_records_are_loaded_from_exports(spark, tables, tmp_path):
    records_df = health_records.load_health_records(
        spark, write_exports(tables, tmp_path)
    )
    assert_matches_sql(records_df, health_records_sql.HEALTH_RECORDS, tables)


def test_export_columns_are_resolved_by_name(spark, edge_dir, tmp_path):
    export_dir = write_exports(edge_dir, tmp_path)
    orders_path = tmp_path / "medication_orders_INPUT.csv"
    orders_path.write_text(
        "Ward,Drug_Name,Order_DateTime,MEMBER_ID\r\n4,Lantus,,M1\r\n"
    )
    assert collect_sorted_rows(
        records.load_records(read_export_files(spark, export_dir)).medications
    ) == [("m1", None, "lantus")]
    orders_path.write_text("member_id\nM1\n")
    with pytest.raises(ValueError, match="drug_name"):
        read_export_files(spark, export_dir)


def test_delivered_exports_are_read_by_position_and_flagged_by_bundled_code_lists(
    spark, tables, tmp_path
):
    conn = connect_duckdb(tables)
    export_queries = {
        "encounter": "SELECT encounter_id AS Encounter_ID, * EXCLUDE encounter_id FROM encounters",
        "encounter_dx": "FROM encounter_dx",
        "medication_orders": "SELECT 0 AS member_id, member_id AS a, dose, drug_name AS b, 4, 5, 6, 7, 8, 9, 10, "
        "order_datetime AS c FROM medication_orders",
        "lab_results": "SELECT 0, member_id AS a, 2, 3, 4, 5, 6, 7, result_datetime AS b, 9, 10, test_name AS c, 12, "
        "units AS test_name, numeric_result AS d, 15 FROM lab_results",
    }
    for name, query in export_queries.items():
        conn.sql(f"COPY ({query}) TO '{tmp_path}/{name}_INPUT.csv'")
    for name, file_name in {
        "dx_allow": "icd9_filter",
        "med_allow": "med_filter",
        "lab_allow": "labs",
    }.items():
        entries = conn.sql(
            f"SELECT entry FROM code_lists WHERE list_name = '{name}'"
        ).fetchall()
        (tmp_path / f"{file_name}.txt").write_text(
            "".join(f"{entry}\n" for (entry,) in entries)
        )

    with pytest.raises(FileNotFoundError, match="lab_filter.txt"):
        health_records.load_delivered_records(spark, str(tmp_path))
    records_df = health_records.load_delivered_records(
        spark, str(tmp_path), {"lab_allow": "labs.txt"}
    )
    assert_matches_sql(records_df, health_records_sql.MARKED_RECORDS, tables)


def test_csv_catalog_matches_source_exports(spark, tables, tmp_path):
    catalog_df = health_records.catalog_csv_folder(
        spark, write_exports(tables, tmp_path)
    )
    assert_matches_sql(catalog_df, health_records_sql.EXPORT_CATALOG, tables)
    health_records.catalog_csv_folder(
        spark, str(tmp_path), {"encounters_INPUT": "my visits"}
    )
    assert_matches_sql(
        spark.sql("SELECT * FROM `my visits`"), "FROM encounters", tables
    )


@pytest.mark.parametrize(
    ("path", "name"),
    [
        ("data/lab_INPUT.csv", "lab_INPUT"),
        ("a.csv/2024-05 dx.csv/", "dx"),
        ("s3a://b/x.y.csv", "y"),
    ],
)
def test_infers_table_name_from_path(path, name):
    assert delimited.infer_table_name(path) == name


def test_list_coverage(spark, tables, tmp_path):
    for name, entries in (
        connect_duckdb(tables)
        .sql("SELECT list_name, list(entry) FROM code_lists GROUP BY ALL")
        .fetchall()
    ):
        (tmp_path / f"{name}.txt").write_text("\r\n".join(entries))
    coverage_df = health_records.list_file_coverage(spark, tables, str(tmp_path))
    assert_matches_sql(coverage_df, health_records_sql.LIST_COVERAGE, tables)


@pytest.mark.parametrize("name", ["patient_events", "encounters", "lab_results"])
def test_csv_round_trip_preserves_rows(spark, edge_dir, tmp_path, name):
    source_df = read_table(spark, edge_dir, name)
    delimited.write_csv(source_df, f"{tmp_path}/csv", header=True)
    reloaded_df = delimited.read_csv(
        spark, f"{tmp_path}/csv", TABLE_SCHEMAS[name], True, "multiline"
    )
    assert_same_rows(collect_sorted_rows(reloaded_df), collect_sorted_rows(source_df))


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    chars = ["", " ", "\r", "\n", "\t", '"', "\\", ",", "#", "\0", "é", "a"]
    texts = ["".join(parts) for parts in itertools.product(chars, repeat=3)]
    rows = [(row_id, text, text) for row_id, text in enumerate(["\r\n", None, *texts])]
    df = spark.createDataFrame(rows, "id int, middle string, last string")
    delimited.write_csv(df, f"{tmp_path}/csv", header)
    assert (
        collect_sorted_rows(
            delimited.read_csv(
                spark, f"{tmp_path}/csv", df.schema.toDDL(), header, "multiline"
            )
        )
        == rows
    )


def test_cli_runs_job_with_options(spark, edge_dir, tmp_path):
    input_dir = write_input_extract(edge_dir, tmp_path, header=False)
    options = [
        "--layout",
        "headerless",
        "--quoting",
        "multiline",
        "--save",
        f"{tmp_path}/result",
    ]
    cli.main(["cohort_statistics", input_dir, *options])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        statistics_sql.COHORT_STATISTICS,
        edge_dir,
    )


def test_cli_shows_first_rows_and_cleans_up_scratch_dirs(spark, small_dir, capsys):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("cohorts-*"))
    cli.main(["cohort_event_split", small_dir, "--show", "5"])
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert (
        len(table_lines) == 1 + 5
        and "patient_id" in table_lines[0]
        and set(checkpoint_dir.glob("cohorts-*")) == dirs_before
    )


def test_cli_help_and_catalog_document_every_job():
    parser = cli.build_parser()
    catalog = (Path(__file__).parents[1] / "docs/catalog.md").read_text()
    assert all(
        name in parser.format_help() and f"`{name}(" in catalog
        for name in cli.discover_commands()
    )
    args = parser.parse_args(
        [
            "train_ensemble",
            "in",
            "out",
            "--models",
            "7",
            "--ratio",
            "0.5",
            "--width",
            "9",
        ]
    )
    assert (args.models, args.ratio, args.eta, args.width) == (7, 0.5, 0.01, 9)
