"""ETL jobs that convert an event extract to SVMLight. Each output is a directory of part files, sorted by patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import event_features, splits, timeline
from cohortloom.operators.event_features import LABELLED_KEYS
from cohortloom.operators.vectors import to_cells, to_sorted_sparse_rows
from cohortloom.scratch import pin, materialize_with_size
from cohortloom.session import run_concurrently
from cohortloom.sources.delimited import write_csv
from cohortloom.sources.extracts import Extract
from cohortloom.sources.svmlight import (
    format_line,
    format_pair,
    write_lines,
    write_subsets,
)


def export_mapped_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: str = "csv",
    quoting: str = "line",
) -> DataFrame:
    """Write training samples using the supplied feature dictionary, counting lab tests and summing other codes.

    Writes ``index_dates``, ``window_events`` and ``features`` as CSV with a header, ``samples`` with three decimal
    places, and ``samples_with_ids``, whose lines start with the patient ID.
    """
    extract = Extract(spark, input_dir, layout, quoting)
    events = extract.events_for_reuse()
    index_table = materialize_with_size(
        timeline.build_index_table(events, extract.read("mortality"))
    )
    window_events = timeline.filter_observation_window(events, index_table).select(
        "patient_id", "label", "event_id", "value"
    )
    samples, *_ = run_concurrently(
        spark,
        [
            lambda: _write_mapped_samples(
                timeline.filter_usable_events(window_events),
                extract.read("event_feature_map"),
                output_dir,
            ),
            lambda: write_csv(
                index_table.frame.select("patient_id", "index_date"),
                f"{output_dir}/index_dates",
                header=True,
            ),
            lambda: write_csv(
                window_events.drop("label"), f"{output_dir}/window_events", header=True
            ),
        ],
    )
    return samples


def export_count_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: str = "headerless",
    quoting: str = "line",
) -> DataFrame:
    """Write normalized count features with a generated feature dictionary and a train/test split.

    Writes ``dictionary`` with one index and code per line, ``features`` as headerless CSV, all ``samples`` with
    six decimal places, and the same lines split into ``training`` and ``testing``.
    """
    extract = Extract(spark, input_dir, layout, quoting)
    feature_events = timeline.select_feature_events(
        extract.events_for_reuse(), extract.read("mortality")
    )
    cells, dictionary = event_features.build_count_features(feature_events)
    rows = to_sorted_sparse_rows(cells, LABELLED_KEYS, pairs=format_pair(6))
    output_cols = {
        "line": format_line("pairs", F.col("label")),
        "subset": splits.assign_subset(F.col("patient_id")),
    }
    samples = pin(rows.withColumns(output_cols).drop("pairs"))
    sorted_dictionary = dictionary.frame.orderBy("idx")
    run_concurrently(
        spark,
        [
            lambda: write_lines(
                sorted_dictionary,
                F.concat_ws(" ", "idx", "event_id"),
                f"{output_dir}/dictionary",
            ),
            lambda: write_csv(
                to_cells(samples, ["patient_id"]),
                f"{output_dir}/features",
                header=False,
            ),
            lambda: write_lines(samples, "line", f"{output_dir}/samples"),
            lambda: write_subsets(samples, output_dir),
        ],
    )
    return samples.select(*LABELLED_KEYS, "line", "subset")


def export_holdout_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: str = "csv",
    quoting: str = "line",
) -> DataFrame:
    """Write summed features for unlabelled holdout patients from events already filtered to observation windows.

    Writes ``samples`` with the placeholder label 1 and six decimal places, and ``features_with_ids`` with the
    patient ID in place of a label and three decimal places.
    """
    extract = Extract(spark, input_dir, layout, quoting)
    events = timeline.filter_usable_events(extract.read("holdout_events"))
    cells = event_features.mapped_features(
        events, extract.read("event_feature_map"), "sum", ["patient_id"]
    )
    formatted_rows = to_sorted_sparse_rows(
        cells, ["patient_id"], fine=format_pair(6), coarse=format_pair(3)
    )
    rows = pin(formatted_rows.select("patient_id", "fine", "coarse"))
    run_concurrently(
        spark,
        [
            lambda: write_lines(
                rows, format_line("fine", F.lit(1)), f"{output_dir}/samples"
            ),
            lambda: write_lines(
                rows,
                format_line("coarse", F.col("patient_id")),
                f"{output_dir}/features_with_ids",
            ),
        ],
    )
    return cells.select("patient_id", "idx", "feature_value")


def _write_mapped_samples(
    feature_events: DataFrame, feature_map: DataFrame, output_dir: str
) -> DataFrame:
    cells = event_features.mapped_features(feature_events, feature_map, "mixed")
    features = cells.select(
        "patient_id", F.col("idx").alias("feature_id"), "feature_value"
    )
    rows = pin(
        to_sorted_sparse_rows(cells, LABELLED_KEYS, pairs=format_pair(3)).drop(
            "indices", "feature_values"
        )
    )
    line = format_line("pairs", F.col("label"))
    line_with_id = format_line(
        "pairs", F.col("patient_id"), F.col("label").cast("double")
    )
    run_concurrently(
        feature_events.sparkSession,
        [
            lambda: write_csv(features, f"{output_dir}/features", header=True),
            lambda: write_lines(rows, line, f"{output_dir}/samples"),
            lambda: write_lines(rows, line_with_id, f"{output_dir}/samples_with_ids"),
        ],
    )
    return rows.select(
        *LABELLED_KEYS, F.size("pairs").alias("feature_count"), line.alias("line")
    )
