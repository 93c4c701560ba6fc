"""Hand-computed results that validate the library and its SQL against the specification rather than each other."""

from datetime import date, datetime

from cohortloom.operators import purity
from cohortloom.plans import feature_etl, merges, phenotypes, statistics, windows
from tests.support import collect_sorted_rows, read_text_lines, write_tables

# Two synthetic patients. Patient 19 dies on 3397-09-03, so their observation window is 3392-02-12 to 3397-08-04.
EVENTS = [
    (7, "DIAG31", "Cough", date(2924, 10, 8), 1.0),
    (7, "DIAG4", "Fever", date(2924, 10, 8), 1.0),
    (7, "DRUG19", "Syrup", date(2924, 10, 8), 1.0),
    (7, "DRUG19", "Syrup", date(2924, 10, 11), 1.0),
    (7, "LAB30", "Red cells", date(2924, 10, 8), 3.0),
    (7, "LAB30", "Red cells", date(2924, 10, 9), 3.2),
    (7, "LAB30", "Red cells", date(2924, 10, 10), 3.5),
    (19, "DIAG4", "Fever", date(3392, 2, 11), 1.0),
    (19, "DRUG19", "Syrup", date(3392, 2, 12), 1.0),
    (19, "LAB30", "Red cells", date(3397, 8, 4), 4.1),
    (19, "LAB30", "Red cells", date(3397, 8, 4), None),
    (19, "LAB30", "Red cells", date(3397, 8, 5), 2.0),
]
DEATHS = [(19, date(3397, 9, 3), 1)]


def test_events_to_sample_lines_end_to_end(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables", patient_events=EVENTS, mortality=DEATHS
    )
    assert collect_sorted_rows(windows.index_dates(spark, input_dir)) == [
        (7, 0, date(2924, 10, 11)),
        (19, 1, date(3397, 8, 4)),
    ]
    utilization = statistics.patient_utilization(spark, input_dir).drop(
        "first_date", "last_date"
    )
    assert collect_sorted_rows(utilization) == [
        (7, "alive", 7, 4, 3),
        (19, "dead", 5, 4, 2002),
    ]

    feature_etl.export_count_features(spark, input_dir, str(tmp_path), layout="parquet")
    assert read_text_lines(tmp_path / "dictionary") == [
        "0 DIAG31",
        "1 DIAG4",
        "2 DRUG19",
        "3 LAB30",
    ]
    assert read_text_lines(tmp_path / "samples") == [
        "0 0:1.000000 1:1.000000 2:1.000000 3:1.000000",
        "1 2:0.500000 3:0.333333",
    ]


def test_statistics_report(spark, tmp_path):
    third_patient_events = [(8, "DIAG4", "Fever", date(2950, 1, 1), 1.0)] * 2
    input_dir = write_tables(
        tmp_path, patient_events=EVENTS + third_patient_events, mortality=DEATHS
    )
    report = {}
    for cohort, section, _, item, amount in collect_sorted_rows(
        statistics.statistics_report(spark, input_dir, layout="parquet")
    ):
        report.setdefault((cohort, section), []).append((item, amount))
    assert report == {
        ("alive", "event_count"): [("avg", 4.5), ("min", 2), ("max", 7)],
        ("alive", "encounter_count"): [("avg", 2.5), ("min", 1), ("max", 4)],
        ("alive", "record_length"): [("avg", 1.5), ("min", 0), ("max", 3)],
        ("alive", "DIAG"): [("DIAG4", 3), ("DIAG31", 1)],
        ("alive", "DRUG"): [("DRUG19", 2)],
        ("alive", "LAB"): [("LAB30", 3)],
        ("dead", "event_count"): [("avg", 5), ("min", 5), ("max", 5)],
        ("dead", "encounter_count"): [("avg", 4), ("min", 4), ("max", 4)],
        ("dead", "record_length"): [("avg", 2002), ("min", 2002), ("max", 2002)],
        ("dead", "DIAG"): [("DIAG4", 1)],
        ("dead", "DRUG"): [("DRUG19", 1)],
        ("dead", "LAB"): [("LAB30", 3)],
    }


def test_mapped_features_count_labs_sum_other_events_and_drop_unmapped_codes(
    spark, tmp_path
):
    extra_drug_events = [(19, "DRUG19", "Syrup", date(3395, 1, 1), 7.0)]
    feature_map = [(5, "LAB30"), (2, "DRUG19"), (9, "DIAG4")]
    events = EVENTS + extra_drug_events
    input_dir = write_tables(
        tmp_path / "in",
        patient_events=events,
        mortality=DEATHS,
        event_feature_map=feature_map,
    )
    feature_etl.export_mapped_features(
        spark, input_dir, str(tmp_path), layout="parquet"
    )
    assert read_text_lines(tmp_path / "samples_with_ids") == [
        "7 0.0 2:0.250 5:1.000 9:1.000",
        "19 1.0 2:1.000 5:0.333",
    ]


def test_late_event_shifts_window_and_death_notice_updates_index_date(spark, tmp_path):
    # 2930-04-01 is 2000 days after 2924-10-09, so patient 7's events on 2924-10-08 fall outside the window.
    lines = ["7,DIAG5,,2930-04-01,1", "19,DRUG19,,3395-01-01,1"]
    lines += [
        "19,DIAG4,after the index date,3397-08-05,1",
        "7,DIAG5,no such day,2930-02-30,1",
    ]
    feed = [
        (line_no, 1, datetime(2024, 1, 1), line) for line_no, line in enumerate(lines)
    ] * 2
    input_dir = write_tables(
        tmp_path, patient_events=EVENTS, mortality=DEATHS, event_feed=feed
    )
    assert collect_sorted_rows(merges.count_features_feed_merge(spark, input_dir)) == [
        (7, "DIAG31", 1, 0, "delete"),
        (7, "DIAG4", 1, 0, "delete"),
        (7, "DIAG5", 0, 1, "insert"),
        (7, "DRUG19", 2, 1, "update"),
        (7, "LAB30", 3, 2, "update"),
        (19, "DRUG19", 1, 2, "update"),
        (19, "LAB30", 1, 1, "keep"),
    ]
    assert collect_sorted_rows(merges.death_notice_merge(spark, input_dir)) == [
        (7, "keep", 0, date(2924, 10, 11), date(2924, 10, 11), 7),
        (19, "update", 1, date(3397, 8, 5), date(3397, 8, 4), 3),
    ]


def test_purity_counts_majority_class_per_cluster(spark):
    labels_by_cluster = {0: [1, 1, 1, 2], 1: [2, 3], 2: [3, 3, None]}
    rows = [
        ("only", cluster, label)
        for cluster, labels in labels_by_cluster.items()
        for label in labels
    ]
    assignments = spark.createDataFrame(rows, "run string, cluster int, label int")
    assert collect_sorted_rows(
        purity.compute_purity(assignments, ["run"]).select("purity")
    ) == [(0.75,)]


def test_diabetes_phenotype_labels_for_each_rule_branch(spark, edge_dir):
    cases = ["no_drugs", "insulin_only", "tablets_first"]
    controls = ["mixed_glucose", "émile", "high_hba1c"]
    others = ["same_instant", "unknown_time", "both_types", "related", "high_glucose"]
    expected = (
        dict.fromkeys(cases, 1) | dict.fromkeys(controls, 2) | dict.fromkeys(others, 3)
    )
    assert (
        dict(collect_sorted_rows(phenotypes.diabetes_phenotype_job(spark, edge_dir)))
        == expected
    )
    assert collect_sorted_rows(phenotypes.strict_controls(spark, edge_dir)) == [
        ("émile", 2)
    ]
