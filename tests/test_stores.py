"""Stored tables apply each update exactly once despite retries, reordering and failures."""

import pytest
from pyspark.sql import functions as F

from cohortloom.operators import phenotype
from cohortloom.plans import feeds_sql, merges, merges_sql, windows_sql
from cohortloom.sources.health_exports import read_export_tables
from cohortloom.sources.key_layout import KeySet
from cohortloom.sources.stored import AppendTable, KeyedTable
from cohortloom.sources.svmlight import read_sample_table
from cohortloom.sources.tables import read_table, read_tables
from cohortloom.stores.cohort import CohortStore
from cohortloom.stores.count_features import CountFeatureStore
from cohortloom.stores.events import EventStore
from cohortloom.stores.models import ModelStore
from cohortloom.stores.phenotypes import PhenotypeStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    failing_publication,
    collect_sorted_rows,
    count_scanned_rows,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/odd [name]", KEY_VALUE_SCHEMA)
    df = spark.createDataFrame([(1, "a")], KEY_VALUE_SCHEMA)
    with failing_publication("before"), pytest.raises(InterruptedError):
        table.append(df, number=0)
    assert collect_sorted_rows(table.read()) == []
    table.append(df, number=0)
    table.append(df, number=0)
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_keyed_table_snapshots_are_correct_across_upserts_deletes_and_compaction(
    spark, tmp_path
):
    table, expected, snapshots = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3),
        {},
        [],
    )
    updates = [
        {1: "a", 2: "b", 3: None},
        {1: "c"},
        {2: "gone", 4: "d"},
        {2: "e", 1: "gone"},
        {4: "gone"},
        {1: "f"},
    ]
    for update in updates:
        changes = [(key, value, value == "gone") for key, value in update.items()]
        table.upsert(
            spark.createDataFrame(changes, f"{KEY_VALUE_SCHEMA}, deleted boolean")
        )
        expected = {
            key: value for key, value in (expected | update).items() if value != "gone"
        }
        snapshots.append(sorted(expected.items()))
    assert [
        collect_sorted_rows(table.read(as_of=version_number))
        for version_number in range(len(updates))
    ] == snapshots
    assert [version.whole for version in table.versions.published()] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        spark.createDataFrame(
            [(1, "same"), (2, "old"), (3, "dropped"), (4, None)], KEY_VALUE_SCHEMA
        )
    )
    expected = [(1, "same"), (2, None), (4, None), (5, "new")]
    table.replace(table.read(), spark.createDataFrame(expected, KEY_VALUE_SCHEMA))
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(
        spark.read.parquet(table.versions.newest_path()).select("key")
    ) == [(2,), (3,), (5,)]


def test_overlapping_and_interrupted_batches_are_ingested_exactly_once(
    spark, edge_dir, tmp_path
):
    store = EventStore(spark, str(tmp_path))
    feed = read_table(spark, edge_dir, "event_feed")
    store.ingest(feed.filter("line_no % 2 = 0"))
    with failing_publication("after"), pytest.raises(InterruptedError):
        store.ingest(feed)
    store.ingest(feed)
    assert_matches_sql(store.events.read(), feeds_sql.INGESTED_EVENTS, edge_dir)
    quarantined = collect_sorted_rows(store.quarantine.read())
    assert [line_no for line_no, _, _ in quarantined] == list(range(9, 25))
    assert (14, "1,A,not a leap year,3000-02-29,1", "date") in quarantined


def test_count_features_are_independent_of_batch_order(spark, small_dir, tmp_path):
    events, mortality, feed = read_tables(
        spark, small_dir, "patient_events", "mortality", "event_feed"
    )
    store = CountFeatureStore(spark, str(tmp_path), mortality)
    store.create(events)
    store.merge_feed(feed.filter("line_no % 3 = 2"))
    with failing_publication("after"), pytest.raises(InterruptedError):
        store.merge_feed(feed.filter("line_no % 3 > 0"))
    store.merge_feed(feed.filter("line_no % 3 = 0"))
    merged_sql = f"SELECT patient_id, event_id, new_count AS feature_value FROM ({merges_sql.COUNT_FEATURES_FEED_MERGE})"
    assert_matches_sql(
        store.features.read().drop("index_date"),
        f"{merged_sql} WHERE new_count > 0",
        small_dir,
    )


@pytest.fixture
def lookups(monkeypatch) -> list:
    """Record the result of every key lookup that a store performs during the test."""
    results, original_pick = [], KeySet.pick
    monkeypatch.setattr(
        KeySet,
        "pick",
        lambda keys, stored: results.append(original_pick(keys, stored)) or results[-1],
    )
    return results


def test_late_diagnosis_scans_small_fraction_of_phenotype_store(
    spark, edge_dir, empty_dir, tmp_path, lookups
):
    store = PhenotypeStore(spark, str(tmp_path))
    empty_exports = read_export_tables(spark, empty_dir)
    criteria = phenotype.build_criteria_table(read_table(spark, edge_dir, "code_lists"))
    columns = (
        "concat('e', id) AS encounter_id",
        "concat('m', id) AS member_id",
        "'' AS encounter_datetime",
    )
    store.add_batch(
        empty_exports._replace(encounters=spark.range(50_000).selectExpr(*columns)),
        criteria,
        0,
    )
    diagnosis = spark.createDataFrame(
        [("e77", "250.00")], empty_exports.encounter_dx.schema
    )
    store.add_batch(empty_exports._replace(encounter_dx=diagnosis), criteria, 1)
    assert len(lookups) == 4 and all(
        0 < count_scanned_rows(lookup) < 50_000 / 20 for lookup in lookups
    )
    assert collect_sorted_rows(store.labels.read().filter("label = 1")) == [("m77", 1)]


def test_small_batch_scans_and_writes_small_fraction_of_feature_store(
    spark, empty_dir, tmp_path, lookups
):
    columns = (
        "id % 20000 AS patient_id",
        "string(id % 7) AS event_id",
        "date'3000-01-01' AS event_date",
        "1D AS value",
    )
    store = CountFeatureStore(
        spark, str(tmp_path), read_table(spark, empty_dir, "mortality")
    )
    store.create(spark.range(140_000).selectExpr(*columns))
    store.add_batch(spark.range(5).selectExpr(*columns), 0)
    assert len(lookups) == 2 and all(
        35 <= count_scanned_rows(lookup) < 140_000 / 20 for lookup in lookups
    )
    written_df = spark.read.parquet(store.features.versions.newest_path())
    assert [row[:4] for row in collect_sorted_rows(written_df)] == [
        (n, str(n), day(0), 2) for n in range(5)
    ]


def test_index_dates_are_independent_of_death_notice_order(spark, edge_dir, tmp_path):
    events, mortality = read_tables(spark, edge_dir, "patient_events", "mortality")
    for name, sort_order in {
        "falling": F.desc_nulls_first,
        "rising": F.asc_nulls_last,
    }.items():
        store = CohortStore(spark, f"{tmp_path}/{name}")
        store.create(events)
        for notice in mortality.orderBy(sort_order("death_date")).collect():
            store.apply_notices(spark.createDataFrame([notice], mortality.schema))
        assert_matches_sql(store.patients.read(), windows_sql.INDEX_DATES, edge_dir)


def test_model_store_preserves_weights_on_failure_and_trains_only_on_new_samples(
    spark, small_dir, tmp_path
):
    initial_weights = read_table(spark, small_dir, "model_weights")
    samples = read_sample_table(spark, small_dir, "train")
    store = ModelStore(spark, str(tmp_path))
    model_ids = [1, 2, 3, 4, 5]
    store.create(initial_weights)
    with failing_publication("before"), pytest.raises(InterruptedError):
        store.learn_new_lines(samples, model_ids)
    assert collect_sorted_rows(store.weights()) == collect_sorted_rows(initial_weights)
    store.learn_new_lines(samples.filter("line_no < 150"), model_ids)
    store.learn_new_lines(samples, model_ids)
    assert_same_rows(
        collect_sorted_rows(store.weights()),
        collect_sorted_rows(
            merges.model_store_retrain(spark, small_dir).drop("old_weight")
        ),
    )


@pytest.mark.parametrize(
    "merge",
    [
        merges.feature_map_upsert,
        merges.count_features_feed_merge,
        merges.death_notice_merge,
    ],
)
def test_merge_is_idempotent(spark, edge_dir, tmp_path, merge):
    assert collect_sorted_rows(
        merge(spark, edge_dir, str(tmp_path))
    ) == collect_sorted_rows(merge(spark, edge_dir, str(tmp_path)))
