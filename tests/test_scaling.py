"""Tests for the operators that distribute work evenly across tasks and for the query plans they produce."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortloom import limits, scratch
from cohortloom.operators import blocks, joins, member_features, ordering, splits
from cohortloom.operators.joins import lookup_join, many_to_many_join
from cohortloom.plans import evaluation, features, samples, statistics, windows
from cohortloom.sources import svmlight
from tests.support import collect_sorted_rows, session_settings


def get_query_plan(df, capsys, mode="simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 5000)
    return spark.range(30_000, numPartitions=30).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(6000).select(
        (F.col("id") % 4000).cast("int").alias("key"), F.col("id").alias("payload")
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, as_if_huge):
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), F.col("id").alias("payload")
    )
    with session_settings(
        spark, {limits.TASK_ROWS: "300", "spark.sql.shuffle.partitions": "40"}
    ):
        assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 0.33
        assert largest_task_share(lookup_join(skewed, lookup_df, "key", "left")) < 0.1


def test_many_to_many_join_handles_skew_on_both_sides(spark, skewed, as_if_huge):
    right_df = skewed.select(
        (5000 - F.col("key")).alias("key"), F.lit(1).alias("payload")
    )
    with session_settings(
        spark, {limits.TASK_ROWS: "300", "spark.sql.shuffle.partitions": "40"}
    ):
        joined_df = many_to_many_join(
            scratch.materialize_with_size(skewed),
            scratch.materialize_with_size(right_df),
            "key",
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed.join(right_df, "key")
        )
        assert (
            largest_task_share(joined_df)
            < largest_task_share(skewed.join(right_df, "key")) / 3
        )


def test_count_diagnoses_salts_skewed_encounter_id(spark, as_if_huge, capsys):
    row_id = F.col("id").cast("string")
    skewed_id = (
        F.when(F.col("id") % 2 == 0, "0").otherwise(row_id).alias("encounter_id")
    )
    encounters_df = spark.range(400).select(
        skewed_id, row_id.alias("member_id"), F.lit("").alias("encounter_datetime")
    )
    diagnoses_df = spark.range(400).select(
        row_id.alias("encounter_id"), row_id.alias("code")
    )
    counts_df = member_features.count_diagnoses(encounters_df, diagnoses_df)
    assert collect_sorted_rows(counts_df) == sorted(
        (str(n), str(n if n % 2 else 0), 1) for n in range(400)
    )
    assert "_salt" in get_query_plan(counts_df, capsys)


def test_lookup_join_broadcasts_only_when_measured_size_is_within_limit(spark, capsys):
    df = spark.range(10)
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    for max_bytes, should_broadcast in (("20000", True), ("5000", False)):
        with session_settings(
            spark,
            {
                limits.BROADCAST_BYTES: max_bytes,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            assert (
                "BroadcastHashJoin"
                in get_query_plan(lookup_join(df, lookup_df, "id"), capsys)
            ) == should_broadcast


@pytest.mark.parametrize(
    ("tasks", "width"), [(2, 16_000), (12, 16_000), (5, blocks.CHUNK_LENGTH + 7)]
)
def test_block_aggregation_collects_one_vector_regardless_of_task_count(
    spark, monkeypatch, tasks, width
):
    def kernel(block):
        return np.random.default_rng(block.indices[0]).normal(size=width)

    def spy_collect(df):
        rows = original_collect(df)
        collected_bytes.extend(len(row.total) for row in rows)
        return rows

    samples_df = spark.range(tasks, numPartitions=tasks).selectExpr(
        "array(id) AS indices", "array(1D) AS feature_values"
    )
    collected_bytes = []
    original_collect = type(samples_df).collect
    with session_settings(spark, {limits.TASK_ENTRIES: "1"}), blocks.CachedBlocks.over(
        blocks.checkpoint_rows(samples_df)
    ) as cached_blocks:
        monkeypatch.setattr(type(samples_df), "collect", spy_collect)
        total = cached_blocks.total(kernel, width)
    assert cached_blocks.partitions == tasks and sum(collected_bytes) == 8 * width
    assert np.array_equal(
        total,
        sum(np.random.default_rng(task).normal(size=width) for task in range(tasks)),
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_huge):
    codes_df = spark.range(500).select(F.concat(F.lit("é"), F.col("id")).alias("code"))
    numbered = ordering.add_row_numbers(codes_df, ["code"], "idx", start=10)
    assert numbered.rows == 500
    assert collect_sorted_rows(numbered.frame) == [
        (code, idx)
        for idx, (code,) in enumerate(collect_sorted_rows(codes_df), start=10)
    ]


def test_running_totals_across_range_partitions_match_window_sum(spark, as_if_huge):
    df = spark.range(500).select(
        "id", (F.col("id") % 7 == 0).alias("group"), (F.col("id") % 11).alias("amount")
    )
    expected_df = df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("group").orderBy(F.desc("id")))
    )
    actual_df = ordering.add_running_totals(
        scratch.materialize_with_size(df), ["group"], F.desc("id"), {"total": "amount"}
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_line_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    for file_name, line_nos in {
        "a": range(1, 50),
        "b": range(50, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / file_name).write_text(
            "".join(f"1 {line_no}:1\n" for line_no in line_nos)
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        samples_df = svmlight.read_samples(spark, str(tmp_path)).frame
    assert collect_sorted_rows(samples_df.select("line_no", "indices")) == [
        (line_no, [line_no]) for line_no in range(1, 1000)
    ]


def test_split_filters_match_fold_and_holdout_assignments(spark, as_if_huge):
    df = spark.range(35).select((F.col("id") * 3 - 20).alias("key"))
    folds_df = splits.assign_consecutive_folds(df, "key", 4)
    holdouts_df = splits.assign_repeated_holdouts(df, "key", 2)
    for split_no, test_filter in enumerate(
        splits.build_fold_filters(df, "key", 4), start=1
    ):
        assert collect_sorted_rows(df.filter(test_filter)) == collect_sorted_rows(
            folds_df.filter(F.col("fold") == split_no).select("key")
        )
    for split_no, test_filter in enumerate(
        splits.build_holdout_filters(df, "key", 2), start=1
    ):
        test_rows = collect_sorted_rows(
            holdouts_df.filter(f"round_no = {split_no} AND subset = 'testing'").select(
                "key"
            )
        )
        assert (
            collect_sorted_rows(df.filter(test_filter)) == test_rows
            and len(test_rows) == 7
        )


def test_event_counts_scan_one_column_without_joins(spark, data_dir, capsys):
    plan = get_query_plan(
        statistics.event_count_metrics(spark, data_dir), capsys, "formatted"
    )
    assert (
        plan.count("ReadSchema: struct<patient_id:bigint>") == 2 and "Join" not in plan
    )


def test_record_lengths_shuffle_once_by_patient_id(spark, data_dir, capsys):
    plan = get_query_plan(statistics.record_length_metrics(spark, data_dir), capsys)
    assert plan.count("Exchange hashpartitioning(patient_id") == 1


def test_skewed_patients_are_salted_without_hot_key_scan(
    spark, small_dir, as_if_huge, capsys, monkeypatch
):
    monkeypatch.delattr(joins, "_hot_keys")
    assert "_salt" in get_query_plan(
        windows.observation_window_events(spark, small_dir), capsys
    )


def test_observation_window_filter_does_not_shuffle_events(spark, data_dir, capsys):
    assert "Exchange hashpartitioning" not in get_query_plan(
        windows.observation_window_events(spark, data_dir), capsys
    )
    assert (
        get_query_plan(features.event_count_features(spark, data_dir), capsys).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_svmlight_lines_are_parsed_once_without_python_udfs(spark, data_dir, capsys):
    plan = get_query_plan(samples.svmlight_parse(spark, data_dir), capsys)
    assert (
        plan.count("regexp_extract_all") == 2
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_scoring_pushes_down_file_name_filter_and_shuffles_once(
    spark, data_dir, capsys
):
    plan = get_query_plan(
        evaluation.ensemble_scores(spark, data_dir), capsys, "formatted"
    )
    assert (
        "PushedFilters: [In(file_name" in plan
        and plan.count("Arguments: hashpartitioning") == 1
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert (
        scratch.new_scratch_path(spark, "x").startswith(configured_dir)
        and configured_dir in spark.sparkContext.getCheckpointDir()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
