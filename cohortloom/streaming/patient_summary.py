"""Maintain each patient's event count, visit days and record length incrementally as raw event files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators import cohorts
from cohortloom.operators.frames import union_all
from cohortloom.scratch import pin, new_scratch_path
from cohortloom.sources import event_feed
from cohortloom.sources.key_layout import KeySet
from cohortloom.sources.stored import AppendTable, KeyedTable
from cohortloom.sources.tables import read_table, stream_table
from cohortloom.streaming.runner import (
    await_termination,
    deduplicate_stream,
    for_each_batch,
)

SUMMARY_SCHEMA = (
    "patient_id bigint, cohort string, event_count bigint, encounter_count bigint, last_date date, record_length int, "
    "visit_days array<date>"
)


def summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/summary", SUMMARY_SCHEMA, ["patient_id"])


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/quarantine", event_feed.QUARANTINE_SCHEMA)


def start(
    feed: DataFrame, mortality: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts patient summaries from a (line_no, line) stream and quarantines invalid lines.

    The state store holds only the line numbers seen so far, because a line can be redelivered at any time. Each
    patient's visit days are stored with their summary; that array is bounded by the date range, not the event count.
    """
    summary = summary_table(feed.sparkSession, folder)
    quarantine = quarantine_table(feed.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that its state is committed even if its output has already been published.
        parsed_df = pin(event_feed.parse_feed(batch_df).drop("event_description"))
        quarantine.append(event_feed.select_invalid_lines(parsed_df), batch_id)
        valid_df = parsed_df.filter(F.col("status") == "valid")
        events = valid_df.select(
            "patient_id", "event_date", F.lit(1).alias("event_count")
        )
        existing_df = summary.read(
            as_of=batch_id - 1,
            keys=KeySet.of(events, "patient_id") if batch_id else None,
        )
        summary.upsert(
            cohorts.with_cohort(_merge_summaries(events, existing_df), mortality),
            batch_id,
        )

    return for_each_batch(
        deduplicate_stream(feed.select("line_no", "line"), "line_no"),
        folder,
        process_batch,
        interval,
    )


def stream_feed_patient_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the event feed, quarantine invalid lines and return one summary row per patient."""
    folder = output_dir or new_scratch_path(spark, "summary")
    await_termination(
        start(
            stream_table(spark, data_dir, "event_feed"),
            read_table(spark, data_dir, "mortality"),
            folder,
        )
    )
    return summary_table(spark, folder).read().drop("visit_days")


def _merge_summaries(events: DataFrame, existing_df: DataFrame) -> DataFrame:
    visit_days_df = existing_df.select(
        "patient_id", F.explode("visit_days").alias("event_date")
    )
    by_patient = union_all(
        [events, visit_days_df, existing_df.select("patient_id", "event_count")]
    ).groupBy("patient_id")
    return by_patient.agg(
        F.sum("event_count").alias("event_count"),
        F.size(F.collect_set("event_date")).alias("encounter_count"),
        F.max("event_date").alias("last_date"),
        F.datediff(F.max("event_date"), F.min("event_date")).alias("record_length"),
        F.collect_set("event_date").alias("visit_days"),
    )
