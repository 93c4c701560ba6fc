"""Validation, parsing and ingestion of event feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.scratch import new_scratch_path
from cohortloom.sources import event_feed, faults
from cohortloom.sources.delimited import quote_identifier
from cohortloom.sources.tables import read_table
from cohortloom.stores.events import EventStore


def event_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct lines and redelivered duplicates by delivery and validation status."""
    lines = (
        read_table(spark, data_dir, "event_feed")
        .groupBy("delivery_id", "line_no", "line")
        .count()
    )
    return (
        event_feed.parse_feed(lines)
        .groupBy("delivery_id", "status")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.col("count") - 1).alias("redelivered"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def event_feed_lenient_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed columns, keeping malformed event lines and setting invalid fields to null."""
    parsed = event_feed.parse_feed(
        read_table(spark, data_dir, "event_feed").select("line_no", "line").distinct()
    )
    lines = parsed.filter(~F.col("status").isin(*event_feed.SKIPPED_STATUSES))
    return lines.select(
        "line_no", (F.col("status") == "fields").alias("malformed"), *event_feed.FIELDS
    )


def event_feed_ingest_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest each valid feed line exactly once, quarantine invalid lines, and return the stored event table."""
    store = EventStore(spark, store_dir or new_scratch_path(spark, "events"))
    store.ingest(read_table(spark, data_dir, "event_feed"))
    return store.events.read()


def load_plain_event_text(
    spark: SparkSession, input_dir: str, view: str = "plain_events"
) -> DataFrame:
    """Load comma-delimited event files without quote handling, producing one row per line, including empty lines.

    Also registers the result as the temp view ``view``. Lines without exactly five fields are kept and reported.
    """
    events = event_feed.parse_plain_lines(spark.read.text(input_dir).toDF("line"))
    if malformed_count := events.filter(
        F.col("field_count") != len(event_feed.FIELDS)
    ).count():
        faults.report(
            spark,
            f"{input_dir}: {malformed_count} lines do not have exactly five fields",
        )
    events.createOrReplaceTempView(quote_identifier(view))
    return events
