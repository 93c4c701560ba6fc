"""The typed event table, loaded from incoming feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.scratch import materialize_with_metrics
from cohortloom.session import run_concurrently
from cohortloom.sources import event_feed
from cohortloom.sources.schemas import EVENTS_SCHEMA
from cohortloom.sources.stored import AppendTable, filter_unseen_lines


class EventStore:
    """Stores valid lines in ``events``, and invalid lines in ``quarantine`` with their raw text and error reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.events = AppendTable(
            spark, f"{path}/events", f"line_no bigint, {EVENTS_SCHEMA}"
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", event_feed.QUARANTINE_SCHEMA
        )

    def ingest(self, feed: DataFrame) -> None:
        """Ingest (line_no, line) rows, skipping line numbers already present in each target table."""
        lines = event_feed.parse_feed(feed.select("line_no", "line").distinct())
        parsed, line_range = materialize_with_metrics(
            lines, first=F.min("line_no"), last=F.max("line_no")
        )
        new_events = filter_unseen_lines(
            event_feed.select_valid_events(parsed), self.events.read(), **line_range
        )
        invalid_lines = filter_unseen_lines(
            event_feed.select_invalid_lines(parsed),
            self.quarantine.read(),
            **line_range,
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.events.append(new_events),
                lambda: self.quarantine.append(invalid_lines),
            ],
        )
