"""Count features over each patient's observation window, updated incrementally from new and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.numeric import is_finite
from cohortloom.operators import timeline
from cohortloom.scratch import pin, materialize_with_metrics
from cohortloom.sources import event_feed
from cohortloom.sources.key_layout import KeySet
from cohortloom.sources.stored import AppendTable, KeyedTable, filter_unseen_lines

EVENT_COLUMNS = ("patient_id", "event_id", "event_date", "value")
EVENT_LINES_SCHEMA = (
    "line_no bigint, patient_id bigint, event_id string, event_date date, value double"
)
DAILY_COUNTS_SCHEMA = (
    "patient_id bigint, event_id string, event_date date, events bigint"
)
FEATURES_SCHEMA = (
    "patient_id bigint, event_id string, index_date date, feature_value bigint"
)


class CountFeatureStore:
    """Stores in-window event counts per patient and code (``features``) and the underlying daily counts (``days``).

    A new event can shift a window and evict older events, so affected patients are re-aggregated from ``days``. Both
    tables are clustered by patient, so other patients are skipped on read, and only changed rows are written. Version
    n of ``features`` covers ``days`` up to version n, which allows an interrupted update to be detected and resumed.
    """

    def __init__(self, spark: SparkSession, path: str, mortality: DataFrame) -> None:
        self.mortality = mortality
        self.lines = AppendTable(spark, f"{path}/lines", EVENT_LINES_SCHEMA)
        self.days = AppendTable(
            spark, f"{path}/days", DAILY_COUNTS_SCHEMA, key="patient_id"
        )
        self.features = KeyedTable(
            spark, f"{path}/features", FEATURES_SCHEMA, ["patient_id", "event_id"]
        )

    def create(self, historical_events: DataFrame) -> None:
        """Initialize the store from historical events, which are never re-read. No-op if the store exists."""
        self.days.append(_count_events_by_day(historical_events), number=0)
        self.refresh()

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Ingest a batch of events, unless ``batch_id`` or a later batch is already committed."""
        self.days.append(_count_events_by_day(events), batch_id + 1)
        self.refresh()

    def merge_feed(self, feed: DataFrame) -> None:
        """Ingest valid (line_no, line) rows, skipping line numbers that were already ingested."""
        valid_events = event_feed.select_valid_events(
            event_feed.parse_feed(feed.select("line_no", "line").distinct())
        )
        lines, line_range = materialize_with_metrics(
            valid_events.drop("event_description"),
            first=F.min("line_no"),
            last=F.max("line_no"),
        )
        days_version = self.days.versions.last_number()
        next_version = max(self.lines.versions.last_number(), days_version, 0) + 1
        self.lines.append(
            filter_unseen_lines(lines, self.lines.read(), **line_range), next_version
        )
        self.days.append(
            _count_events_by_day(self.lines.read(after=days_version)), next_version
        )
        self.refresh()

    def refresh(self) -> None:
        """Update the features to reflect all committed daily counts."""
        features_version = self.features.versions.last_number()
        days_version = self.days.versions.last_number()
        if features_version == days_version:
            return
        if features_version < 0:
            self.features.upsert(
                _aggregate_window_counts(self.days.read(), self.mortality), days_version
            )
            return
        affected_patients = KeySet.of(
            self.days.read(after=features_version), "patient_id"
        )
        window_counts = _aggregate_window_counts(
            pin(self.days.read(keys=affected_patients)),
            affected_patients.among(self.mortality),
        )
        self.features.replace(
            self.features.read(keys=affected_patients), window_counts, days_version
        )


def _count_events_by_day(events: DataFrame) -> DataFrame:
    """Count events per patient, code and date.

    Events that cannot become features are kept with a null code, since their date can still set a window's end.
    """
    event_code = F.when(is_finite(F.col("value")), F.col("event_id")).alias("event_id")
    dated_events = events.filter(F.isnotnull("event_date"))
    return dated_events.groupBy("patient_id", event_code, "event_date").agg(
        F.count("*").alias("events")
    )


def _aggregate_window_counts(
    daily_counts: DataFrame, mortality: DataFrame
) -> DataFrame:
    counts_in_window = timeline.filter_observation_window(
        daily_counts.filter(F.isnotnull("event_id")),
        timeline.build_index_table(daily_counts, mortality),
    )
    return counts_in_window.groupBy("patient_id", "event_id", "index_date").agg(
        F.sum("events").alias("feature_value")
    )
