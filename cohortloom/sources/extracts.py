"""Read an event extract: a directory of events, mortality records and the feature map, in one of three layouts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortloom.scratch import new_scratch_path
from cohortloom.sources import files
from cohortloom.sources.delimited import read_csv
from cohortloom.sources.schemas import TABLE_SCHEMAS
from cohortloom.sources.tables import read_table, write_table

LAYOUTS = ("csv", "headerless", "parquet")

# Accepted names for each table's CSV file or directory of CSV files.
CSV_FILE_GLOBS = {
    "patient_events": "{events,events.csv}",
    "holdout_events": "{events,events.csv}",
    "mortality": "{mortality,mortality.csv,mortality_events.csv}",
    "event_feature_map": "{event_feature_map,event_feature_map.csv}",
}


@dataclass(frozen=True)
class Extract:
    """Reader for the tables in an extract directory.

    ``layout`` is ``csv`` (with a header), ``headerless`` or ``parquet``. CSV columns are matched by position.
    ``quoting`` is passed to ``read_csv``. By default each line is one row, so a truncated line affects no other rows.
    """

    spark: SparkSession
    folder: str
    layout: str = "csv"
    quoting: str = "line"

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")

    def read(self, table: str) -> DataFrame:
        if self.layout == "parquet":
            return read_table(self.spark, self.folder, table)
        paths = files.glob_paths(self.spark, self.folder, CSV_FILE_GLOBS[table])
        if len(paths) != 1:
            raise FileNotFoundError(
                f"{self.folder} must hold exactly one of {CSV_FILE_GLOBS[table]}, found {len(paths)}"
            )
        return read_csv(
            self.spark,
            paths,
            TABLE_SCHEMAS[table],
            header=self.layout == "csv",
            quoting=self.quoting,
        )

    def events_for_reuse(self) -> DataFrame:
        """Return events without descriptions, for repeated scans. CSV is staged as Parquet to avoid re-parsing."""
        events = self.read("patient_events").drop("event_description")
        return (
            events
            if self.layout == "parquet"
            else write_table(events, new_scratch_path(self.spark, "events"))
        )
