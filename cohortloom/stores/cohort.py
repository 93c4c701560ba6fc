"""The patient cohort table, updated by merging in death notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.timeline import PREDICTION_DAYS
from cohortloom.sources.stored import KeyedTable


class CohortStore:
    """Stores one row per patient with ``label`` and ``index_date``."""

    def __init__(
        self, spark: SparkSession, path: str, prediction_days: int = PREDICTION_DAYS
    ) -> None:
        self.prediction_days = prediction_days
        self.patients = KeyedTable(
            spark, path, "patient_id bigint, label int, index_date date", ["patient_id"]
        )

    def create(self, events: DataFrame) -> None:
        """Initialize all patients as alive, with their last event date as index date. No-op if the store exists."""
        alive_patients = events.groupBy("patient_id").agg(
            F.lit(0).alias("label"), F.max("event_date").alias("index_date")
        )
        self.patients.upsert(alive_patients, number=0)

    def apply_notices(self, notices: DataFrame) -> None:
        """Mark patients as deceased using the earliest known death date. Idempotent and order-independent."""
        death_dates = notices.groupBy("patient_id").agg(
            F.min("death_date").alias("death_date")
        )
        existing_deceased = self.patients.read().filter(F.col("label") == 1)
        earliest_index_date = F.least(
            "index_date", F.date_sub("death_date", self.prediction_days)
        )
        changed = death_dates.join(existing_deceased, "patient_id", "left").filter(
            F.isnull("label") | ~earliest_index_date.eqNullSafe(F.col("index_date"))
        )
        self.patients.upsert(
            changed.select(
                "patient_id",
                F.lit(1).alias("label"),
                earliest_index_date.alias("index_date"),
            )
        )
