"""An append-only feature dictionary that keeps existing indices stable for saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.event_features import index_codes
from cohortloom.sources.schemas import FEATURE_MAP_SCHEMA
from cohortloom.sources.stored import AppendTable


class DictionaryStore:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.entries = AppendTable(spark, path, FEATURE_MAP_SCHEMA)

    def create(self, feature_map: DataFrame) -> None:
        """Write the initial entries as version 0. No-op if the store exists."""
        self.entries.append(feature_map, number=0)

    def extend(self, events: DataFrame) -> None:
        """Append new event codes, assigning indices in byte order after the current maximum ``idx``."""
        existing_entries = self.entries.read()
        codes = events.select("event_id").filter(F.isnotnull("event_id")).distinct()
        next_idx = existing_entries.agg(F.coalesce(F.max("idx") + 1, F.lit(0))).first()[
            0
        ]
        new_entries = index_codes(
            codes.join(existing_entries, "event_id", "left_anti"), next_idx
        )
        if new_entries.rows:
            self.entries.append(new_entries.frame)
