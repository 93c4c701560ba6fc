"""Diabetes phenotype labels, updated incrementally from health records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import phenotype, records
from cohortloom.operators.joins import salted_join
from cohortloom.operators.records import Exports
from cohortloom.scratch import SizedFrame, pin
from cohortloom.session import run_concurrently
from cohortloom.sources.key_layout import KeySet
from cohortloom.sources.stored import AppendTable, KeyedTable

VISITS_SCHEMA = "encounter_id string, member_id string"
FLAGS_SCHEMA = "encounter_id string, " + ", ".join(
    f"{flag} boolean" for flag in phenotype.DIAGNOSIS_FLAGS
)


class PhenotypeStore:
    """Stores ``labels`` per member and the minimal state needed to update them.

    The state is each member's merged ``evidence``, plus ``visits`` and their diagnosis ``flags``, because a diagnosis
    may arrive before or after the visit that links it to a member. Medication orders and lab results are not stored.
    Each table is clustered by its key, so a batch reads only the data for its own encounters and members.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.visits = AppendTable(
            spark, f"{path}/visits", VISITS_SCHEMA, key="encounter_id"
        )
        self.flags = AppendTable(
            spark, f"{path}/flags", FLAGS_SCHEMA, key="encounter_id"
        )
        self.evidence = KeyedTable(
            spark, f"{path}/evidence", phenotype.EVIDENCE_SCHEMA, ["member_id"]
        )
        self.labels = KeyedTable(
            spark, f"{path}/labels", "member_id string, label int", ["member_id"]
        )

    def add_batch(self, batch: Exports, criteria: SizedFrame, batch_id: int) -> None:
        """Merge a batch of records into the store, skipping tables that have already committed ``batch_id``."""
        visits = (
            records.visits(batch.encounters)
            .select("encounter_id", "member_id")
            .distinct()
        )
        flags = phenotype.flag_encounters(batch.encounter_dx, criteria)
        run_concurrently(
            self.spark,
            [
                lambda: self.visits.append(visits, batch_id),
                lambda: self.flags.append(flags, batch_id),
            ],
        )

        new_evidence = pin(self._new_evidence(batch, criteria, batch_id))
        affected_members = KeySet.of(new_evidence, "member_id") if batch_id else None
        old_evidence, old_labels = (
            table.read(as_of=batch_id - 1, keys=affected_members)
            for table in (self.evidence, self.labels)
        )
        merged_evidence = (
            pin(phenotype.merge_evidence([old_evidence, new_evidence]))
            if batch_id
            else new_evidence
        )
        new_labels = merged_evidence.filter("visited").select(
            "member_id", phenotype.assign_label().alias("label")
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.evidence.upsert(merged_evidence, batch_id),
                lambda: self.labels.replace(old_labels, new_labels, batch_id),
            ],
        )

    def _new_evidence(
        self, batch: Exports, criteria: SizedFrame, batch_id: int
    ) -> DataFrame:
        previous_version = batch_id - 1
        join_keys = ["encounter_id"]
        new_visits = self.visits.read(after=previous_version)
        new_flags = self.flags.read(after=previous_version)
        affected_encounters = (
            KeySet.of(
                new_visits.select(join_keys).union(new_flags.select(join_keys)),
                *join_keys,
            )
            if batch_id
            else None
        )
        flagged_visits = salted_join(
            new_visits, self.flags.read(keys=affected_encounters), join_keys, "left"
        )
        if batch_id:
            flagged_visits = flagged_visits.unionByName(
                salted_join(
                    self.visits.read(up_to=previous_version, keys=affected_encounters),
                    new_flags,
                    join_keys,
                )
            )
        evidence_dfs = [
            phenotype.extract_visit_evidence(flagged_visits),
            phenotype.extract_medication_evidence(batch.medication_orders, criteria),
            phenotype.extract_lab_evidence(batch.lab_results),
        ]
        return phenotype.merge_evidence(evidence_dfs)
