"""Maintain diabetes labels incrementally from the encounter, diagnosis, medication order and lab result streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.operators import phenotype
from cohortloom.operators.frames import union_all
from cohortloom.operators.records import Exports
from cohortloom.scratch import new_scratch_path
from cohortloom.sources.health_exports import OPTIONAL_COLUMNS
from cohortloom.sources.tables import read_table, stream_table
from cohortloom.stores.phenotypes import PhenotypeStore
from cohortloom.streaming.runner import await_termination, for_each_batch


def start(
    streams: Exports, code_lists: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Union the four streams into one query, with one checkpoint, that updates the ``PhenotypeStore`` in ``folder``."""
    store = PhenotypeStore(code_lists.sparkSession, folder)
    criteria = phenotype.build_criteria_table(code_lists)
    tagged_df = union_all(
        stream.withColumn("export", F.lit(name))
        for name, stream in streams._asdict().items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = Exports(
            *(batch_df.filter(F.col("export") == name) for name in Exports._fields)
        )
        batch_df.persist()
        try:
            store.add_batch(exports, criteria, batch_id)
        finally:
            batch_df.unpersist()

    return for_each_batch(
        tagged_df.drop(*OPTIONAL_COLUMNS), folder, process_batch, interval
    )


def stream_phenotype_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the four health-record tables and return every member's final label."""
    folder = output_dir or new_scratch_path(spark, "phenotypes")
    streams = Exports(
        *(stream_table(spark, data_dir, name) for name in Exports._fields)
    )
    await_termination(start(streams, read_table(spark, data_dir, "code_lists"), folder))
    return PhenotypeStore(spark, folder).labels.read()
