"""Turn raw documents into packed training sequences in five stages, each reading the previous stage's full output.

Every stage takes a session, a documents DataFrame and the data directory. All but the last return the document schema;
extra input columns are ignored. Rows with a null ``doc_id`` are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import (
    language_id,
    mixing,
    order_minhash,
    packing,
    queries,
    recipes,
    suffix_dedup,
)
from cohortloom.scratch import new_scratch_path
from cohortloom.session import build_session
from cohortloom.sources.stored import VersionStore

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Correct or fill in ``lang``, and drop documents whose language is undetermined or has low confidence.

    The text model is trained on the documents that declare a language. Documents whose text is null, empty or has no
    letters are dropped. Duplicate rows are classified individually.
    """
    docs = docs.select(*COLUMNS)
    return language_id.filter_by_language(
        docs, language_id.train_language_id_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per group of near-duplicates, duplicate rows or null and empty texts."""
    return order_minhash.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller ID, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Null text becomes empty, and rows that share an ID are not
    deduplicated against each other.
    """
    return suffix_dedup.remove_repeated_spans(docs.select(*COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close as possible to the default domain, language and source weights.

    A null language or source forms its own group, null text has no words, and duplicates are kept or dropped together.
    """
    sampled_df = mixing.sample_mixture(
        recipes.with_domain(docs.select(*COLUMNS)),
        recipes.SINGLE_PASS_MIXTURE,
        mixing.word_count(),
    )
    return sampled_df.select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids``, sequence and offset. Null text yields only the EOS token."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    folder = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir)
    for name, stage in STAGES:
        store = VersionStore(spark, f"{folder}/{name}")
        if not store.published():
            store.publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(store.newest_path())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="gets the result of each stage and the finished sequences"
    )
    args = parser.parse_args()
    chunks_df = run(build_session(), args.data_dir, args.output_dir)
    packing.assemble_sequences(chunks_df).write.parquet(f"{args.output_dir}/sequences")


if __name__ == "__main__":
    main()
