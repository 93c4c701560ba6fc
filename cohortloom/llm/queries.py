"""Queries that run the operators with their default parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import (
    kneser_ney,
    language_id,
    line_quality,
    mixing,
    order_minhash,
    packing,
    perplexity,
    recipes,
    spot_signatures,
    suffix_dedup,
    warc,
)
from cohortloom.scratch import pin, new_scratch_path
from cohortloom.sources.tables import table_path


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the trusted documents, and flag per-language outliers."""
    docs = read(spark, data_dir)
    model = kneser_ney.train(
        perplexity.filter_trusted_documents(docs, read(spark, data_dir, "labels"))
    )
    return perplexity.flag_by_quantiles(perplexity.compute_perplexities(docs, model))


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with matching main content, ignoring the surrounding boilerplate."""
    return spot_signatures.cluster_by_signatures(read(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining text."""
    return suffix_dedup.find_repeated_spans(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the default training mixture, with one row per document occurrence and word counts as token counts."""
    docs = recipes.with_domain(read(spark, data_dir))
    token_counts = pin(
        docs.select(
            "doc_id", "domain", "lang", "source", mixing.word_count().alias("n_tokens")
        )
    )
    return mixing.sample_mixture(
        token_counts, recipes.TRAINING_MIXTURE, F.col("n_tokens")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return order_minhash.cluster_near_duplicates(read(spark, data_dir))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page using a model trained on the documents.

    Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs = read(spark, data_dir)
    page_evidence = language_id.extract_page_evidence(read(spark, data_dir, "pages"))
    evidence = language_id.extract_document_evidence(docs).unionByName(
        page_evidence, allowMissingColumns=True
    )
    return language_id.identify_language(
        evidence, language_id.train_language_id_model(docs), ["doc_id", "page_id"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the sequence and offset of each piece."""
    return packing.pack_documents(read(spark, data_dir), with_ids=False)


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether enough text remains after per-source boilerplate removal."""
    metrics = line_quality.evaluate_quality(read(spark, data_dir))
    return metrics.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")
