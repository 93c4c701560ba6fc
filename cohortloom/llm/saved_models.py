"""Save and load trained text models as Parquet for reuse across corpora. Existing paths are never overwritten."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortloom.llm.arrays import flatten_lists
from cohortloom.llm.kneser_ney import LanguageModel
from cohortloom.llm.language_id import NUM_BUCKETS, LanguageIdModel
from cohortloom.operators.frames import create_small_table

CONSTANTS_SCHEMA = "order int, unknown_weight double"
TRIGRAMS_SCHEMA = "language string, log_probabilities array<float>"


def save_language_model(
    spark: SparkSession, model: LanguageModel, model_dir: str
) -> None:
    model.ngrams.write.parquet(f"{model_dir}/ngrams")
    create_small_table(
        spark, CONSTANTS_SCHEMA, [model.order], [model.unknown_weight]
    ).write.parquet(f"{model_dir}/constants")


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    constants = spark.read.parquet(f"{model_dir}/constants").first()
    ngrams = spark.read.parquet(f"{model_dir}/ngrams")
    return LanguageModel(
        constants["order"], constants["unknown_weight"], ngrams, ngrams.count()
    )


def save_language_id_model(
    spark: SparkSession, model: LanguageIdModel, model_dir: str
) -> None:
    create_small_table(
        spark, TRIGRAMS_SCHEMA, model.languages, list(model.log_probabilities)
    ).write.parquet(model_dir)


def load_language_id_model(spark: SparkSession, model_dir: str) -> LanguageIdModel:
    table = (
        spark.read.schema(TRIGRAMS_SCHEMA)
        .parquet(model_dir)
        .toArrow()
        .sort_by("language")
    )
    return LanguageIdModel(
        table["language"].to_pylist(),
        flatten_lists(table["log_probabilities"]).reshape(-1, NUM_BUCKETS),
    )
