"""Parse, validate and split SVMLight sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators import splits
from cohortloom.operators.frames import union_all
from cohortloom.scratch import pin, new_scratch_path
from cohortloom.sources import svmlight
from cohortloom.sources.tables import read_sample_lines, read_table


def svmlight_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a label and a sparse vector, including feature 0 and lines without features."""
    lines = read_sample_lines(spark, data_dir).withColumn(
        "width", svmlight.get_feature_width(F.col("file_name"))
    )
    samples = svmlight.parse_valid_samples(lines, F.col("width"))
    return samples.select(
        "line_no", "file_name", "width", "label", "indices", "feature_values"
    )


def svmlight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per file and validation status, with positive label and feature pair counts for valid lines."""
    lines = read_sample_lines(spark, data_dir)
    is_valid = F.col("status") == "valid"
    return (
        svmlight.parse_lines(lines, svmlight.get_feature_width(F.col("file_name")))
        .groupBy("file_name", "status")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.when(is_valid, F.sum("label")).alias("positives"),
            F.when(is_valid, F.sum(F.size("indices"))).alias("pairs"),
        )
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all lines roughly 80/20 and write them unchanged to the ``training`` and ``testing`` directories."""
    output_dir = output_dir or new_scratch_path(spark, "split")
    lines = read_table(spark, data_dir, "sample_lines").withColumn(
        "subset", splits.assign_subset(F.col("line_no"))
    )
    svmlight.write_subsets(lines, output_dir)
    return lines.select("line_no", "file_name", "subset")


def bagging_subsamples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ensemble model's training subsample as ``model<tab>line`` text, and return the sampled lines.

    The output is read back and reconciled with the sampled lines. Raises ``ValueError`` if any model's line count or
    checksum differs.
    """
    output_dir = output_dir or new_scratch_path(spark, "subsamples")
    subsamples = write_subsamples(spark, data_dir, output_dir)
    dfs_by_sign = {
        1: subsamples,
        -1: svmlight.read_keyed_lines(spark, output_dir, "model_id"),
    }
    signed = union_all(
        df.select("model_id", "line", F.lit(sign).alias("sign"))
        for sign, df in dfs_by_sign.items()
    )
    checksum = F.sum(F.col("sign") * F.xxhash64("line").cast("decimal(20, 0)"))
    diff = signed.groupBy("model_id").agg(
        F.sum("sign").alias("lines"), checksum.alias("checksum")
    )
    for mismatch in diff.filter("lines != 0 or checksum != 0").take(1):
        raise ValueError(
            f"{output_dir} does not give back the lines drawn for model {mismatch.model_id}"
        )
    return subsamples.select("model_id", "line_no", "keyed_line")


def write_subsamples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    models: int = splits.DEFAULT_NUM_MODELS,
    ratio: float = splits.DEFAULT_SAMPLE_RATIO,
) -> DataFrame:
    """Sample training lines for each model with probability ``ratio``, and write ``model<tab>line`` in line order."""

    def subsample(lines: DataFrame) -> DataFrame:
        bags = splits.assign_bags(F.col("line_no"), models, ratio).cast("array<bigint>")
        sampled = lines.select(
            F.explode(bags).alias("model_id"),
            "line_no",
            F.btrim("line", F.lit(" \t")).alias("line"),
        )
        return sampled.withColumn("keyed_line", F.concat_ws("\t", "model_id", "line"))

    training = read_table(spark, data_dir, "sample_lines").filter(
        F.col("file_name") == "train"
    )
    svmlight.write_lines(
        subsample(training.orderBy("line_no")), "keyed_line", output_dir
    )
    return subsample(training)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training samples, in line order, to five contiguous, evenly sized folds."""
    return splits.assign_consecutive_folds(
        _load_training_labels(spark, data_dir), "line_no"
    )


def repeated_holdout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate five independent random splits, each holding out exactly 20% of the training samples, rounded up."""
    return splits.assign_repeated_holdouts(
        _load_training_labels(spark, data_dir), "line_no"
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pin(
        svmlight.read_sample_table(spark, data_dir, "train").select("line_no", "label")
    )
